"""Scaling against NumPy on made-up rows, including a constant column."""

import numpy as np
import pytest

from glucoflow.operators import scaling


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(10, 3, 50)
    b = rng.integers(0, 5, 50).astype(float)
    rows = [(i, float(x), float(y), 7.0) for i, (x, y) in enumerate(zip(a, b))]
    return a, b, spark.createDataFrame(rows, "id int, a double, b double, c double")


def test_standardize_uses_population_deviation(frame):
    a, b, df = frame
    got = scaling.standardize(df, ["a", "b", "c"]).orderBy("id").toPandas()
    np.testing.assert_allclose(got["a"], (a - a.mean()) / a.std(ddof=0))
    np.testing.assert_allclose(got["b"], (b - b.mean()) / b.std(ddof=0))
    assert (got["c"] == 0.0).all()


def test_mean_normalize(frame):
    a, b, df = frame
    got = scaling.mean_normalize(df, ["a", "c"]).orderBy("id").toPandas()
    np.testing.assert_allclose(got["a"], (a - a.mean()) / (a.max() - a.min()))
    assert (got["c"] == 0.0).all()


def test_principal_components_match_eigh_up_to_sign(frame):
    a, b, df = frame
    z = scaling.standardize(df, ["a", "b"])
    got = scaling.principal_components(z, ["a", "b"], 2).orderBy("id").toPandas()[["pc_1", "pc_2"]].to_numpy()
    x = np.column_stack([(a - a.mean()) / a.std(), (b - b.mean()) / b.std()])
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    want = x @ vecs[:, ::-1]
    for j in range(2):
        s = np.sign(got[0, j]) * np.sign(want[0, j])
        np.testing.assert_allclose(got[:, j], s * want[:, j], atol=1e-8)
