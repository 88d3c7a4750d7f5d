"""Chunked per-patient series operators against pandas on made-up series that cross day
borders, with long gaps, leading and trailing missing values, repeated timestamps and a
patient with no values at all."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from glucoflow.operators import series


def made_up_series(seed=5):
    rng = np.random.default_rng(seed)
    rows = []
    base = dt.datetime(2024, 3, 1, 21, 0, 0)
    for pid, n in ((1, 400), (2, 150), (3, 20)):
        t = base
        for i in range(n):
            t = t + dt.timedelta(minutes=int(rng.choice([5, 5, 5, 0, 90, 600])))  # 0: repeated timestamp
            g = None if (rng.random() < 0.25 or pid == 3) else float(rng.integers(40, 400))
            rows.append((pid, t, g, i))
    # a long run of missing values spanning several days for patient 1
    rows = [(p, t, None if (p == 1 and 100 <= k <= 160) else g, k) for p, t, g, k in rows]
    return rows


@pytest.fixture(scope="module")
def frames(spark):
    from pyspark.sql import functions as F

    rows = made_up_series()
    pdf = pd.DataFrame(rows, columns=["patient_id", "ts", "glucose", "k"])
    sdf = spark.createDataFrame(pdf).withColumn("ts", F.col("ts").cast("timestamp_ntz")).repartition(7)
    return pdf, sdf


def test_number_rows_and_linear_fill_match_pandas(frames):
    from pyspark.sql import functions as F

    pdf, sdf = frames
    numbered = series.number_rows(sdf, "patient_id", [F.col("ts"), F.col("k")], F.to_date("ts"), out="seq")
    filled = series.fill_linear(numbered, "patient_id", "seq", "glucose", F.to_date("ts"), out="g").toPandas()
    want = pdf.sort_values(["patient_id", "ts", "k"]).copy()
    want["seq"] = want.groupby("patient_id").cumcount()
    want["g"] = want.groupby("patient_id")["glucose"].transform(
        lambda s: s.reset_index(drop=True).interpolate(method="linear", limit_direction="both").values)
    got = filled.sort_values(["patient_id", "seq"]).reset_index(drop=True)
    want = want.reset_index(drop=True)
    assert got["seq"].tolist() == want["seq"].tolist()
    assert got["k"].tolist() == want["k"].tolist()
    np.testing.assert_allclose(got["g"].astype(float).values, want["g"].astype(float).values, rtol=0, atol=1e-9)
    assert got.loc[got["patient_id"] == 3, "g"].isna().all()


def test_next_in_order_matches_shift(frames):
    from pyspark.sql import functions as F

    pdf, sdf = frames
    got = series.next_in_order(sdf, "patient_id", ["ts", "k"], F.to_date("ts"), carry=["ts", "k"]).toPandas()
    want = pdf.sort_values(["patient_id", "ts", "k"]).copy()
    want["next_k"] = want.groupby("patient_id")["k"].shift(-1)
    m = got.merge(want[["patient_id", "k", "next_k"]], on=["patient_id", "k"], suffixes=("", "_want"))
    assert len(m) == len(pdf)
    assert (m["next_k"].fillna(-1).astype(int) == m["next_k_want"].fillna(-1).astype(int)).all()


def test_count_before_is_an_exact_as_of_count(spark, frames):
    from pyspark.sql import functions as F

    pdf, sdf = frames
    probes_pd = pdf.iloc[::7][["patient_id", "ts", "k"]].rename(columns={"k": "probe"})
    probes_pd["lo"] = probes_pd["ts"] - pd.Timedelta(minutes=30)
    probes_pd["hi"] = probes_pd["ts"] + pd.Timedelta(minutes=120)
    probes = spark.createDataFrame(probes_pd[["patient_id", "probe", "lo", "hi"]]).select(
        "patient_id", "probe", F.col("lo").cast("timestamp_ntz"), F.col("hi").cast("timestamp_ntz"))
    got = series.count_before(sdf, probes, "patient_id", "ts", ["patient_id", "probe"],
                              [("lo", "n_before", False), ("hi", "n_upto", True)]).toPandas()
    got = got.set_index(["patient_id", "probe"])
    for _, r in probes_pd.iterrows():
        s = pdf[pdf["patient_id"] == r["patient_id"]]["ts"]
        g = got.loc[(r["patient_id"], r["probe"])]
        assert g["n_before"] == int((s < r["lo"]).sum())
        assert g["n_upto"] == int((s <= r["hi"]).sum())
