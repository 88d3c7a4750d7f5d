"""Window features (slopes, turning points, Fourier peaks, range, extrema offset) against NumPy
on small hand-made windows, including flat, short and empty ones."""

import numpy as np
import pytest

from glucoflow.functions import windowfeatures as wf

WINDOWS = [
    [100.0, 110.0, 105.0, 120.0, 90.0, 90.0, 95.0],
    [80.0] * 6,                                   # flat: every slope 0, no turning point
    [100.0, 120.0, 140.0, 160.0],                 # rising only
    [150.0, 140.0, 160.0, 130.0, 170.0, 120.0, 180.0, 110.0],  # many alternations
    [100.0, 100.0],                               # one slope
    [90.0],                                       # no slope
    [],                                           # empty
    [120.0, 130.0, 125.0, 130.0, 125.0, 130.0],   # ties in delta: later index wins
]


def flat(pairs):
    return [float(x) for pair in pairs for x in pair]


def np_turning_points(v):
    s = np.diff(np.asarray(v, dtype=float))
    out = []
    for i in range(1, len(s)):
        if (s[i] > 0) != (s[i - 1] > 0):
            out.append((float(s[i] - s[i - 1]), i))
    return out


def np_top3(v):
    pts = sorted(np_turning_points(v), reverse=True)[:3]
    pts += [(0.0, 0)] * (3 - len(pts))
    return pts


def np_fft_ranks(v, ranks=(2, 3, 4)):
    if len(v) == 0:
        return [None] * len(ranks)
    mags = sorted(np.abs(np.fft.fft(np.asarray(v, dtype=float))), reverse=True)
    return [float(mags[r - 1]) if r <= len(mags) else None for r in ranks]


@pytest.fixture(scope="module")
def feats(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(i, w) for i, w in enumerate(WINDOWS)], "wid int, v array<double>")
    v = F.col("v")
    return {r["wid"]: r for r in df.select(
        "wid", wf.slopes(v).alias("slopes"), wf.turning_points(v).alias("tp"),
        *wf.top_turning_points(wf.turning_points(v)), *wf.spectral_peaks(v),
        wf.value_range(v), wf.extrema_offset(v)).collect()}


def test_slopes(feats):
    for i, w in enumerate(WINDOWS):
        assert list(feats[i]["slopes"]) == pytest.approx(list(np.diff(w)) if len(w) > 1 else [])


def test_turning_points(feats):
    for i, w in enumerate(WINDOWS):
        got = [(p["delta"], p["idx"]) for p in feats[i]["tp"]]
        assert flat(got) == pytest.approx(flat(np_turning_points(w))), (i, got)


def test_top_turning_points_are_padded_and_ordered(feats):
    for i, w in enumerate(WINDOWS):
        r = feats[i]
        got = [(r[f"delta_{j}"], r[f"idx_{j}"]) for j in (1, 2, 3)]
        assert flat(got) == pytest.approx(flat(np_top3(w))), (i, got)


def test_spectral_peaks_match_numpy(feats):
    for i, w in enumerate(WINDOWS):
        r = feats[i]
        want = np_fft_ranks(w)
        got = [r["fft_2"], r["fft_3"], r["fft_4"]]
        for g, x in zip(got, want):
            if x is None:
                assert g is None
            else:
                assert g == pytest.approx(x, abs=1e-9)


def test_range_and_extrema_offset(feats):
    for i, w in enumerate(WINDOWS):
        if not w:
            continue
        r = feats[i]
        assert r["value_range"] == pytest.approx(max(w) - min(w))
        assert r["extrema_offset"] == int(np.argmax(w)) - int(np.argmin(w))


def test_last_values_cuts_long_windows_only(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([([float(x) for x in range(30)],), ([1.0, 2.0],)], "v array<double>")
    got = [r[0] for r in df.select(wf.last_values(F.col("v"), 24)).collect()]
    assert got[0] == [float(x) for x in range(6, 30)]
    assert got[1] == [1.0, 2.0]


def test_staged_features_equal_column_features(spark, feats):
    """The staged builder used by the jobs gives the column functions' values, row for row."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(i, w) for i, w in enumerate(WINDOWS)], "wid int, v array<double>")
    staged = {r["wid"]: r for r in wf.with_window_features(df, F.col("v"), ["wid"], wf.CLUSTERING_FEATURES).collect()}
    assert sorted(staged) == sorted(feats)
    for i, row in staged.items():
        for name in wf.CLUSTERING_FEATURES:
            want = feats[i][name]
            assert (row[name] is None and want is None) or row[name] == pytest.approx(want), (i, name)


def test_spectrum_of_mixed_lengths_and_missing_values(spark):
    """Windows of several lengths share a batch; a missing value leaves only its own window without magnitudes."""
    from pyspark.sql import functions as F

    rows = [([1.0, 2.0, 4.0],), ([1.0, None, 4.0],), (None,), ([],), ([3.0, 5.0],), ([7.0, 2.0, 4.0],)]
    df = spark.createDataFrame(rows, "v array<double>").coalesce(1)
    got = [r[0] for r in df.select(wf.fourier_magnitudes(F.col("v"))).collect()]
    assert got[1:4] == [[None] * 3, [], []]
    for k in (0, 4, 5):
        assert got[k] == pytest.approx(list(np.abs(np.fft.fft(rows[k][0]))))


def test_spectrum_is_computed_for_whole_batches(spark):
    """No array function runs a loop inside a loop for each window."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame([([1.0, 2.0],)], "v array<double>")
    plan = wf.with_window_features(df, F.col("v"), []).select("fft_2")._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "cos(" not in plan.lower()
