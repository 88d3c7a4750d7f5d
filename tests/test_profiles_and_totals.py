"""Hand-worked cases of hourly profiles, insulin totals and overlapping stretches."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import bytes_moved
from glucoflow.operators import episodes, insulin, ranges


def test_hourly_percentiles_equal_numpy(spark):
    rng = np.random.default_rng(1)
    rows = [(p, "auto" if k % 3 else "manual", datetime(2024, 5, 1 + k % 9, k % 5, k % 60), float(v)) for p in (1, 2) for k, v in enumerate(rng.integers(40, 400, 700))]
    rows += [(3, "manual", datetime(2024, 5, 1, 7), 100.0), (3, "manual", datetime(2024, 5, 1, 8), None)]
    found = ranges.ambulatory_profile(spark.createDataFrame(rows, "patient_id long, mode string, ts timestamp_ntz, glucose double")).collect()
    want = {}
    for p, mode, ts, v in rows:
        if v is not None:
            want.setdefault((p, mode, ts.hour), []).append(v)
    assert {tuple(r)[:3] for r in found} == set(want)
    for r in found:
        values = want[tuple(r)[:3]]
        assert r.n == len(values)
        assert list(r)[4:] == pytest.approx(np.percentile(values, [5, 25, 50, 75, 95]).tolist())


def test_basal_runs_over_midnight_and_empty_days(spark):
    at = lambda day, hour, minute=0: datetime(2024, 5, day, hour, minute)
    rows = [
        (1, 0, at(1, 6), 40.0, None, None), (1, 1, at(1, 12), None, None, 1.0), (1, 2, at(1, 18), -5.0, 2.5, None),
        (1, 3, at(4, 6), None, None, 0.5), (1, 4, at(4, 6), None, None, 2.0), (1, 5, at(4, 7, 30), None, 1.0, None),
        (2, 0, at(1, 6), None, None, None), (3, 0, at(1, 6), None, None, 3.0),
    ]
    df = spark.createDataFrame(rows, "patient_id long, seq long, ts timestamp_ntz, carbs double, delivered double, basal_rate double")
    assert sorted(map(tuple, insulin.daily_totals(df).collect())) == [
        (1, date(2024, 5, 1), 35.0, 2.5, 12.0, 12.0, 14.5),
        (1, date(2024, 5, 4), 0.0, 1.0, 6.0 + 3.0, 7.5, 10.0),
        (2, date(2024, 5, 1), 0.0, 0.0, 0.0, 0.0, 0.0),
        (3, date(2024, 5, 1), 0.0, 0.0, 0.0, 0.0, 0.0),
    ]


def test_stretches_equal_a_scan_of_each(spark):
    start = datetime(2024, 5, 1, 22, 3, 20)
    rows = [(1, k, start + timedelta(minutes=5 * k), float(k)) for k in range(160) if k not in (40, 41)]
    rows = [(p, s, t, None if s == 60 else g) for p, s, t, g in rows] + [(2, 0, start, 1.0)]
    found = episodes.stretches(spark.createDataFrame(rows, "patient_id long, seq long, ts timestamp_ntz, glucose double")).collect()
    want, at = {}, datetime(2024, 5, 1, 18)
    while at < datetime(2024, 5, 2, 18):
        last = [g for p, _, t, g in rows if p == 1 and at <= t < at + timedelta(hours=2)][-24:]
        if len(last) == 24 and None not in last:
            want[at] = last
        at += timedelta(minutes=30)
    assert {r.start_ts: r.window_values for r in found} == want and len(want) > 3


def test_stretches_move_each_reading_once(spark):
    rows = [(p, k, datetime(2024, 5, 1) + timedelta(minutes=5 * k), float(k)) for p in range(8) for k in range(2880)]
    series = spark.createDataFrame(rows, "patient_id long, seq long, ts timestamp_ntz, glucose double").withColumn("cal_day", F.to_date("ts"))
    found = episodes.stretches(series)
    assert bytes_moved(found) < 100 * len(rows)


def test_meals_near_stretches_exclude_both_ends(spark):
    meals = [(1, datetime(2024, 5, 1, 12, 0)), (1, datetime(2024, 5, 1, 12, 10, 5))]
    found = episodes.meals_near_stretches(spark.createDataFrame(meals, "patient_id long, ts timestamp_ntz")).collect()
    starts = [datetime(2024, 5, 1, 9) + timedelta(minutes=30 * k) for k in range(14)]
    want = {s: sum(s - timedelta(hours=2) < t < s + timedelta(hours=2) for _, t in meals) for s in starts}
    assert {r.start_ts: r.n_logged for r in found} == {s: n for s, n in want.items() if n}


def test_low_runs_that_start_at_the_same_time_stay_apart(spark):
    at = datetime(2024, 5, 1, 10)
    values = [(0, 60.0), (0, 80.0), (0, 65.0), (5, 65.0), (10, 66.0), (15, 65.0)]
    rows = [(1, k, at + timedelta(minutes=m), v) for k, (m, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "patient_id long, seq long, ts timestamp_ntz, glucose double").withColumn("cal_day", F.to_date("ts"))
    assert [tuple(r) for r in ranges.low_glucose_episodes(df).collect()] == [(1, at, at + timedelta(minutes=15), 15.0, 65.0, 4)]
