"""Hand-worked cases of glucose variability, low-glucose episodes and stored derived tables."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from glucoflow.operators import ranges


def test_low_episodes_cross_midnight_and_break_at_gaps(spark):
    at = datetime(2024, 5, 1, 23, 45)
    values = [(0, 80), (5, 60), (10, 55), (15, None), (20, 50), (25, 69), (30, 70), (35, 60), (40, 60), (60, 60), (65, 60), (80, 41), (81, 90)]
    rows = [(1, k, at + timedelta(minutes=m), None if v is None else float(v)) for k, (m, v) in enumerate(values)] + [(2, 0, at, 50.0)]
    df = spark.createDataFrame(rows, "patient_id long, seq long, ts timestamp_ntz, glucose double").withColumn("cal_day", F.to_date("ts"))
    got = [tuple(r) for r in ranges.low_glucose_episodes(df).orderBy("start_ts").collect()]
    assert got == [(1, at + timedelta(minutes=5), at + timedelta(minutes=25), 20.0, 50.0, 4), (1, at + timedelta(minutes=60), at + timedelta(minutes=80), 20.0, 41.0, 3)]


def test_glucose_variability(spark):
    day = datetime(2024, 5, 1)
    rows = [(1, day, date(2024, 5, 1), "manual", g) for g in (100.0, 120.0, None)] + [(1, day, date(2024, 5, 2), "auto", 90.0), (2, day, date(2024, 5, 1), "manual", None)]
    df = spark.createDataFrame(rows, "patient_id long, ts timestamp_ntz, cal_day date, mode string, glucose double")
    got = {(r.patient_id, r["mode"]): r for r in ranges.glucose_variability(df).collect()}
    one = got[1, "manual"]
    assert (one.days, one.n, one.mean_glucose) == (1, 2, 110.0)
    assert one.sd == pytest.approx(200**0.5) and one.cv_pct == pytest.approx(100 * 200**0.5 / 110) and one.gmi_pct == pytest.approx(5.9412)
    assert got[1, "auto"].sd is None and got[1, "auto"].cv_pct is None
    assert got[2, "manual"].n == 0 and got[2, "manual"].gmi_pct is None
