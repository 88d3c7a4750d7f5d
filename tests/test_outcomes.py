"""Outcome jobs against hand-worked rows and plain loops over the same rows."""

import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from glucoflow.functions.bands import AUTO_MODE_MARKER
from glucoflow.operators import outcomes, ranges, sensors

START = datetime(2024, 5, 1, 20)
EVENT = "patient_id long, seq long, ts timestamp_ntz, carbs double, bolus double, delivered double, basal_rate double, alarm string"


def at(minutes):
    return START + timedelta(minutes=minutes)


def test_mode_effect_pairs_patients_with_both_modes(spark):
    pct = {(1, "manual"): 50.0, (1, "auto"): 60.0, (2, "manual"): 40.0, (2, "auto"): 70.0, (3, "manual"): 99.0, (4, "auto"): 1.0}
    rows = [(p, m, "day", "in_70_180", v) for (p, m), v in pct.items()] + [(1, m, "night", "below_54", 5.0) for m in ("manual", "auto")]
    got = {r.day_part: r for r in ranges.mode_effect(spark.createDataFrame(rows, "patient_id long, mode string, day_part string, band string, pct double")).collect()}
    sd = statistics.stdev([10.0, 30.0])
    assert list(got["day"])[2:] == pytest.approx([2, 45.0, 65.0, 20.0, sd, 20.0 / (sd / 2**0.5)])
    assert list(got["night"])[2:] == [1, 5.0, 5.0, 0.0, None, None]


def test_sessions_run_over_midnight_and_start_at_their_event(spark):
    rows = [(0, 100.0, None), (5, None, sensors.SESSION_START), (10, 90.0, None), (15, 91.0, None), (300, 95.0, None), (305, None, "SENSOR SESSION START "), (305, 96.0, sensors.SESSION_START), (3000, None, None)]
    rows = [(1, k, at(m), g, e) for k, (m, g, e) in enumerate(rows)] + [(2, 0, at(0), None, None)]
    df = spark.createDataFrame(rows, "patient_id long, seq long, ts timestamp_ntz, glucose double, sensor_event string").withColumn("cal_day", F.to_date("ts"))
    got = [tuple(r) for r in sensors.sensor_sessions(df).orderBy("patient_id", "session_no").collect()]
    assert got == [
        (1, 0, at(0), at(0), 1, 1, 100.0, None),
        (1, 1, at(5), at(305), 5, 3, pytest.approx(300 / 61), 285.0),
        (1, 2, at(305), at(3000), 2, 1, pytest.approx(100 / 540), None),
        (2, 0, at(0), at(0), 1, 0, 0.0, None),
    ]


def test_causes_equal_a_loop_over_events(spark):
    rng = random.Random(3)
    events, lows = [], [(9, at(0), 20.0, 60.0)]
    for p in (1, 2, 3):
        times = sorted(rng.choices(range(0, 6000, 5), k=60))
        some = lambda share, v: v if rng.random() < share else None
        events += [(p, k, at(m), some(0.3, float(rng.choice([0, -5, 30, 60]))), None, some(0.3, 1.5), some(0.1, rng.random()), some(0.02 * p, AUTO_MODE_MARKER)) for k, m in enumerate(times)]
        lows += [(p, at(m), 15.0, 55.0) for m in [*rng.sample(range(0, 6500), 40), *times[:3]]]
    lows.append(lows[-1])
    found = outcomes.causes_of_lows(spark.createDataFrame(lows, "patient_id long, start_ts timestamp_ntz, duration_min double, nadir double"), spark.createDataFrame(events, EVENT))
    want = []
    for p, start, minutes, nadir in lows:
        own = [e for e in events if e[0] == p]
        near = [e for e in own if start - timedelta(hours=4) <= e[2] <= start]
        covered = bool(own) and own[0][2] <= start - timedelta(hours=4) and own[-1][2] >= start
        total = lambda c: sum(e[c] or 0.0 for e in near) if covered else None
        before = [e for e in own if e[2] <= start]
        switch = min((e[2] for e in own if e[7]), default=None)
        want.append((p, start, minutes, nadir, "auto" if switch and start > switch else "manual", total(3), total(5),
                     next((e[6] for e in reversed(before) if e[6] is not None), None), next((e[2] for e in reversed(before) if e[3]), None)))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert {w[4] for w in want} == {"auto", "manual"}


def test_dose_outcomes_count_each_meal_once(spark):
    curve = lambda meal, end: [100.0] * 5 + [meal] + [100.0] * 23 + [end]
    windows = [
        (1, 0, at(0), 25.0, 2.4, curve(100.0, 180.0)), (1, 5, at(180), 30.0, 1.6, curve(101.0, 181.0)),
        (2, 0, at(0), 70.0, 2.0, curve(100.0, 70.0)),
    ]
    anchors = [(5.0,), (70.0,)]
    lows = [(1, at(240)), (1, at(200)), (1, at(180)), (2, at(0)), (2, at(241))]
    found = outcomes.dose_outcomes(
        spark.createDataFrame(windows, "patient_id long, anchor_seq long, anchor_ts timestamp_ntz, carbs double, bolus double, window_values array<double>"),
        spark.createDataFrame(anchors, "carbs double"), spark.createDataFrame(lows, "patient_id long, start_ts timestamp_ntz"))
    assert sorted(map(tuple, found.collect())) == [(2, 1, 2, 1, 1, 1, 100.0, 100.0), (2, 2, 2, 1, 0, 1, 0.0, 100.0), (2, 4, 2, 1, 1, 0, 100.0, 0.0)]
