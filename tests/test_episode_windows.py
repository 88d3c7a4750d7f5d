"""Meal and no-meal windows against a plain scan of each interval, on made-up readings."""

import random
from datetime import datetime, timedelta

import pytest

from glucoflow.operators import episodes as ep

START = datetime(2024, 5, 1)


@pytest.fixture(scope="module")
def record(spark):
    rng = random.Random(4)
    readings = []
    for p in (1, 2):
        at, seq = START, 0
        while at < START + timedelta(days=3):
            readings.append((p, seq, at, None if rng.random() < 0.01 else float(rng.randint(50, 300))))
            seq += 1
            at += timedelta(minutes=rng.choice([0, 5, 5, 5, 5, 5, 5, 5, 5, 5, 5, 5, 5, 90] if rng.random() < 0.2 else [5]))
    anchors = [(p, k, START + timedelta(minutes=rng.randint(0, 4400)), float(k), None) for p in (1, 2, 3) for k in range(60)]
    anchors += [(1, 90, START + timedelta(hours=4), 1.0, 2.0), (1, 91, START + timedelta(hours=4), 1.0, 2.0)]
    return (
        readings, anchors, spark.createDataFrame(readings, "patient_id long, seq long, ts timestamp_ntz, glucose double"),
        spark.createDataFrame(anchors, "patient_id long, anchor_seq long, anchor_ts timestamp_ntz, carbs double, bolus double"))


def scan(readings, anchors, lo, hi, n, latest):
    out = {}
    for p, k, at, *_ in anchors:
        held = [(t, g) for q, _, t, g in readings if q == p and at + timedelta(minutes=lo) <= t <= at + timedelta(minutes=hi)]
        kept = held[-n:] if latest else held[:n]
        if len(kept) == n and all(g is not None for _, g in kept):
            out[p, k] = (len(held), [g for _, g in kept], [t for t, _ in kept])
    return out


def test_meal_and_no_meal_windows(record):
    readings, anchors, series, wanted = record
    found = lambda df: {(r.patient_id, r.anchor_seq): (r.n_matched, r.window_values, r.window_ts) for r in df.collect()}
    meal, no_meal = scan(readings, anchors, -30, 120, 30, True), scan(readings, anchors, 120, 240, 24, False)
    assert found(ep.meal_windows(series, wanted)) == meal and len(meal) > 20
    assert found(ep.no_meal_windows(series, wanted)) == no_meal and len(no_meal) > 20
    labelled = {(r.label, r.patient_id, r.anchor_seq): r.window_values for r in ep.labelled_windows(series, wanted, wanted.where("anchor_seq < 30")).collect()}
    assert labelled == {(1, *k): v[1] for k, v in meal.items()} | {(0, *k): v[1] for k, v in no_meal.items() if k[1] < 30}


def test_reading_at_meal_and_reference_windows(record):
    readings, anchors, series, wanted = record
    at_meal = {(r.patient_id, r.anchor_seq): (r.reading_ts, r.glucose_at_meal) for r in ep.meal_time_glucose(ep.meal_windows(series, wanted)).collect()}
    assert at_meal == {k: (t[5], v[5]) for k, (_, v, t) in scan(readings, anchors, -30, 120, 30, True).items()}
    want = {}
    for p in (1, 2):
        mine = sorted((at, k) for q, k, at, *_ in anchors if q == p)
        for (at, k), (nxt, _) in zip(mine, mine[1:]):
            last = [g for q, _, t, g in readings if q == p and at + timedelta(hours=2) <= t <= nxt][-24:]
            if len(last) == 24 and None not in last:
                want[p, k] = last
    found = ep.reference_no_meal_windows(series, wanted).collect()
    assert {(r.patient_id, r.anchor_seq): r.window_values for r in found} == want


def test_bins_and_extremes_come_from_all_anchors(spark):
    anchors = spark.createDataFrame([(1, 0, 5.0), (1, 1, 25.0), (1, 2, 25.5), (2, 0, 45.0), (2, 1, 66.0)], "patient_id long, anchor_seq long, carbs double")
    values = spark.createDataFrame([(1, 0, [100.0, 90.0]), (1, 1, [120.0]), (1, 2, [80.0]), (2, 0, [70.0])], "patient_id long, anchor_seq long, window_values array<double>")
    windows = values.join(anchors, ["patient_id", "anchor_seq"])
    assert sorted(map(tuple, ep.carb_bins(windows, anchors).collect())) == [(1, 0, 5.0, 1, 4), (1, 1, 25.0, 1, 4), (1, 2, 25.5, 2, 4), (2, 0, 45.0, 2, 4)]
    assert [tuple(r) for r in ep.window_value_stats(windows, anchors).collect()] == [(4, 70.0, 120.0, 92.0, 5.0, 66.0)]
    assert [tuple(r) for r in ep.window_value_stats(windows.limit(0), anchors.limit(0)).collect()] == [(0, None, None, None, None, None)]
