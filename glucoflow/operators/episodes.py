"""Meal episodes: meals in the pump log, anchors with meal-free time after them, and the windows
of sensor readings cut around them.

Windows are cut by one join of readings and intervals on patient and day (``near_windows``): an interval
goes to each day that it touches, while readings stay where they are. A day hands on no more readings of
a window than the window may hold, so intervals of many days stay cheap. All windows of a job, with meals
and without, share that join, so readings are shuffled once and no patient is processed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucoflow.functions.binning import CARB_BIN_WIDTH, bin_count, fixed_width_bin
from glucoflow.operators.series import next_in_order

MEAL_GAP_MINUTES = 120
NO_MEAL_GAP_MINUTES = 240
MEAL_BEFORE_MINUTES = 30
MEAL_AFTER_MINUTES = 120
MEAL_WINDOW_SIZE = 30
NO_MEAL_START_MINUTES = 120
NO_MEAL_END_MINUTES = 240
NO_MEAL_WINDOW_SIZE = 24
MEAL_TIME_POSITION = 6  # 1-based position of the meal-time reading in an oldest-first meal window


def minutes(m: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(m)))


def meal_events(events: DataFrame, require_bolus: bool = False) -> DataFrame:
    """Wizard entries with carbohydrate (not null, not 0; negative grams stay); optionally with a dose."""
    m = events.where(F.col("carbs").isNotNull() & (F.col("carbs") != 0))
    if require_bolus:
        m = m.where(F.col("bolus").isNotNull())
    return m.select("patient_id", "seq", "ts", "carbs", "bolus")


def meal_anchors(meals: DataFrame, min_gap_minutes: int = MEAL_GAP_MINUTES) -> DataFrame:
    """Meals whose next meal (by ts, then seq) is at least ``min_gap_minutes`` later.

    The last meal of a patient never qualifies; a next meal at the same time blocks.
    """
    nxt = next_in_order(meals, "patient_id", ["ts", "seq"], F.to_date("ts"), carry=["ts"], prefix="next_")
    return (nxt.where(F.col("next_ts") >= F.col("ts") + minutes(min_gap_minutes))
            .select("patient_id", F.col("seq").alias("anchor_seq"), F.col("ts").alias("anchor_ts"),
                    "next_ts", "carbs", "bolus"))


def cut_windows(series: DataFrame, anchors: DataFrame, lo: Column, hi: Column, n: int, keep: str) -> DataFrame:
    """Windows of exactly ``n`` readings of ``series`` with lo <= ts <= hi per anchor.

    ``keep='last'`` keeps the latest ``n`` matching readings, ``'first'`` the earliest. Only
    anchors with at least ``n`` matches and no missing value are returned, with columns
    patient_id, anchor_seq, anchor_ts, n_matched, window_values (oldest first) and window_ts.
    ``series`` needs patient_id, seq (0.. by ts), ts and glucose.
    """
    if keep not in ("last", "first"):
        raise ValueError("keep must be 'last' or 'first'")
    wanted = anchors.select("patient_id", "anchor_seq", "anchor_ts", lo.alias("lo"), hi.alias("hi"), F.lit(n).alias("n"), F.lit(keep == "last").alias("latest"))
    return near_windows(series, wanted).drop("lo", "hi", "n", "latest")


def near_windows(series: DataFrame, wanted: DataFrame) -> DataFrame:
    """Complete windows of ``series`` for each row of ``wanted``, whose columns are kept.

    ``wanted`` has patient_id, lo, hi, n and latest. A window holds the latest or earliest ``n`` readings
    with lo <= ts <= hi. Rows with fewer, or with a missing value among them, are left out. Adds
    n_matched, window_values (oldest first) and window_ts.
    """
    kept = lambda r: F.slice(r, F.when(F.col("_w.latest"), F.greatest(F.size(r) - F.col("_w.n"), F.lit(0)) + 1).otherwise(1), F.col("_w.n"))
    days = F.explode(F.sequence(F.to_date("lo"), F.to_date("hi")))
    asked = wanted.where(F.col("lo") <= F.col("hi")).select("patient_id", days.alias("cal_day"), F.struct(*wanted.columns).alias("_w"))
    day = F.col("cal_day") if "cal_day" in series.columns else F.to_date("ts").alias("cal_day")
    held = series.select("patient_id", day, F.struct("seq", "ts", "glucose").alias("_r"))
    got = held.join(asked, ["patient_id", "cal_day"]).where(F.col("_r.ts").between(F.col("_w.lo"), F.col("_w.hi")))
    daily = got.groupBy("patient_id", "cal_day", "_w").agg(F.sort_array(F.collect_list("_r")).alias("_r"))
    daily = daily.select("patient_id", "_w", F.size("_r").alias("_n"), kept("_r").alias("_r"))
    whole = daily.groupBy("patient_id", "_w").agg(F.sum("_n").alias("n_matched"), F.sort_array(F.flatten(F.collect_list("_r"))).alias("_r"))
    rows = whole.where(F.col("n_matched") >= F.col("_w.n")).select("_w.*", "n_matched", kept("_r").alias("_r"))
    return rows.where(F.forall("_r", lambda r: r["glucose"].isNotNull())).select(
        *wanted.columns, "n_matched", F.transform("_r", lambda r: r["glucose"]).alias("window_values"), F.transform("_r", lambda r: r["ts"]).alias("window_ts"))


def _wanted(anchors: DataFrame, label: int, lo: int, hi: int, n: int, latest: bool) -> DataFrame:
    t = F.col("anchor_ts")
    return anchors.select("patient_id", "anchor_seq", "anchor_ts", "carbs", "bolus", F.lit(label).alias("label"),
                          (t + minutes(lo)).alias("lo"), (t + minutes(hi)).alias("hi"), F.lit(n).alias("n"), F.lit(latest).alias("latest"))


def wanted_meal_windows(anchors: DataFrame) -> DataFrame:
    """The latest 30 readings from half an hour before to two hours after each anchor, with label 1."""
    return _wanted(anchors, 1, -MEAL_BEFORE_MINUTES, MEAL_AFTER_MINUTES, MEAL_WINDOW_SIZE, True)


def wanted_no_meal_windows(anchors: DataFrame) -> DataFrame:
    """The earliest 24 readings from two to four hours after each anchor, with label 0."""
    return _wanted(anchors, 0, NO_MEAL_START_MINUTES, NO_MEAL_END_MINUTES, NO_MEAL_WINDOW_SIZE, False)


def meal_windows(series: DataFrame, anchors: DataFrame) -> DataFrame:
    """Complete meal windows of ``anchors``."""
    return near_windows(series, wanted_meal_windows(anchors)).drop("label", "lo", "hi", "n", "latest")


def no_meal_windows(series: DataFrame, anchors: DataFrame) -> DataFrame:
    """Complete no-meal windows of ``anchors``."""
    return near_windows(series, wanted_no_meal_windows(anchors)).drop("carbs", "bolus", "label", "lo", "hi", "n", "latest")


def reference_no_meal_windows(series: DataFrame, anchors: DataFrame, start: int = NO_MEAL_START_MINUTES,
                              n: int = NO_MEAL_WINDOW_SIZE) -> DataFrame:
    """No-meal windows ending at the next no-meal anchor: the latest ``n`` readings in
    [anchor + start, next anchor time]; each patient's last anchor has no window."""
    nxt = next_in_order(anchors.select("patient_id", "anchor_seq", "anchor_ts"), "patient_id",
                        ["anchor_ts", "anchor_seq"], F.to_date("anchor_ts"), carry=["anchor_ts"], prefix="next_")
    nxt = nxt.where(F.col("next_anchor_ts").isNotNull())
    return cut_windows(series, nxt, F.col("anchor_ts") + minutes(start), F.col("next_anchor_ts"), n, "last")


def _slot(ts: Column, step_minutes: int) -> Column:
    """The latest multiple of ``step_minutes`` in the hour at or before ``ts``, on the device clock."""
    return ts - F.make_dt_interval(mins=F.pmod(F.minute(ts), F.lit(step_minutes)), secs=F.extract(F.lit("SECOND"), ts))


def stretches(series: DataFrame, hours: int = 2, step_minutes: int = 30, n: int = 24) -> DataFrame:
    """``(patient_id, start_ts, window_values)``: overlapping stretches of device time over a whole record.

    A stretch starts at each multiple of ``step_minutes`` in the hour and holds the patient's readings of
    the next ``hours``; the latest ``n`` are kept, oldest first. Stretches with fewer, or with one of
    those missing, are left out. Readings are put together by step first; what moves is one list of values
    for each step, to the day on which its stretches start (two for the first steps of a day).
    """
    day = F.col("cal_day") if "cal_day" in series.columns else F.to_date("ts").alias("cal_day")
    readings = F.array_sort(F.collect_list(F.struct("ts", "seq", "glucose")))
    steps = series.groupBy("patient_id", day, _slot(F.col("ts"), step_minutes).alias("slot")).agg(readings.alias("r"))
    latest = F.transform(F.slice("r", F.greatest(F.size("r") - n, F.lit(0)) + 1, n), lambda r: r.glucose)
    starts = F.array(*[F.col("slot") - F.make_dt_interval(mins=F.lit(k * step_minutes)) for k in range(hours * 60 // step_minutes)])
    days = F.explode(F.array_distinct(F.transform(starts, lambda t: t.cast("date"))))
    dealt = steps.select("patient_id", days.alias("start_day"), "slot", latest.alias("v")).repartition("patient_id", "start_day")
    dealt = dealt.select("patient_id", "start_day", F.struct("slot", "v").alias("s"), F.explode(starts).alias("start_ts")).where(F.to_date("start_ts") == F.col("start_day"))
    held = dealt.groupBy("patient_id", "start_day", "start_ts").agg(F.array_sort(F.collect_list("s")).alias("s"))
    values = held.select("patient_id", "start_ts", F.flatten(F.transform("s", lambda s: s.v)).alias("v")).where(F.size("v") >= n)
    return values.select("patient_id", "start_ts", F.slice("v", -n, n).alias("window_values")).where(F.forall("window_values", lambda v: v.isNotNull()))


def meals_near_stretches(meals: DataFrame, hours: int = 2, step_minutes: int = 30) -> DataFrame:
    """``(patient_id, start_ts, n_logged)``: meals less than ``hours`` before or after the start of a stretch."""
    reach = hours * 60 // step_minutes
    slot = _slot(F.col("ts"), step_minutes)
    starts = F.transform(F.sequence(F.lit(-reach), F.lit(reach)), lambda k: slot + F.make_dt_interval(mins=k * step_minutes))
    dealt = meals.select("patient_id", "ts", F.explode(starts).alias("start_ts"))
    near = F.abs(F.timestamp_diff("SECOND", F.col("start_ts"), F.col("ts"))) < hours * 3600
    return dealt.where(near).groupBy("patient_id", "start_ts").agg(F.count("*").alias("n_logged"))


def meal_time_glucose(windows: DataFrame, position: int = MEAL_TIME_POSITION) -> DataFrame:
    """The reading at ``position`` (1-based, oldest first) of each meal window, and its time."""
    return windows.select("patient_id", "anchor_seq", "anchor_ts",
                          F.try_element_at("window_ts", F.lit(position)).alias("reading_ts"),
                          F.try_element_at("window_values", F.lit(position)).alias("glucose_at_meal"))


def labelled_windows(series: DataFrame, anchors: DataFrame, no_meal_anchors: DataFrame) -> DataFrame:
    """Complete meal windows as class 1 and no-meal windows as class 0, cut in one join."""
    wanted = wanted_meal_windows(anchors).union(wanted_no_meal_windows(no_meal_anchors))
    return near_windows(series, wanted).select("patient_id", "anchor_seq", "label", "window_values")


def gram_range(anchors: DataFrame) -> Column:
    """The least and greatest grams of all anchors as ``lo`` and ``hi``, from one pass over them."""
    return anchors.agg(F.min("carbs").alias("lo"), F.max("carbs").alias("hi")).select(F.struct("lo", "hi")).scalar()


def window_value_stats(windows: DataFrame, anchors: DataFrame) -> DataFrame:
    """One row: complete windows, extremes and mean of all their values, and the gram range of all anchors."""
    per = windows.select(F.array_min("window_values").alias("mn"), F.array_max("window_values").alias("mx"),
                         F.aggregate("window_values", F.lit(0.0), lambda a, v: a + v).alias("s"),
                         F.size("window_values").alias("k"))
    stats = per.agg(F.count(F.lit(1)).alias("n_windows"), F.min("mn").alias("min_value"), F.max("mx").alias("max_value"),
                    (F.sum("s") / F.sum("k")).alias("mean_value"))
    carbs = gram_range(anchors)
    return stats.select("n_windows", "min_value", "max_value", "mean_value", carbs["lo"].alias("min_carbs"), carbs["hi"].alias("max_carbs"))


def carb_bins(windows: DataFrame, anchors: DataFrame, width: float = CARB_BIN_WIDTH) -> DataFrame:
    """20-gram carbohydrate bin of each complete meal window; extremes come from all anchors."""
    carbs = gram_range(anchors)
    lo, hi = carbs["lo"], carbs["hi"]
    return windows.select("patient_id", "anchor_seq", "carbs",
                          fixed_width_bin(F.col("carbs"), lo, width).alias("carb_bin"),
                          bin_count(lo, hi, width).alias("num_bins"))


def response_profiles(windows: DataFrame, bins: DataFrame) -> DataFrame:
    """Mean glucose at each step of complete meal windows, per patient and carbohydrate bin."""
    j = windows.select("patient_id", "anchor_seq", "window_values").join(
        bins.select("patient_id", "anchor_seq", "carb_bin"), ["patient_id", "anchor_seq"])
    steps = j.select("patient_id", "carb_bin", F.posexplode("window_values").alias("step", "v"))
    return (steps.groupBy("patient_id", "carb_bin", F.col("step").cast("int").alias("step"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean_glucose")))
