"""Sensor sessions: how long each glucose sensor was worn and how much of that time it measured."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucoflow.operators.series import next_in_order

SESSION_START = "SENSOR SESSION START"


def number_sessions(readings: DataFrame) -> DataFrame:
    """Add ``session_no``: the number of session starts up to each row of its patient, in ``seq`` order.

    Starts are counted within a day and carried from day to day, so no task holds a whole record.
    """
    day = ["patient_id", "cal_day"]
    is_start = F.when(F.col("sensor_event") == SESSION_START, 1).otherwise(0)
    upto = Window.partitionBy(*day).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("patient_id").orderBy("cal_day").rowsBetween(Window.unboundedPreceding, -1)
    days = readings.groupBy(*day).agg(F.sum(is_start).alias("_n")).select(*day, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))
    return readings.withColumn("_today", F.sum(is_start).over(upto)).join(days, day).withColumn("session_no", F.col("_earlier") + F.col("_today")).drop("_earlier", "_today")


def sensor_sessions(readings: DataFrame, step_minutes: int = 5) -> DataFrame:
    """One row per patient and session: its span, rows, glucose values, coverage and longest gap between values.

    Rows before a patient's first session start form session 0. Coverage is the share of the values that
    one every ``step_minutes`` would give; repeated device times can take it over 100.
    """
    rows = number_sessions(readings)
    values = next_in_order(rows.where(F.col("glucose").isNotNull()).select("patient_id", "seq", "ts", "cal_day", "session_no"), "patient_id", ["seq"], "cal_day", ["ts", "session_no"])
    apart = lambda a, b: F.timestamp_diff("SECOND", F.col(a), F.col(b)) / 60
    key = ["patient_id", "session_no"]
    gaps = values.where("next_session_no = session_no").groupBy(*key).agg(F.max(apart("ts", "next_ts")).alias("longest_gap_min"))
    spans = rows.groupBy(*key).agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("n_rows"), F.count("glucose").alias("n_glucose"))
    coverage = 100 * F.col("n_glucose") / (apart("start_ts", "end_ts") / step_minutes + 1)
    return spans.join(gaps, key, "left").select(*key, "start_ts", "end_ts", "n_rows", "n_glucose", coverage.alias("coverage_pct"), "longest_gap_min")
