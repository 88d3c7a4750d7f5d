"""What came before low glucose, and what came of the insulin doses given for meals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucoflow.functions.bands import AUTO_MODE_MARKER
from glucoflow.functions.binning import CARB_BIN_WIDTH, fixed_width_bin
from glucoflow.operators.episodes import gram_range
from glucoflow.operators.rules import meal_transactions
from glucoflow.operators.series import followed_within, latest_values

REACH_HOURS = 4  # how long a dose works


def causes_of_lows(episodes: DataFrame, events: DataFrame, hours: int = REACH_HOURS) -> DataFrame:
    """Each low-glucose episode with the pump's mode, the grams and bolus units of the ``hours`` before it,
    the basal rate at its start and the time of the last meal.

    Grams and units are null where the pump log doesn't cover those hours, and 0 where it shows none.
    """
    at = ["patient_id", "ts"]
    starts = episodes.select("patient_id", F.col("start_ts").alias("ts")).distinct()
    given = events.where("carbs IS NOT NULL OR delivered IS NOT NULL").select(*at, "carbs", "delivered")
    sums = followed_within(given, starts, "patient_id", hours).groupBy("b.patient_id", "b.ts").agg(F.sum("a.carbs").alias("_carbs"), F.sum("a.delivered").alias("_bolus"))
    state = latest_values(events.withColumn("last_meal_ts", F.when(F.col("carbs") != 0, F.col("ts"))), starts, "patient_id", ["basal_rate", "last_meal_ts"])
    logs = events.groupBy("patient_id").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.min(F.when(F.col("alarm") == AUTO_MODE_MARKER, F.col("ts"))).alias("_switch"))
    covered = (F.col("_first") <= F.col("ts") - F.make_dt_interval(hours=F.lit(hours))) & (F.col("_last") >= F.col("ts"))
    known = lambda c: F.when(covered, F.coalesce(c, F.lit(0.0)))
    rows = episodes.withColumn("ts", F.col("start_ts")).join(sums, at, "left").join(state, at, "left").join(logs, "patient_id", "left")
    return rows.select(
        "patient_id", "start_ts", "duration_min", "nadir", F.when(F.col("ts") > F.col("_switch"), "auto").otherwise("manual").alias("mode"),
        known("_carbs").alias("carbs_g"), known("_bolus").alias("bolus_u"), "basal_rate", "last_meal_ts")


def dose_outcomes(windows: DataFrame, anchors: DataFrame, episodes: DataFrame, hours: int = REACH_HOURS) -> DataFrame:
    """Per glucose bin at the meal, carbohydrate bin and whole-unit dose: meals, how many ended in range
    (70 to 180 at the last value of the window) and how many had low glucose start within ``hours``."""
    key = ["patient_id", "anchor_seq"]
    meals = windows.select(*key, F.col("anchor_ts").alias("ts"))
    lows = followed_within(meals, episodes.select("patient_id", F.col("start_ts").alias("ts")), "patient_id", hours).where("b.ts > a.ts")
    lows = lows.select("a.patient_id", "a.anchor_seq", F.lit(1).alias("_low")).distinct()
    values = windows.select(*key, fixed_width_bin(F.col("carbs"), gram_range(anchors)["lo"], CARB_BIN_WIDTH).alias("carb_bin"), F.element_at("window_values", -1).alias("_end"))
    rows = meal_transactions(windows).join(values, key).join(lows, key, "left")
    cells = rows.groupBy("b_meal", "carb_bin", "i_bolus").agg(
        F.count("*").alias("n"), F.count_if(F.col("_end").between(70, 180)).alias("n_in_range"), F.count("_low").alias("n_low"))
    return cells.withColumns({"in_range_pct": 100 * F.col("n_in_range") / F.col("n"), "low_pct": 100 * F.col("n_low") / F.col("n")})
