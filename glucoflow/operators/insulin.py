"""Insulin delivered by a pump: boluses as logged, and basal insulin as the integral of the rate set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucoflow.operators.series import next_in_order


def basal_by_day(events: DataFrame) -> DataFrame:
    """``(patient_id, cal_day, seconds, units)``: how long a basal rate ran on each day and what it gave.

    A rate runs from its event to the patient's next one in ``seq`` order, the last rate to the patient's
    last event of any kind. Each run is cut at midnight.
    """
    rates = events.where(F.col("basal_rate").isNotNull()).select("patient_id", "seq", "ts", "basal_rate")
    runs = next_in_order(rates, "patient_id", ["ts", "seq"], F.to_date("ts"), carry=["ts"])
    last = events.groupBy("patient_id").agg(F.max("ts").alias("last_ts"))
    runs = runs.join(last, "patient_id").withColumn("end", F.coalesce("next_ts", "last_ts")).where(F.col("end") > F.col("ts"))
    days = runs.withColumn("cal_day", F.explode(F.sequence(F.to_date("ts"), F.to_date("end"))))
    midnight = lambda day: day.cast("timestamp_ntz")
    start, end = F.greatest("ts", midnight(F.col("cal_day"))), F.least("end", midnight(F.date_add("cal_day", 1)))
    days = days.withColumn("seconds", F.timestamp_diff("SECOND", start, end))
    return days.groupBy("patient_id", "cal_day").agg(F.sum("seconds").alias("seconds"), (F.sum(F.col("basal_rate") * F.col("seconds")) / 3600).alias("units"))


def daily_totals(events: DataFrame) -> DataFrame:
    """Per patient and calendar day with an event: grams entered, bolus and basal units, and hours with a basal rate.

    Missing values add nothing; negative grams count as entered. Time before the first rate adds to neither
    basal column.
    """
    none = lambda c: F.coalesce(c, F.lit(0.0))
    logged = events.groupBy("patient_id", F.to_date("ts").alias("cal_day")).agg(none(F.sum("carbs")).alias("carbs_g"), none(F.sum("delivered")).alias("bolus_u"))
    rows = logged.join(basal_by_day(events), ["patient_id", "cal_day"], "left")
    rows = rows.withColumns({"basal_u": none(F.col("units")), "basal_hours": none(F.col("seconds") / 3600)})
    return rows.select("patient_id", "cal_day", "carbs_g", "bolus_u", "basal_u", "basal_hours", (F.col("bolus_u") + F.col("basal_u")).alias("total_u"))
