"""Jobs that ask how treatment worked: automatic mode, doses, causes of low glucose, worn sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glucoflow.operators import outcomes, ranges, sensors
from glucoflow.plans.ingest import pump_events, readings
from glucoflow.plans.meals import MealJob
from glucoflow.plans.time_in_range import classified_readings, hypoglycemia_episodes, low_episodes
from glucoflow.session import cut_lineage


def auto_mode_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time in range before and after the pump goes automatic, paired by patient."""
    return ranges.mode_effect(ranges.time_in_range(classified_readings(spark, data_dir)))


def low_glucose_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insulin, carbohydrate and pump mode before each episode of low glucose."""
    episodes = cut_lineage(hypoglycemia_episodes(spark, data_dir))
    return outcomes.causes_of_lows(episodes, pump_events(spark, data_dir, materialize=True))


def dose_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a dose left glucose in range, or too low, by glucose at the meal and carbohydrate."""
    job = MealJob(spark, data_dir, require_bolus=True)
    return outcomes.dose_outcomes(job.windows, job.anchors, low_episodes(job.readings))


def sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each sensor was worn, and how much of that time it measured."""
    return sensors.sensor_sessions(readings(spark, data_dir, keep_day=True, materialize=True))
