"""Time-in-range jobs over the study tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoflow.operators import insulin, ranges
from glucoflow.plans.ingest import placed_readings, pump_events
from glucoflow.session import cut_lineage, new_path, stored
from glucoflow.sources import exports
from glucoflow.sources.tables import read_table
from glucoflow.sources.textio import write_lines


def _events(spark, data_dir):
    return exports.distinct_pump_events(read_table(spark, data_dir, "pump_rows"))


def mode_switch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed patient: first switch to automatic mode and number of switch markers."""
    return ranges.mode_switch_times(_events(spark, data_dir), read_table(spark, data_dir, "patients"))


def _switches(spark, data_dir):
    return ranges.mode_switch_times(_events(spark, data_dir))


def daily_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per patient and calendar day, with and without glucose."""
    return ranges.daily_row_counts(exports.distinct_readings(read_table(spark, data_dir, "cgm_rows")))


def invalid_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient-days left out of time in range, with the reason."""
    return ranges.invalid_days(daily_row_counts(spark, data_dir), _switches(spark, data_dir))


def interpolated_glucose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with missing glucose filled linearly by reading position."""
    return ranges.interpolate_readings(placed_readings(spark, data_dir)).select("patient_id", "seq", "ts", "glucose", "filled")


def classified_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept readings with pump mode, part of day and glucose bands."""
    return ranges.classify_readings(placed_readings(spark, data_dir), stored(_switches(spark, data_dir), "switches"))


def days_per_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept days per patient and mode."""
    return ranges.days_per_mode(classified_readings(spark, data_dir))


def daily_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient and kept day: readings, and readings in each band."""
    return ranges.daily_band_counts(classified_readings(spark, data_dir))


def _time_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranges.time_in_range(classified_readings(spark, data_dir))


def time_in_range(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Share of time in six bands per patient, mode and part of day, written to ``out`` or a new folder."""
    tir = cut_lineage(_time_in_range(spark, data_dir))
    tir.write.parquet(out or new_path(spark, "time-in-range"))
    return tir


def time_in_range_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Two rows per patient (manual, auto) with 18 percentages; also written as headerless text lines."""
    rep = cut_lineage(ranges.time_in_range_report(_time_in_range(spark, data_dir), read_table(spark, data_dir, "patients")))
    write_lines(ranges.report_lines(rep), out or new_path(spark, "time-in-range-report"), ["patient_id", "mode_order"])
    return rep


def time_in_range_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Headerless text lines of the report, manual row before auto row per patient."""
    lines = cut_lineage(ranges.report_lines(ranges.time_in_range_report(_time_in_range(spark, data_dir),
                                                                        read_table(spark, data_dir, "patients"))))
    write_lines(lines, out or new_path(spark, "time-in-range-csv"), ["patient_id", "mode_order"])
    return lines


def clinic_time_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time in range pooled per home clinic."""
    return ranges.clinic_time_in_range(_time_in_range(spark, data_dir), read_table(spark, data_dir, "patients"),
                                       read_table(spark, data_dir, "clinics"))


def daily_time_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient, kept day and band: percentage of the day's 288 nominal readings."""
    return ranges.daily_time_in_range(daily_band_counts(spark, data_dir))


def glucose_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean glucose, its spread and the glucose management indicator per patient and pump mode."""
    return ranges.glucose_variability(classified_readings(spark, data_dir))


def ambulatory_glucose_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Glucose percentiles by hour of day per patient and pump mode, the chart read beside time in range."""
    return ranges.ambulatory_profile(classified_readings(spark, data_dir))


def daily_insulin_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insulin per patient and day, bolus and basal, with the carbohydrate entered."""
    return insulin.daily_totals(pump_events(spark, data_dir, materialize=True))


def hypoglycemia_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of low glucose that last 15 minutes or more, per patient."""
    return low_episodes(placed_readings(spark, data_dir))


def low_episodes(placed: DataFrame) -> DataFrame:
    """The spells of low glucose in placed readings, whose order in the day is all that they need."""
    return ranges.low_glucose_episodes(placed.withColumnRenamed("place", "seq"))
