"""Ingest jobs: clean sensor readings and pump events from raw export lines.

Each function takes a Spark session and the folder holding the study tables and returns a
DataFrame; nothing is collected to the driver. Cleaning jobs also write the clean table and the
lines that they couldn't read, with the reason, as ``clean`` and ``quarantine`` in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoflow.session import new_path, stored
from glucoflow.sources import exports
from glucoflow.sources.tables import read_table


def readings(spark: SparkSession, data_dir: str, keep_day: bool = False, materialize: bool = False) -> DataFrame:
    """Clean readings; ``keep_day`` keeps the ``cal_day`` chunk column, ``materialize`` stores
    the table so jobs that read it several times compute it once."""
    r = exports.clean_readings(read_table(spark, data_dir, "cgm_rows"), keep_day=keep_day)
    return stored(r, "readings") if materialize else r


def placed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with their place in the patient's day, for jobs that fill or cut the series."""
    return exports.placed_readings(read_table(spark, data_dir, "cgm_rows"))


def pump_events(spark: SparkSession, data_dir: str, materialize: bool = False) -> DataFrame:
    e = exports.clean_pump_events(read_table(spark, data_dir, "pump_rows"))
    return stored(e, "pump-events") if materialize else e


def _written(clean: DataFrame, bad: DataFrame, out: str | None, name: str) -> DataFrame:
    """Write both tables below ``out``, or a folder of their own, and return the clean one as stored."""
    out = (out or new_path(clean.sparkSession, name)).rstrip("/")
    clean.write.parquet(f"{out}/clean")
    bad.write.parquet(f"{out}/quarantine")
    return clean.sparkSession.read.schema(clean.schema).parquet(f"{out}/clean")


def cgm_readings_clean(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One clean row per distinct sensor reading per patient, numbered in time order."""
    return _written(readings(spark, data_dir), exports.quarantine(read_table(spark, data_dir, "cgm_rows"), "cgm"), out, "cgm-readings")


def pump_events_clean(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One clean row per distinct pump event per patient, numbered in time order."""
    return _written(pump_events(spark, data_dir), exports.quarantine(read_table(spark, data_dir, "pump_rows"), "pump"), out, "pump-events")


def import_device_files(cgm_lines: DataFrame, pump_lines: DataFrame, out: str | None = None) -> DataFrame:
    """Clean readings and pump events of device files, as read by ``sources.devicefiles.read_export``.

    One row per reading (``device_kind`` 'cgm') or event ('pump'), numbered per patient in time order.
    """
    clean = {"cgm": exports.clean_readings(cgm_lines), "pump": exports.clean_pump_events(pump_lines)}
    values = {"glucose": "double", "carbs": "double", "bolus": "double", "alarm": "string"}
    cgm, pump = (
        rows.select(F.lit(kind).alias("device_kind"), "patient_id", "seq", "ts", *[(F.col(c) if c in rows.columns else F.lit(None).cast(t)).alias(c) for c, t in values.items()])
        for kind, rows in clean.items()
    )
    bad = exports.quarantine(cgm_lines, "cgm").union(exports.quarantine(pump_lines, "pump"))
    return _written(cgm.union(pump), bad, out, "device-files")


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor or pump line whose device date or time cannot be read, with the reason."""
    cgm = exports.quarantine(read_table(spark, data_dir, "cgm_rows"), "cgm")
    pump = exports.quarantine(read_table(spark, data_dir, "pump_rows"), "pump")
    return cgm.unionByName(pump)


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per received export: lines, unreadable and repeated lines, device-time span, lines outside it."""
    return exports.validate_uploads(read_table(spark, data_dir, "uploads"), read_table(spark, data_dir, "cgm_rows"),
                                    read_table(spark, data_dir, "pump_rows"))


def patient_union(spark: SparkSession, data_dir: str, patient_ids=None) -> DataFrame:
    """Clean readings of the chosen patients (all when ``patient_ids`` is None) with their home clinic.

    Each patient's rows are computed only from that patient's lines, so the result for one
    patient does not depend on which others are included.
    """
    lines = read_table(spark, data_dir, "cgm_rows")
    if patient_ids is not None:
        lines = lines.where(F.col("patient_id").isin(list(patient_ids)))
    r = exports.clean_readings(lines)
    home = read_table(spark, data_dir, "patients").select("patient_id", F.col("clinic_id").alias("home_clinic"))
    return r.join(home, "patient_id", "left").select("patient_id", "seq", "ts", "glucose", "home_clinic")
