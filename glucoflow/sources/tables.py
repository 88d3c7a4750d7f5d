"""Loading the study tables (one Parquet file or folder per table) from a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

STUDY_TABLES = ("clinics", "patients", "uploads", "cgm_rows", "pump_rows", "unscored_windows")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one study table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
