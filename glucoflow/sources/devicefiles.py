"""Reading files as devices and study staff hand them over: headed CSV exports and window matrices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoflow.operators.series import number_rows
from glucoflow.session import small_side, stored

#: Export columns by the title that the device gives them, with their types.
CGM_TITLES = {
    "Sensor Glucose (mg/dL)": ("sensor_glucose", "double"),
    "ISIG Value": ("isig_value", "double"),
    "Event Marker": ("sensor_event", "string"),
}
PUMP_TITLES = {
    "BWZ Carb Input (grams)": ("carb_input_g", "double"),
    "BWZ Estimate (U)": ("bolus_estimate_u", "double"),
    "Bolus Volume Delivered (U)": ("bolus_delivered_u", "double"),
    "Basal Rate (U/h)": ("basal_rate_u_h", "double"),
    "Alarm": ("alarm", "string"),
}
LINE_TITLES = {"Index": ("row_index", "bigint"), "Date": ("date_text", "string"), "Time": ("time_text", "string")}


def read_export(
    spark: SparkSession,
    paths: str | list[str],
    titles: dict[str, tuple[str, str]],
    patient_id: Column,
    clinic_id: Column | None = None,
    upload_id: Column | None = None,
    received_at: Column | None = None,
    max_columns: int = 64,
) -> DataFrame:
    """Lines of headed CSV exports with the columns that cleaning expects.

    ``titles`` is ``CGM_TITLES`` or ``PUMP_TITLES``. ``patient_id`` and the other facts about a file are
    literals, or expressions of ``_metadata.file_path`` where the path tells them. By default a file is one
    upload, received when it was last changed.

    Each file has its own header, the line with the titles ``Date`` and ``Time``, so files may order their
    columns as they like; other titles are left out and missing ones give null. Cells may be quoted and
    hold commas, quotes (doubled) and line breaks, which become LF where the file's lines end in CR LF. Empty cells and numbers that can't be read are null.
    Without the title ``Index``, lines are numbered as they stand in the file. Lines above the header and
    those of a file without one have no date, so that they end in quarantine.

    As cells may hold line breaks, a file is read by one task; a study has many files of some megabytes.
    They are parsed once, into a table in the checkpoint folder. A file with more than ``max_columns``
    columns fails the read.
    """
    names = [f"c{k}" for k in range(max_columns + 1)]
    # The schema has a column that is never read. Spark then picks columns by place and takes lines of any width as they
    # are; otherwise each line narrower than the schema raises an error inside the parser, which costs ten times the parsing.
    schema = ", ".join(f"{c} string" for c in [*names, "unread"])
    cells = spark.read.options(multiLine=True, escape='"', columnPruning=True).schema(schema).csv(paths)
    path = F.col("_metadata.file_path")
    lines = stored(
        cells.select(
            F.xxhash64(path).alias("file"),
            patient_id.cast("bigint").alias("patient_id"),
            (F.xxhash64(path) if upload_id is None else upload_id).cast("bigint").alias("upload_id"),
            (F.lit(None) if clinic_id is None else clinic_id).cast("bigint").alias("clinic_id"),
            (F.col("_metadata.file_modification_time") if received_at is None else received_at).cast("timestamp_ntz").alias("received_at"),
            F.monotonically_increasing_id().alias("line"),
            F.when(F.col(names[-1]).isNotNull(), F.raise_error(F.concat(F.lit(f"more than {max_columns} columns in "), path))).otherwise(F.array(*names[:-1])).alias("cells"),
        ),
        "export-lines",
    )
    wanted = LINE_TITLES | titles
    plain = F.transform("cells", lambda c: F.trim(F.ltrim(c, F.lit("\ufeff"))))
    # Few lines hold the word, so few have their cells trimmed.
    is_header = F.array_join("cells", ",").contains("Date") & F.array_contains(plain, "Date") & F.array_contains(plain, "Time")
    places = F.struct(*[F.array_position(plain, title).cast("int").alias(name) for title, (name, _) in wanted.items()])
    headers = lines.where(is_header).groupBy("file").agg(F.min_by(places, "line").alias("place"), F.min("line").alias("first"))
    joined = lines.where(~F.coalesce(is_header, F.lit(False))).join(small_side(headers), "file", "left")
    below = F.col("line") > F.col("first")
    cell = lambda name: F.when(below, F.nullif(F.get("cells", F.col(f"place.{name}") - 1), F.lit("")))
    columns = {name: cell(name).try_cast(kind) for name, kind in wanted.values()}
    columns["row_index"] = F.coalesce(columns["row_index"], "line")
    return joined.select("patient_id", "upload_id", "clinic_id", "received_at", *[c.alias(name) for name, c in columns.items()])


def read_window_matrix(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``(line_no, glucose_values)`` from headerless CSV with a window on each line, blank lines included.

    Lines are numbered from 0 as they stand, file after file in order of their names. Large files are read
    in splits; only the number of lines in each split is added up in order. Lines may differ in length;
    cells that are empty or no number are null, and a line without text is an empty list.
    """
    split = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    lines = spark.read.text(paths).select("value", split.alias("split"), F.monotonically_increasing_id().alias("place"))
    numbered = number_rows(lines, [], [F.col("place")], "split", out="line_no")
    values = F.transform(F.split("value", ","), lambda v: F.nanvl(F.trim(v).try_cast("double"), F.lit(None).cast("double")))
    return numbered.select("line_no", F.when(F.trim("value") != "", values).otherwise(F.array().cast("array<double>")).alias("glucose_values"))
