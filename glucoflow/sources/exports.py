"""Raw device exports -> clean, de-duplicated, ordered tables, plus the quarantine of bad lines.

Exports arrive as one row per file line (``cgm_rows``, ``pump_rows``) with device date and time
as text. Cleaning parses the device time, sends unreadable lines to quarantine, treats NaN as
missing, and collapses lines that describe the same reading (overlapping exports, files ingested
twice) into one row that remembers its earliest-received copy. Lines are shuffled once, as sets by
patient and day that are combined before they move, so a reading copied many times never gathers
its copies in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucoflow.functions.devicetime import nan_to_null, parse_device_ts, unreadable_reason
from glucoflow.operators.series import number_from_places
from glucoflow.session import stored

CGM_VALUE_COLUMNS = ("glucose", "isig", "sensor_event")
PUMP_VALUE_COLUMNS = ("carbs", "bolus", "delivered", "basal_rate", "alarm")


def with_device_time(lines: DataFrame) -> DataFrame:
    """Add ``ts`` (null when unreadable).

    It comes as the only element of an exploded array: a filter on a plain column would move below it and
    parse each line a second time.
    """
    return lines.withColumn("ts", F.explode(F.array(parse_device_ts(F.col("date_text"), F.col("time_text")))))


def quarantine(lines: DataFrame, source: str) -> DataFrame:
    """Every stored line whose device date or time is unreadable, with the reason (copies kept)."""
    return (
        lines.withColumn("reason", unreadable_reason(F.col("date_text"), F.col("time_text")))
        .where(F.col("reason").isNotNull())
        .select(F.lit(source).alias("source"), "upload_id", "row_index", "patient_id", "date_text", "time_text", "reason")
    )


def cgm_lines(cgm_rows: DataFrame) -> DataFrame:
    """Readable sensor lines in canonical names, NaN as null."""
    return (
        with_device_time(cgm_rows)
        .where(F.col("ts").isNotNull())
        .select(
            "patient_id", "ts",
            nan_to_null(F.col("sensor_glucose")).alias("glucose"),
            nan_to_null(F.col("isig_value")).alias("isig"),
            "sensor_event", "upload_id", "clinic_id", "received_at", "row_index",
        )
    )


def pump_lines(pump_rows: DataFrame) -> DataFrame:
    """Readable pump lines in canonical names, NaN as null; alarm text kept byte for byte."""
    return (
        with_device_time(pump_rows)
        .where(F.col("ts").isNotNull())
        .select(
            "patient_id", "ts",
            nan_to_null(F.col("carb_input_g")).alias("carbs"),
            nan_to_null(F.col("bolus_estimate_u")).alias("bolus"),
            nan_to_null(F.col("bolus_delivered_u")).alias("delivered"),
            nan_to_null(F.col("basal_rate_u_h")).alias("basal_rate"),
            "alarm", "upload_id", "received_at", "row_index",
        )
    )


def collapse_copies(lines: DataFrame, value_cols, carry=("upload_id",)) -> DataFrame:
    """One row per distinct (patient_id, ts, *value_cols), nulls equal, keeping the earliest copy,
    numbered per patient by ``seq``; adds ``cal_day``.

    The earliest copy is the least (received_at, upload_id); within one upload the line latest in
    the file (largest row_index, i.e. oldest in file order) is taken.

    One shuffle keeps this cheap and skew-proof. A patient's day becomes a set of lines, in which
    exact copies (files ingested twice) are one before they leave their task. The result stays
    partitioned by (patient_id, cal_day), as every per-day scan wants it, and the earliest upload's
    copy of each reading is picked inside those partitions.
    """
    keys = ["patient_id", "ts", *value_cols]
    extra = [c for c in carry if c != "upload_id"]
    line = F.struct(*keys[1:], "received_at", "upload_id", F.col("row_index").alias("copy_row_index"), *extra)
    days = lines.groupBy("patient_id", F.to_date("ts").alias("cal_day")).agg(F.collect_set(line).alias("_lines"))
    by_day = days.select("patient_id", "cal_day", F.inline("_lines"))
    first = Window.partitionBy("patient_id", "cal_day", *keys[1:]).orderBy(
        "received_at", "upload_id", F.col("copy_row_index").desc(), *[F.col(c).desc() for c in extra])
    picked = by_day.withColumn("_copy_rank", F.row_number().over(first)).where(F.col("_copy_rank") == 1)
    return picked.select(*keys, *carry, F.col("received_at").alias("copy_received_at"), "copy_row_index", "cal_day")


def _copy_order() -> list[Column]:
    """A clean table's order within a patient."""
    return [F.col("ts"), F.col("copy_received_at"), F.col("upload_id"), F.col("copy_row_index").desc()]


def place_copies(distinct_rows: DataFrame) -> DataFrame:
    """Add ``place``: the 0-based position of collapsed rows in their patient's day, in the order of a full clean."""
    return distinct_rows.withColumn("place", (F.row_number().over(Window.partitionBy("patient_id", "cal_day").orderBy(*_copy_order())) - 1).cast("long"))


def _sequence(distinct_rows: DataFrame) -> DataFrame:
    """Number rows per patient by ts, then the kept copy's received_at, upload_id, row_index descending.

    Numbering reads its input twice, for the rows and for the counts of each day, so the collapsed
    rows are stored first: the export lines are scanned, parsed and shuffled once.
    """
    return number_from_places(stored(place_copies(distinct_rows), "collapsed-lines"), "patient_id", "cal_day", "place")


def distinct_readings(cgm_rows: DataFrame) -> DataFrame:
    """Clean readings without numbers, for jobs that need no order."""
    return collapse_copies(cgm_lines(cgm_rows), CGM_VALUE_COLUMNS, carry=("upload_id", "clinic_id"))


def placed_readings(cgm_rows: DataFrame) -> DataFrame:
    """Clean readings with their ``place`` in the patient's day, stored so that jobs can scan them more than once."""
    rows = place_copies(collapse_copies(cgm_lines(cgm_rows), CGM_VALUE_COLUMNS))
    return stored(rows.select("patient_id", "cal_day", "place", "ts", "glucose"), "placed-readings")


def distinct_pump_events(pump_rows: DataFrame) -> DataFrame:
    """Clean pump events without numbers, for jobs that need no order."""
    return collapse_copies(pump_lines(pump_rows), PUMP_VALUE_COLUMNS)


def clean_readings(cgm_rows: DataFrame, keep_copy_fields: bool = False, keep_day: bool = False) -> DataFrame:
    """One row per distinct reading per patient, numbered by ``seq`` in time order.

    Columns: patient_id, seq, ts, glucose, isig, sensor_event, upload_id, clinic_id.
    Rows without glucose (warm-up, signal loss, event rows) stay.
    """
    out = _sequence(distinct_readings(cgm_rows))
    cols = ["patient_id", "seq", "ts", "glucose", "isig", "sensor_event", "upload_id", "clinic_id"]
    if keep_copy_fields:
        cols += ["copy_received_at", "copy_row_index"]
    if keep_day:
        cols += ["cal_day"]
    return out.select(*cols)


def clean_pump_events(pump_rows: DataFrame, keep_copy_fields: bool = False, keep_day: bool = False) -> DataFrame:
    """One row per distinct pump event per patient, numbered by ``seq`` in time order.

    Columns: patient_id, seq, ts, carbs, bolus, delivered, basal_rate, alarm, upload_id.
    """
    out = _sequence(distinct_pump_events(pump_rows))
    cols = ["patient_id", "seq", "ts", "carbs", "bolus", "delivered", "basal_rate", "alarm", "upload_id"]
    if keep_copy_fields:
        cols += ["copy_received_at", "copy_row_index"]
    if keep_day:
        cols += ["cal_day"]
    return out.select(*cols)


def validate_uploads(uploads: DataFrame, cgm_rows: DataFrame, pump_rows: DataFrame, slack_hours: int = 2) -> DataFrame:
    """Per received export: stored lines, unreadable lines, repeated lines, device-time span and
    lines outside the declared span (by more than ``slack_hours``).

    Line statistics are aggregated per (upload_id, row_index) and then per upload, both with
    map-side combining; the per-upload result joins the uploads table on its key.
    """
    def line_stats(lines: DataFrame) -> DataFrame:
        t = with_device_time(lines.select("upload_id", "row_index", "date_text", "time_text"))
        per_index = t.groupBy("upload_id", "row_index").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("ts").isNull()).alias("n_bad"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        return per_index.groupBy("upload_id").agg(
            F.sum("n").alias("n_lines"),
            F.sum("n_bad").alias("n_bad"),
            F.sum(F.col("n") - 1).alias("n_repeat"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )

    def outside(lines: DataFrame, kind: str) -> DataFrame:
        t = with_device_time(lines.select("upload_id", "date_text", "time_text")).where(F.col("ts").isNotNull())
        u = uploads.where(F.col("device_kind") == kind).select("upload_id", "covers_from", "covers_to")
        slack = F.expr(f"INTERVAL {int(slack_hours)} HOURS")
        return (t.join(u, "upload_id")
                .where((F.col("ts") < F.col("covers_from") - slack) | (F.col("ts") > F.col("covers_to") + slack))
                .groupBy("upload_id").agg(F.count(F.lit(1)).alias("outside")))

    cgm = line_stats(cgm_rows).join(outside(cgm_rows, "cgm"), "upload_id", "left").withColumn("_kind", F.lit("cgm"))
    pump = line_stats(pump_rows).join(outside(pump_rows, "pump"), "upload_id", "left").withColumn("_kind", F.lit("pump"))
    stats = cgm.unionByName(pump)
    u = uploads.select("upload_id", "patient_id", "device_kind",
                       F.when(F.col("device_kind") == "cgm", "cgm").otherwise("pump").alias("_kind"))
    j = u.join(stats, ["upload_id", "_kind"], "left")
    return j.select(
        "upload_id", "patient_id", "device_kind",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("n_bad", F.lit(0)).cast("long").alias("n_bad"),
        F.coalesce("n_repeat", F.lit(0)).cast("long").alias("n_repeat"),
        "first_ts", "last_ts",
        F.coalesce("outside", F.lit(0)).cast("long").alias("outside"),
    )
