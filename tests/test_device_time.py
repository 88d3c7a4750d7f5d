"""Hand-made device times; the odd ones are made up for the test."""

from conftest import sf_dir
from glucoflow.functions.devicetime import parse_device_ts, unreadable_reason
from glucoflow.sources.exports import cgm_lines
from pyspark.sql import functions as F


def test_no_text_raises_and_each_fault_has_its_reason(spark):
    good = [("1/2/2024", "1:02:03"), ("2024-02-29", "23:59:59")]
    bad_date = ["1/2/2024\n", "", " 1/2/2024", "1/2/2024\t", "٣/2/2024", "02/30/2024", "--/--/----", None]
    bad_time = ["1:02:03\n", "", "24:00:00", "1:2:3", "١:02:03", "1:02:03 ", None]
    rows = [(*g, None) for g in good] + [(d, "1:02:03", "date") for d in bad_date] + [("1/2/2024", t, "time") for t in bad_time]
    df = spark.createDataFrame(rows, "d string, t string, want string")
    for r in df.select("want", parse_device_ts(F.col("d"), F.col("t")).alias("ts"), unreadable_reason(F.col("d"), F.col("t")).alias("why")).collect():
        assert r.why == r.want and (r.ts is None) == (r.want is not None)


def test_texts_that_a_cast_alone_would_take_are_unreadable(spark):
    """The date and time must have the device's form, as casts to a timestamp also take zones, fractions and short times."""
    dates = ["2024-1-1", "+2024-01-01", "2024-01-01 ", "epoch", "1/2/2024/", "1/2-2024", "2024-13-10", "2/29/2023"]
    times = ["1:02:03Z", "1:02:03.5", "1:02", "29:00:00", "9:60:00", "9:00:60"]
    rows = [(d, "1:02:03", "date") for d in dates] + [("2/29/2024", t, "time") for t in times]
    df = spark.createDataFrame(rows, "d string, t string, want string")
    got = df.select("want", parse_device_ts(F.col("d"), F.col("t")).alias("ts"), unreadable_reason(F.col("d"), F.col("t")).alias("why")).collect()
    assert all(r.ts is None and r.why == r.want for r in got), got


def test_each_line_is_matched_once(spark):
    """Every job parses every line, so its text is matched by one expression."""
    assert str(parse_device_ts(F.col("d"), F.col("t"))).lower().count("rlike(") == 1


def test_leaving_out_unreadable_lines_parses_none_twice(spark):
    lines = cgm_lines(spark.read.parquet(f"{sf_dir('sf0.001')}/cgm_rows.parquet"))
    assert lines._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
