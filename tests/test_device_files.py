"""Device exports and window matrices written as CSV and read back."""

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark, sf_dir
from glucoflow.plans.ingest import import_device_files
from glucoflow.sources import devicefiles
from glucoflow.sources.exports import clean_pump_events, clean_readings
from glucoflow.sources.tables import read_table

def patient_of_path():
    return F.regexp_extract("_metadata.file_path", r"patient-(\d+)", 1)



def write(folder, name, rows, **how):
    folder.mkdir(exist_ok=True)
    with open(folder / name, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, **how).writerows(rows)


@pytest.mark.parametrize("table, titles, clean", [
    ("cgm_rows", devicefiles.CGM_TITLES, clean_readings),
    ("pump_rows", devicefiles.PUMP_TITLES, clean_pump_events),
])
def test_written_export_reads_back_to_the_same_clean_rows(spark, tmp_path, table, titles, clean):
    rows = read_table(spark, sf_dir("sf0.001"), table)
    longest = rows.groupBy("upload_id").count().orderBy(F.desc("count"), "upload_id").first().upload_id
    rows = rows.where(F.col("upload_id") == longest)
    patient = rows.first().patient_id
    named = [F.col(name).alias(title) for title, (name, _) in (devicefiles.LINE_TITLES | titles).items()]
    path = str(tmp_path / f"patient-{patient}")
    rows.select(*named, F.lit("x").alias("Other")).coalesce(1).write.option("header", True).csv(path)
    back = devicefiles.read_export(spark, path, titles, patient_of_path())
    want, got = (rows_of_spark(clean(x).drop("upload_id", "clinic_id"))[0] for x in (rows, back))
    assert got == want and len(want) > 10


def test_each_file_has_its_own_header(spark, tmp_path):
    write(tmp_path / "patient-1", "a.csv", [["Date", "Time", "Alarm", "Basal Rate (U/h)"], ["1/2/2024", "1:02:03", 'a "b",\nc\r\n ', ""], ["1/2/2024", "1:07:03", "", "0.5"]], lineterminator="\n")
    write(tmp_path / "patient-2", "b.csv", [["Patient", "X"], ["\ufeffAlarm", "Other", "Time", "Date"], [" low ", "z", "1:02:03", "2024-01-02"], ["short"]], quoting=csv.QUOTE_ALL)
    write(tmp_path / "patient-3", "c.csv", [["1/2/2024", "1:02:03", "no header"]])
    found = devicefiles.read_export(spark, [str(tmp_path / f"patient-{k}") for k in (1, 2, 3)], devicefiles.PUMP_TITLES, patient_of_path())
    rows = found.orderBy("patient_id", "row_index").collect()
    assert [(r.patient_id, r.date_text, r.time_text, r.alarm, r.basal_rate_u_h, r.carb_input_g) for r in rows] == [
        (1, "1/2/2024", "1:02:03", 'a "b",\nc\r\n ', None, None),
        (1, "1/2/2024", "1:07:03", None, 0.5, None),
        (2, None, None, None, None, None),
        (2, "2024-01-02", "1:02:03", " low ", None, None),
        (2, None, None, "short", None, None),
        (3, None, None, None, None, None),
    ]


def test_missing_titles_and_odd_cells(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("Time,Date,Sensor Glucose (mg/dL)\n1:02:03,1/2/2024,\n1:07:03,1/2/2024,high\n1:12:03,1/2/2024,120\n")
    received = F.lit(dt.datetime(2024, 3, 4))
    rows = devicefiles.read_export(spark, str(path), devicefiles.CGM_TITLES, F.lit(7), upload_id=F.lit(5), received_at=received).orderBy("time_text").collect()
    assert [(r.patient_id, r.upload_id, r.date_text, r.sensor_glucose, r.isig_value) for r in rows] == [
        (7, 5, "1/2/2024", None, None), (7, 5, "1/2/2024", None, None), (7, 5, "1/2/2024", 120.0, None)]
    assert {r.received_at for r in rows} == {dt.datetime(2024, 3, 4)}


def test_files_with_too_many_columns_fail(spark, tmp_path):
    write(tmp_path / "wide", "a.csv", [["Date", "Time", "A", "B"], ["1/2/2024", "1:02:03", "a", "b"]])
    with pytest.raises(Exception, match="more than 3 columns"):
        devicefiles.read_export(spark, str(tmp_path / "wide"), devicefiles.CGM_TITLES, F.lit(1), max_columns=3).collect()


def test_lines_with_few_columns_are_not_malformed(spark, tmp_path, monkeypatch):
    """Spark raises an error for each malformed line, which takes far longer than reading it; here it would end the read."""
    reader = type(spark.read)
    read = reader.csv
    monkeypatch.setattr(reader, "csv", lambda self, paths: read(self.option("mode", "FAILFAST"), paths))
    write(tmp_path / "narrow", "a.csv", [["Date", "Time", "Alarm"], ["1/2/2024", "1:02:03", "low"], ["1/2/2024"]])
    rows = devicefiles.read_export(spark, str(tmp_path / "narrow"), devicefiles.PUMP_TITLES, F.lit(1)).orderBy("row_index")
    assert [(r.date_text, r.time_text, r.alarm) for r in rows.collect()] == [("1/2/2024", "1:02:03", "low"), ("1/2/2024", None, None)]


def test_import_writes_clean_and_quarantined_lines(spark, tmp_path):
    write(tmp_path / "cgm", "a.csv", [["Date", "Time", "Sensor Glucose (mg/dL)"], ["1/2/2024", "1:02:03", "100"], ["1/2/2024", "1:02:03", "100"], ["13/2/2024", "1:02:03", "90"], ["1/2/2024", "0:57:03", ""]])
    write(tmp_path / "pump", "a.csv", [["Alarm", "Time", "Date", "BWZ Carb Input (grams)"], ["", "1:00:00", "1/2/2024", "45"], ["", "24:00:00", "1/2/2024", "45"]])
    cgm, pump = (devicefiles.read_export(spark, str(tmp_path / kind), titles, F.lit(7)) for kind, titles in (("cgm", devicefiles.CGM_TITLES), ("pump", devicefiles.PUMP_TITLES)))
    out = str(tmp_path / "out")
    found = import_device_files(cgm, pump, out)
    at = lambda h, m, s: dt.datetime(2024, 1, 2, h, m, s)
    want = [("cgm", 7, 0, at(0, 57, 3), None, None, None, None), ("cgm", 7, 1, at(1, 2, 3), 100.0, None, None, None), ("pump", 7, 0, at(1, 0, 0), None, 45.0, None, None)]
    assert [tuple(r) for r in found.orderBy("device_kind", "seq").collect()] == want
    assert [tuple(r) for r in spark.read.parquet(out + "/clean").orderBy("device_kind", "seq").collect()] == want
    bad = spark.read.parquet(out + "/quarantine").select("source", "date_text", "time_text", "reason")
    assert sorted(map(tuple, bad.collect())) == [("cgm", "13/2/2024", "1:02:03", "date"), ("pump", "1/2/2024", "24:00:00", "time")]


@pytest.mark.parametrize("split", ["128m", "64"])
def test_window_matrix_keeps_the_order_of_lines(spark, tmp_path, split):
    folder = tmp_path / "windows"
    folder.mkdir()
    lines = ["100, 101,NaN,,x", "", "120", ",", "  "] + [",".join([str(k)] * (k % 5 + 1)) for k in range(60)]
    (folder / "b.csv").write_text("\n".join(lines[30:]) + "\n")
    (folder / "a.csv").write_text("\n".join(lines[:30]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        rows = devicefiles.read_window_matrix(spark, str(folder)).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line_no for r in rows] == list(range(65))
    want = [[100.0, 101.0, None, None, None], [], [120.0], [None, None], []] + [[float(k)] * (k % 5 + 1) for k in range(60)]
    assert [r.glucose_values for r in rows] == want
