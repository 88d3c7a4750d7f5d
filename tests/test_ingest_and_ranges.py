"""Ingest cleaning and time in range against independent DuckDB statements at sf0.01."""

from conftest import assert_same_rows, sf_dir

from glucoflow.plans import ingest, reference_sql as ref, time_in_range as tr


def test_clean_readings_match_reference(spark, duck):
    assert_same_rows(ingest.cgm_readings_clean(spark, sf_dir("sf0.01")), duck, ref.CGM_READINGS_CLEAN_SQL)


def test_clean_pump_events_match_reference(spark, duck):
    assert_same_rows(ingest.pump_events_clean(spark, sf_dir("sf0.01")), duck, ref.PUMP_EVENTS_CLEAN_SQL)


def test_quarantine_matches_reference(spark, duck):
    assert_same_rows(ingest.export_quarantine(spark, sf_dir("sf0.01")), duck, ref.EXPORT_QUARANTINE_SQL)


def test_mode_switch_matches_reference(spark, duck):
    assert_same_rows(tr.mode_switch_times(spark, sf_dir("sf0.01")), duck, ref.MODE_SWITCH_TIMES_SQL)


def test_interpolation_matches_reference(spark, duck):
    assert_same_rows(tr.interpolated_glucose(spark, sf_dir("sf0.01")), duck, ref.INTERPOLATED_GLUCOSE_SQL)


def test_classified_readings_match_reference(spark, duck):
    assert_same_rows(tr.classified_readings(spark, sf_dir("sf0.01")), duck, ref.CLASSIFIED_READINGS_SQL)


def test_time_in_range_matches_reference(spark, duck):
    assert_same_rows(tr.time_in_range(spark, sf_dir("sf0.01")), duck, ref.TIME_IN_RANGE_SQL)
