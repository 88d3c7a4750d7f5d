"""Meal anchors, meal windows, dose transactions and rules, and the daily aggregates of time in
range, against independent DuckDB statements at sf0.01."""

import pytest
from conftest import assert_same_rows, sf_dir

from glucoflow.plans import meals, reference_sql as ref, time_in_range as tr

CASES = [
    ("daily_row_counts", tr.daily_row_counts, ref.DAILY_ROW_COUNTS_SQL),
    ("invalid_days", tr.invalid_days, ref.INVALID_DAYS_SQL),
    ("days_per_mode", tr.days_per_mode, ref.DAYS_PER_MODE_SQL),
    ("daily_band_counts", tr.daily_band_counts, ref.DAILY_BAND_COUNTS_SQL),
    ("meal_events", meals.meal_events, ref.MEAL_EVENTS_SQL),
    ("meal_anchors", meals.meal_anchors, ref.MEAL_ANCHORS_SQL),
    ("no_meal_anchors", meals.no_meal_anchors, ref.NO_MEAL_ANCHORS_SQL),
    ("meal_windows", meals.meal_windows, ref.MEAL_WINDOWS_SQL),
    ("meal_transactions", meals.meal_transactions, ref.MEAL_TRANSACTIONS_SQL),
    ("itemset_counts", meals.itemset_counts, ref.ITEMSET_COUNTS_SQL),
    ("dose_rule_confidence", meals.dose_rule_confidence, ref.DOSE_RULE_CONFIDENCE_SQL),
    ("most_frequent_itemsets", meals.most_frequent_itemsets, ref.MOST_FREQUENT_ITEMSETS_SQL),
    ("top_confidence_rules", meals.top_confidence_rules, ref.TOP_CONFIDENCE_RULES_SQL),
    ("anomalous_dose_rules", meals.anomalous_dose_rules, ref.ANOMALOUS_DOSE_RULES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir("sf0.01")), duck, sql)


def test_dose_confidences_sum_to_one_per_antecedent(spark):
    from pyspark.sql import functions as F

    conf = meals.dose_rule_confidence(spark, sf_dir("sf0.01"))
    sums = conf.groupBy("b_max", "b_meal").agg(F.sum("confidence").alias("s")).collect()
    assert sums and all(abs(r["s"] - 1.0) < 1e-9 for r in sums)
