"""Dose rules: which whole-unit insulin doses go with which (peak, meal-time) glucose bins.

Transactions are one per complete meal window with a dose. Rules have the single shape
{b_max, b_meal} -> i_bolus, so exact counting is a group-by (no candidate lattice); the
antecedent count is a window over the already-aggregated triples, whose size is bounded by the
number of distinct doses per antecedent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucoflow.functions.binning import GLUCOSE_BIN_WIDTH, fixed_width_bin, round_dose
from glucoflow.operators.episodes import MEAL_TIME_POSITION

ANOMALY_THRESHOLD = 0.15
TRIPLE = ("b_max", "b_meal", "i_bolus")


def glucose_bins(windows: DataFrame, width: float = GLUCOSE_BIN_WIDTH, position: int = MEAL_TIME_POSITION) -> DataFrame:
    """Peak and meal-time glucose of each window in bins from the least value of any window."""
    origin = windows.select(F.min(F.array_min("window_values"))).scalar()
    peak = F.array_max("window_values")
    meal_value = F.try_element_at("window_values", F.lit(position))
    return windows.select("patient_id", "anchor_seq", peak.alias("peak"),
                          fixed_width_bin(peak, origin, width).alias("b_max"),
                          meal_value.alias("meal_value"),
                          fixed_width_bin(meal_value, origin, width).alias("b_meal"))


def rounded_doses(meals: DataFrame, half: str = "up") -> DataFrame:
    return meals.select("patient_id", "seq", "bolus", round_dose(F.col("bolus"), half).alias("i_bolus"))


def meal_transactions(windows: DataFrame, half: str = "up") -> DataFrame:
    """(b_max, b_meal, i_bolus) per complete window of a meal with a dose."""
    bins = glucose_bins(windows)
    doses = windows.select("patient_id", "anchor_seq", round_dose(F.col("bolus"), half).alias("i_bolus"))
    return bins.join(doses, ["patient_id", "anchor_seq"]).select("patient_id", "anchor_seq", *TRIPLE)


def itemset_counts(tx: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Transactions per triple (n) and per antecedent pair (antecedent_n), optionally within ``group``."""
    g = tx.groupBy(*group, *TRIPLE).agg(F.count(F.lit(1)).alias("n"))
    ante = Window.partitionBy(*group, "b_max", "b_meal")
    return g.withColumn("antecedent_n", F.sum("n").over(ante))


def rule_confidence(counts: DataFrame) -> DataFrame:
    return counts.withColumn("confidence", F.col("n") / F.col("antecedent_n"))


def itemset_text() -> F.Column:
    return F.format_string("(%d, %d, %d)", *TRIPLE)


def rule_text() -> F.Column:
    return F.format_string("{%d,%d} -> %d", *TRIPLE)


def most_frequent_itemsets(counts: DataFrame) -> DataFrame:
    """Every triple tied at the largest count."""
    top = counts.select(F.max("n")).scalar()
    return counts.where(F.col("n") == top).select(*TRIPLE, "n", itemset_text().alias("itemset"))


def top_confidence_rules(rules: DataFrame) -> DataFrame:
    """Every rule tied at the largest confidence, even rules seen once."""
    top = rules.select(F.max("confidence")).scalar()
    return rules.where(F.col("confidence") == top).select(*TRIPLE, "confidence", rule_text().alias("rule"))


def anomalous_rules(rules: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Rules with confidence strictly under ``threshold``."""
    return rules.where(F.col("confidence") < F.lit(threshold)).select(*TRIPLE, "confidence", rule_text().alias("rule"))


def rule_report(itemsets: DataFrame, top: DataFrame, anomalous: DataFrame) -> DataFrame:
    """All three lists as (kind, triple, line)."""
    return (itemsets.select(F.lit("itemset").alias("kind"), *TRIPLE, F.col("itemset").alias("line"))
            .unionByName(top.select(F.lit("top_rule").alias("kind"), *TRIPLE, F.col("rule").alias("line")))
            .unionByName(anomalous.select(F.lit("anomalous_rule").alias("kind"), *TRIPLE, F.col("rule").alias("line"))))
