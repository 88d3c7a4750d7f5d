"""Meal-episode, window-feature and dose-rule jobs over the study tables.

``MealJob`` builds the shared intermediate DataFrames of one job lazily (clean events,
interpolated readings, anchors, windows); the module-level functions are the jobs themselves,
each taking a session and the folder of study tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoflow.functions import windowfeatures as wf
from glucoflow.operators import episodes as ep
from glucoflow.operators import rules
from glucoflow.operators.ranges import interpolate_readings
from glucoflow.plans.ingest import placed_readings, pump_events
from glucoflow.session import cut_lineage, new_path, stored
from glucoflow.sources.tables import read_table
from glucoflow.sources.textio import write_lines

LABEL_KEY = ["patient_id", "anchor_seq", "label"]


class MealJob:
    """Lazily built intermediates shared by the meal jobs of one run."""

    def __init__(self, spark: SparkSession, data_dir: str, require_bolus: bool = False):
        self.spark, self.data_dir, self.require_bolus = spark, data_dir, require_bolus

    @cached_property
    def events(self) -> DataFrame:
        return pump_events(self.spark, self.data_dir, materialize=True)

    @cached_property
    def readings(self) -> DataFrame:
        """Clean readings with their place in the day, stored."""
        return placed_readings(self.spark, self.data_dir)

    @cached_property
    def series(self) -> DataFrame:
        """Interpolated readings, still dealt by patient and day, as window cutting wants them."""
        return interpolate_readings(self.readings)

    def meals(self, require_bolus: bool | None = None) -> DataFrame:
        rb = self.require_bolus if require_bolus is None else require_bolus
        return ep.meal_events(self.events, rb)

    @cached_property
    def anchors(self) -> DataFrame:
        return ep.meal_anchors(self.meals(), ep.MEAL_GAP_MINUTES)

    @cached_property
    def no_meal_anchors(self) -> DataFrame:
        return ep.meal_anchors(self.meals(False), ep.NO_MEAL_GAP_MINUTES)

    @cached_property
    def windows_full(self) -> DataFrame:
        return stored(ep.meal_windows(self.series, self.anchors), "meal-windows")

    @cached_property
    def windows(self) -> DataFrame:
        return self.windows_full.select("patient_id", "anchor_seq", "anchor_ts", "carbs", "bolus", "n_matched", "window_values")

    @cached_property
    def no_meal_windows(self) -> DataFrame:
        return ep.no_meal_windows(self.series, self.no_meal_anchors).select("patient_id", "anchor_seq", "anchor_ts", "window_values")

    @cached_property
    def labelled(self) -> DataFrame:
        return stored(ep.labelled_windows(self.series, self.anchors, self.no_meal_anchors), "labelled-windows")

    @cached_property
    def carb_bins(self) -> DataFrame:
        return ep.carb_bins(self.windows, self.anchors)


def _job(spark, data_dir, require_bolus=False) -> MealJob:
    return MealJob(spark, data_dir, require_bolus)


def meal_events(spark: SparkSession, data_dir: str, require_bolus: bool = False) -> DataFrame:
    """Meals in the pump log: wizard entries with carbohydrate, optionally only those with a dose."""
    return _job(spark, data_dir, require_bolus).meals()


def meal_anchors(spark: SparkSession, data_dir: str, require_bolus: bool = False,
                 min_gap_minutes: int = ep.MEAL_GAP_MINUTES) -> DataFrame:
    """Meals followed by at least ``min_gap_minutes`` without a meal."""
    return ep.meal_anchors(_job(spark, data_dir, require_bolus).meals(), min_gap_minutes)


def no_meal_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meals followed by at least four meal-free hours."""
    return _job(spark, data_dir).no_meal_anchors


def meal_windows(spark: SparkSession, data_dir: str, require_bolus: bool = False) -> DataFrame:
    """The 30 readings from half an hour before to two hours after each meal anchor (complete only)."""
    return _job(spark, data_dir, require_bolus).windows


def no_meal_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 readings from two to four hours after each no-meal anchor (complete only)."""
    return _job(spark, data_dir).no_meal_windows


def reference_no_meal_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-meal windows ending at the next no-meal anchor: its latest 24 readings."""
    j = _job(spark, data_dir)
    return ep.reference_no_meal_windows(j.series, j.no_meal_anchors).select("patient_id", "anchor_seq", "anchor_ts", "window_values")


def meal_time_glucose(spark: SparkSession, data_dir: str, require_bolus: bool = False) -> DataFrame:
    """Glucose at meal time (sixth reading) of each complete meal window."""
    return ep.meal_time_glucose(_job(spark, data_dir, require_bolus).windows_full)


def labelled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meal windows as class 1 and no-meal windows as class 0."""
    return _job(spark, data_dir).labelled


def window_value_stats(spark: SparkSession, data_dir: str, require_bolus: bool = False) -> DataFrame:
    """Value range of all complete meal windows and gram range of all meal anchors."""
    j = _job(spark, data_dir, require_bolus)
    return ep.window_value_stats(j.windows, j.anchors)


def carb_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-gram carbohydrate bin of each complete meal window."""
    return _job(spark, data_dir).carb_bins


def meal_response_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean glucose curve around meals per patient and carbohydrate bin."""
    j = _job(spark, data_dir)
    return ep.response_profiles(j.windows, j.carb_bins)


# ---- window features -------------------------------------------------------------------------

def window_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successive differences of each labelled window."""
    return _job(spark, data_dir).labelled.select(*LABEL_KEY, wf.slopes(F.col("window_values")).alias("slopes"))


def window_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each labelled window's slope switches between rising and not rising."""
    return _job(spark, data_dir).labelled.select(*LABEL_KEY, wf.turning_points(F.col("window_values")).alias("points"))


def top_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three largest turning points of each labelled window, padded with (0, 0)."""
    return wf.with_window_features(_job(spark, data_dir).labelled, F.col("window_values"), LABEL_KEY,
                                   ("delta_1", "idx_1", "delta_2", "idx_2", "delta_3", "idx_3"))


def spectral_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """2nd to 4th largest Fourier magnitudes of each labelled window."""
    return wf.with_window_features(_job(spark, data_dir).labelled, F.col("window_values"), LABEL_KEY,
                                   ("fft_2", "fft_3", "fft_4"))


def glucose_excursion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range of each labelled window and the offset of its first maximum from its first minimum."""
    v = F.col("window_values")
    return _job(spark, data_dir).labelled.select(*LABEL_KEY, wf.value_range(v), wf.extrema_offset(v))


def detection_features_of(labelled: DataFrame, length: int | None = 24) -> DataFrame:
    v = wf.last_values(F.col("window_values"), length)
    return wf.with_window_features(labelled, v, LABEL_KEY, wf.DETECTION_FEATURES)


def detection_features(spark: SparkSession, data_dir: str, length: int | None = 24) -> DataFrame:
    """The nine meal-detection features of each labelled window, on its last ``length`` readings."""
    return detection_features_of(_job(spark, data_dir).labelled, length)


def clustering_features_of(job: MealJob) -> DataFrame:
    f = wf.with_window_features(job.windows, F.col("window_values"), ["patient_id", "anchor_seq"], wf.CLUSTERING_FEATURES)
    return f.join(job.carb_bins.select("patient_id", "anchor_seq", "carb_bin", "num_bins"), ["patient_id", "anchor_seq"]).select(
        "patient_id", "anchor_seq", "carb_bin", "num_bins", *wf.CLUSTERING_FEATURES)


def clustering_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven meal-response features of each complete meal window, with its carbohydrate bin."""
    return clustering_features_of(_job(spark, data_dir))


# ---- submitted windows -----------------------------------------------------------------------

def _missing(x: Column) -> Column:
    return x.isNull() | F.isnan(x)


def check_windows(windows: DataFrame, length: int = 24) -> DataFrame:
    v = F.col("glucose_values")
    tail = F.slice(v, -length, length)
    scorable = (F.size(v) >= length) & F.forall(F.when(F.size(v) >= length, tail).otherwise(F.array()), lambda x: ~_missing(x))
    return windows.select("window_id", F.size(v).cast("long").alias("width"),
                          F.size(F.filter(v, _missing)).cast("long").alias("n_null"),
                          F.coalesce(scorable, F.lit(False)).alias("scorable"))


def scoring_window_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width, missing values and scorability of each submitted window."""
    return check_windows(read_table(spark, data_dir, "unscored_windows"))


def scorable_features(windows: DataFrame, length: int = 24) -> DataFrame:
    chk = check_windows(windows, length).where("scorable").select("window_id")
    w = windows.join(chk, "window_id", "left_semi")
    return wf.with_window_features(w, F.slice(F.col("glucose_values"), -length, length), ["window_id"], wf.DETECTION_FEATURES)


def scoring_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine meal-detection features of each scorable submitted window."""
    return scorable_features(read_table(spark, data_dir, "unscored_windows"))


# ---- dose rules ------------------------------------------------------------------------------

def glucose_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak and meal-time glucose bins of each complete meal window of a meal with a dose."""
    return rules.glucose_bins(_job(spark, data_dir, True).windows)


def rounded_doses(spark: SparkSession, data_dir: str, half: str = "up") -> DataFrame:
    """Each dosed meal's estimate rounded to a whole unit."""
    return rules.rounded_doses(_job(spark, data_dir, True).meals(), half)


def meal_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(peak bin, meal-time bin, rounded dose) per complete window of a dosed meal."""
    return rules.meal_transactions(_job(spark, data_dir, True).windows)


def itemset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per triple and per antecedent pair."""
    return rules.itemset_counts(meal_transactions(spark, data_dir))


def dose_rule_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence of each rule {peak bin, meal bin} -> dose."""
    return rules.rule_confidence(itemset_counts(spark, data_dir))


def most_frequent_itemsets(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The most frequent triples, ties kept; their texts, sorted by the three numbers, go to ``out`` or a new folder."""
    res = cut_lineage(rules.most_frequent_itemsets(itemset_counts(spark, data_dir)))
    write_lines(res.withColumnRenamed("itemset", "line"), out or new_path(spark, "dose-rules"), list(rules.TRIPLE))
    return res


def top_confidence_rules(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rules tied at the largest confidence; the rule texts go to ``out`` or a new folder."""
    res = cut_lineage(rules.top_confidence_rules(dose_rule_confidence(spark, data_dir)))
    write_lines(res.withColumnRenamed("rule", "line"), out or new_path(spark, "dose-rules"), list(rules.TRIPLE))
    return res


def anomalous_dose_rules(spark: SparkSession, data_dir: str, threshold: float = rules.ANOMALY_THRESHOLD,
                         out: str | None = None) -> DataFrame:
    """Rules with confidence under ``threshold``; the rule texts go to ``out`` or a new folder."""
    res = cut_lineage(rules.anomalous_rules(dose_rule_confidence(spark, data_dir), threshold))
    write_lines(res.withColumnRenamed("rule", "line"), out or new_path(spark, "dose-rules"), list(rules.TRIPLE))
    return res


def dose_rules_by_clinic(spark: SparkSession, data_dir: str, threshold: float = rules.ANOMALY_THRESHOLD) -> DataFrame:
    """Anomalous rules mined separately per home clinic, with bins from one global origin."""
    tx = meal_transactions(spark, data_dir)
    home = read_table(spark, data_dir, "patients").select("patient_id", "clinic_id")
    counts = rules.itemset_counts(tx.join(home, "patient_id"), group=("clinic_id",))
    conf = rules.rule_confidence(counts)
    return conf.where(F.col("confidence") < F.lit(threshold)).select(
        "clinic_id", *rules.TRIPLE, "n", "antecedent_n", "confidence")


def dose_rule_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Frequent itemsets, top-confidence rules and anomalous rules as (kind, triple, line).

    Writes one headerless text folder per kind under ``out`` or a new folder, lines sorted by the three numbers.
    """
    conf = cut_lineage(rules.rule_confidence(rules.itemset_counts(meal_transactions(spark, data_dir))))
    rep = cut_lineage(rules.rule_report(rules.most_frequent_itemsets(conf), rules.top_confidence_rules(conf), rules.anomalous_rules(conf)))
    out = out or new_path(spark, "dose-rules")
    for kind in ("itemset", "top_rule", "anomalous_rule"):
        write_lines(rep.where(F.col("kind") == kind), f"{out}/{kind}", list(rules.TRIPLE))
    return rep


def meal_window_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed patient: meals, dosed meals, anchors, meal windows, no-meal windows, transactions."""
    j = _job(spark, data_dir)
    dosed = ep.wanted_meal_windows(ep.meal_anchors(j.meals(True), ep.MEAL_GAP_MINUTES)).withColumn("label", F.lit(2))
    wanted = ep.wanted_meal_windows(j.anchors).union(ep.wanted_no_meal_windows(j.no_meal_anchors)).union(dosed)
    cut = stored(ep.near_windows(j.series, wanted).select("patient_id", "anchor_seq", "anchor_ts", "carbs", "bolus", "label", "window_values"), "windows")
    counts = {
        "meals": j.meals(False), "meals_with_dose": j.meals(True), "anchors": j.anchors, "windows": cut.where("label = 1"),
        "no_meal_windows": cut.where("label = 0"), "transactions": rules.meal_transactions(cut.where("label = 2")),
    }
    out = read_table(spark, data_dir, "patients").select("patient_id")
    for name, df in counts.items():
        out = out.join(df.groupBy("patient_id").agg(F.count(F.lit(1)).alias(name)), "patient_id", "left")
    return out.select("patient_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
