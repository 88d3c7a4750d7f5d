"""Scaling, principal components, the meal detector and meal-response clustering jobs."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoflow.functions.windowfeatures import CLUSTERING_FEATURES, DETECTION_FEATURES, with_window_features
from glucoflow.operators import clustering as cl
from glucoflow.operators import detection as det
from glucoflow.operators import episodes
from glucoflow.operators import quality as q
from glucoflow.operators import scaling
from glucoflow.plans import meals
from glucoflow.session import cut_lineage, new_path, path_exists, scratch_path
from glucoflow.sources.devicefiles import read_window_matrix
from glucoflow.sources.tables import read_table
from glucoflow.sources.textio import write_lines

LABEL_KEY = ["patient_id", "anchor_seq", "label"]
CLUSTER_PCS = 5
DETECTION_PCS = 7


# ---- scaling and projection ------------------------------------------------------------------

def _detection_rows(spark, data_dir) -> DataFrame:
    return cut_lineage(meals.detection_features(spark, data_dir))


def mean_normalized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detection feature mean-normalised over all training examples."""
    f = _detection_rows(spark, data_dir)
    return scaling.mean_normalize(f, DETECTION_FEATURES).select(*LABEL_KEY, *[F.col(c).cast("double") for c in DETECTION_FEATURES])


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detection feature standardised with its mean and population deviation over all examples."""
    f = _detection_rows(spark, data_dir)
    return scaling.standardize(f, DETECTION_FEATURES).select(*LABEL_KEY, *[F.col(c).cast("double") for c in DETECTION_FEATURES])


def cluster_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete meal windows as points: 11 clustering features standardised, projected to 5 components."""
    f = cut_lineage(meals.clustering_features(spark, data_dir))
    z = scaling.standardize(f, CLUSTERING_FEATURES)
    return cut_lineage(scaling.principal_components(z, CLUSTERING_FEATURES, CLUSTER_PCS)
                       .select("patient_id", "anchor_seq", "carb_bin", "num_bins", *q.PC_COLS))


def principal_components(spark: SparkSession, data_dir: str, target: str = "detection") -> DataFrame:
    """Standardised features projected on their leading components: 7 for detection, 5 for clustering."""
    if target == "detection":
        z = standardized_features(spark, data_dir)
        pcs = scaling.principal_components(z, DETECTION_FEATURES, DETECTION_PCS, width=7)
        return pcs.select(*LABEL_KEY, *[f"pc_{i}" for i in range(1, 8)])
    if target == "clustering":
        p = cluster_points(spark, data_dir)
        return p.select("patient_id", "anchor_seq", F.lit(1).alias("label"), *q.PC_COLS,
                        *[F.lit(None).cast("double").alias(f"pc_{i}") for i in (6, 7)])
    raise ValueError("target must be 'detection' or 'clustering'")


# ---- meal detector ---------------------------------------------------------------------------

def fold_assignment(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Each labelled example's cross-validation fold, from a hash of its key and the seed."""
    return meals.labelled_windows(spark, data_dir).select(*LABEL_KEY, det.fold_of(LABEL_KEY, k, seed).alias("fold"))


def _model_dir(spark, model_dir):
    return model_dir or scratch_path(spark, f"meal-detector-{uuid.uuid4().hex}")


def train_and_save(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> tuple[PipelineModel, str, DataFrame]:
    """Fit the detector on all labelled windows and save it; returns (model, path, training rows)."""
    rows = _detection_rows(spark, data_dir)
    model = det.fit_meal_detector(rows)
    path = _model_dir(spark, model_dir)
    model.save(path)
    return model, path, rows


def meal_detector_training(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit and save the detector; each training example with its prediction from the saved model."""
    _, path, rows = train_and_save(spark, data_dir, model_dir)
    loaded = PipelineModel.load(path)
    return det.predict(loaded, rows).select(*LABEL_KEY, "prediction")


def meal_detector_cross_validation(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1,
                                   model_dir: str | None = None) -> DataFrame:
    """Five-fold accuracy of the whole detector (scaling and projection refitted per fold), the mean,
    and a final refit on all examples saved to ``model_dir``."""
    rows = _detection_rows(spark, data_dir).withColumn("fold", det.fold_of(LABEL_KEY, k, seed))
    rows = cut_lineage(rows)
    parts = []
    *held_out, final = det.fit_folds(rows, k)
    for f, model in enumerate(held_out):
        scored = det.predict(model, rows.where(F.col("fold") == f))
        parts.append(cut_lineage(det.accuracy(scored).select(F.lit(f).alias("fold"), F.col("n").alias("n_test"), "accuracy")))
    per_fold = parts[0]
    for p in parts[1:]:
        per_fold = per_fold.unionByName(p)
    mean = per_fold.agg(F.lit(None).cast("int").alias("fold"), F.sum("n_test").alias("n_test"), F.avg("accuracy").alias("accuracy"))
    final.save(_model_dir(spark, model_dir))
    return per_fold.select(F.col("fold").cast("int"), F.col("n_test").cast("long"), "accuracy").unionByName(
        mean.select("fold", F.col("n_test").cast("long"), "accuracy"))


def score_windows(model: PipelineModel, windows: DataFrame) -> DataFrame:
    """Prediction per submitted window: 0/1 when scorable, null otherwise."""
    feats = meals.scorable_features(windows)
    scored = det.predict(model, feats.withColumn("label", F.lit(0)))
    return windows.select("window_id").join(scored.select("window_id", "prediction"), "window_id", "left")


def saved_detector(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> PipelineModel:
    """The detector as saved in ``model_dir``, trained and saved first when there is none."""
    if not (model_dir and path_exists(spark, model_dir.rstrip("/") + "/metadata")):
        _, model_dir, _ = train_and_save(spark, data_dir, model_dir)
    return PipelineModel.load(model_dir)


def score_window_file(spark: SparkSession, paths: str | list[str], model: PipelineModel, out: str | None = None) -> DataFrame:
    """Score a headerless text matrix with one window on each line: ``(line_no, glucose_values, scorable, prediction)``.

    Lines with 24 cells or more, the last 24 filled, get 1 (meal) or 0; others get none. Results are also
    written to ``out``, or a new folder, as text: one line for each of the matrix, in its order, empty
    where there is no prediction.
    """
    windows = cut_lineage(read_window_matrix(spark, paths)).withColumn("window_id", F.col("line_no"))
    scored = cut_lineage(
        windows.join(meals.check_windows(windows).select("window_id", "scorable"), "window_id")
        .join(score_windows(model, windows), "window_id")
        .select("line_no", "glucose_values", "scorable", "prediction")
    )
    _write_predictions(scored, out or new_path(spark, "window-file"), "line_no")
    return scored


def _write_predictions(scored: DataFrame, path: str, order: str) -> None:
    write_lines(scored.select(order, F.coalesce(F.col("prediction").cast("string"), F.lit("")).alias("line")), path, [order])


def meal_predictions(spark: SparkSession, data_dir: str, model_dir: str | None = None, out: str | None = None) -> DataFrame:
    """Score every submitted window with the saved detector (trained first when ``model_dir`` holds none)."""
    res = cut_lineage(score_windows(saved_detector(spark, data_dir, model_dir), read_table(spark, data_dir, "unscored_windows")))
    _write_predictions(res, out or new_path(spark, "meal-predictions"), "window_id")
    return res


def unlogged_meals(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Two-hour stretches of every record, scored by the saved detector, with the meals logged around them.

    A stretch is suspected to hold a meal missing from the pump log if the detector sees a meal and none
    was logged from two hours before its start to its end. Only stretches within the pump's record count.
    """
    model, job = saved_detector(spark, data_dir, model_dir), meals.MealJob(spark, data_dir)
    covered = job.events.groupBy("patient_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    held = episodes.stretches(job.series).join(covered, "patient_id").where((F.col("start_ts") >= F.col("first_ts")) & (F.col("start_ts") + episodes.minutes(120) <= F.col("last_ts")))
    rows = with_window_features(held, F.col("window_values"), ["patient_id", "start_ts"], DETECTION_FEATURES)
    scored = det.predict(model, rows.withColumn("label", F.lit(0))).join(episodes.meals_near_stretches(job.meals(False)), ["patient_id", "start_ts"], "left")
    n_logged = F.coalesce("n_logged", F.lit(0))
    return scored.select("patient_id", "start_ts", n_logged.alias("n_logged"), "prediction", ((F.col("prediction") == 1) & (n_logged == 0)).alias("suspected"))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training accuracy overall (patient_id null) and per patient."""
    pred = cut_lineage(meal_detector_training(spark, data_dir))
    overall = det.accuracy(pred).select(F.lit(None).cast("long").alias("patient_id"), "n", "n_correct", "accuracy")
    per = det.accuracy(pred, by=["patient_id"]).select("patient_id", "n", "n_correct", "accuracy")
    return overall.unionByName(per).select("patient_id", F.col("n").cast("long"), F.col("n_correct").cast("long"), "accuracy")


def meal_model_roundtrip(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predictions of the fitted detector before saving and after loading it back, per scorable window."""
    model, path, _ = train_and_save(spark, data_dir, model_dir)
    windows = read_table(spark, data_dir, "unscored_windows")
    before = score_windows(model, windows).where(F.col("prediction").isNotNull()).withColumnRenamed("prediction", "pred_before")
    before = cut_lineage(before)
    after = score_windows(PipelineModel.load(path), windows).withColumnRenamed("prediction", "pred_after")
    return before.join(after, "window_id").select(
        "window_id", "pred_before", "pred_after", (F.col("pred_before") == F.col("pred_after")).alias("same"))


# ---- clustering ------------------------------------------------------------------------------

def _num_bins(points: DataFrame) -> int:
    k = points.select(F.max("num_bins")).first()[0]
    return int(k or 1)


def kmeans_meal_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means of meal responses, k = number of 20-gram carbohydrate bins."""
    p = cluster_points(spark, data_dir)
    return cl.kmeans(p, _num_bins(p)).select("patient_id", "anchor_seq", "carb_bin", "cluster")


def dbscan_meal_clusters(spark: SparkSession, data_dir: str, eps: float = cl.DBSCAN_EPS,
                         min_samples: int = cl.DBSCAN_MIN_SAMPLES) -> DataFrame:
    """Density clusters of meal responses: cores, linked cores, borders; the rest noise (-1)."""
    p = cluster_points(spark, data_dir)
    return cl.dbscan(p, eps, min_samples).select("patient_id", "anchor_seq", "carb_bin", "is_core", "is_noise", "cluster")


def _bisected(p: DataFrame, eps: float = cl.DBSCAN_EPS, min_samples: int = cl.DBSCAN_MIN_SAMPLES) -> DataFrame:
    d = cl.dbscan(p, eps, min_samples).select("patient_id", "anchor_seq", "carb_bin", *q.PC_COLS, "cluster")
    return cl.bisect_to_k(d, _num_bins(p))


def bisected_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density clusters grown to k by splitting the cluster with the largest SSE."""
    return _bisected(cluster_points(spark, data_dir)).select("patient_id", "anchor_seq", "carb_bin", "cluster")


def _clustered(p: DataFrame, assignment: str) -> DataFrame:
    if assignment == "seeded":
        a = cl.nearest_seed(p, _num_bins(p))
    elif assignment == "kmeans":
        a = cl.kmeans(p, _num_bins(p))
    elif assignment == "bisected":
        a = _bisected(p)
    else:
        raise ValueError("assignment must be 'seeded', 'kmeans' or 'bisected'")
    return a.where(F.col("cluster") != -1).select("patient_id", "anchor_seq", F.col("cluster").cast("int"),
                                                  F.col("carb_bin").alias("label"), *q.PC_COLS)


def clustered_points(spark: SparkSession, data_dir: str, assignment: str = "seeded") -> DataFrame:
    """Points with their cluster (noise dropped) and carbohydrate bin as label."""
    return _clustered(cluster_points(spark, data_dir), assignment)


def cluster_centroids(spark: SparkSession, data_dir: str, assignment: str = "seeded") -> DataFrame:
    return q.centroids(clustered_points(spark, data_dir, assignment))


def cluster_sse(spark: SparkSession, data_dir: str, assignment: str = "seeded") -> DataFrame:
    return q.sse(clustered_points(spark, data_dir, assignment))


def cluster_contingency(spark: SparkSession, data_dir: str, assignment: str = "seeded") -> DataFrame:
    return q.contingency(clustered_points(spark, data_dir, assignment))


def cluster_entropy(spark: SparkSession, data_dir: str, assignment: str = "seeded") -> DataFrame:
    return q.entropy(q.contingency(clustered_points(spark, data_dir, assignment)))


def cluster_purity(spark: SparkSession, data_dir: str, assignment: str = "seeded") -> DataFrame:
    return q.purity(q.contingency(clustered_points(spark, data_dir, assignment)))


def clustering_quality_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """SSE, entropy and purity of k-means and of bisected density clusters.

    Also writes one text line to ``out`` or a new folder: SSE, entropy and purity, each for k-means and
    then for density clusters; a missing figure is an empty field.
    """
    p = cluster_points(spark, data_dir)
    k = _num_bins(p)
    km = cut_lineage(cl.kmeans(p, k))
    bi = _bisected(p)
    rows = []
    for name, a in (("kmeans", km), ("dbscan", bi)):
        n_noise = a.where(F.col("cluster") == -1).count()
        pts = a.where(F.col("cluster") != -1).select("cluster", F.col("carb_bin").alias("label"), *q.PC_COLS)
        rows.append(cut_lineage(q.summary(pts, n_noise).select(F.lit(name).alias("method"), "*")))
    rep = rows[0].unionByName(rows[1])
    of = lambda metric, method: F.coalesce(F.max(F.when(F.col("method") == method, F.col(metric))).cast("string"), F.lit(""))
    line = rep.agg(F.concat_ws(",", *[of(m, k) for m in ("sse", "entropy", "purity") for k in ("kmeans", "dbscan")]).alias("line"))
    line.write.text(out or new_path(spark, "clustering-quality"))
    return rep
