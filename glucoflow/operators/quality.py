"""Cluster quality against a known label: centroids, squared error, contingency, entropy, purity.

All metrics come from group-bys over (cluster) or (cluster, label) with map-side combining; SSE
uses sum(x^2) - n * mean(x)^2 per coordinate in the same single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PC_COLS = ("pc_1", "pc_2", "pc_3", "pc_4", "pc_5")


def centroids(points: DataFrame, coords: Sequence[str] = PC_COLS, cluster: str = "cluster") -> DataFrame:
    return points.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"c_{i + 1}") for i, c in enumerate(coords)])


def sse(points: DataFrame, coords: Sequence[str] = PC_COLS, cluster: str = "cluster") -> DataFrame:
    """Per cluster sum of squared distances to its centroid, plus a total row with cluster null."""
    per = points.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("n"),
        sum(F.var_pop(c) * F.count(F.lit(1)) for c in coords).alias("sse"))
    per = per.withColumn("sse", F.coalesce("sse", F.lit(0.0)))
    total = per.agg(F.lit(None).cast(per.schema[cluster].dataType).alias(cluster),
                    F.sum("n").alias("n"), F.sum("sse").alias("sse"))
    return per.select(cluster, F.col("n").cast("long"), "sse").unionByName(
        total.select(cluster, F.col("n").cast("long"), "sse"))


def contingency(points: DataFrame, cluster: str = "cluster", label: str = "label") -> DataFrame:
    return points.groupBy(cluster, label).agg(F.count(F.lit(1)).alias("n"))


def entropy(table: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Per cluster -sum p log2 p over labels, and the size-weighted mean as a row with cluster null."""
    size = F.sum("n").over(Window.partitionBy(cluster))
    t = table.withColumn("_p", F.col("n") / size)
    per = t.groupBy(cluster).agg(F.sum("n").alias("n"),
                                 (F.lit(0.0) - F.sum(F.col("_p") * F.log2(F.col("_p")))).alias("entropy"))
    total = per.agg(F.lit(None).cast(per.schema[cluster].dataType).alias(cluster), F.sum("n").alias("n"),
                    (F.sum(F.col("entropy") * F.col("n")) / F.sum("n")).alias("entropy"))
    return per.select(cluster, F.col("n").cast("long"), "entropy").unionByName(
        total.select(cluster, F.col("n").cast("long"), "entropy"))


def purity(table: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Per cluster largest label count / size, and overall sum of largest counts / all points."""
    per = table.groupBy(cluster).agg(F.sum("n").alias("n"), F.max("n").alias("_top"))
    total = per.agg(F.lit(None).cast(per.schema[cluster].dataType).alias(cluster), F.sum("n").alias("n"),
                    (F.sum("_top") / F.sum("n")).alias("purity"))
    return per.select(cluster, F.col("n").cast("long"), (F.col("_top") / F.col("n")).alias("purity")).unionByName(
        total.select(cluster, F.col("n").cast("long"), "purity"))


def summary(points: DataFrame, n_noise, coords: Sequence[str] = PC_COLS) -> DataFrame:
    """One row: n_clustered, n_noise, total SSE, weighted entropy, overall purity (null if no points)."""
    table = contingency(points)
    s = sse(points, coords).where(F.col("cluster").isNull()).select(F.col("n").alias("n_clustered"), "sse")
    e = entropy(table).where(F.col("cluster").isNull()).select("entropy")
    p = purity(table).where(F.col("cluster").isNull()).select("purity")
    return s.select(F.coalesce("n_clustered", F.lit(0)).cast("long").alias("n_clustered"),
                    F.lit(n_noise).cast("long").alias("n_noise"), "sse",
                    e.select(F.first("entropy")).scalar().alias("entropy"),
                    p.select(F.first("purity")).scalar().alias("purity"))
