"""Feature scaling and principal components fitted over a whole table.

Statistics for all columns come from one aggregation pass (a single bounded row reaches the
driver), and are applied as literals, so scaling is a projection with no join. Principal components
come from MLlib's PCA, which builds the d x d covariance with a distributed aggregation and
only decomposes that small matrix on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _column_stats(df: DataFrame, cols: Sequence[str], stats) -> dict:
    """One aggregation pass over ``df`` for every (stat, column); returns {(name, col): value}."""
    exprs = [fn(F.col(c).cast("double")).alias(f"{name}__{c}") for c in cols for name, fn in stats]
    row = df.agg(*exprs).first()
    return {(name, c): row[f"{name}__{c}"] for c in cols for name, _ in stats}


def mean_normalize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """x' = (x - mean) / (max - min) per column over all rows; a constant column gives 0."""
    st = _column_stats(df, cols, [("mean", F.avg), ("lo", F.min), ("hi", F.max)])
    out = {}
    for c in cols:
        mean, lo, hi = st[("mean", c)], st[("lo", c)], st[("hi", c)]
        x = F.col(c).cast("double")
        span = (hi - lo) if hi is not None and lo is not None else None
        out[c] = F.lit(0.0) if not span else (x - F.lit(mean)) / F.lit(span)
    return df.withColumns(out)


def standardize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """x' = (x - mean) / population standard deviation over all rows; a constant column gives 0."""
    st = _column_stats(df, cols, [("mean", F.avg), ("sd", F.stddev_pop)])
    out = {}
    for c in cols:
        mean, sd = st[("mean", c)], st[("sd", c)]
        x = F.col(c).cast("double")
        out[c] = F.lit(0.0) if not sd else (x - F.lit(mean)) / F.lit(sd)
    return df.withColumns(out)


def principal_components(df: DataFrame, cols: Sequence[str], k: int, width: int | None = None,
                         prefix: str = "pc_") -> DataFrame:
    """Project ``cols`` (already centred, e.g. standardised) on their top ``k`` principal components.

    Adds ``pc_1``..``pc_k`` (not whitened; each sign arbitrary) and null columns up to ``width``.
    """
    vec = VectorAssembler(inputCols=list(cols), outputCol="_x").transform(df)
    model = PCA(k=k, inputCol="_x", outputCol="_pc").fit(vec)
    out = model.transform(vec).withColumn("_pca", vector_to_array(F.col("_pc")))
    width = width or k
    pcs = [F.col("_pca")[i].alias(f"{prefix}{i + 1}") if i < k else F.lit(None).cast("double").alias(f"{prefix}{i + 1}")
           for i in range(width)]
    return out.select(*df.columns, *pcs)
