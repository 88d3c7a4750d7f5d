"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, chosen by a hash of ``key``.

    Only the label counts reach the driver. Rarer labels are taken whole; the result never has more
    than ``1.2 * per_label`` rows for each label on average. Rows without a label are left out.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    if not counts:
        return rows.limit(0)
    chance = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, per_label / r["count"]))])
    return rows.where(chance < share[F.col(label)]).orderBy(chance, key).limit(int(1.2 * per_label * len(counts)) + 1)
