"""What joins of similar rows share: groups in sorted batches, links within a group, and classes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucoflow.operators.graph import connected_components


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.Table]:
    """The runs of rows with equal integer ``keys``, in batches sorted by them; a run may span batches."""
    rest: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        values = np.stack([table[c].to_numpy() for c in keys])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), len(table)]
        if rest and any(rest[-1][c][-1].as_py() != v for c, v in zip(keys, values[:, 0].tolist())):
            yield pa.concat_tables(rest)
            rest = []
        for a, b in zip(cuts, cuts[1:-1]):
            yield pa.concat_tables([*rest, table.slice(a, b - a)])
            rest = []
        rest.append(table.slice(cuts[-2]))
    if rest:
        yield pa.concat_tables(rest)


def unite(root: np.ndarray, i: int, others: np.ndarray) -> None:
    """Put row ``i`` and ``others`` into one component; ``root`` holds each row's component."""
    joined = np.unique(np.append(root[others], root[i]))
    if len(joined) > 1:
        root[np.isin(root, joined)] = joined[0]


def classes(rows: DataFrame, forms: DataFrame, links: DataFrame, id_col: str, class_col: str) -> DataFrame:
    """One row for each of ``rows``: ``(id, class, n_links, kept)``.

    ``rows`` has ``(id, form)``, where equal rows share a form and rows that can't link have none;
    ``forms`` has ``(form, id, copies)`` with the least id of each form, and ``links`` has
    ``(id, root, links)``: ids that share a root are connected, and links count documents.
    """
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links, "id", "root")
    named = forms.join(groups, forms.id == groups.node, "left").join(counts, "id", "left").select(
        "form", F.coalesce("component", "id").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return rows.join(named, "form", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("class", "id").alias(class_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(F.col("id") == F.coalesce("class", "id"), F.col("class").isNull()).alias("kept"),
    )
