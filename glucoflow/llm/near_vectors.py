"""Exact join of vectors whose cosine reaches a threshold: a metric range join over cells of pivots.

Angles between vectors are a metric. Every vector is at home in the cell of its nearest pivot. By the
triangle inequality, a vector within ``r`` of one at home in a cell is at most ``2 r`` farther from that
cell's pivot than from its own, so it is copied to all cells for which that holds, and each cell finds
all links of its own vectors alone. Large cells are compared in blocks, so memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucoflow.llm.links import classes, sorted_groups, unite
from glucoflow.session import cut_lineage

#: Vectors to a cell, and to each side of a comparison.
BLOCK = 2048
#: Pivots are collected; beyond so many, cells grow and are compared in more blocks.
MAX_PIVOTS = 4096


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors in double precision as bytes; none for a vector that links with nothing."""
    for batch in batches:
        units = []
        for v, label in zip(batch.column(2).to_numpy(zero_copy_only=False), batch.column(1).is_valid().to_pylist()):
            v = np.asarray([] if v is None or not label else v, np.float64)
            length = np.sqrt(np.square(v / m).sum()) * m if len(v) and np.isfinite(m := np.abs(v).max()) and m > 0 else 0
            units.append((v / length).tobytes() if length else None)
        forms = [None if u is None else xxhash.xxh3_128_digest(u) for u in units]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(forms, pa.binary()), pa.array(units, pa.binary())], ["id", "space", "form", "unit"])


def _matrix(units: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(units), np.float64).reshape(len(units), -1)


def _cells(pivots: dict[int, np.ndarray], reach: float):
    """Deal each vector to its home cell and to those that a vector within ``reach`` may call home."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces, units = batch.column(1).to_numpy(), batch.column(3)
            for space in np.unique(spaces):
                rows = np.flatnonzero(spaces == space)
                part = batch.take(pa.array(rows))
                far = np.arccos(np.clip(_matrix(units.take(pa.array(rows)).to_pylist()) @ pivots[space].T, -1, 1))
                home = far.argmin(axis=1)
                row, cell = np.nonzero(far <= far.min(axis=1, keepdims=True) + 2 * reach + 1e-6)
                out = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*out.columns, pa.array(cell), pa.array(home[row] == cell)], [*batch.schema.names, "cell", "home"])

    return deal


def _compare(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sorted_groups(batches, ("space", "cell", "left", "right")):
            side, ids, copies = rows["side"].to_numpy(), rows["id"].to_numpy(), rows["copies"].to_numpy()
            units, own, all_ = _matrix(rows["unit"].to_pylist()), np.flatnonzero(side == 0), np.flatnonzero(side == 1)
            root, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
            for k in range(0, len(own), 256):
                near = units[own[k : k + 256]] @ units[all_].T >= threshold
                near &= ids[own[k : k + 256], None] != ids[all_]
                for i in np.flatnonzero(near.any(axis=1)):
                    others = all_[near[i]]
                    links[own[k + i]] = copies[others].sum()
                    unite(root, own[k + i], others)
            hit = np.flatnonzero((links > 0) | (root != np.arange(len(ids))))
            if len(hit):
                yield pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(ids[root[hit]]), pa.array(links[hit])], ["id", "root", "links"])

    return compare


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = 0.93) -> DataFrame:
    """One row per vector: ``(vec_id, n_links, component_id, kept)``.

    Vectors link if their labels are equal and their cosine is ``threshold`` or more. Equal directions are
    compared once and counted as often as they occur. Vectors that are null, empty or zero, hold null or
    non-finite components or have no label link with nothing, and vectors of different lengths don't link.
    ``component_id`` is the least id reachable over links. Rows that share an id count as one vector.

    Where vectors lie in all directions and the threshold is wide, most cells take copies of most
    vectors, and the join compares nearly all pairs of a label; it is exact in any case.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    space = F.when(F.col(label_col).isNotNull(), F.xxhash64(label_col, F.size(vector_col)))
    sets = cut_lineage(
        vectors.select(F.col(id_col).alias("id"), space.alias("space"), F.col(vector_col).cast("array<double>").alias("v")).mapInArrow(
            _unit_vectors, f"id {kind}, space long, form binary, unit binary"
        )
    ).withColumn("form", F.when(F.col("form").isNotNull(), F.struct("space", "form")))
    forms = cut_lineage(sets.where("form IS NOT NULL").groupBy("form").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min("unit").alias("unit")))
    points = forms.where("id IS NOT NULL").select("id", F.col("form.space").alias("space"), "copies", "unit")
    counts = {r.space: r["count"] for r in points.groupBy("space").count().collect()}
    share = min(1.0, MAX_PIVOTS * BLOCK / max(1, sum(counts.values()))) / BLOCK
    order = F.xxhash64(F.lit("pivot"), "id")
    picked = points.where(F.pmod(order, F.lit(1 << 20)) < share * (1 << 20)).select("space", "unit").union(points.groupBy("space").agg(F.min_by("unit", order)))
    pivots: dict[int, list[bytes]] = {}
    for r in picked.distinct().orderBy("space", "unit").collect():
        pivots.setdefault(r.space, []).append(bytes(r.unit))
    dealt = points.mapInArrow(
        _cells({s: _matrix(u) for s, u in pivots.items()}, float(np.arccos(threshold))), f"id {kind}, space long, copies long, unit binary, cell long, home boolean"
    )
    dealt = cut_lineage(dealt)
    sizes = dealt.groupBy("space", "cell").agg(F.ceil(F.count_if("home") / BLOCK).alias("lefts"), F.ceil(F.count("*") / (2 * BLOCK)).alias("rights"))
    dealt = dealt.join(sizes, ["space", "cell"])
    pick = lambda n: F.pmod(F.xxhash64("id"), n)
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = ["space", "cell", "left", "right", "side", "id", "copies", "unit"]
    own = dealt.where("home").withColumns({"side": F.lit(0), "left": pick("lefts"), "right": spread("rights")}).select(columns)
    everyone = dealt.where("lefts > 0").withColumns({"side": F.lit(1), "right": pick("rights"), "left": spread("lefts")}).select(columns)
    links = cut_lineage(
        own.union(everyone).repartition("space", "cell", "left", "right").sortWithinPartitions("space", "cell", "left", "right", "side", "id").mapInArrow(_compare(threshold), f"id {kind}, root {kind}, links long")
    )
    return classes(sets.select("id", "form"), forms.select("form", "id", "copies"), links, id_col, "component_id").select(id_col, "n_links", "component_id", "kept")
