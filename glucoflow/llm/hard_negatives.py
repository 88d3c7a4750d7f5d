"""Mining hard negatives: for an anchor and each of its positives, the best rows of other labels that score well below the positive.

Each positive sets a band of scores. The bands of one anchor overlap, but their upper limits cut the
scores into disjoint slots. A score belongs to one slot alone, and tasks keep only the best few rows of
each slot, as does the merge of their results. The best rows of a band are then read downwards from its
own slot until there are enough or the lower limit is reached.

Anchors are compared with all rows in blocks: a task holds a bounded share of the rows, and the anchors
stream past. Scores are inner products of whole numbers, so they are exact and ties are real.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucoflow.session import cut_lineage, stored

#: Rows that a task holds at most, and the anchors and rows that are multiplied at once.
SHARE, ANCHORS, ROWS = 1 << 19, 512, 4096
LEAST = np.iinfo(np.int64).min


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in doubles where they hold every sum that can occur, else in longs."""
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def _pieces(n: int) -> Iterator[slice]:
    """Consecutive slices of ``n`` rows, each as long as all before it, up to ``ROWS``."""
    at, size = 0, 64
    while at < n:
        yield slice(at, at + size)
        at, size = at + size, min(at + size, ROWS)


def best_of_slots(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], k: int, same_label: bool) -> tuple[np.ndarray, ...]:
    """The best ``k`` of ``rows`` for each anchor and slot: arrays of anchor places, slots, row ids and scores.

    Rows are sorted by id, so of equal scores the first one met wins, and a full slot takes only rows above
    its last one. Slot ``s`` holds scores at or below limit ``s`` and above the next limit; limits fall.
    """
    slots = anchors["limits"].shape[1]
    floor = np.full(len(anchors["id"]) * slots, LEAST)
    group, score, ids = (np.zeros(0, np.int64) for _ in range(3))
    for piece in _pieces(len(rows["id"])):
        scores = _products(anchors["v"], rows["v"][piece])
        slot = sum((scores <= limit[:, None] for limit in anchors["limits"].T), np.full(scores.shape, -1, np.int8))
        at = np.arange(len(scores))[:, None] * slots + slot
        fits = (slot >= 0) & ((anchors["label"][:, None] == rows["label"][piece]) == same_label) & (anchors["id"][:, None] != rows["id"][piece])
        fits &= scores > floor[at]
        new = np.nonzero(fits)
        group, score, ids = np.append(group, at[new]), np.append(score, scores[new]), np.append(ids, rows["id"][piece][new[1]])
        order = np.lexsort((ids, -score, group))
        place = np.arange(len(order)) - np.searchsorted(group[order], group[order])
        order, place = order[place < k], place[place < k]
        group, score, ids = group[order], score[order], ids[order]
        floor[group[place == k - 1]] = score[place == k - 1]
    return group // slots, group % slots, ids, score


def _search(k: int, same_label: bool):
    def arrays(batches: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
        table = pa.Table.from_batches(batches).combine_chunks()
        column = lambda c: table[c].chunk(0)
        return {"id": column("id").to_numpy(), "label": column("label").to_numpy(), "v": _matrix(column("v")), "limits": _matrix(column("limits"))}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each task gets rows and then anchors, one length of vectors after the other."""
        size, held, rows = None, [], None
        for batch in batches:
            kinds = np.stack([batch["size"].to_numpy(), batch["is_query"].to_numpy(zero_copy_only=False)])
            cuts = [0, *(np.flatnonzero((kinds[:, 1:] != kinds[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if kinds[0, a] != size:
                    size, held, rows = kinds[0, a], [], None
                if not kinds[1, a]:
                    held.append(batch.slice(a, b - a))
                    continue
                if held:
                    rows, held = arrays(held), []
                for at in range(a, b if rows else a, ANCHORS):
                    anchors = arrays([batch.slice(at, min(ANCHORS, b - at))])
                    place, slot, ids, score = best_of_slots(anchors, rows, k, same_label)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchors["id"][place], slot.astype(np.int32), ids, score)], ["anchor", "slot", "id", "score"])

    return search


def _best_rows(queries: DataFrame, rows: DataFrame, shares: int, k: int, same_label: bool) -> DataFrame:
    """``(anchor, slot, id, score)``: the best ``k`` of ``rows`` for each slot of ``queries``."""
    every = F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))
    held = rows.select("id", "label", "v", F.array().cast("array<long>").alias("limits"), F.lit(False).alias("is_query"), F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int").alias("share"))
    dealt = held.union(queries.select("id", "label", "v", "limits", F.lit(True), every)).withColumn("size", F.size("v"))
    found = (
        dealt.repartitionById(shares, "share").sortWithinPartitions("size", "is_query", "id")
        .mapInArrow(_search(k, same_label), "anchor long, slot int, id long, score long")
    )
    order = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", order).where(F.col("place") <= k).drop("place")


def _best_first(rows: DataFrame) -> DataFrame:
    """``(anchor, best)``: an anchor's few rows as ``(score, id)``, higher scores and then smaller ids first."""
    listed = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "id")))
    return rows.groupBy("anchor").agg(F.transform(listed, lambda r: F.struct((-r.less).alias("score"), r.id.alias("id"))).alias("best"))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    An anchor's positives are its ``positives`` best other rows of the same label. For each, the rows of
    other labels that score from ``low`` to ``high`` percent of the positive are its hard negatives, the
    best ``negatives`` of them ranked from 1. Scores are inner products of components multiplied by
    ``scale`` and rounded down; ties go to the smaller id.

    Rows without an id, label or vector, or with a null or non-finite component, take no part. Vectors of
    different lengths aren't compared. Of rows that share an id one counts, the same in every run.
    Positives with a negative score have no negatives, as no score lies in such a band. Scaled components
    are held to the range of an int, and scores beyond a long wrap around.
    """
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    largest = F.lit(float(2**31 - 1))
    whole = F.transform(F.col(vector_col), lambda x: F.greatest(-largest, F.least(largest, F.floor(x.cast("double") * scale).cast("double"))).cast("int"))
    named = usable.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), whole.alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = stored(named.groupBy("id").agg(F.min(F.struct("label", "v", "is_anchor")).alias("row")).select("id", "row.*"), "vectors")
    shares = max(-(-rows.count() // SHARE), vectors.sparkSession.sparkContext.defaultParallelism)

    anchors = rows.where("is_anchor")
    one_slot = anchors.withColumn("limits", F.array(F.lit(2**63 - 1)))
    chosen = cut_lineage(_best_first(_best_rows(one_slot, rows, shares, positives, True)).withColumnRenamed("best", "positives"))
    share_of = lambda p, percent: p.score.cast("decimal(20, 0)") * F.lit(percent).cast("decimal(3, 0)") / F.lit(100).cast("decimal(3, 0)")
    lower, upper = (lambda p: F.ceil(share_of(p, low)).cast("long")), (lambda p: F.floor(share_of(p, high)).cast("long"))
    limits = F.transform("positives", upper)
    limits = F.concat(limits, F.array_repeat(F.lit(-(2**63)), F.lit(positives) - F.size("positives")))
    limited = anchors.join(chosen.select(F.col("anchor").alias("id"), limits.alias("limits")), "id")
    slots = _best_first(_best_rows(limited, rows, shares, negatives, False))

    fits = lambda p: lambda n: n.score.between(lower(p), upper(p))
    bands = F.transform("positives", lambda p: F.struct(p.alias("positive"), F.slice(F.filter("best", fits(p)), 1, negatives).alias("negatives")))
    pairs = chosen.join(slots, "anchor").select("anchor", F.explode(bands).alias("band")).select("anchor", "band.positive", F.posexplode("band.negatives").alias("place", "negative"))
    return pairs.select(
        F.col("anchor").alias("anchor_id"), F.col("positive.id").alias("positive_id"), (F.col("place") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("negative.score").alias("negative_score"),
    )
