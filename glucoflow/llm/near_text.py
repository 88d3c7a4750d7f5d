"""Joining documents whose word shingles overlap: a MinHash LSH forest with exact verification.

Every set of shingles gets ``trees`` labels of ``depth`` MinHash values. Sorted labels form a prefix
trie, and sets below one trie node are candidates. The node's depth is the greatest at which a pair right
at the threshold is found with the target recall, so no pair's chance depends on the other documents.
Candidates are then compared by the exact Jaccard similarity of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucoflow.llm.links import sorted_groups, unite
from glucoflow.llm.words import WordHasher, mixed, runs, shingle_hashes, text_buffers
from glucoflow.operators.graph import connected_components
from glucoflow.session import cut_lineage, small_side, stored

TREES, DEPTH = 10, 6
#: Sets below one trie node are compared in blocks of about so many, so no task holds a whole large group.
BLOCK = 1024

_SEEDS = mixed(np.arange(1, 2 * TREES * DEPTH + 1, dtype=np.uint64)).reshape(2, -1, 1)
_MULTIPLY, _ADD = _SEEDS[0] | np.uint64(1), _SEEDS[1]


def _signature(shingles: np.ndarray) -> bytes:
    """MinHash values of a set, tree after tree, as big-endian bytes that sort like the numbers."""
    least = np.full(TREES * DEPTH, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[k : k + 4096].astype(np.uint64) * _MULTIPLY + _ADD).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(">u4").tobytes()


def _shingle_sets(n: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            data, offsets = text_buffers(pc.utf8_lower(batch.column(1)))
            for a, b in runs(offsets):
                hashes, bounds = shingle_hashes(*hasher(data, offsets[a : b + 1]), n)
                found = [np.unique((hashes[i:j] >> np.uint64(32)).astype(np.uint32)) for i, j in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(a, b - a),
                        batch.column(2).slice(a, b - a),
                        pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in found], pa.binary()),
                        pa.array([_signature(s) if len(s) else None for s in found], pa.binary()),
                        pa.array([s.tobytes() for s in found], pa.binary()),
                    ],
                    ["id", "row", "form", "signature", "shingles"],
                )

    return sets


def chance_found(similarity: float, depth: int, trees: int = TREES) -> float:
    """The chance that two sets share a prefix of ``depth`` values in one tree or more."""
    return 1 - (1 - similarity**depth) ** trees


def search_depth(threshold: float, recall: float) -> int:
    """The greatest depth at which pairs of similarity ``threshold`` are found with chance ``recall``.

    Raises ``ValueError`` where even single values are shared too rarely.
    """
    depths = [d for d in range(1, DEPTH + 1) if chance_found(threshold, d) >= recall]
    if not depths:
        raise ValueError(f"{TREES} trees can't find pairs of similarity {threshold} with recall {recall}")
    return max(depths)


def _common(shingles: list[np.ndarray], i: int, others: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of set ``i`` with others; sets hold small integers, ``mark`` is all false."""
    mark[shingles[i]] = True
    sizes = [len(shingles[j]) for j in others]
    hit = mark[np.concatenate([shingles[j] for j in others])]
    mark[shingles[i]] = False
    return np.add.reduceat(hit, np.concatenate([[0], np.cumsum(sizes)[:-1]]), dtype=np.int64)


def _links_in_group(ids, copies, blocks, signatures, shingles, tree, depth, threshold):
    """Verify the pairs of one group that no other group verifies; a row for each linked set."""
    m = len(ids)
    labels = np.frombuffer(b"".join(signatures), ">u4").reshape(m, TREES, DEPTH)
    sizes = np.array([len(s) // 4 for s in shingles])
    cross = blocks.min() != blocks.max()
    small, mark = None, None
    root, links = np.arange(m), np.zeros(m, np.int64)
    for i in range(m - 1):
        shared = (labels[i + 1 :, :, :depth] == labels[i, :, :depth]).all(axis=2)
        mine = shared[:, tree] & ~shared[:, :tree].any(axis=1)
        if cross:
            mine &= blocks[i + 1 :] != blocks[i]
        ratio = np.minimum(sizes[i + 1 :], sizes[i]) / np.maximum(sizes[i + 1 :], sizes[i])
        others = np.flatnonzero(mine & (ratio >= threshold)) + i + 1
        if not len(others):
            continue
        if small is None:
            flat = np.unique(np.frombuffer(b"".join(shingles), np.uint32), return_inverse=True)
            small, mark = np.split(flat[1], np.cumsum(sizes)[:-1]), np.zeros(len(flat[0]), bool)
        common = _common(small, i, others, mark)
        similarity = common / (sizes[i] + sizes[others] - common)
        linked = others[similarity >= threshold]
        if len(linked):
            links[i] += copies[linked].sum()
            links[linked] += copies[i]
            unite(root, i, linked)
    hit = np.flatnonzero(links)
    return ids[hit], ids[root[hit]], links[hit]


def _verify(depth: int, threshold: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sorted_groups(batches, ("node", "low", "high")):
            if len(rows) > 1:
                get = lambda c: rows[c].to_numpy()
                sets = rows["signature"].to_pylist(), rows["shingles"].to_pylist()
                ids, root, links = _links_in_group(get("id"), get("copies"), get("block"), *sets, int(get("tree")[0]), depth, threshold)
                if len(ids):
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(root), pa.array(links)], ["id", "root", "links"])

    return verify


def _candidates(forms: DataFrame, depth: int) -> DataFrame:
    """Sets that share a trie node at ``depth`` with another set."""
    label = F.expr(f"substring(signature, tree * {4 * DEPTH} + 1, {4 * depth})")
    entries = forms.select("id", "copies", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "signature").select(
        "id", "copies", "tree", F.xxhash64("tree", label).alias("node")
    )
    shared = entries.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    return entries.join(shared.select("node", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")), "node")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, threshold: float = 0.8, recall: float = 0.99) -> DataFrame:
    """One row per document: ``(doc_id, class_id, n_links, kept)``.

    Documents link if the Jaccard similarity of their ``n``-word shingles (lower case, letters and
    digits only; a shorter text is one shingle) is ``threshold`` or more. ``class_id`` is the least id
    reachable over links, ``n_links`` the number of other documents linked directly, and ``kept`` marks
    the document that stands for its class. Texts with equal shingles are compared once and counted as
    often as they occur. Shingles are 32-bit hashes, which changes a similarity by less than one in a
    million for texts of some thousand words.

    Null and empty texts and texts without a word link with nothing. The search tells texts apart by
    their shingles, not by ids, so rows without an id and rows that share one keep their links. A row
    without an id stands for its class only where no row of the class has one; ``class_id`` is then null.
    """
    kind, depth = docs.schema[id_col].dataType.simpleString(), search_depth(threshold, recall)
    sets = stored(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row")).mapInArrow(
            _shingle_sets(n), f"id {kind}, row long, form binary, signature binary, shingles binary"
        ),
        "shingles",
    )
    forms = cut_lineage(
        sets.where("form IS NOT NULL").groupBy("form").agg(F.min("row").alias("row"), F.min("id").alias("least"), F.count("*").alias("copies"), F.min("signature").alias("signature"))
    )
    members = cut_lineage(_candidates(forms.withColumnRenamed("row", "id"), depth))
    wanted = small_side(cut_lineage(members.select("id").distinct()))
    chosen = sets.select(F.col("row").alias("id"), "signature", "shingles").join(wanted, "id", "left_semi")
    dealt = members.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = dealt.select("id", "copies", "tree", "node", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    links = cut_lineage(
        dealt.join(chosen, "id")
        .repartition("node", "low", "high")
        .sortWithinPartitions("node", "low", "high", "id")
        .mapInArrow(_verify(depth, threshold), "id long, root long, links long")
    )
    return _classes(sets.select("id", "form"), forms.drop("signature"), links).withColumnRenamed("id", id_col)


def _classes(rows: DataFrame, forms: DataFrame, links: DataFrame) -> DataFrame:
    """One row for each of ``rows`` (id, form); ``links`` joins the ``row`` that stands for each form."""
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links, "id", "root").withColumnRenamed("node", "row")
    linked = cut_lineage(forms.join(groups, "row").join(counts.withColumnRenamed("id", "row"), "row", "left"))
    names = linked.groupBy("component").agg(F.min("least").alias("class_id"), F.min("row").alias("first"))
    linked = linked.join(names, "component").select("form", "class_id", "first", "links")
    alone = F.col("first").isNull()
    named = forms.join(linked, "form", "left").select(
        "form",
        F.when(alone, F.col("least")).otherwise(F.col("class_id")).alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    # Stored, so that the next join has two shuffled sides and one form with many copies can be split over tasks.
    named = cut_lineage(named)
    in_class = F.col("n_links").isNotNull()
    return rows.join(named, "form", "left").select(
        "id",
        F.when(in_class, F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(in_class & F.col("class_id").isNotNull(), F.coalesce(F.col("id") == F.col("class_id"), F.lit(False))).otherwise(True).alias("kept"),
    )
