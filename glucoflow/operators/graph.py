"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucoflow.session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (edges run from large to small)."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Return ``(node, component)`` for every node of ``edges``; a component is named by its least node.

    Alternates large-star and small-star steps until the edges no longer change, so the number of
    rounds grows with the logarithm of the longest chain and there is no limit on chain length.
    Every step is a grouped minimum and a join back, never a list of a node's neighbours, so a hub
    does not gather in one task. Loops and repeated edges are harmless; edges with a null end are
    left out; an empty table gives an empty result.
    """
    pairs = edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
    nodes_alone = edges.where(F.col(src) == F.col(dst)).select(F.col(src).alias("node"))
    current = cut_lineage(pairs.where(edges[src].isNotNull() & edges[dst].isNotNull() & (F.col("a") > F.col("b"))).distinct())
    mark = None
    while True:
        n, digest = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if n == 0 or (n, digest) == mark:
            break
        mark = (n, digest)
        current = cut_lineage(_small_star(_large_star(current)))
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("component").alias("node"), "component").distinct()
    members = stars.union(roots)
    loners = nodes_alone.distinct().join(members, "node", "left_anti").select("node", F.col("node").alias("component"))
    return members.union(loners)
