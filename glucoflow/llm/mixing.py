"""Mixing sources to target weights by weighted fair queueing, with DataFrame operations only.

Each source plays its documents in shuffled order, again and again, and a document is finished at a
virtual time: the words its source has played so far, divided by the source's weight. Sorted by that
time over all sources, any beginning of the mix holds the sources in proportion to their weights. The
mix ends at the virtual time at which all sources together have played the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucoflow.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Running totals are taken over slices of about so many documents, then over the slices' sums.
SLICE_ROWS = 4096


def word_count(text: Column) -> Column:
    """Number of words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, repeats: float) -> DataFrame:
    """Each source's share of the budget: ``(source, source_size, weight, target)``.

    ``sizes`` has a row for each source. Sources in order of code points, null last, take ``weights`` in
    turn. A source gives ``repeats`` times its size at most; the others share what it leaves by weight.
    If ``level`` words a weight were right for all sources that aren't exhausted, it is the largest over
    all numbers of exhausted sources, taken in the order in which they run out.
    """
    by_name, by_end = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("ends_at", F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    weight = F.array(*map(F.lit, map(float, weights)))[F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))]
    earlier = by_end.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    shares = sizes.withColumn("weight", weight).withColumn("room", F.col("source_size") * F.lit(float(repeats))).withColumn("ends_at", F.col("room") / F.col("weight"))
    level = (F.sum("source_size").over(every) * F.lit(float(budget)) - before("room")) / (F.sum("weight").over(every) - before("weight"))
    shares = shares.withColumn("level", level).withColumn("level", F.max("level").over(every))
    return shares.select("source", "source_size", "weight", F.least("room", F.col("level") * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: tuple[float, ...] = (5, 2, 1),
    budget: float = 1.5,
    repeats: float = 2.0,
) -> DataFrame:
    """What the mix takes of each document: ``(id, size, source_size, target, taken, virtual_finish, virtual_pass)``.

    The budget is ``budget`` times the words of all documents. ``taken`` counts words, with those of a
    second pass; the document that a source is playing when the mix ends is taken in part. Rows come
    sorted by ``virtual_finish`` of the first pass; each later one ends ``virtual_pass`` after the one before. The shuffle is a hash of the id, so reruns agree.
    Null and empty texts have size 0 and null sources form one source; repeated rows count each.
    """
    shuffled = F.pmod(F.xxhash64(F.lit("mix"), id_col), F.lit(1 << 40))
    sized = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), shuffled.alias("place"), word_count(F.col(text_col)).alias("size")))
    slices = max(1, sized.count() // SLICE_ROWS)
    sized = sized.withColumn("slice", F.floor(F.col("place") * slices / float(1 << 40)).cast("long"))
    sums = cut_lineage(sized.groupBy("source", "slice").agg(F.sum("size").alias("words")))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, budget, repeats)
    sums = sums.withColumn("done", F.coalesce(F.sum("words").over(earlier), F.lit(0))).alias("s")
    sums = sums.join(targets.alias("t"), F.expr("s.source <=> t.source")).select(F.col("s.source").alias("s1"), F.col("s.slice").alias("s2"), "done", "source_size", "weight", "target")
    inside = Window.partitionBy("source", "slice").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("done") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    played = lambda lap: F.greatest(F.lit(0), F.least("size", F.round("target").cast("long") - F.col("start") - F.col("source_size") * lap))
    laps = range(max(1, -int(-repeats // 1)))
    rows = sized.join(sums, F.expr("source <=> s1 AND slice = s2")).withColumn("start", start)
    return rows.select(
        F.col("id").alias(id_col), "size", "source_size", "target", sum((played(k) for k in laps), F.lit(0)).cast("long").alias("taken"), ((F.col("start") + F.col("size")) / F.col("weight")).alias("virtual_finish"),
        (F.col("source_size") / F.col("weight")).alias("virtual_pass"),
    ).orderBy("virtual_finish", id_col)


def repeat_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """The mixed documents themselves in the order of the mix: each row as often as the mix takes it, always whole.

    Every pass of a document has its own virtual finish time, so its copies lie apart and any beginning of
    the result holds the sources near their weights.

    A part of a document counts as the whole. Texts without words add nothing to a mix and go. Rows are
    told apart by id and text; equal rows are all taken as often as the one that is taken most.
    """
    keyed = docs.withColumn("__key", F.xxhash64(id_col, text_col))
    taken = mix_sources(keyed, "__key", text_col=text_col, **how).where("taken > 0")
    copies = F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int")
    times = F.transform(F.sequence(F.lit(0), copies - 1), lambda k: F.min("virtual_finish") + k * F.max("virtual_pass"))
    rows = keyed.join(taken.groupBy("__key").agg(times.alias("__times")), "__key").withColumn("__time", F.explode("__times"))
    return rows.orderBy("__time", "__key").drop("__key", "__times", "__time")
