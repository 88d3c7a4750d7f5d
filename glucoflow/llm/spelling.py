"""Grouping spelling variants: words one edit apart, the rare ones led back to the common form.

Words one edit apart have letter counts that differ by one letter, or by two for a replaced one, so the
squared distance of the counts is at most two. It comes for whole blocks of words from a matrix product,
and only pairs that pass are compared letter by letter. Lengths of such words differ by one at most, and
they share the first or the last half of the shorter one, as one edit can't change both. So a block
holds the words of two neighbouring lengths that share a half, and large blocks are compared in parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucoflow.llm.links import sorted_groups
from glucoflow.session import cut_lineage

#: Basic Latin and Latin-1 letters, with the two signs that lie among them.
LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words on each side of a comparison.
PART = 1024


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)``: maximal runs of letters over all texts, A-Z in lower case, and how often they occur."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("run")).groupBy("run").count()
    return words.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("count").alias("n")).where(F.col("n") >= min_count)


def _letter_counts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    letters, place = np.unique(codes, return_inverse=True)
    word = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    return np.bincount(word * len(letters) + place, minlength=len(ends) * len(letters)).reshape(len(ends), -1).astype(np.float64)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a block: how many near words it has there, and the most frequent of them."""
    for rows in sorted_groups(batches, ("block", "low", "high")):
        words, n, part = rows["word"].to_pylist(), rows["n"].to_numpy(), rows["part"].to_numpy()
        first, shorter = rows["first"][0].as_py(), rows["shorter"][0].as_py()
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        counts = _letter_counts(codes, np.cumsum([len(w) for w in words]))
        own, others = (np.flatnonzero(part == rows[side][0].as_py()) for side in ("low", "high"))
        square = np.square(counts).sum(axis=1)
        apart = square[own, None] + square[others] - 2 * counts[own] @ counts[others].T
        half = shorter // 2
        found: dict[int, list[int]] = {}
        for i, j in zip(*(x.tolist() for x in np.nonzero((apart > 0) & (apart <= 2)))):
            i, j = int(own[i]), int(others[j])
            a, b = words[i], words[j]
            if part[i] == part[j] and i >= j or min(len(a), len(b)) != shorter or not first and a[:half] == b[:half]:
                continue
            if one_edit_apart(a, b):
                found.setdefault(i, []).append(j)
                found.setdefault(j, []).append(i)
        if found:
            best = [min(js, key=lambda j: (-n[j], words[j])) for js in found.values()]
            columns = [words[i] for i in found], [len(js) for js in found.values()], [words[j] for j in best], [int(n[j]) for j in best]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))], ["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, form, form_n)`` for each word of ``(word, n)`` with a near one.

    ``form`` is the most frequent near word, the first in code-point order among equals.
    """
    length = F.char_length("word")
    key = lambda shorter, first: F.struct(
        shorter.alias("shorter"), F.lit(first).alias("first"), (F.substring("word", F.lit(1), F.floor(shorter / 2).cast("int")) if first else F.right("word", shorter - F.floor(shorter / 2).cast("int"))).alias("half")
    )
    halves = F.explode(F.array(*[key(length - less, first) for less in (0, 1) for first in (True, False)]))
    entries = words.select("word", "n", halves.alias("key")).select("word", "n", "key.shorter", "key.first", F.xxhash64("key").alias("block"))
    sizes = entries.groupBy("block").agg(F.count("*").alias("size")).where("size > 1").select("block", F.ceil(F.col("size") / PART).cast("int").alias("parts"))
    dealt = entries.join(sizes, "block").withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int")).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    dealt = dealt.select("word", "n", "shorter", "first", "block", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    found = dealt.repartition("block", "low", "high").sortWithinPartitions("block", "low", "high", "word").mapInArrow(_compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def variant_forms(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2, ratio: float = 10) -> DataFrame:
    """One row per word: ``(word, form, root, n, n_near, form_n)``.

    Words are runs of Latin letters of ``min_length`` characters or more that occur ``min_count`` times
    or more in all texts together. A word's ``form`` is the most frequent word one edit away (the first
    in code-point order among equals), if that is at least ``ratio`` times as frequent; else the word has
    none. ``root`` is where following forms ends, the word itself if it has none.

    Null and empty texts have no words, an empty table gives no rows, repeated rows count each, and no
    column but the text is read.
    """
    words = cut_lineage(word_counts(docs, text_col, min_length, min_count))
    rows = words.join(near_words(words), "word", "left").withColumn("has", F.col("form_n") >= F.lit(ratio) * F.col("n"))
    only = lambda c: F.when(F.col("has"), F.col(c)).alias(c)
    rows = cut_lineage(rows.select("word", only("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), only("form_n")))
    return rows.join(_roots(rows), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(rows: DataFrame) -> DataFrame:
    """``(word, root)`` for words with a form. Forms are ever more frequent, so chains end after a few steps."""
    links = rows.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        longer = links.alias("a").join(links.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        longer = cut_lineage(longer.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return links
