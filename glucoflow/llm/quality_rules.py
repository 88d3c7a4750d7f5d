"""Quality rules on how far a text's histograms diverge from its language, with DataFrame operations only.

Two histograms of each text are held against references: shares of character classes, and shares of
the commonest words. The divergence is Jensen-Shannon in bits, from the nearest language. Short texts
have noisy histograms, so each test has a least length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucoflow.llm.mixing import WORD

#: Character classes other than the rest, which is mostly letters beyond ASCII.
CLASSES = ("a-z", "A-Z", "0-9", r".,;:!?'\"()\-", r"#*$%&|<>=@_/+~^{}\[\]\\")

#: Shares of those classes and the rest among characters that aren't white space.
CLASS_SHARES = {
    "en": (0.945, 0.020, 0.005, 0.028, 0.001, 0.001),
    "de": (0.900, 0.030, 0.005, 0.026, 0.001, 0.038),
    "fr": (0.855, 0.020, 0.005, 0.029, 0.001, 0.090),
    "es": (0.865, 0.020, 0.005, 0.028, 0.001, 0.081),
}

#: The commonest words of each language and their shares among all words.
COMMON_WORDS = {
    "en": {"the": 0.055, "of": 0.028, "and": 0.024, "to": 0.018, "a": 0.015, "in": 0.014, "is": 0.010, "that": 0.009},
    "de": {"der": 0.048, "die": 0.030, "und": 0.024, "in": 0.016, "den": 0.012, "von": 0.011, "zu": 0.010, "das": 0.009},
    "fr": {"de": 0.052, "la": 0.028, "le": 0.022, "et": 0.018, "les": 0.016, "des": 0.012, "en": 0.011, "un": 0.010},
    "es": {"de": 0.053, "la": 0.028, "que": 0.022, "el": 0.018, "en": 0.015, "y": 0.013, "los": 0.010, "se": 0.009},
}

WINDOW = 8


def divergence(shares: list[Column], reference: tuple[float, ...]) -> Column:
    """Jensen-Shannon divergence in bits of two histograms; reference shares are above 0."""
    terms = []
    for p, q in zip(shares, reference):
        middle = (p + F.lit(q)) / 2
        terms.append(F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0) + F.lit(q) * F.log2(F.lit(q) / middle))
    return reduce(Column.__add__, terms) / 2


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of eight words found twice or more; ``words`` holds a hash of each word.

    Each window becomes one hash. Windows that occur once are told by sorting, and each repeated window
    adds the words that the one before it doesn't cover.
    """
    last = F.size(words) - WINDOW
    windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(last > 0, windows)


def _covered(windows: Column) -> Column:
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twin = lambda x, k: F.coalesce(F.get("placed", k).h == x.h, F.lit(False))
    return placed, lambda: F.array_sort(F.transform(F.filter(F.transform("placed", lambda x, k: F.when(twin(x, k - 1) | twin(x, k + 1), x.i)), lambda i: i.isNotNull()), lambda i: i))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_class: float = 0.06, max_words: float = 0.05, least_characters: int = 200, least_words: int = 120) -> DataFrame:
    """One row per document: its counts, the two divergences, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 20 words or with over 30 % of them in repeated runs of
    eight. Otherwise it is kept unless its characters or its common words diverge from every language by
    more than the limits; texts under the least lengths aren't held to them. A null text has no words.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    without = lambda c, kind: F.length(F.regexp_replace(c, kind, ""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD))
    common = sorted({w for words in COMMON_WORDS.values() for w in words})
    length = F.length("text")
    rows = rows.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (length - without("text", r"[#*$%&|<>]+")).cast("long").alias("n_symbols"),
        F.when(F.contains("text", F.lit("\n")), lines).alias("lines"),
        F.filter("words", lambda w: w.isin(common)).alias("common"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        *[(length - without("text", f"[{c}]+")).alias(f"class{k}") for k, c in enumerate(CLASSES)],
    )
    rows = rows.withColumns({"windows": repeated_words(F.col("hashes")), "n_dup_lines": F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)).cast("long")})
    rows = rows.withColumn("windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.col("windows"))).drop("hashes", "lines")
    placed, repeated = _covered(F.col("windows"))
    rows = rows.withColumn("placed", placed).drop("windows").withColumn("repeated", repeated()).drop("placed")
    fresh = F.transform("repeated", lambda i, k: F.least(F.lit(WINDOW), i - F.coalesce(F.get("repeated", k - 1), F.lit(-WINDOW))))
    rows = rows.withColumn("n_repeat_words", F.coalesce(F.aggregate(fresh, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long")).drop("repeated")

    # A caller's filter on the result would otherwise be moved below the steps above and repeat them all.
    rows = rows.select(F.inline(F.array(F.struct("*"))))

    characters, n = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    classes = [F.col(f"class{k}") / characters for k in range(len(CLASSES))]
    classes.append(F.greatest(F.lit(0.0), 1 - reduce(Column.__add__, classes)))
    rows = rows.withColumn("class_divergence", F.least(*[divergence(classes, q) for q in CLASS_SHARES.values()]))
    apart = []
    for words in COMMON_WORDS.values():
        shares = [(F.size("common") - F.size(F.array_remove("common", w))) / n for w in words]
        apart.append(divergence([*shares, 1 - reduce(Column.__add__, shares)], (*words.values(), 1 - sum(words.values()))))
    rows = rows.withColumn("word_divergence", F.least(*apart))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    odd = ((F.col("word_chars") >= least_characters) & (F.col("class_divergence") > max_class)) | ((F.col("n_words") >= least_words) & (F.col("word_divergence") > max_words))
    return rows.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & ~odd).alias("kept"), "class_divergence", "word_divergence"
    )
