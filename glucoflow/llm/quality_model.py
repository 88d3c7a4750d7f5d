"""A quality classifier: logistic regression on hashed word n-grams, fitted by follow-the-regularised-leader.

A text's features are its words and pairs of words, both as written and by shape (letters, digits and
marks), hashed to one of ``2**BITS`` weights. A score is the sigmoid of a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucoflow.llm.sampling import labelled_sample
from glucoflow.llm.words import WordHasher, runs, text_buffers

BITS = 18
#: The sum of a text's feature values, however long it is.
SCALE = 40.0

#: What follows the last word of a text.
END = np.uint64(1)

_SHAPE = np.arange(256)
_SHAPE[48:58], _SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:] = 48, 65, 97, 97


def _features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For run after run of texts: weight indices of all features, and their bounds by text."""
    data, offsets = text_buffers(column)
    hashers = WordHasher(punctuation=True), WordHasher(punctuation=True, fold=_SHAPE)
    for a, b in runs(offsets):
        words, bounds = hashers[0](data, offsets[a : b + 1])
        shapes = hashers[1](data, offsets[a : b + 1])[0]
        is_last = np.zeros(len(words), bool)
        is_last[bounds[1:][np.diff(bounds) > 0] - 1] = True
        after = lambda x: np.where(is_last, END, np.append(x[1:], x[:1])) * np.uint64(0x9E3779B97F4A7C15) + x
        out = np.stack([words, after(words), shapes + np.uint64(1), after(shapes)], axis=1)
        yield (out >> np.uint64(64 - BITS)).astype(np.int32).ravel(), bounds * 4


def count_features(indices: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of a text and how often each occurs; beyond ``most``, those of least hash."""
    at, times = np.unique(indices, return_counts=True)
    if len(at) > most:
        chosen = np.sort(np.argsort((at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20), kind="stable")[:most])
        at, times = at[chosen], times[chosen]
    return at.astype(np.int32), times.astype(np.int32)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 4, alpha: float = 0.1, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1, seed: int = 7) -> np.ndarray:
    """Weights of an FTRL-proximal logistic regression; the last one is the intercept.

    ``rows`` are distinct feature indices, how often each occurs, and a label 0 or 1.
    """
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)
    weigh = lambda z, n: np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))
    made = []
    for at, times, label in rows:
        made.append((np.append(at, 2**BITS), np.append(times * (SCALE / max(1, times.sum())), 1.0), label))
    rng = np.random.default_rng(seed)
    for k in (k for _ in range(passes) for k in rng.permutation(len(made))):
        at, value, label = made[k]
        w = weigh(z[at], n[at])
        g = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
        z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
        n[at] += g * g
    return weigh(z, n)


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", per_label: int = 3000, per_text: int = 16384) -> np.ndarray:
    """Fit weights on a bounded sample: about ``per_label`` documents of each label, ``per_text`` distinct features of each.

    Ids whose rows in ``labels`` disagree are left out; of documents that share an id, the one whose text
    comes first is taken. Only the counts of features reach the driver, however long texts are. Without
    labelled documents all weights are 0 and every score is 0.5.
    """
    agreed = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.min(label_col).alias("label"), F.max(label_col).alias("other")).where("label = other AND label IN (0, 1)")
    chosen = labelled_sample(agreed, "label", id_col, per_label).select(F.col(id_col).alias("id"), "label")

    def run(batches):
        for batch in batches:
            labels = iter(batch.column(1).to_pylist())
            for indices, bounds in _features(batch.column(0)):
                made = [(*count_features(indices[a:b], per_text), next(labels)) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([pa.array([m[k] for m in made], t) for k, t in enumerate((pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32()))], ["at", "times", "label"])

    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    sample = sample.groupBy("id").agg(F.min("text").alias("text"), F.min("label").cast("int").alias("label"))
    rows = sample.orderBy(F.xxhash64("id")).select("text", "label").mapInArrow(run, "at array<int>, times array<int>, label int").toArrow()
    return fit_ftrl([(at.values.to_numpy(), times.values.to_numpy(), label.as_py()) for at, times, label in zip(*rows.columns)])


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row; a text without words, or null, gets the intercept's score."""
    weights = weights.astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for indices, bounds in _features(batch.column(1)):
                total = np.concatenate([[0], np.cumsum(weights[indices], dtype=np.float64)])
                out.append((total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1))
            logit = np.concatenate(out) * SCALE + weights[-1] if out else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))], [id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")
