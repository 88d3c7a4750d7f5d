"""Language identification by a bidirectional gated recurrent network over bytes, in numpy.

The network reads segments of a text from both ends and gives every byte a probability of each
language; a text's probabilities are the means over all its bytes. It is trained by backpropagation
through time on a bounded sample. Arrays hold units in rows and segments in columns, so that each step
works on long contiguous rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucoflow.llm.sampling import labelled_sample
from glucoflow.llm.words import runs, text_buffers

UNITS = 8
#: Bytes to a segment; a segment's ends lack context, but its length bounds the work that steps share.
SEGMENT = 96
TRAIN_BYTES = 480
UNKNOWN = "und"


def _init(languages: int, seed: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    out = {"bias": np.zeros((languages, 1))}
    for side in "fb":
        out[f"{side}x"] = rng.normal(size=(3 * UNITS, 256)) * 0.3
        out[f"{side}h"] = rng.normal(size=(3 * UNITS, UNITS)) * 0.3
        out[f"{side}o"] = rng.normal(size=(languages, UNITS)) * 0.3
    return {k: v.astype(np.float32) for k, v in out.items()}


def _read(x: np.ndarray, h: np.ndarray, steps: np.ndarray, keep: list | None = None) -> Iterator[np.ndarray]:
    """States of one direction, step by step; ``steps`` holds a byte of each segment in a row.

    Update and reset gates are sigmoids, taken as ``(1 + tanh(a / 2)) / 2``.
    """
    n, u = steps.shape[1], UNITS
    state = np.zeros((u, n), np.float32)
    half = x.copy()
    half[: 2 * u] *= 0.5
    gates_h, new_h = h[: 2 * u] * np.float32(0.5), h[2 * u :]
    for symbols in steps:
        a = half.take(symbols, axis=1)
        gates = gates_h @ state
        gates += a[: 2 * u]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        z, r = gates[:u], gates[u:]
        inner = new_h @ state
        new = r * inner
        new += a[2 * u :]
        np.tanh(new, out=new)
        if keep is not None:
            keep.append((symbols, state, z, r, inner, new))
        state = new + z * (state - new)
        yield state


def _softmax(scores: np.ndarray, axis: int) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=axis, keepdims=True))
    return scores / scores.sum(axis=axis, keepdims=True)


def position_probabilities(model: dict[str, np.ndarray], steps: np.ndarray) -> np.ndarray:
    """Probabilities ``(step, language, segment)`` of every byte."""
    scores = np.empty((len(steps), len(model["bias"]), steps.shape[1]), np.float32)
    for t, state in enumerate(_read(model["fx"], model["fh"], steps)):
        np.matmul(model["fo"], state, out=scores[t])
    scores += model["bias"]
    for t, state in enumerate(_read(model["bx"], model["bh"], steps[::-1])):
        scores[len(steps) - 1 - t] += model["bo"] @ state
    np.exp(np.clip(scores, -30, 30, out=scores), out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def gradients(model: dict[str, np.ndarray], steps: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy over all bytes, by backpropagation through time."""
    kept, states = {"f": [], "b": []}, {}
    for side, order in (("f", steps), ("b", steps[::-1])):
        states[side] = np.stack(list(_read(model[f"{side}x"], model[f"{side}h"], order, kept[side])))
    error = _softmax(model["fo"] @ states["f"] + model["bo"] @ states["b"][::-1] + model["bias"], 1)
    error[:, labels, np.arange(len(labels))] -= 1
    error /= steps.size
    out = {"bias": error.sum(axis=(0, 2))[:, None]}
    u = UNITS
    for side in "fb":
        e = error if side == "f" else error[::-1]
        h = model[f"{side}h"]
        out[f"{side}o"] = np.einsum("tln,tun->lu", e, states[side])
        gx, gh, flow = np.zeros((256, 3 * u), np.float32), np.zeros_like(h), 0
        for t in range(len(steps) - 1, -1, -1):
            symbols, state, z, r, inner, new = kept[side][t]
            d = model[f"{side}o"].T @ e[t] + flow
            dn = d * (1 - z) * (1 - new * new)
            dz = d * (state - new) * z * (1 - z)
            dr = dn * inner * r * (1 - r)
            at_h = np.concatenate([dz, dr, dn * r])
            np.add.at(gx, symbols, np.concatenate([dz, dr, dn]).T)
            gh += at_h @ state.T
            flow = d * z + h.T @ at_h
        out[f"{side}x"], out[f"{side}h"] = gx.T, gh
    return out


def train(texts: list[bytes], labels: np.ndarray, languages: int, updates: int = 300, batch: int = 128, seed: int = 5) -> dict[str, np.ndarray]:
    """Fit the network to segments drawn at random, each language as often as the others, with Adam."""
    rng, model = np.random.default_rng(seed), _init(languages, seed)
    first, second = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    by_label = [np.flatnonzero(labels == k) for k in range(languages)]
    for step in range(1, updates + 1):
        chosen = np.array([rng.choice(by_label[k]) for k in rng.integers(languages, size=batch)])
        steps = np.zeros((SEGMENT, batch), np.uint8)
        for column, k in enumerate(chosen):
            at = int(rng.integers(max(1, len(texts[k]) - SEGMENT + 1)))
            piece = np.frombuffer(texts[k], np.uint8)[at : at + SEGMENT]
            steps[: len(piece), column] = piece
        rate = 0.02 * min(1.0, 2 * (1 - step / (updates + 1)))
        for k, g in gradients(model, steps, labels[chosen]).items():
            g = np.clip(g, -1, 1)
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            model[k] -= (rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return model


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", per_language: int = 600) -> tuple[list[str], dict[str, np.ndarray]]:
    """Fit the network on a bounded sample: a passage each of about ``per_language`` texts a language.

    Rows without language or letters are not learned from. With no rows to learn from there are no
    languages, and every text is unknown.
    """
    rows = docs.where(F.col(text_col).rlike(r"\p{L}")).select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    start = F.pmod(F.xxhash64("id"), F.greatest(F.length("text") - TRAIN_BYTES + 1, F.lit(1))) + 1
    passage = F.substring("text", start.cast("int"), F.lit(TRAIN_BYTES))
    sample = labelled_sample(rows, "lang", "id", per_language).select("lang", passage.alias("text")).collect()
    names = sorted({r.lang for r in sample})
    labels = np.array([names.index(r.lang) for r in sample], int)
    return names, train([r.text.encode() for r in sample], labels, len(names)) if names else {}


def predict(column: pa.Array, names: list[str], model: dict[str, np.ndarray]) -> tuple[list[str], np.ndarray]:
    """The language of each text and its probability; ``und`` and 0 for a text that has no letter."""
    pooled = np.zeros((len(column), max(1, len(names))))
    data, offsets = text_buffers(column)
    for a, b in runs(offsets, SEGMENT * 2048) if names else ():
        length = np.diff(offsets[a : b + 1])
        parts = -(-length // SEGMENT)
        owner = np.repeat(np.arange(b - a), parts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        for k in range(0, len(owner), 4096):
            who, at = owner[k : k + 4096], nth[k : k + 4096] * SEGMENT
            # The last segment of a text begins earlier, so that it is full; only short texts are padded.
            begin = np.maximum(np.minimum(at, length[who] - SEGMENT), 0)
            place = begin + np.arange(SEGMENT)[:, None]
            real = (place < length[who]) & (place >= at)
            steps = np.where(place < length[who], data[np.minimum(offsets[a:b][who] + place, len(data) - 1)], 0)
            weighed = np.einsum("tln,tn->nl", position_probabilities(model, steps), real.astype(np.float32))
            np.add.at(pooled[a:b], who, weighed)
    pooled /= np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9)
    letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False) & bool(names)
    best = pooled.argmax(axis=1)
    return [names[k] if there else UNKNOWN for k, there in zip(best, letters)], np.where(letters, pooled.max(axis=1), 0.0)


def identify(docs: DataFrame, names: list[str], model: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` for every row; a null text or one without letters is ``und``, score 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, score = predict(batch.column(1), names, model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(score)], [id_col, "lang_pred", "score"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double")


def with_known_language(docs: DataFrame, names: list[str], model: dict[str, np.ndarray], least_score: float = 0.4, text_col: str = "text") -> DataFrame:
    """The rows whose text has a language that the network is sure of to ``least_score`` or more."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, score = predict(batch.column(place), names, model)
            yield batch.filter(pa.array((np.array(found, object) != UNKNOWN) & (score >= least_score)))

    return docs.mapInArrow(run, docs.schema)
