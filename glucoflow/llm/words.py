"""Word hashes of whole Arrow text columns in a few array passes, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in runs of about so many bytes; one longer text makes a run of its own.
RUN_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_NOT_SPACE = np.ones(256, bool)
_NOT_SPACE[[32, *range(9, 14)]] = False


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's bounds in them; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def runs(offsets: np.ndarray, size: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Split texts into consecutive runs ``(first, end)`` of about ``size`` bytes each."""
    first, n = 0, len(offsets) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, min(end, n)
        first = end


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Hashes the words of texts: maximal runs of letters and digits, or of anything but white space.

    ``fold`` maps each byte to another before hashing, so that words that differ only there are equal.
    """

    def __init__(self, punctuation: bool = False, fold: np.ndarray | None = None):
        self.table = _NOT_SPACE if punctuation else _IS_WORD
        self.value = (np.arange(256) if fold is None else fold).astype(np.uint64) + np.uint64(1)
        self.up = self.down = np.zeros(0, np.uint64)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the bounds of each text's words in them.

        A word's hash is a polynomial of its bytes, taken as a difference of running sums.
        """
        low = int(offsets[0])
        b, bounds = data[low : int(offsets[-1])], offsets - low
        if not len(b):
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        if len(self.up) < len(b):
            n = max(len(b), RUN_BYTES * 2)
            self.up, self.down = _powers(_BASE, n), _powers(_INVERSE, n)
        word = self.table[b]
        starts, ends = word.copy(), word.copy()
        starts[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        edge = bounds[:-1][bounds[:-1] < len(b)]
        starts[edge] = word[edge]
        edge = bounds[1:][bounds[1:] > 0] - 1
        ends[edge] = word[edge]
        s, e = np.flatnonzero(starts), np.flatnonzero(ends)
        total = np.zeros(len(b) + 1, np.uint64)
        np.cumsum(self.value[b] * self.up[: len(b)], out=total[1:])
        return mixed((total[e + 1] - total[s]) * self.down[s]), np.searchsorted(s, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``n`` words and their bounds by text; a shorter text makes one run of its words."""
    count = np.diff(bounds)
    runs_of = np.where(count > 0, np.maximum(count - n + 1, 1), 0)
    out = np.zeros(len(bounds), np.int64)
    np.cumsum(runs_of, out=out[1:])
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], runs_of)
    left = np.repeat(bounds[1:], runs_of) - at
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(n):
        total *= np.uint64(_BASE)
        total += np.where(left > k, padded[at + k], np.uint64(k + 1))
    return mixed(total), out
