"""Byte-level BPE over Arrow batches: texts to token ids with character offsets, and ids back to bytes.

The vocabulary is a file of ranks, a base64 token and its rank on each line. It is read once where the
job is planned and travels with the tasks, so workers need no copy of the file.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from glucoflow.llm.words import runs, text_buffers

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: How texts are cut into pieces before merging; no token crosses a cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The white space of the pattern, and text cut before each run of it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: So many chunks and pieces a worker remembers before it starts anew.
REMEMBERED = 400_000
#: Longer ones, such as sentences of text without spaces, hardly recur and are forgotten at once.
LONGEST = 32


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default the multilingual one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 and up in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


def parse_ranks(data: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


@lru_cache(maxsize=2)
def tokenizer(data: bytes):
    """A ``tokenizers`` BPE model with the vocabulary of a rank file; it takes pieces, not whole texts.

    Ranks list tokens, not merges, so every pair of tokens that joins to a token becomes a merge with
    that token's rank; the longer left part comes first, as merging from the left makes it.
    """
    from tokenizers import Tokenizer, models, pre_tokenizers

    ranks, letter = parse_ranks(data), byte_characters()
    name = {token: "".join(map(letter.__getitem__, token)) for token in ranks}
    merges = [
        (name[token[:k]], name[token[k:]])
        for token in sorted(ranks, key=ranks.get)
        for k in range(len(token) - 1, 0, -1)
        if token[:k] in ranks and token[k:] in ranks
    ]
    out = Tokenizer(models.BPE(vocab={name[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
    out.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return out


class Encoder:
    """Encodes texts piece by piece and remembers what it has met, as words recur far more than they vary.

    A text is first cut before each run of white space. No piece of the split pattern crosses such a
    cut, so equal chunks have equal tokens and only new ones need the pattern and the model.
    """

    def __init__(self, data: bytes):
        self.model, self.piece = tokenizer(data), regex.compile(SPLIT_PATTERN)
        self.chunks: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers in bytes."""
        if len(self.chunks) + len(self.pieces) > REMEMBERED:
            self.chunks.clear()
            self.pieces.clear()
        cut = [CHUNK.findall(t) for t in texts]
        new = set(chain.from_iterable(cut)).difference(self.chunks)
        parts = {c: self.piece.findall(c) for c in new}
        unknown = list(set(chain.from_iterable(parts.values())).difference(self.pieces))
        for p, e in zip(unknown, self.model.encode_batch_fast(unknown, add_special_tokens=False)):
            self.pieces[p] = array("i", e.ids).tobytes()
        self.chunks.update((c, b"".join(map(self.pieces.__getitem__, p))) for c, p in parts.items())
        found = [b"".join(map(self.chunks.__getitem__, c)) for c in cut]
        for known, added in ((self.chunks, new), (self.pieces, unknown)):
            for c in added:
                if len(c) > LONGEST:
                    del known[c]
        return found


@lru_cache(maxsize=1)
def encoder(data: bytes) -> Encoder:
    """One encoder for all tasks of a worker, which keeps what it remembers from task to task."""
    return Encoder(data)


@lru_cache(maxsize=2)
def token_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens in order of their ids, by reversing the byte table, and each one's end."""
    byte = {c: b for b, c in byte_characters().items()}
    vocabulary = tokenizer(data).get_vocab()
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, rank in vocabulary.items():
        table[rank] = bytes(map(byte.__getitem__, token))
    return np.frombuffer(b"".join(table), np.uint8), np.cumsum([0, *map(len, table)], dtype=np.int32)


def join_tokens(ids: np.ndarray, flat: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a run of tokens, and where each token ends in them."""
    sizes = ends[ids + 1] - ends[ids]
    done = np.cumsum(sizes, dtype=np.int64)
    place = np.repeat((ends[ids] - done + sizes).astype(np.int32), sizes)
    place += np.arange(len(place), dtype=np.int32)
    return flat[place], done


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: bytes | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """``(id, ids, starts)`` for every row: token ids and the character where each token starts.

    A token that starts inside a character (its bytes split over several tokens) has that character's
    position as its start and a negative sign less one: ``-1 - position``. Special tokens are ordinary
    text. A null or empty text has no tokens. Columns named in ``extra`` are passed on.
    """
    data = ranks or read_ranks()
    kept = [id_col, *extra]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode_texts, lengths = encoder(data), np.diff(token_bytes(data)[1])
        for batch in batches:
            texts = pc.fill_null(batch.column(len(kept)), "")
            raw, offsets = text_buffers(texts)
            for a, b in runs(offsets):
                found = encode_texts(texts.slice(a, b - a).to_pylist())
                bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int64)
                ids = np.frombuffer(b"".join(found), np.int32)
                piece = raw[offsets[a] : offsets[b]]
                leads = (piece & 0xC0) != 0x80
                char = np.cumsum(leads, dtype=np.int32)
                at = np.cumsum(lengths[ids]) - lengths[ids]
                first = np.repeat(offsets[a:b] - offsets[a], np.diff(bounds))
                starts = char[at] - char[first]
                starts = np.where(leads[at], starts, -1 - starts)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(a, b - a) for k in range(len(kept))), _lists(ids, bounds), _lists(starts, bounds)], [*kept, "ids", "starts"]
                )

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.select(*kept, text_col).mapInArrow(run, f"{fields}, ids array<int>, starts array<int>")


def decode(encoded: DataFrame, ids_col: str = "ids", out_col: str = "decoded", ranks: bytes | None = None) -> DataFrame:
    """Replace ``ids_col`` by the bytes of its tokens; bytes, as single tokens may split a character.

    A null list gives null, an empty one no bytes. The other columns stay.
    """
    data = ranks or read_ranks()
    place = encoded.columns.index(ids_col)
    names = [out_col if c == ids_col else c for c in encoded.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, ends = token_bytes(data)
        for batch in batches:
            lists = batch.column(place)
            ids, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
            texts: list[bytes | None] = []
            for a, b in runs(bounds, 1 << 16):
                out, done = join_tokens(ids[bounds[a] : bounds[b]], flat, ends)
                done = np.append(0, done)[bounds[a : b + 1] - bounds[a]]
                whole = out.tobytes()
                texts += [whole[i:j] for i, j in zip(done, done[1:])]
            texts = [t if there else None for t, there in zip(texts, lists.is_valid().to_pylist())]
            columns = [pa.array(texts, pa.binary()) if k == place else c for k, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names)

    fields = ", ".join(f"`{n}` {'binary' if c == ids_col else encoded.schema[c].dataType.simpleString()}" for n, c in zip(names, encoded.columns))
    return encoded.mapInArrow(run, fields)
