"""Finding secrets: assignments, access keys, long hexadecimal strings, and strings that tokens fit badly.

A vocabulary learned from text spends few tokens on words and many on random characters, so a long
string with few characters a token is probably random. Digests and identifiers are random too but not
secret, so strings in their well-known forms are left to the other rules. Names of several words, such
as constants and paths, cost tokens for their capitals and marks too, so a string must also fit badly when
it is cut into words at marks, digits and changes of case.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from glucoflow.llm.byte_bpe import SPLIT_PATTERN, parse_ranks, read_ranks

#: In the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings that may be random have so many characters or more.
SHORTEST = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
#: Alphabets, numbers, DNA, chains of single letters, MD5 and SHA digests, and UUIDs.
KNOWN = re.compile(r"(abcdefghijklmnopqrstuvwxyz|ABCDEFGHIJKLMNOPQRSTUVWXYZ|0123456789|abcdef|ABCDEF|[_=+/-])+|[ACGT]+|[A-Za-z]([_=+/-][A-Za-z])+[_=+/-]?|[0-9_=+/-]+([eE][+-]?[0-9]+)?|([0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")

JOINTS = "_=+/-"
#: The words of a name: runs of one case, a capital going with the small letters after it, and numbers.
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[A-Z]|[0-9]+")


def find_spans(text: str, tokens: Callable[[str], int], chars_per_token: float = 2.0) -> list[tuple[int, int, int, int]]:
    """Spans ``(start, kind, end, secret_start)`` in order; ``kind`` is a place in ``KINDS``.

    ``tokens`` counts the tokens of a string. A string of 20 characters or more is random if it has
    no well-known form and fewer than ``chars_per_token`` characters a token, whole and cut into words.
    """
    found = [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    taken = sorted((s, e) for s, _, e, _ in found)
    at = 0
    for m in CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        for start, end in _left_over(m.start(), m.end(), taken, at):
            word = text[start:end]
            if start > m.start():
                word = word.lstrip(JOINTS)
            if end < m.end():
                word = word.rstrip(JOINTS)
            if len(word) < SHORTEST or KNOWN.fullmatch(word):
                continue
            parts = PART.findall(word)
            if len(word) < chars_per_token * tokens(word) and sum(map(len, parts)) < chars_per_token * tokens(" " + " ".join(parts).lower()):
                start = text.index(word, start)
                found.append((start, 3, start + len(word), start))
    return sorted(found)


def _left_over(start: int, end: int, taken: list[tuple[int, int]], at: int) -> Iterator[tuple[int, int]]:
    """The parts of a candidate that the spans from ``taken[at]`` on leave; some may be empty."""
    while at < len(taken) and taken[at][0] < end:
        yield start, taken[at][0]
        start, at = max(start, taken[at][1]), at + 1
    yield start, end


def _token_counter(data: bytes) -> Callable[[str], int]:
    import tiktoken

    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(data), special_tokens={})
    return lambda s: len(encoding.encode_ordinary(s))


SPANS = "array<struct<kind: string, start: int, end: int>>"


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: bytes | None = None) -> DataFrame:
    """``(id, spans)`` for every row; places are code points, ends exclusive.

    Spans of one kind don't overlap; those of different kinds may, except that random strings are
    reported only where no other kind is: what those leave of a string is judged by itself. A null or empty text has no spans.
    """
    data = ranks or read_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_counter(data)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[(KINDS[k], s, e) for s, k, e, _ in find_spans(t.as_py() or "", tokens)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], [id_col, "spans"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, spans {SPANS}")


def redact(docs: DataFrame, text_col: str = "text", mask: str = "[secret]", ranks: bytes | None = None) -> DataFrame:
    """The same rows with each secret replaced by ``mask``; an assigned name stays, its value goes.

    Null texts stay null, and texts without secrets stay as they are.
    """
    data = ranks or read_ranks()
    place = docs.columns.index(text_col)

    def masked(text: str | None, tokens) -> str | None:
        parts, at = [], 0
        for _, _, end, start in sorted(find_spans(text, tokens), key=lambda x: x[3]) if text else ():
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_counter(data)
        for batch in batches:
            texts = pa.array([masked(t.as_py(), tokens) for t in batch.column(place)], pa.string())
            yield pa.RecordBatch.from_arrays([texts if k == place else c for k, c in enumerate(batch.columns)], batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
