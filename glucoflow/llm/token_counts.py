"""Counting the tokens of a subword vocabulary without running its merges on most words.

Texts are cut into words and runs of signs, each with the spaces before it. No string of the vocabulary
crosses such a cut, so the tokens of a text are those of its pieces. Pieces that are one token are found
where the job is planned, by encoding each string of the vocabulary alone; they never need merging.
The model merges only the rest, and a worker remembers their counts for a while.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
#: Letters and digits, or other characters, after any spaces. The vocabulary writes a space as U+2581.
PIECE = re.compile("[ ▁]*(?:[^\\W_²]+|(?:[^\\w ▁]+|[_²])+)|[ ▁]+")
#: Longer texts are cut and counted part by part, and longer pieces are merged so and not remembered.
LONG_TEXT, LONG_PIECE = 1 << 18, 256
#: So many counts a worker remembers beside those of whole tokens, before it starts anew.
REMEMBERED = 300_000


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, by default the one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def _merged(processor, piece: str) -> int:
    """The tokens of one piece.

    The model puts a space before a text but for an empty one. Where that can't stand for a space of the
    piece, a line break leads it, which never joins with other characters.
    """
    return len(processor.encode(piece[1:])) if len(piece) > 1 and piece[0] in " ▁" else len(processor.encode("\n" + piece)) - 2


def vocabulary(model: bytes) -> tuple[list[str], set[str]]:
    """The vocabulary strings that are one token as pieces of a text, and all pairs of neighbouring characters in strings.

    Raises ``ValueError`` for a model whose tokens may cross the cuts: one that changes texts before it
    encodes them or puts no space before them, or with a string that isn't one piece.
    """
    processor = _processor(model)
    strings = [processor.id_to_piece(i) for i in range(processor.vocab_size()) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
    pairs = {s[i : i + 2] for s in strings for i in range(len(s) - 1)}
    if processor.normalize("ﬁ  \n Ａ ") != "▁ﬁ▁▁\n▁Ａ▁" or any("\n" in s or not PIECE.fullmatch(s) for s in strings):
        raise ValueError("tokens of this model may cross the cuts between words and signs")
    return [w for w in (s.replace("▁", " ") for s in strings) if _merged(processor, w) == 1], pairs


class TokenCounts(dict):
    """Token counts by piece, filled in as pieces are met."""

    def __init__(self, model: bytes, whole: list[str], pairs: set[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.processor, self.whole, self.pairs = _processor(model), whole, pairs

    def __missing__(self, piece: str) -> int:
        if len(piece) > LONG_PIECE:
            return self._long(piece)
        if len(self) > REMEMBERED + len(self.whole):
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        count = self[piece] = _merged(self.processor, piece)
        return count

    def _long(self, piece: str) -> int:
        """Merge a long piece in parts, cut between characters that stand side by side in no token."""
        total = at = 0
        while at < len(piece):
            end = at + LONG_PIECE
            while end < len(piece) and piece[end - 1 : end + 1].replace(" ", "▁") in self.pairs:
                end += 1
            total += _merged(self.processor, piece[at:end])
            at = end
        return total

    def count(self, text: str) -> int:
        if not text:
            return 0
        if len(text) <= LONG_TEXT:
            return sum(map(self.__getitem__, PIECE.findall(" " + text)))
        found, total = PIECE.finditer(" " + text), 0
        while part := [m[0] for m in islice(found, LONG_TEXT)]:
            total += sum(map(self.__getitem__, part))
        return total


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: bytes | None = None) -> DataFrame:
    """``(id, n_bytes, n_tokens)`` for every row: the text's length in UTF-8 and its tokens.

    Counts are those of the model's library without begin and end tokens; special tokens spelled out in
    a text are ordinary text. A null or empty text has no bytes and no tokens. Repeated rows, rows
    without an id and rows that share one are counted each.
    """
    data = model or read_model()
    whole, pairs = vocabulary(data)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = TokenCounts(data, whole, pairs)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            tokens = pa.array([counts.count(t.as_py()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pc.binary_length(texts).cast(pa.int64()), tokens], ["id", "n_bytes", "n_tokens"])

    columns = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return columns.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
