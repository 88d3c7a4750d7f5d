import random

import pytest
from pyspark.sql import functions as F

from glucoflow.llm import token_counts
from glucoflow.llm.token_counts import TokenCounts, count_tokens, read_model, vocabulary

ODD = [
    None, "", " ", "   ", "a", " a", "a ", "  a  b  ", "\n", "a\n\nb", "▁a", "a▁ ▁b", "<s>hi</s> <unk> <0x0A>", "x²", "x².", "²³ ¹", "a_b __init__", "naïve café",
    "ﬁ Ａ 中文字符没有空格的文本。再来一句", "日本語のテキスト", "🙂🙂 a🙂b", "éa", "\x00\x01", "don't stop", "3.14159, 1,000", "\t tab\t", "a b", "…—“quoted”", "ᚠᚢ ᚦ",
]


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=read_model())


@pytest.fixture(scope="module")
def counts():
    return TokenCounts(read_model(), *vocabulary(read_model()))


def test_odd_texts_count_as_in_the_library(spark, library):
    rows = [(k, t, "extra") for k, t in enumerate(ODD)] + [(None, "no id", ""), (1, "same id", ""), (1, "same id", "")]
    found = count_tokens(spark.createDataFrame(rows, "doc_id int, text string, n_tokens string")).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.n_bytes, r.n_tokens) for r in found) == sorted(
        (k is None, k, len((t or "").encode()), len(library.encode(t or ""))) for k, t, _ in rows
    )


def test_random_mixtures_count_as_in_the_library(library, counts):
    rng = random.Random(5)
    parts = [t for t in ODD if t] + ["the", " of", "ing", "Wort", ".", ",", " (", ")", "\n", "  ", "0", "é", "ß", "и", "слово", "字"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert counts.count(text) == len(library.encode(text)), text


@pytest.mark.parametrize("text", ["中文字符没有空格的文本" * 300, "a" * 5000, "=" * 3000, " " * 2000 + "x", "ab1" * 2000 + "?!" * 900, "the cat. " * 40_000])
def test_long_pieces_and_texts(library, counts, text):
    assert counts.count(text) == len(library.encode(text))


def test_counts_forgotten_are_counted_again(library, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    counts = TokenCounts(read_model(), *vocabulary(read_model()))
    text = "qwertz uiopasd fghjkly xcvbnmq qwertz uiopasd the"
    assert counts.count(text) == len(library.encode(text))
    assert len(counts) <= len(counts.whole) + 4


def test_most_words_need_no_merging(counts):
    assert {" the", " of", " and", "ing", "."} <= set(counts.whole)
    assert len(counts.whole) > 25_000


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string")).where(F.lit(True)).collect() == []
