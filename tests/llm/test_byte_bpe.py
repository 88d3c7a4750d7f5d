import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from glucoflow.llm import byte_bpe

ODD = [None, "", " ", "a  b", "x\n \ny", "don't  they'll\t\n", "<|endoftext|>", "日本語 and 👩‍👩‍👧 é", "a" * 3000, "\u0085 a  b", "-\x1c\x1d - a\x1fb"]


@pytest.fixture(scope="module")
def reference():
    ranks = byte_bpe.parse_ranks(byte_bpe.read_ranks())
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_same_ids_as_tiktoken_on_random_text(reference):
    rng = random.Random(5)
    parts = ["ab", "a-= ", "\n\t  x", "éèà ça", "0123 ", "ааб в", "漢字かな ", "-*#", "'s 're", "\u0085 　a", "😀👍🏽a ", "\x1c\x1f a", "aaaa", "----"]
    texts = ["".join(rng.choice(rng.choice(parts)) for _ in range(rng.randint(1, 40))) for _ in range(8000)]
    ids = byte_bpe.Encoder(byte_bpe.read_ranks())(texts)
    assert [list(memoryview(x).cast("i")) for x in ids] == [reference.encode_ordinary(t) for t in texts]


def test_text_without_spaces_is_not_remembered(reference):
    """Made-up runs of characters, each met once."""
    encode, rng = byte_bpe.Encoder(byte_bpe.read_ranks()), random.Random(2)
    for _ in range(5):
        texts = ["".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(200)) for _ in range(20)] + ["short words"] * 2
        assert [list(memoryview(x).cast("i")) for x in encode(texts)] == [reference.encode_ordinary(t) for t in texts]
    assert set(encode.chunks) == {"short", " words"}


def test_round_trip_with_offsets(spark, reference):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").withColumn("ids", F.lit("clash"))
    encoded = byte_bpe.encode(docs)
    table = byte_bpe.parse_ranks(byte_bpe.read_ranks())
    raw = {rank: token for token, rank in table.items()}
    for r in encoded.collect():
        text = ODD[r.doc_id] or ""
        assert r.ids == reference.encode_ordinary(text)
        done = 0
        for token, start in zip(r.ids, r.starts):
            whole = text.encode()[:done].decode(errors="ignore")
            inside = len(whole.encode()) < done
            assert start == (-1 - len(whole) if inside else len(whole))
            done += len(raw[token])
    back = {r.doc_id: bytes(r.decoded).decode() for r in byte_bpe.decode(encoded).collect()}
    assert back == {i: t or "" for i, t in enumerate(ODD)}


def test_whole_table_agrees(spark, reference):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert all(r.ids == reference.encode_ordinary(texts[r.doc_id]) for r in byte_bpe.encode(docs).collect())
    assert byte_bpe.encode(docs.limit(0)).count() == 0
