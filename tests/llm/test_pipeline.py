"""The whole preparation on a few made-up documents, with odd rows among them."""

import random

import corpus_pipeline

WORDS = {
    "en": "the river and a house with many people who walk along old streets while children play under trees near bridge".split(),
    "de": "der fluss und ein haus mit vielen menschen die durch alte strassen gehen während kinder unter bäumen spielen".split(),
}
SCHEMA = "doc_id long, source string, lang string, text string, n_chars int, kept string"


def _text(seed, lang="en", n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def _rows():
    rows = [(k, f"s{k % 3}", lang, _text(k, lang)) for k, lang in enumerate(["en", "de"] * 40)]
    rows += [(100, "s0", "en", rows[0][3]), (101, "s1", "en", rows[0][3] + " bridge"), rows[2], rows[2]]
    rows += [(None, "s0", "en", _text("a")), (None, None, "en", _text("b")), (None, "s0", None, rows[4][3])]
    rows += [(5, "s2", "de", _text("c", "de")), (200, "s0", "en", None), (201, None, None, ""), (202, "s0", "en", "12 34 !")]
    return [(*r, None if r[3] is None else len(r[3]), "x") for r in rows]


def test_one_document_of_each_class_stays(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    kept = corpus_pipeline.one_of_each_class(spark, docs, "").select("doc_id", "text").collect()
    texts = [r.text for r in kept if r.text]
    assert len(texts) == len(set(texts)) == 80 + 3 + 1
    assert len({r.text for r in kept if r.doc_id is None} - {_rows()[4][3]}) == 2
    assert sum(r.doc_id == 5 for r in kept) == 2
    first = _rows()[0][3]
    assert sum(t.startswith(first) for t in texts) == 1
    assert {r.doc_id for r in kept if not r.text} == {200, 201}


def test_all_stages(spark, tmp_path):
    spark.createDataFrame(_rows(), SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    docs = corpus_pipeline.run(spark, str(tmp_path))
    assert docs.columns == ["doc_id", "source", "n_tokens", "ids"]
    rows = docs.collect()
    assert len({r.doc_id for r in rows}) >= 60 and not {200, 201, 202} & {r.doc_id for r in rows}
    assert all(r.n_tokens == len(r.ids) > 0 for r in rows)


def test_all_stages_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
