import os
import random
import re
from collections import Counter

import numpy as np

from glucoflow.llm import quality_model, quality_rules


def _table(spark, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet"))


def test_model_on_held_out_documents(spark):
    docs, labels = _table(spark, "documents"), _table(spark, "labels")
    weights = quality_model.fit_quality(docs, labels.where("doc_id % 5 <> 0"))
    found = quality_model.score_quality(docs, weights).join(labels.where("doc_id % 5 = 0"), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in found]) > 0.93
    odd = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "a " * 50000, 0), (None, "a", 0)], "doc_id long, text string, score int")
    scores = [r.score for r in quality_model.score_quality(odd, weights).collect()]
    assert scores[0] == scores[1] and all(0 <= s <= 1 for s in scores)
    none = quality_model.fit_quality(docs, labels.limit(0))
    assert {r.score for r in quality_model.score_quality(odd, none).collect()} == {0.5}


def test_long_texts_and_repeated_ids_add_bounded_features(spark):
    at, times = quality_model.count_features(np.repeat(np.arange(50000), 2), 1000)
    assert len(at) == 1000 and set(times) == {2} and (np.diff(at) > 0).all() and at.max() > 40000
    docs = [(1, "good text here"), (2, "BAD $$ text"), (3, None)]
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, 1)], "doc_id long, quality int")
    fit = lambda rows: quality_model.fit_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    assert (fit(docs) == fit(docs * 50 + [(1, "more text that comes later")])).all() and fit(docs).any()


def test_scores_do_not_depend_on_neighbouring_rows(spark):
    weights = np.random.default_rng(5).normal(size=2**quality_model.BITS + 1)
    rows = [(1, "one"), (2, ""), (3, "two words"), (4, None), (5, "three"), (6, "and four more words")]
    score = lambda rows: {r.doc_id: r.score for r in quality_model.score_quality(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), weights).collect()}
    together = score(rows)
    for row in rows:
        assert abs(score([row])[row[0]] - together[row[0]]) < 1e-6


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    times, covered = Counter(runs), set()
    for k, run in enumerate(runs):
        if times[run] > 1:
            covered.update(range(k, k + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_rules_count_like_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", "\n\n", "a\na\n a\n", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 9, "x " * 30000, "é|é # 漢字\x0b\u00a0 <b>"]
    texts += [" ".join(rng.choice("abc\n") for _ in range(rng.randint(1, 300))) for _ in range(60)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, words int")
    for r in quality_rules.judge_quality(docs).collect():
        want = _counts(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0]) and not (r.base_failed and r.kept)


def test_rules_keep_clean_documents_and_drop_most_others(spark):
    found = quality_rules.judge_quality(_table(spark, "documents")).where("NOT base_failed").join(_table(spark, "labels"), "doc_id").collect()
    share = lambda q: np.mean([r.kept for r in found if r.quality == q])
    assert share(1) > 0.99 and share(0) < 0.3
