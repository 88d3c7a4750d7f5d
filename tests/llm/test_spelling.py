import random

import pytest
from pyspark.sql import functions as F

from glucoflow.llm import spelling
from glucoflow.llm.spelling import near_words, one_edit_apart, variant_forms


def edits(word, letters):
    """All strings one edit from ``word``, made letter by letter."""
    cut = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    return {a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters} | {a + c + b[1:] for a, b in cut if b for c in letters} - {word}


def expected(counts):
    letters = set("".join(counts))
    near = {w: sorted((edits(w, letters) & counts.keys()) - {w}, key=lambda x: (-counts[x], x)) for w in counts}
    form = {w: js[0] if js and counts[js[0]] >= 10 * counts[w] else None for w, js in near.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {w: (form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def found(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(7, 10))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "abababab", "bababababa"]
    for _ in range(3):
        words += [rng.choice(sorted(edits(w, "abcdeé"))) for w in words]
    return {w: 2 * 10 ** rng.randint(0, 4) for w in words if len(w) >= 7}


@pytest.mark.parametrize("part", [1024, 2])
def test_near_words_equal_brute_force(spark, counts, part, monkeypatch):
    monkeypatch.setattr(spelling, "PART", part)
    rows = near_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    want = {w: x for w, x in expected(counts).items() if x[3]}
    assert {r.word: r.n_near for r in rows} == {w: x[3] for w, x in want.items()}
    assert {r.word: (r.form, r.form_n) for r in rows if r.form_n >= 10 * counts[r.word]} == {w: (x[0], x[4]) for w, x in want.items() if x[0]}


def test_forms_and_roots_from_texts(spark):
    # Made-up misspellings: each step of the chain is ten times rarer.
    texts = ["Measurement, " * 300, "measurment " * 30, "measurmnt" + " measurmnt" * 2, "once measuremen", None, "", "sensor sensor", "ÉTALONS étalons Étalons " * 2, "x" * 9000 + " " + "x" * 9000]
    df = variant_forms(spark.createDataFrame([(t, "w") for t in texts], "text string, word string"))
    assert found(df) == expected({"measurement": 300, "measurment": 30, "measurmnt": 3, "Étalons": 4, "étalons": 2, "x" * 9000: 2})
    assert found(df)["measurmnt"][:2] == ("measurment", "measurement")


def test_single_edits():
    assert one_edit_apart("abc", "abd") and one_edit_apart("abc", "ab") and one_edit_apart("bc", "abc") and one_edit_apart("aab", "ab")
    assert not one_edit_apart("abc", "abc") and not one_edit_apart("abc", "acb") and not one_edit_apart("abcd", "ab")


def test_empty_table(spark):
    assert variant_forms(spark.createDataFrame([], "text string")).where(F.lit(True)).collect() == []
