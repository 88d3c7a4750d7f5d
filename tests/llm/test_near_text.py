import itertools
import random
import re

import pytest

from glucoflow.llm.near_text import chance_found, near_copies, search_depth


def _shingles(text):
    w = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def _brute_force(rows):
    sets = {i: _shingles(t) for i, t in rows}
    links, root = dict.fromkeys(sets, 0), {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        union = sets[a] | sets[b]
        if union and len(sets[a] & sets[b]) / len(union) >= 0.8:
            links[a] += 1
            links[b] += 1
            x, y = sorted((root[a], root[b]))
            root = {i: x if r == y else r for i, r in root.items()}
    return {i: (root[i], links[i], root[i] == i) for i in sets}


def _rows():
    """Invented texts with copies edited at several rates, exact copies and odd texts."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", " .. ", "one", "One!", "one two", "x " * 3000, "y " * 2000, "É a b c d e", "é A b, c d e"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(20, 300))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 12)):
            texts.append(" ".join(rng.choice(words) if rng.random() < 0.012 else w for w in base))
    return list(enumerate(texts))


def test_matches_brute_force(spark):
    rows = _rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, class_id string, node int")
    got = {r.doc_id: (r.class_id, r.n_links, r.kept) for r in near_copies(docs).collect()}
    want = _brute_force(rows)
    assert got.keys() == want.keys()
    assert sum(v[1] for v in got.values()) >= 0.98 * sum(v[1] for v in want.values())
    assert all(got[i][1] <= want[i][1] for i in want)
    assert sum(got[i][0] == want[i][0] for i in want) >= 0.98 * len(want)
    assert all(got[i] == want[i] for i in range(10))


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = " ".join(f"v{k}" for k in range(30))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (3, text + " z"), (None, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.class_id, r.kept) for r in near_copies(docs).collect()), key=str)
    assert got == [(3, 3, True), (5, 3, False), (5, 3, False), (None, 3, False), (None, None, True)]
    assert near_copies(docs.limit(0)).count() == 0


def test_texts_with_shared_or_missing_ids_keep_their_links(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(40)) for x in "abc")
    rows = [(5, a), (5, b), (7, a + " z"), (6, b + " z"), (None, c), (8, c + " z"), (None, "lone d e f g"), (None, "lone d e f g h"), (None, a + " y")]
    got = sorted(((r.doc_id, r.class_id, r.n_links, r.kept) for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == sorted(
        [(5, 5, 2, True), (5, 5, 1, True), (7, 5, 2, False), (6, 5, 1, False), (None, 8, 1, False), (8, 8, 1, True), (None, None, 0, True), (None, None, 0, True), (None, 5, 2, False)], key=str
    )


def test_a_recall_out_of_reach_is_an_error():
    with pytest.raises(ValueError, match="recall"):
        search_depth(0.2, 0.99)


def _edited(rng, base, changes):
    """The words with some replaced by new ones, far enough apart to change five shingles each."""
    words = list(base)
    for k in range(changes):
        words[7 + 9 * k] = f"new{rng.getrandbits(60)}"
    return " ".join(words)


def test_a_large_group_does_not_hide_pairs_near_the_threshold(spark):
    """Invented texts: many alike, and pairs of similarity 0.80 that have nothing to do with them."""
    rng = random.Random(8)
    same = [f"s{k}" for k in range(300)]
    texts = [_edited(rng, same, 1) for _ in range(400)]
    for p in range(600):
        base = [f"p{p}w{k}" for k in range(184)]
        texts += [" ".join(base), _edited(rng, base, 4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    alone = near_copies(docs).where("doc_id >= 400 AND n_links = 0").count()
    assert alone <= 2 * 600 * 0.02
    assert all(chance_found(t, search_depth(t, 0.99)) >= 0.99 for t in (0.5, 0.8, 0.9))
