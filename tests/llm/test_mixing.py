import pytest

from glucoflow.llm import mixing


def _docs(spark):
    rows = [(k, "big", "w " * (k % 7 + 1)) for k in range(600)] + [(1000 + k, f"s{k % 4}", "w w\tw") for k in range(80)]
    rows += [(2000, None, "w " * 50), (2001, None, None), (2002, "empty", ""), (2003, "s1", "w"), (2003, "s1", "w"), (None, "s1", "w w")]
    return spark.createDataFrame([(*r, 0.0) for r in rows], "doc_id long, source string, text string, target double")


def _targets(sizes, weights=(5, 2, 1), budget=1.5):
    """Share the budget by weight, again and again, until no source is above twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    full, left = {}, budget * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] > 2 * sizes[s]]
        if not over:
            return full | share
        full |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2.0 * sizes[s] for s in over)


def test_targets_and_what_is_taken(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_ROWS", 64)
    docs = _docs(spark)
    source = {r.doc_id: r.source for r in docs.collect()}
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and rows == mixing.mix_sources(docs.repartition(5)).collect()
    sizes, taken = {}, {}
    for r in rows:
        s = source[r.doc_id]
        sizes[s], taken[s] = sizes.get(s, 0) + r["size"], taken.get(s, 0) + r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    want = _targets(sizes)
    assert all(r.target == pytest.approx(want[source[r.doc_id]]) and r.source_size == sizes[source[r.doc_id]] for r in rows)
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert [r.virtual_finish for r in rows] == sorted(r.virtual_finish for r in rows)


def test_whole_documents_and_empty_tables(spark):
    docs = _docs(spark).where("doc_id < 2000")
    mixed = mixing.repeat_documents(docs)
    assert mixed.columns == docs.columns and mixed.exceptAll(docs.union(docs)).count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mix_sources(docs.where("doc_id = 0").withColumn("text", docs.text.substr(1, 0))).first().taken == 0


def test_any_beginning_of_the_mix_holds_sources_by_weight(spark):
    sizes = {"a": 400, "b": 400, "c": 400}
    rows = [(k, source, "w " * 10) for source, n in sizes.items() for k in range(n)]
    rows = [(i, source, text) for i, (_, source, text) in enumerate(rows)]
    mix = [r.source for r in mixing.repeat_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()]
    for n in (160, 400, 800):
        got = [mix[:n].count(s) / n for s in sizes]
        assert all(abs(g - w) < 0.03 for g, w in zip(got, (5 / 8, 2 / 8, 1 / 8))), (n, got)
    again = mixing.repeat_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).select("doc_id").collect()
    place = {}
    for k, (doc_id,) in enumerate(again):
        place.setdefault(doc_id, []).append(k)
    assert min(b - a for a, b in (p for p in place.values() if len(p) == 2)) > 300
