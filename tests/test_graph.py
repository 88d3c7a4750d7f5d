from glucoflow.operators.graph import connected_components


def _components(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    return {r.node: r.component for r in connected_components(df).collect()}


def test_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(1000)]
    assert set(_components(spark, chain).values()) == {0}


def test_hubs_loops_repeats_and_nulls(spark):
    edges = [(9, i) for i in range(20, 60)] + [(7, 3), (3, 7), (7, 3), (5, 5), (None, 4), (60, 59), (8, None)]
    got = _components(spark, edges)
    assert {got[i] for i in [9, *range(20, 61)]} == {9}
    assert (got[7], got[3], got[5]) == (3, 3, 5)
    assert 4 not in got and 8 not in got


def test_no_edges(spark):
    assert _components(spark, []) == {}
