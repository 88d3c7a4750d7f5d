import math
import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    from glucoflow.session import local_session

    s = local_session(cores=8, shuffle_partitions=8, app="glucoflow-tests")
    yield s


@pytest.fixture(scope="session")
def duck():
    import duckdb

    con = duckdb.connect()
    d = sf_dir("sf0.01")
    for t in ("clinics", "patients", "uploads", "cgm_rows", "pump_rows", "unscored_windows"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(d, t + '.parquet')}')")
    return con


def bytes_moved(df):
    """Bytes that the shuffles of ``df`` have written, after running it."""
    df.collect()
    nodes, total = [df._jdf.queryExecution().executedPlan().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            total += node.metrics().apply("dataSize").value()
        nodes += [node.children().apply(k) for k in range(node.children().size())]
    return total


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df):
    cols = df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr), cols


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    got = rel.fetchall()
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in got), key=repr)


def assert_same_rows(spark_df, con, sql):
    left, cols = rows_of_spark(spark_df)
    right = rows_of_duck(con, sql, cols)
    assert len(left) == len(right), (len(left), len(right))
    diff = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diff, diff[:5]
