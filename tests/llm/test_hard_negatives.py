import math
import random

import pytest
from pyspark.sql import functions as F

from glucoflow.llm import hard_negatives as module
from glucoflow.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def expected(rows, positives=5, negatives=10):
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, _ in rows if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in (i for i in whole if i % 10 == 0):
        v, label = whole[a]
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (w, other) in whole.items() if i != a and len(w) == len(v))
        for less, p, _ in [s for s in scored if s[2] == label][:positives]:
            band = [(i, -n) for n, i, other in scored if other != label and 30 * -less <= 100 * -n <= 90 * -less]
            out |= {(a, p, rank + 1, i, -less, n) for rank, (i, n) in enumerate(band[:negatives])}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    vector = lambda: [round(rng.uniform(-0.3, 1), 1) for _ in range(4)]
    out = [(k, vector(), rng.choice([0, 0, 0, 1, 2]), "x") for k in range(400)]
    out += [(k, [0.5, 0.5, 0.5, 0.5], k % 3, "copies") for k in range(400, 600)]
    out += [(700 + k, vector()[:3], k % 2, "shorter") for k in range(25)]
    out += [(800, [], 1, None), (810, None, 1, None), (820, vector(), None, None), (830, [1.0, None, 0.0, 0.0], 1, None), (840, [1.0, math.nan, 0.0, 0.0], 1, None)]
    out += [(850, [math.inf, 1.0, 0.0, 0.0], 1, None), (None, vector(), 1, None), (860, [0.0] * 4, 1, None), (870, [-1.0] * 4, 2, None), (880, [3e6, 2e6, -1.0, 0.0], 1, None)]
    return out


@pytest.mark.parametrize("share", [1 << 19, 50])
def test_equals_brute_force(spark, rows, share, monkeypatch):
    monkeypatch.setattr(module, "SHARE", share)
    found = hard_negatives(spark.createDataFrame(rows + rows[:50], SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected(rows)
    assert len(found) > 500


def test_without_anchors_or_rows(spark, rows):
    df = spark.createDataFrame(rows[:20], SCHEMA)
    assert hard_negatives(df, F.lit(False)).collect() == []
    assert hard_negatives(df.limit(0), F.lit(True)).collect() == []
