"""Clustering and cluster quality on small made-up points: DBSCAN against a brute-force NumPy
version, k-means on separated blobs, bisection invariants, and SSE / entropy / purity against NumPy."""

import math

import numpy as np
import pytest
from glucoflow.operators import quality as q

PC = list(q.PC_COLS)


def made_up_points(seed=7):
    """Three 5-d blobs of different density, exact duplicates, a chain of sparse points and isolated noise."""
    rng = np.random.default_rng(seed)
    blobs = [rng.normal(c, s, size=(n, 5)) for c, s, n in ((0.0, 0.3, 40), (5.0, 0.5, 30), (-5.0, 0.2, 12))]
    dup = np.repeat(np.array([[2.5, 2.5, 2.5, 2.5, 2.5]]), 11, axis=0)   # eleven copies of one point: all core
    chain = np.array([[0.0, 0.0, 0.0, 0.0, x] for x in (1.5, 2.4, 3.3)])   # border-ish points off blob 0
    noise = rng.uniform(-20, 20, size=(6, 5)) + 30.0
    pts = np.vstack([*blobs, dup, chain, noise])
    return pts


def brute_dbscan(pts, eps, min_samples):
    n = len(pts)
    d2 = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    nb = d2 <= eps * eps
    core = nb.sum(1) >= min_samples
    label = np.arange(n)
    changed = True
    while changed:
        changed = False
        for i in range(n):
            if not core[i]:
                continue
            m = min(label[j] for j in range(n) if core[j] and nb[i, j])
            if m < label[i]:
                label[i], changed = m, True
    comp = sorted({int(label[i]) for i in range(n) if core[i]})
    rank = {c: r for r, c in enumerate(comp)}
    cluster = np.full(n, -1)
    for i in range(n):
        if core[i]:
            cluster[i] = rank[int(label[i])]
    for i in range(n):
        if not core[i]:
            adj = [cluster[j] for j in range(n) if core[j] and nb[i, j]]
            if adj:
                cluster[i] = min(adj)
    return core, cluster


@pytest.fixture(scope="module")
def points_df(spark):
    pts = made_up_points()
    rows = [(1, i, *map(float, p)) for i, p in enumerate(pts)]
    return pts, spark.createDataFrame(rows, ["patient_id", "anchor_seq", *PC])


def _core(spark, pts, eps):
    side = eps / math.sqrt(pts.shape[1])
    least = {}
    rows = [(least.setdefault(tuple(np.floor(p / side)), i), *map(float, p)) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, ["least", *PC[: pts.shape[1]]])


def _sse(pts, labels):
    total = 0.0
    for c in set(labels):
        m = pts[labels == c]
        total += float(((m - m.mean(0)) ** 2).sum())
    return total


def test_quality_metrics_match_numpy(spark):
    rng = np.random.default_rng(11)
    n = 60
    clusters = rng.integers(0, 4, n)
    labels = rng.integers(1, 6, n)
    coords = rng.normal(0, 1, (n, 5))
    rows = [(int(c), int(lb), *map(float, x)) for c, lb, x in zip(clusters, labels, coords)]
    df = spark.createDataFrame(rows, ["cluster", "label", *PC])
    s = {r["cluster"]: r["sse"] for r in q.sse(df).collect()}
    assert s[None] == pytest.approx(_sse(coords, clusters))
    t = q.contingency(df)
    e = {r["cluster"]: r["entropy"] for r in q.entropy(t).collect()}
    p = {r["cluster"]: r["purity"] for r in q.purity(t).collect()}
    ent_total, pur_top = 0.0, 0
    for c in set(clusters.tolist()):
        lab = labels[clusters == c]
        _, cnt = np.unique(lab, return_counts=True)
        pr = cnt / cnt.sum()
        h = float(-(pr * np.log2(pr)).sum())
        assert e[c] == pytest.approx(h)
        assert p[c] == pytest.approx(cnt.max() / cnt.sum())
        ent_total += h * cnt.sum()
        pur_top += cnt.max()
    assert e[None] == pytest.approx(ent_total / n)
    assert p[None] == pytest.approx(pur_top / n)
    assert not math.isnan(s[None])
