import itertools

import numpy as np

from glucoflow.llm import near_vectors as nv


def _rows():
    """Invented vectors: clusters around a few directions, copies, scaled copies and odd rows."""
    rng = np.random.default_rng(2)
    out = []
    for c in range(12):
        centre = rng.normal(size=8)
        out += [(centre + rng.normal(size=8) * s, c % 3) for s in (0, 0, 0.1, 0.2, 0.3, 0.3, 0.4)]
        out.append((centre * 5, c % 3))
    odd = [(None, 1), ([], 1), ([0.0] * 8, 1), ([1.0, float("nan")] * 4, 1), ([1.0, float("inf")] * 4, 1), ([1.0, None] * 4, 1), (out[0][0], None), ([1.0, 2.0], 1), ([2.0, 4.0], 1), ([1e300] * 8, 2), ([1e-300] * 8, 2)]
    return [(i, None if v is None else [None if x is None else float(x) for x in v], y) for i, (v, y) in enumerate([*out, *odd])]


def _brute_force(rows):
    def unit(v):
        if not v or None in v or not np.isfinite(v).all() or not any(v):
            return None
        v = np.array(v) / np.abs(v).max()
        return v / np.linalg.norm(v)

    units, links, root = {i: unit(v) for i, v, _ in rows}, {i: 0 for i, *_ in rows}, {i: i for i, *_ in rows}
    for (a, _, x), (b, _, y) in itertools.combinations(rows, 2):
        u, v = units[a], units[b]
        if x == y is not None and u is not None and v is not None and len(u) == len(v) and u @ v >= 0.93:
            links[a] += 1
            links[b] += 1
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (links[i], root[i], root[i] == i) for i in links}


def test_matches_brute_force_whatever_the_blocks(spark, monkeypatch):
    rows = _rows()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for block in (2048, 5):
        monkeypatch.setattr(nv, "BLOCK", block)
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in nv.near_vectors(df).collect()}
        assert got == _brute_force(rows)
    assert nv.near_vectors(df.limit(0)).count() == 0
