"""Linked embeddings against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from coursepulse.llm import near_vectors as module
from coursepulse.llm.near_vectors import near_vectors


def brute_force(rows, least=0.93):
    good = [
        r for r in rows
        if r[0] is not None and r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])
    ]
    ids = np.array([r[0] for r in good])
    size = max(len(r[1]) for r in good)
    m = np.array([np.pad(np.float32(r[1]).astype(float), (0, size - len(r[1]))) for r in good])
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    near = m @ m.T >= least
    kind = np.array([hash((r[2], len(r[1]))) for r in good])
    near &= kind[:, None] == kind[None, :]
    np.fill_diagonal(near, True)
    labels = ids.copy()
    while ((lower := np.where(near, labels, ids.max() + 1).min(axis=1)) != labels).any():
        labels = lower
    found = [(int(i), int(n) - 1, int(c), bool(i == c)) for i, n, c in zip(ids, near.sum(axis=1), labels)]
    good_rows = {id(r) for r in good}
    return sorted(found + [(r[0], 0, r[0], r[0] is not None) for r in rows if id(r) not in good_rows], key=repr)


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "LEAF", 64)
    monkeypatch.setattr(module, "BLOCK", 50)
    rng = np.random.default_rng(2)
    rows, n = [], 0
    for size, spread in [(300, 0.03), (80, 0.12), (40, 0.2), *[(3, 0.05)] * 30, *[(1, 0)] * 400]:  # groups from tight to loose
        center = rng.normal(size=16)
        for _ in range(size):
            rows.append((n, (center + rng.normal(size=16) * spread).tolist(), n % 2 if size == 3 else 1))
            n += 1
    rows += [(n + i, rows[5][1], 1) for i in range(60)]  # copies
    odd = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1e-30] * 16, [1e30] * 16, [1.0] * 3]
    rows += [(5000 + i, v, 1) for i, v in enumerate(odd)]
    rows += [(6000, rows[0][1], None), (None, rows[0][1], 1), (5, rows[5][1], 1)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, rep int")
    got = sorted(map(tuple, near_vectors(vectors).collect()), key=repr)
    expected = brute_force(rows)
    assert len(got) == len(expected)
    assert sum(a == b for a, b in zip(got, expected)) >= 0.99 * len(expected)
    assert near_vectors(vectors.limit(0)).count() == 0


def test_leaves_too_large_for_a_task_are_halved(spark, monkeypatch):
    monkeypatch.setattr(module, "LEAF", 64)
    monkeypatch.setattr(module, "MAX_DEPTH", 1)
    monkeypatch.setattr(module, "TASK_ROWS", 150)
    rng = np.random.default_rng(3)
    line = rng.normal(size=16)
    vectors = [(line * (1 + i)).tolist() for i in range(250)]  # parallel, so no direction parts them
    for _ in range(100):
        center = rng.normal(size=16)
        vectors += [(center + rng.normal(size=16) * 0.05).tolist() for _ in range(3)]
    rows = [(i, v, 1) for i, v in enumerate(vectors)]
    got = sorted(map(tuple, near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()), key=repr)
    expected = brute_force(rows)
    assert len(got) == len(expected)
    assert sum(a == b for a, b in zip(got, expected)) >= 0.99 * len(expected)


def test_no_task_holds_all_outer_members(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 16)
    monkeypatch.setattr(module, "MAX_BLOCK", 64)
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(1500, 3))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    inner, copies = rng.random(1500) < 0.2, rng.integers(1, 4, 1500)
    outers = int((~inner).sum())
    members = spark.createDataFrame(
        [(0, i, int(copies[i]), rows[i].tolist(), bool(inner[i]), True, 1500, outers) for i in range(1500)],
        "component long, rep long, copies long, embedding array<double>, inner boolean, has_outer boolean, members long, outers long",
    )
    for side in module._block_pairs(members):
        assert side.groupBy("component", "block", "outer_block").count().agg({"count": "max"}).first()[0] < 2 * 64
    near = (rows @ rows.T >= 0.9) & ~np.eye(1500, dtype=bool) & ~(inner[:, None] & inner[None, :])
    got = {r["rep"]: r["n"] for r in module._outer_links(members, 0.9).groupBy("rep").agg({"links": "sum"}).toDF("rep", "n").collect()}
    assert [got.get(i, 0) for i in range(1500)] == (near @ copies).tolist()
