"""Whitening of small made-up vectors against NumPy on plain integers."""

from __future__ import annotations

import numpy as np
import pytest

from gridlens.llm import whitening


def test_products_are_exact():
    draw = np.random.default_rng(2)
    x = draw.integers(0, 1 << 40, (130, 5))
    x[:, 2] = 7
    x[:, 3] = 0
    sums, scatter = whitening.products(x, np.array([40, 41, 3, 0, 40]))
    plain = x.astype(object)
    assert sums.tolist() == plain.sum(axis=0).tolist()
    assert scatter.tolist() == np.triu((plain.T @ plain).astype(object)).tolist()


def test_whitened_components(spark):
    draw = np.random.default_rng(3)
    v = draw.standard_normal((300, 6)) @ draw.standard_normal((6, 6))
    v[:, 5] = v[:, 0]  # no variance of its own
    v[10] = v[11]
    odd = [(900, None), (901, [float("nan")] * 6), (902, [1.0, None] * 3), (903, [float("inf")] * 6), (904, [1.0]), (905, [])]
    table = spark.createDataFrame([*((i, x.tolist()) for i, x in enumerate(v)), *odd], "vec_id long, embedding array<double>").repartition(3)
    rows = whitening.whiten(table, components=4).collect()
    x = np.floor(64 * v).astype(np.int64) + 1_000_000
    n, away = len(x), len(x) * x - x.sum(axis=0)
    values, axes = np.linalg.eigh((away / n).T @ (away / n) / n)
    assert sorted({r.vec_id for r in rows}) == list(range(n))
    assert {(r.vec_id, int(r.deviation), r.n) for r in rows} == {(i, int(s), n) for i, s in enumerate((away**2).sum(axis=1))}
    for k in range(1, 5):
        mine = np.array([r.whitened for r in sorted(rows, key=lambda r: r.vec_id) if r.component == k])
        plain = away / n @ axes[:, -k] / np.sqrt(values[-k])
        assert min(np.abs(mine - plain).max(), np.abs(mine + plain).max()) < 1e-8
        assert [r.explained for r in rows if r.component == k] == pytest.approx([values[-k] / values.sum()] * n)
    assert all(r.identity_error < 1e-8 for r in rows)


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert {(r.vec_id, int(r.deviation), r.whitened, r.explained) for r in whitening.whiten(same).collect()} == {(1, 0, None, None)}
    assert whitening.whiten(same.limit(0)).count() == 0


def test_far_entries_stay_exact(spark):
    rows = [(0, [1e9, -3.0]), (1, [-1e9, 4.0]), (2, [0.0, 0.5])]
    found = {r.vec_id: int(r.deviation) for r in whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    x = [[int(64 * c) + 1_000_000 for c in v] for _, v in rows]
    sums = [sum(c) for c in zip(*x)]
    assert found == {i: sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}
