"""Vector search and whitening against direct computation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quantfold.llm import kd_search, vectors, whitening

SCHEMA = "vec_id bigint, embedding array<float>, vector string, label int"


def table(spark, rows):
    """Embeddings with a column that clashes with one the operators use."""
    return spark.createDataFrame([(i, x, "other", 0) for i, x in rows], SCHEMA)


def sample(count, length, seed=0):
    """Made-up vectors in clusters, with ties, copies and rows that take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, length))
    points = (centres[rng.integers(5, size=count)] + rng.normal(size=(count, length)) / 3).round(1)
    rows = [(k, [float(x) for x in p]) for k, p in enumerate(points)]
    odd = [(count, None), (count + 1, [None] * length), (count + 2, [math.nan] * length),
           (count + 3, [math.inf] + [0.0] * (length - 1)), (count + 4, []), (count + 5, [1.0])]
    return rows + rows[-1:], odd


def best(rows, queries, k):
    """What comparing every query with every row finds."""
    out = []
    for q, x in queries:
        found = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != q)
        out += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(found[:k])]
    return sorted(out)


def integers(rows, scale):
    return [(i, [math.floor(float(np.float32(v)) * scale) for v in x]) for i, x in rows]


@pytest.mark.parametrize("length", [3, 20])
def test_search_finds_what_comparing_all_finds(spark, monkeypatch, length):
    monkeypatch.setattr(kd_search, "SHARD", 150)  # several trees and blocks
    monkeypatch.setattr(kd_search, "BLOCK", 30)
    rows, odd = sample(700, length)
    found, size, count = vectors.whole_vectors(table(spark, rows + odd), scale=64)
    assert (size, count) == (length, len(rows))
    got = kd_search.top_products(found, found.filter("vec_id % 7 = 0"), size, k=12)
    whole = integers(rows, 64)
    assert sorted(map(tuple, got.collect())) == best(whole, [r for r in whole if r[0] % 7 == 0], 12)


def test_search_in_small_tables(spark):
    def found(rows):
        whole, size, _ = vectors.whole_vectors(table(spark, rows), scale=1)
        return sorted(map(tuple, kd_search.top_products(whole, whole, size, k=5).collect()))

    assert found([]) == found([(1, [1.0, 2.0])]) == found([(1, None)]) == []
    assert found([(1, [1.0, 2.0]), (2, [3.0, 0.0]), (None, [9.0, 9.0])]) == [(1, 1, 2, 3), (2, 1, 1, 3)]
    # Equal vectors tie, and the smallest ids win.
    assert found([(k, [1.0]) for k in range(9)])[:5] == [(0, r, r, 1) for r in range(1, 6)]


def test_trees_skip_what_cannot_win():
    points = np.random.default_rng(1).integers(-100, 100, (4000, 2))
    tree = kd_search.build(np.arange(4000), points, leaf=16)
    cuts = kd_search.leaf_cuts(4000, 256)
    for leaf, (start, end) in enumerate(zip(cuts, cuts[1:])):
        own = tree.points[start:end]
        assert (own.min(axis=0) == tree.low[255 + leaf]).all() and (own.max(axis=0) == tree.high[255 + leaf]).all()
    seen = []

    class Counting(kd_search.Best):
        def offer(self, rows, ids, scores):
            seen.append(len(ids))
            super().offer(rows, ids, scores)

    asked = Counting(np.array([-1]), np.array([[3.0, 4.0]]), 5)
    kd_search.search(tree, asked)
    assert asked.scores[0].tolist() == sorted(points @ [3, 4])[:-6:-1]
    assert sum(seen) < 400


def test_whitening_matches_direct_decomposition(spark):
    rows, odd = sample(900, 12, seed=2)
    found, size, n = vectors.whole_vectors(table(spark, rows + odd), scale=1024, offset=100_000)
    got = whitening.whiten(found, size, n).collect()
    x = np.array([v for _, v in integers(rows, 1024)]) + 100_000
    sums = x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - sums / n) @ axes / np.sqrt(values)
    ids = [i for i, _ in rows]
    assert len(got) == 8 * n and {r.n for r in got} == {n}
    result = np.zeros((n, 8))
    for row in got:
        at = ids.index(row.vec_id)
        result[at, row.component - 1] = row.whitened
        assert row.deviation == sum(int(v) ** 2 for v in n * x[at] - sums)
        assert row.explained == pytest.approx(values[row.component - 1] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9
    result[-1] = result[ids.index(ids[-1])]  # the repeated row
    for k in range(8):
        assert np.allclose(result[:, k], np.sign(result[0, k] * want[0, k]) * want[:, k], atol=1e-8)


def test_whitening_without_spread(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]):
        found, size, n = vectors.whole_vectors(table(spark, rows), scale=1024)
        assert whitening.whiten(found, size, n).collect() == []
    found, size, n = vectors.whole_vectors(table(spark, [(1, [0.0, 2.0]), (2, [1.0, 2.0])]), scale=1024)
    got = whitening.whiten(found, size, n).collect()
    assert sorted(abs(r.whitened) for r in got) == pytest.approx([1, 1]) and {r.component for r in got} == {1}


@pytest.mark.parametrize("values", [[5, 5, 5, 1], [9, 9 - 1e-9, 3, 3, 3, 0, 0], [1], [2, 0], [7] * 30])
def test_components_of_clustered_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values),) * 2))[0]
    table_ = turn @ np.diag(values) @ turn.T
    found, axes = whitening.leading_components((table_ + table_.T) / 2, 8)
    want = [v for v in sorted(values, reverse=True)[:8] if v]
    assert np.allclose(found, want, atol=1e-12)
    assert np.allclose(axes.T @ axes, np.eye(len(want)), atol=1e-12)
    assert np.allclose(table_ @ axes, axes * found, atol=1e-8)
