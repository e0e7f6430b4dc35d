"""Whitened coordinates against the singular vectors of the centred rows."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlens.llm.whitening import whitened

VECTORS = "vec_id long, x array<long>, component string"


def frame(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [int(c) for c in v], "clash") for i, v in rows], VECTORS)


def check(spark, x: np.ndarray, rank: int) -> None:
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    _, spread, axes = np.linalg.svd(distinct - sums / n)
    values, axes = np.append(spread, np.zeros(x.shape[1])) ** 2 / n, axes.T
    found = whitened(frame(spark, enumerate(x)), 4).orderBy("vec_id", "component").collect()
    many = min(4, x.shape[1])
    assert [(r.vec_id, r.component) for r in found] == [(i, c + 1) for i in range(len(x)) for c in range(many)]
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-6
    assert [int(r.deviation) for r in found[::many]] == [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums)) for row in x]
    for c in range(many):
        own = found[c::many]
        assert own[0].explained == pytest.approx(values[c] / values.sum() if c < rank else 0.0, rel=1e-6, abs=1e-12)
        if c >= rank:
            assert all(r.whitened is None for r in own)
            continue
        want, got = (x - sums / n) @ axes[:, c] / np.sqrt(values[c]), np.array([r.whitened for r in own])
        assert np.allclose(got * np.sign(got @ want), want, atol=1e-6)


def test_equals_singular_vectors(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(300, 6)) * [900, 500, 300, 100, 40, 10]).astype(int)
    check(spark, np.vstack([x, np.repeat(x[:1], 200, axis=0)]), 6)


def test_nearly_and_fully_dependent_dimensions(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(200, 3)) * [10**7, 10**6, 1000]).astype(int)
    check(spark, np.column_stack([x, x[:, 0] + rng.integers(0, 2, 200)]), 4)
    check(spark, np.column_stack([x[:, :2], x[:, 0] - x[:, 1], np.full(200, 7)]), 2)


def test_large_numbers_stay_exact(spark):
    check(spark, np.array([[3 * 10**9, 1], [5, -(10**9)], [10**9, 10**9], [0, 0]]), 2)


def test_odd_rows(spark):
    assert whitened(frame(spark, [])).count() == 0
    assert whitened(frame(spark, [(1, None), (2, [])])).count() == 0
    alone = whitened(frame(spark, [(1, [4, 5]), (1, [4, 5]), (2, None), (3, [1])]).filter("vec_id != 3")).collect()
    assert [(r.vec_id, r.n, int(r.deviation), r.whitened) for r in alone] == [(1, 1, 0, None)] * 4
    assert {r.vec_id for r in whitened(frame(spark, [(1, [4, 5]), (2, [6, 7]), (3, [1])])).collect()} == {1, 2}
