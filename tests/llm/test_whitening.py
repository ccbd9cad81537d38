"""Whitened vectors against a dense eigendecomposition and exact integer arithmetic."""

from __future__ import annotations

import numpy as np
import pytest

from cellarlake.llm.whitening import leading_components, whiten_vectors


@pytest.mark.parametrize("dimension", [1, 3, 20, 300])
def test_components_equal_the_dense_ones(dimension):
    random = np.random.default_rng(dimension)
    rows = random.normal(size=(2000, dimension)) * np.linspace(3, 0.1, dimension)
    matrix = rows.T @ rows / len(rows)
    wanted = min(4, dimension)
    values, vectors = leading_components(lambda x: matrix @ x, dimension, wanted)
    dense, theirs = np.linalg.eigh(matrix)
    assert np.allclose(values, dense[::-1][:wanted], rtol=1e-13)
    assert np.allclose(np.abs(vectors), np.abs(theirs[:, ::-1][:, :wanted]), atol=1e-10)


def test_rows_are_whitened(spark):
    random = np.random.default_rng(2)
    vectors = (random.normal(size=(400, 6)) * [3, 2, 1.5, 1, 0.5, 0.2]).astype(np.float32).tolist()
    # Made up for the test: copies, unusable vectors, and one of another length.
    given = vectors + vectors[:50] + [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [], [1.0, 2.0]]
    rows = [(i if i != 7 else None, v, i) for i, v in enumerate(given)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, n int").repartition(3)
    found = whiten_vectors(frame).collect()
    x = np.floor(256 * np.array(vectors)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    white = (x - sums / n) @ axes[:, :4] / np.sqrt(values[:4])
    own = {(r.vec_id if r.vec_id is not None else 7, r.component): r for r in found if r.n == n}
    assert len(own) == 450 * 4 and len(found) == 450 * 4 + 2
    sign = np.sign([own[0, k + 1].whitened * white[0, k] for k in range(4)])
    for (i, k), r in own.items():
        assert r.deviation == sum(int(v) ** 2 for v in n * x[i % 400] - sums)
        assert abs(r.whitened - sign[k - 1] * white[i % 400, k - 1]) < 1e-9
        assert abs(r.explained / (values[k - 1] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9
    alone = [r for r in found if r.n == 1]
    assert [(r.vec_id, r.deviation, r.whitened, r.explained) for r in alone] == [(455, 0, None, 0.0)] * 2


def test_no_vectors_and_huge_entries(spark):
    frame = spark.createDataFrame([(1, [1e15, 0.0]), (2, [-1e15, 1.0]), (3, [0.0, 5.0])], "vec_id int, embedding array<double>")
    rows = whiten_vectors(frame).collect()
    assert len(rows) == 6 and all(r.deviation is None for r in rows if r.vec_id < 3)
    assert whiten_vectors(frame.limit(0)).collect() == []
