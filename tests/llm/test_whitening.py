"""Whitening against numpy's own decomposition, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from paddock.llm import whitening


def table(spark, vectors: list, first: int = 0):
    return spark.createDataFrame([(n + first, v, 1.0) for n, v in enumerate(vectors)],
                                 "vec_id long, embedding array<float>, n double")


def test_polynomial_roots_and_components_are_exact(spark):
    # A rotation of whole-number roots, one of them three times and one zero.
    basis = np.array([[1, 1, 1, 1, 0, 0], [1, -1, 1, -1, 0, 0], [1, 1, -1, -1, 0, 0],
                      [1, -1, -1, 1, 0, 0], [0, 0, 0, 0, 2, 0], [0, 0, 0, 0, 0, 2]])
    roots = [28, 12, 12, 12, 4, 0]
    matrix = (basis.T @ np.diag(roots) @ basis // 4).astype(object)
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [round(c) for c in np.poly(roots)[::-1]]
    found, rows = whitening.components_of(spark, matrix, 16)
    assert found.tolist() == roots[:5]
    assert np.abs(rows @ rows.T - np.eye(5)).max() < 1e-15
    assert np.abs(rows @ matrix.astype(float) - found[:, None] * rows).max() < 1e-13


def test_whitening_matches_numpy(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(400, 20)) @ draw.normal(size=(20, 20))).astype("f4").tolist()
    odd = [None, [None] * 20, [math.nan] * 20, [math.inf] * 20, [1.0] * 3, [], [1e30] * 20]
    rows = whitening.whiten(table(spark, vectors + vectors[:1] * 90 + odd).repartition(5)).collect()
    x = np.floor(64 * np.array(vectors + vectors[:1] * 90, float))
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    plain = (x - mean) @ directions[:, :16] / np.sqrt(values[:16])
    found = np.zeros(plain.shape)
    assert len(rows) == 490 * 16
    whole = x.astype(int)
    far = ((n * whole - fit.astype(int).sum(axis=0)) ** 2).sum(axis=1)
    for row in rows:
        found[row.vec_id, row.component - 1] = row.whitened
        assert (row.n, row.deviation) == (n, far[row.vec_id])
        assert row.explained == pytest.approx(values[row.component - 1] / values.sum())
        assert row.identity_error < 1e-10
    found *= np.sign((found * plain).sum(axis=0))
    assert np.abs(found - plain).max() < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    assert whitening.whiten(table(spark, [])).collect() == []
    assert whitening.whiten(table(spark, [[1.0, 2.0]] * 3 + [None])).collect() == []
    line = whitening.whiten(table(spark, [[1.0, 2.0], [3.0, 2.0]])).collect()
    assert sorted((row.vec_id, row.component, abs(row.whitened)) for row in line) == [
        (0, 1, 1.0), (1, 1, 1.0)]
