"""Whitening against a dense eigensolver and exact integer sums."""

from __future__ import annotations

import numpy as np
import pytest

from churnlens.llm.whitening import exact_products, fit_whitening, leading_eigenpairs, on_grid, whiten


def symmetric(values: list[float], seed: int = 0) -> np.ndarray:
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values),) * 2))[0]
    v = q @ np.diag(values) @ q.T
    return (v + v.T) / 2


@pytest.mark.parametrize(
    "values",
    [[3.0], [2.0, 1.0], [5, 5, 5, 4, 4, 3, 1, 1, 0, 0, 0], [1e6, 1, 1e-3, 1e-4], [1 + 1e-13, 1, 0.5], [0.0, 0.0], list(np.linspace(1, 2, 90))],
)
def test_leading_eigenpairs_match_a_dense_solver(values):
    v = symmetric(values)
    found, vectors = leading_eigenpairs(v, 16)
    expected = np.sort(np.linalg.eigvalsh(v))[::-1][: min(16, sum(x > 0 for x in values))]
    assert len(found) == len(expected)
    scale = max(values)
    assert np.allclose(found, expected, rtol=0, atol=1e-13 * scale)
    assert np.allclose(v @ vectors, vectors * found, rtol=0, atol=1e-12 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)


def test_products_of_large_whole_numbers_are_exact():
    rows = np.random.default_rng(1).integers(-(2**46), 2**46, (300, 3))
    assert (exact_products(rows) == rows.astype(object).T @ rows.astype(object)).all()


def test_whitened_rows_have_unit_covariance(spark):
    # Made-up vectors: correlated, some of them repeated, far from the origin, and odd ones.
    rng = np.random.default_rng(2)
    values = rng.standard_normal((400, 5)) @ rng.standard_normal((5, 5)) + 1e6
    values[:, 4] = 7  # no variance in this direction
    rows = [(i, v.tolist(), "old") for i, v in enumerate(values)] + [(i, values[0].tolist(), "old") for i in range(1000, 1200)]
    odd = [None, [], [None] * 5, [float("nan")] * 5, [float("inf")] * 5, [1e300] * 5, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(2000 + i, v, "old") for i, v in enumerate(odd)], "vec_id long, embedding array<double>, component string")
    grid = on_grid(table.repartition(3), steps=8, offset=5)
    fitted, error = fit_whitening(grid, most=3)
    found = whiten(grid, fitted).collect()
    assert fitted.rows == 400 and error < 1e-8 and len(found) == 600 * 3
    exact = (np.floor(values * 8) + 5).astype(np.int64).astype(object)
    sums = exact.sum(axis=0)
    covariance = np.cov((exact - exact[0]).astype(float).T, bias=True)
    assert np.allclose(fitted.variances, np.linalg.eigvalsh(covariance)[::-1][:3]) and np.isclose(fitted.total, np.trace(covariance))
    white = np.zeros((400, 3))
    for row in found:
        original = exact[row["vec_id"] if row["vec_id"] < 1000 else 0]
        assert int(row["deviation"]) == ((400 * original - sums) ** 2).sum()
        if row["vec_id"] < 1000:
            white[row["vec_id"], row["component"] - 1] = row["whitened"]
    assert np.allclose(np.cov(white.T, bias=True), np.eye(3), atol=1e-8)


def test_tables_without_spread_have_no_components(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    for vectors in (table, table.limit(0)):
        grid = on_grid(vectors)
        fitted, error = fit_whitening(grid)
        assert error == 0.0 and whiten(grid, fitted).count() == 0
