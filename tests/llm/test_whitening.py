import numpy as np
import pytest
from pyspark.sql import functions as F

from aerostar.llm.whitening import count_above, fit_whitening, identity_error, leading_eigenvectors, whiten


def symmetric(values, seed=1):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("values", [
    np.linspace(1, 5, 20), 2.0 ** -np.arange(30), [3, 3, 3, 1, 1, 0.5], [5, 5 + 1e-9, 1, 0, 0], [1e6] + [1e-3] * 9, [7]])
def test_leading_eigenvectors(values):
    matrix = symmetric(np.array(values, dtype=float))
    found, vectors = leading_eigenvectors(matrix, 8)
    expected = np.sort(np.linalg.eigvalsh(matrix))[::-1][:8]
    expected = expected[expected > 1e-12 * expected[0]]
    np.testing.assert_allclose(found, expected, rtol=1e-9, atol=1e-12 * expected[0])
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-12 * expected[0])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-5)


def test_counts_of_eigenvalues():
    matrix = np.array([[0.0, 2, 0], [2, 0, 0], [0, 0, 1]])
    assert [count_above(matrix, x) for x in (-3, -1, 0.5, 1.5, 3)] == [3, 2, 2, 1, 0]
    assert count_above(np.zeros((3, 3)), 0) == 0


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12)) + 50
    rows = [(i, x.tolist(), "extra") for i, x in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [1.0, None] * 6, "x"), (902, [float("nan")] * 12, "x"), (903, [float("inf")] * 12, None), (904, [], "x")]
    table = spark.createDataFrame(rows + rows[:20] + odd, "id long, v array<double>, n string")
    fitted = fit_whitening(table, "v", 5)
    result = whiten(table, "v", fitted)
    assert fitted.n == 420 and identity_error(result, "whitened", fitted) < 1e-9
    every = np.concatenate([vectors, vectors[:20]])
    spread = np.cov(every.T, bias=True)
    values, directions = np.linalg.eigh(spread)
    expected = ((every - every.mean(axis=0)) @ directions[:, ::-1] / np.sqrt(values[::-1]))[:, :5]
    found = sorted((r.id, r.n, r.whitened) for r in result.collect())
    assert len(found) == 420 and {r[1] for r in found} == {"extra"}
    expected = expected[np.argsort([r[0] for r in rows + rows[:20]], kind="stable")]
    np.testing.assert_allclose(np.abs([r[2] for r in found]), np.abs(expected), atol=1e-8)
    np.testing.assert_allclose(fitted.explained, values[::-1][:5] / values.sum())


def test_vectors_without_spread_and_without_rows(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "id long, v array<double>")
    fitted = fit_whitening(table, "v")
    assert [r.whitened for r in whiten(table, "v", fitted).collect()] == [[], []]
    assert fit_whitening(table.filter(F.lit(False)), "v") is None
    with pytest.raises(ValueError, match="1 and of 2 numbers"):
        fit_whitening(spark.createDataFrame([([1.0],), ([1.0, 2.0],)], "v array<double>"), "v")
