"""Exact components against numpy's, on small, odd, repeated and degenerate vectors."""

from decimal import Decimal

import numpy as np
import pytest

from tidepool.llm.queries import embedding_whitening
from tidepool.llm.whitening import (
    SCALE,
    characteristic_polynomial,
    fit_whitening,
    largest_roots,
    polynomials_modulo,
    whiten,
)

SCHEMA = "vec_id long, embedding array<float>, deviation string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], SCHEMA)


def test_polynomial_and_roots(spark):
    repeated = np.diag([7, 7, 3, 0]).astype(object)
    assert characteristic_polynomial(spark, repeated) == [0, -147, 91, -17, 1]
    roots = largest_roots([0, -147, 91, -17, 1], 8)
    assert [round(r, 25) for r in roots] == [Decimal(7), Decimal(7), Decimal(3)]
    rng = np.random.default_rng(1)
    factor = rng.integers(-50, 50, (9, 6))
    matrix = (factor @ factor.T).astype(object)
    polynomial = characteristic_polynomial(spark, matrix)
    assert np.allclose([float(r) for r in largest_roots(polynomial, 9)], np.linalg.eigvalsh(matrix.astype(float))[:2:-1])
    assert polynomials_modulo(matrix, np.array([101, 7])).tolist() == [[c % p for c in polynomial] for p in (101, 7)]


def test_equals_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(1, 3, 12)).astype(np.float32).tolist()
    odd = [None, [1.0, None] + [0.0] * 10, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [], [1.0, 2.0], vectors[0]]
    data = table(spark, vectors + odd)
    fitted = fit_whitening(data)
    assert fitted.n == 301 and fitted.identity_error < 1e-12
    x = np.floor(SCALE * np.array([*vectors, vectors[0]], dtype=np.float64)).astype(np.int64)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(fitted.explained, values[::-1][:8] / values.sum())
    found = {r.vec_id: r for r in whiten(data, fitted).collect()}
    assert sorted(found) == [*range(300), 306]
    got = np.array([found[i].whitened for i in range(300)])
    want = (x[:300] - x.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert found[5].deviation == int(((301 * x[5] - x.sum(axis=0)) ** 2).sum())


def test_equal_variances_and_large_entries(spark):
    corners = [[a * 1e4, b * 1e4, c * 1e4] for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    fitted = fit_whitening(table(spark, corners))
    assert np.allclose(fitted.explained, 1 / 3) and fitted.identity_error < 1e-12


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_nothing_varies(spark, vectors):
    data = table(spark, vectors)
    assert fit_whitening(data) is None and whiten(data, None).count() == 0


def test_rank_below_the_number_of_components(spark):
    fitted = fit_whitening(table(spark, [[float(i), 2.0 * i, 1.0] for i in range(5)]))
    assert fitted.vectors.shape == (3, 1) and np.allclose(fitted.explained, 1)


def test_query_has_a_row_per_vector_and_component(spark, odd_dir):
    rows = embedding_whitening(spark, odd_dir).toPandas()
    assert len(rows) == 8 * rows.vec_id.nunique() == 8 * rows.n.iloc[0] and rows.identity_error.max() < 1e-9
    assert np.allclose(rows.groupby("component").whitened.std(ddof=0), 1)
