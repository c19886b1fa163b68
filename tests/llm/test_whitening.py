"""Whitened vectors against exact arithmetic and plain numpy.  The vectors are made up for the tests."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from catalog_features.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def frame(spark, vectors: list):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_components_equal_exact_arithmetic(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 40)) * np.linspace(0.1, 3, 40)).astype(np.float32)
    odd = [None, [], [1.0], [None] * 40, [float("nan")] * 40, [float("inf")] * 40, [1e30] * 40]
    rows = whitening.component_rows(frame(spark, vectors.tolist() + odd + [vectors[0].tolist()])).toPandas()
    points = np.floor(64 * np.vstack([vectors, vectors[:1]]).astype(np.float64)).astype(np.int64) + 1_000_000
    n, sums = len(points), points.sum(axis=0)
    assert set(rows["n"]) == {n} and len(rows) == n * 32 and set(rows["component"]) == set(range(1, 33))
    deviations = ((n * points - sums) ** 2).sum(axis=1)
    assert [rows["deviation"][rows["vec_id"] == i].unique().tolist() for i in range(300)] == [[d] for d in deviations[:300]]
    exact = [[sum(Fraction(int(a), n) for a in (points[:, i] - sums[i] // n) * (points[:, j] - sums[j] // n))
              - Fraction(int(sums[i] % n), n) * Fraction(int(sums[j] % n), n) for j in range(40)] for i in range(40)]
    covariance = np.array([[float(x) for x in row] for row in exact])
    values, axes = np.linalg.eigh(covariance)
    expected = ((points - sums / n) @ axes[:, ::-1][:, :32] / np.sqrt(values[::-1][:32]))[:300]
    found = rows[rows["vec_id"] < 300].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.abs(found) - np.abs(expected)).max() < 1e-8
    assert rows.groupby("component")["explained"].first().tolist() == pytest.approx((values[::-1] / values.sum())[:32].tolist(), rel=1e-10)
    assert rows["identity_error"].nunique() == 1 and rows["identity_error"].max() < 1e-10


def test_clustered_eigenvalues_are_refined():
    rng = np.random.default_rng(1)
    for values in ([3] * 5 + [2 + i * 1e-9 for i in range(10)] + [i * 0.03 for i in range(1, 26)], [1] * 20, [0] * 3, [5, 1e-9, 0], [7]):
        axes = np.linalg.qr(rng.normal(size=(len(values),) * 2))[0]
        matrix = (axes * np.array(values, float)) @ axes.T
        matrix = ((matrix + matrix.T) / 2).astype(np.longdouble)
        found, vectors = whitening.refined_eigenvectors(matrix)
        assert np.abs(found - sorted(values, reverse=True)).max() < 1e-13
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14


def test_large_entries_are_exact():
    points = np.array([[2 ** 40, -3], [2 ** 40 + 1, 5]])
    assert whitening.exact_products(points).tolist() == [[2 ** 80 + (2 ** 40 + 1) ** 2, 2 ** 41 + 5], [2 ** 41 + 5, 34]]


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_vectors_without_spread_have_no_components(spark, vectors):
    assert whitening.component_rows(frame(spark, vectors)).count() == 0


def test_directions_without_spread_are_left_out(spark):
    rows = whitening.component_rows(frame(spark, [[0.0, 1.0], [4.0, 1.0], [8.0, 1.0]])).collect()
    assert sorted(round(abs(r["whitened"]), 6) for r in rows) == [0.0, 1.224745, 1.224745]
