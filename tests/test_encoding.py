"""Category index, one-hot vectors and PCA properties."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import PCA

from catalog_features.operators import encoding


def categories(spark, counts: dict):
    rows = [(f"P{c}{i}", c) for c, n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, "asin string, category string")


def test_index_ties_and_null_slot(spark):
    df = categories(spark, {"b": 2, "a": 2, "c": 3, None: 1})
    index = {r["category_index"]: (r["category"], r["rows"])
             for r in encoding.category_index(df).collect()}
    assert index == {0: ("c", 3), 1: ("a", 2), 2: ("b", 2), 3: (None, 1)}


def test_one_hot_drops_the_null_slot(spark):
    df = categories(spark, {"b": 2, "a": 1, None: 1})
    fitted = encoding.fit_encoding(df)
    rows = {r["category"]: r["one_hot"] for r in fitted.transform(df).collect()}
    assert rows == {"b": [1.0, 0.0], "a": [0.0, 1.0], None: [0.0, 0.0]}
    vec = fitted.with_vector(fitted.transform(df)).select("category", "one_hot_vec").collect()
    assert {r["category"]: list(r["one_hot_vec"].toArray()) for r in vec} == rows


@pytest.mark.parametrize("counts", [
    {f"c{i:02d}": 5 + 3 * i for i in range(18)} | {None: 7},
    {f"c{i:02d}": 5 + i // 4 for i in range(30)},  # shares that several categories have
    {f"c{i:02d}": 2 for i in range(15)},
    {f"c{i:02d}": 1 for i in range(20)} | {"big": 500, None: 3},
])
def test_components_match_share_covariance(spark, counts):
    df = categories(spark, counts)
    fitted = encoding.fit_components(encoding.category_index(df))
    rows = sorted(fitted.projections().where("category IS NOT NULL").collect(), key=lambda r: r["category_index"])
    axes = np.array([r["category_pca"] for r in rows])
    assert np.allclose(axes.T @ axes, np.eye(15), atol=1e-9)
    shares = np.array([r["rows"] for r in rows]) / sum(counts.values())
    covariance = np.diag(shares) - np.outer(shares, shares)
    values = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    found = np.array(fitted.explained_variance())
    assert np.allclose(found, values[:15] / values.sum(), atol=1e-12)
    assert np.allclose(covariance @ axes, axes * found * values.sum(), atol=1e-12)
    means = encoding.mean_vectors(fitted).first()
    assert means["count_total"] == sum(counts.values())
    assert np.allclose(means["meanVector_categoryOneHot"], shares)
    assert np.allclose(means["meanVector_categoryPCA"], shares @ axes, atol=1e-9)


def test_variance_shares_are_plain_numbers(spark):
    """Neighbouring shares and a last one, whose intervals are bounded in different ways."""
    for counts in ({f"c{i:02d}": 5 + 3 * i for i in range(18)}, {f"c{i:02d}": 5 + i for i in range(15)}):
        fitted = encoding.fit_components(encoding.category_index(categories(spark, counts)))
        assert {type(x) for x in fitted.explained_variance()} == {float}


def test_components_equal_a_general_principal_component_analysis(spark):
    df = categories(spark, {f"c{i:02d}": 5 + 3 * i for i in range(18)} | {None: 7})
    fitted = encoding.fit_encoding(df)
    model = PCA(k=15, inputCol="one_hot_vec", outputCol="pca").fit(fitted.with_vector(fitted.transform(df)))
    assert np.allclose(model.explainedVariance.toArray(), encoding.fit_components(fitted.index).explained_variance(), atol=1e-9)


def test_index_is_the_same_across_ranges(spark):
    """Many ties over many ranges: the order is that of one sorted list."""
    counts = {f"c{i * 37 % 400:03d}": 1 + i % 3 for i in range(400)}
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = encoding.category_index(categories(spark, counts)).where("category IS NOT NULL").orderBy("category_index").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    assert [(r["category_index"], r["category"]) for r in found] == list(enumerate(sorted(counts, key=lambda c: (-counts[c], c))))


def test_components_need_fifteen_categories(spark):
    with pytest.raises(ValueError):
        encoding.fit_components(encoding.category_index(categories(spark, {f"c{i}": 2 for i in range(5)})))
