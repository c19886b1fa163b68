"""Physical-plan properties: no Python evaluation, shared scans, pruning."""

from __future__ import annotations

import posixpath

import pytest

from catalog_features.functions.columns import impute_text
from catalog_features.operators import catalog, profile as P, ratings, related
from catalog_features.plans.features import feature_rows
from catalog_features.sources import feed, tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan_text(df) -> str:
    """The executed plan; for an adaptive plan that has run, its final part."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return posixpath.join(data_root, "sf0.01")


def pipelines(spark, data_dir):
    products = tables.products(spark, data_dir)
    reviews = tables.reviews(spark, data_dir)
    return {
        "ratings": ratings.with_ratings(products.select("asin"), reviews),
        "catalog": catalog.category_rank(products),
        "related": related.related_stats(products.select("asin", "price", "related")),
        "features": feature_rows(products, reviews),
        "feed": feed.parse_lines(tables.feed_lines(spark, data_dir)),
        "titles": products.select(impute_text("title")),
    }


def test_no_python_evaluation(spark, data_dir):
    for name, df in pipelines(spark, data_dir).items():
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), name


def test_catalog_report_reads_the_catalogue_once(spark, data_dir):
    flat = catalog.category_rank(tables.products(spark, data_dir))
    report = P.profile(flat, [P.row_count(), P.mean("bestSalesRank"),
                              P.distinct_count("category"), P.distinct_count("bestSalesCategory")])
    report.collect()
    assert plan_text(report).count("FileScan parquet") == 1


def test_rating_scan_reads_only_needed_columns(spark, data_dir):
    df = ratings.with_ratings(tables.products(spark, data_dir).select("asin"),
                              tables.reviews(spark, data_dir))
    text = plan_text(df)
    assert "ReadSchema: struct<asin:string,overall:double>" in text
    assert "ReadSchema: struct<asin:string>" in text


def test_price_filter_reaches_the_scan(spark, data_dir):
    df = related.mean_related_price(tables.products(spark, data_dir))
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,0.0)" in plan_text(df)
