"""Every job with reference SQL equals DuckDB's answer over the same tables.

DuckDB is an independent engine: agreement checks the Spark plans, not a
copy of them.  The odd-rows copy holds NULLs, repeated rows and keys.
"""

from __future__ import annotations

import posixpath

import duckdb
import pytest

from catalog_features.plans import audit, encoding, feed, features, models, reports, text
from catalog_features.sources import tables
from catalog_features.streaming import feed as feed_stream
from catalog_features.streaming import reviews as review_streams

from .conftest import rows_of

CASES = {
    "rating_report": (reports.rating_report, reports.RATING_REPORT_SQL),
    "catalog_report": (reports.catalog_report, reports.CATALOG_REPORT_SQL),
    "related_price_report": (reports.related_price_report, reports.RELATED_PRICE_REPORT_SQL),
    "imputation_report": (reports.imputation_report, reports.IMPUTATION_REPORT_SQL),
    "product_rating_stats": (features.product_rating_stats, features.PRODUCT_RATING_STATS_SQL),
    "review_rating_stats": (features.review_rating_stats, features.REVIEW_RATING_STATS_SQL),
    "product_category_rank": (features.product_category_rank, features.PRODUCT_CATEGORY_RANK_SQL),
    "product_also_viewed_stats": (features.product_also_viewed_stats,
                                  features.PRODUCT_ALSO_VIEWED_STATS_SQL),
    "product_price_imputed": (features.product_price_imputed, features.PRODUCT_PRICE_IMPUTED_SQL),
    "priced_products": (features.priced_products, features.PRICED_PRODUCTS_SQL),
    "related_edges": (features.related_edges, features.RELATED_EDGES_SQL),
    "also_viewed_priced_edges": (features.also_viewed_priced_edges,
                                 features.ALSO_VIEWED_PRICED_EDGES_SQL),
    "distinct_product_keys": (features.distinct_product_keys, features.DISTINCT_PRODUCT_KEYS_SQL),
    "processed_catalog": (features.processed_catalog, features.PROCESSED_CATALOG_SQL),
    "product_feature_table": (features.product_feature_table, features.PRODUCT_FEATURE_TABLE_SQL),
    "also_viewed_suggestions": (features.also_viewed_suggestions, features.ALSO_VIEWED_SUGGESTIONS_SQL),
    "catalog_column_profile": (audit.catalog_column_profile, audit.CATALOG_COLUMN_PROFILE_SQL),
    "rating_histogram": (audit.rating_histogram, audit.RATING_HISTOGRAM_SQL),
    "category_rating_stats": (audit.category_rating_stats, audit.CATEGORY_RATING_STATS_SQL),
    "sales_rank_category_stats": (audit.sales_rank_category_stats,
                                  audit.SALES_RANK_CATEGORY_STATS_SQL),
    "category_price_median_approx": (audit.category_price_median_approx,
                                     audit.CATEGORY_PRICE_MEDIAN_APPROX_SQL),
    "price_median_exact": (audit.price_median_exact, audit.PRICE_MEDIAN_SQL),
    "price_median_approx": (audit.price_median_approx, audit.PRICE_MEDIAN_SQL),
    "related_price_by_relation": (audit.related_price_by_relation,
                                  audit.RELATED_PRICE_BY_RELATION_SQL),
    "also_viewed_top_targets": (audit.also_viewed_top_targets, audit.ALSO_VIEWED_TOP_TARGETS_SQL),
    "orphan_review_asins": (audit.orphan_review_asins, audit.ORPHAN_REVIEW_ASINS_SQL),
    "dangling_related_links": (audit.dangling_related_links, audit.DANGLING_RELATED_LINKS_SQL),
    "duplicate_product_keys": (audit.duplicate_product_keys, audit.DUPLICATE_PRODUCT_KEYS_SQL),
    "review_exact_duplicates": (audit.review_exact_duplicates, audit.REVIEW_EXACT_DUPLICATES_SQL),
    "review_dedup": (audit.review_dedup, audit.REVIEW_DEDUP_SQL),
    "reviewer_rating_stats": (audit.reviewer_rating_stats, audit.REVIEWER_RATING_STATS_SQL),
    "review_helpfulness_stats": (audit.review_helpfulness_stats,
                                 audit.REVIEW_HELPFULNESS_STATS_SQL),
    "product_rating_trend": (audit.product_rating_trend, audit.PRODUCT_RATING_TREND_SQL),
    "title_tokens": (text.title_tokens, text.TITLE_TOKENS_SQL),
    "title_vocabulary": (text.title_vocabulary, text.TITLE_VOCABULARY_SQL),
    "category_index": (encoding.category_index, encoding.CATEGORY_INDEX_SQL),
    "category_one_hot": (encoding.category_one_hot, encoding.CATEGORY_ONE_HOT_SQL),
    "category_one_hot_mean": (encoding.category_one_hot_mean, encoding.CATEGORY_ONE_HOT_MEAN_SQL),
    "rating_baseline_rmse": (models.rating_baseline_rmse, models.RATING_BASELINE_RMSE_SQL),
    "feed_price_parse": (feed.feed_price_parse, feed.FEED_PRICE_PARSE_SQL),
    "feed_reject_reasons": (feed.feed_reject_reasons, feed.FEED_REJECT_REASONS_SQL),
    "catalog_json_ingest": (feed.catalog_json_ingest, feed.CATALOG_JSON_INGEST_SQL),
    "catalog_feed_stream_ingest": (feed_stream.catalog_feed_stream_ingest, feed.CATALOG_JSON_INGEST_SQL),
    "feed_latest_versions": (feed.feed_latest_versions, feed.FEED_LATEST_VERSIONS_SQL),
    "catalog_feed_upsert": (feed.catalog_feed_upsert, feed.CATALOG_FEED_UPSERT_SQL),
    "product_version_history": (feed.product_version_history, feed.PRODUCT_VERSION_HISTORY_SQL),
    "rating_training_examples": (models.rating_training_examples, models.RATING_TRAINING_EXAMPLES_SQL),
    "rating_stats_stream": (review_streams.rating_stats_stream, features.REVIEW_RATING_STATS_SQL),
    "review_daily_counts_stream": (review_streams.review_daily_counts_stream,
                                   review_streams.REVIEW_DAILY_COUNTS_SQL),
    "review_dedup_stream": (review_streams.review_dedup_stream, audit.REVIEW_DEDUP_SQL),
}


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in tables.SCHEMAS:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{tables.table_path(data_dir, name)}'")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = posixpath.join(data_root, folder)
    result = job(spark, data_dir)
    expected = duck(data_dir).sql(sql)
    assert result.columns == expected.columns
    assert rows_of(result.collect()) == rows_of(expected.fetchall())


HOT_ROUTE = ["rating_report", "product_rating_stats", "category_rating_stats",
             "related_price_report", "product_also_viewed_stats", "product_feature_table",
             "duplicate_product_keys", "orphan_review_asins", "catalog_feed_upsert",
             "rating_training_examples"]


@pytest.mark.parametrize("name", HOT_ROUTE)
def test_hot_key_route_gives_the_same_answer(spark, data_root, monkeypatch, name):
    from catalog_features.operators import joins
    # Every key with two or more rows takes the broadcast route.
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    job, sql = CASES[name]
    data_dir = posixpath.join(data_root, "odd")
    result = job(spark, data_dir)
    expected = duck(data_dir).sql(sql)
    assert rows_of(result.collect()) == rows_of(expected.fetchall())
