"""Every job by name, for the command line and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import audit, encoding, feed, features, models, reports, text
from .streaming import feed as feed_stream
from .streaming import reviews as review_streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Profile reports.
    "rating_report": reports.rating_report,
    "catalog_report": reports.catalog_report,
    "related_price_report": reports.related_price_report,
    "imputation_report": reports.imputation_report,
    # Row-level features.
    "product_rating_stats": features.product_rating_stats,
    "review_rating_stats": features.review_rating_stats,
    "product_category_rank": features.product_category_rank,
    "product_also_viewed_stats": features.product_also_viewed_stats,
    "product_price_imputed": features.product_price_imputed,
    "priced_products": features.priced_products,
    "related_edges": features.related_edges,
    "also_viewed_priced_edges": features.also_viewed_priced_edges,
    "distinct_product_keys": features.distinct_product_keys,
    "processed_catalog": features.processed_catalog,
    "product_feature_table": features.product_feature_table,
    "product_link_rank": features.product_link_rank,
    "also_viewed_suggestions": features.also_viewed_suggestions,
    # Audits and grouped statistics.
    "catalog_column_profile": audit.catalog_column_profile,
    "rating_histogram": audit.rating_histogram,
    "category_rating_stats": audit.category_rating_stats,
    "sales_rank_category_stats": audit.sales_rank_category_stats,
    "category_price_median_approx": audit.category_price_median_approx,
    "price_median_exact": audit.price_median_exact,
    "price_median_approx": audit.price_median_approx,
    "related_price_by_relation": audit.related_price_by_relation,
    "also_viewed_top_targets": audit.also_viewed_top_targets,
    "orphan_review_asins": audit.orphan_review_asins,
    "dangling_related_links": audit.dangling_related_links,
    "duplicate_product_keys": audit.duplicate_product_keys,
    "review_exact_duplicates": audit.review_exact_duplicates,
    "review_dedup": audit.review_dedup,
    "reviewer_rating_stats": audit.reviewer_rating_stats,
    "review_helpfulness_stats": audit.review_helpfulness_stats,
    "product_rating_trend": audit.product_rating_trend,
    # Title text.
    "title_tokens": text.title_tokens,
    "title_vocabulary": text.title_vocabulary,
    "word_vectors": text.word_vectors,
    "title_synonyms": text.title_synonyms,
    "title_vectors": text.title_vectors,
    "word_embedding_report": text.word_embedding_report,
    # Category encoding.
    "category_index": encoding.category_index,
    "category_one_hot": encoding.category_one_hot,
    "category_one_hot_mean": encoding.category_one_hot_mean,
    "category_pca_variance": encoding.category_pca_variance,
    "category_pca_vectors": encoding.category_pca_vectors,
    "category_encoding_report": encoding.category_encoding_report,
    # Rating models.
    "rating_baseline_rmse": models.rating_baseline_rmse,
    "rating_tree_predictions": models.rating_tree_predictions,
    "rating_model_report": models.rating_model_report,
    "rating_holdout_split": models.rating_holdout_split,
    "depth_sweep_rmse": models.depth_sweep_rmse,
    "depth_tuning_report": models.depth_tuning_report,
    "rating_model_end_to_end": models.rating_model_end_to_end,
    "rating_training_examples": models.rating_training_examples,
    "unrated_product_predictions": models.unrated_product_predictions,
    # Catalogue feed.
    "catalog_json_ingest": feed.catalog_json_ingest,
    "feed_reject_reasons": feed.feed_reject_reasons,
    "feed_price_parse": feed.feed_price_parse,
    "feed_latest_versions": feed.feed_latest_versions,
    "catalog_feed_upsert": feed.catalog_feed_upsert,
    "product_version_history": feed.product_version_history,
    # Streams.
    "rating_stats_stream": review_streams.rating_stats_stream,
    "review_daily_counts_stream": review_streams.review_daily_counts_stream,
    "review_dedup_stream": review_streams.review_dedup_stream,
    "catalog_feed_stream_ingest": feed_stream.catalog_feed_stream_ingest,
}
