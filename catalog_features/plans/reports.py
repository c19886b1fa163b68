"""Catalogue and rating profiles, each saved as a named one-row result.

* rating_report          - mean rating and rating count per product, profiled
* catalog_report         - primary category and first sales-rank entry, profiled
* related_price_report   - also-viewed link counts and linked prices, profiled
* imputation_report      - mean/median price fills and title fill, profiled
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..operators import catalog, impute, profile as P, ratings, related
from ..sources import sinks, tables


def profile_ratings(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Profile meanRating and countRating over all product rows."""
    rows = ratings.with_ratings(products.select("asin"), reviews)
    return P.profile(rows, [P.row_count(), *P.moments("meanRating"), *P.moments("countRating")])


def rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the rating profile of the stored tables."""
    report = profile_ratings(tables.products(spark, data_dir), tables.reviews(spark, data_dir))
    return sinks.save_result(report, "rating_report", source=data_dir)


RATING_REPORT_SQL = """
WITH stats AS (
  SELECT asin, avg(overall) AS meanRating, count(overall) AS countRating
  FROM reviews GROUP BY asin),
rows AS (
  SELECT s.meanRating, s.countRating FROM product_meta p LEFT JOIN stats s ON p.asin = s.asin)
SELECT count(*)::BIGINT AS count_total,
       avg(meanRating) AS mean_meanRating, var_samp(meanRating) AS variance_meanRating,
       count_if(meanRating IS NULL)::BIGINT AS numNulls_meanRating,
       avg(countRating) AS mean_countRating, var_samp(countRating) AS variance_countRating,
       count_if(countRating IS NULL)::BIGINT AS numNulls_countRating
FROM rows
"""


def profile_catalog(products: DataFrame) -> DataFrame:
    """Profile the flattened category and first sales-rank entry in one scan."""
    return P.profile(catalog.category_rank(products), [
        P.row_count(),
        P.mean("bestSalesRank"), P.sample_variance("bestSalesRank"),
        P.null_count("category"), P.distinct_count("category"),
        P.null_count("bestSalesCategory"), P.distinct_count("bestSalesCategory"),
    ])


def catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the catalogue profile of the stored table."""
    return sinks.save_result(profile_catalog(tables.products(spark, data_dir)), "catalog_report", source=data_dir)


CATALOG_FLAT_SQL = """
SELECT asin,
       nullif(categories[1][1], '') AS category,
       map_entries(salesRank)[1].key AS bestSalesCategory,
       map_entries(salesRank)[1].value AS bestSalesRank
FROM product_meta
"""

CATALOG_REPORT_SQL = f"""
WITH flat AS ({CATALOG_FLAT_SQL})
SELECT count(*)::BIGINT AS count_total,
       avg(bestSalesRank) AS mean_bestSalesRank, var_samp(bestSalesRank) AS variance_bestSalesRank,
       count_if(category IS NULL)::BIGINT AS numNulls_category,
       count(DISTINCT category)::BIGINT AS countDistinct_category,
       count_if(bestSalesCategory IS NULL)::BIGINT AS numNulls_bestSalesCategory,
       count(DISTINCT bestSalesCategory)::BIGINT AS countDistinct_bestSalesCategory
FROM flat
"""


def profile_related_prices(products: DataFrame) -> DataFrame:
    """Profile the also-viewed link count and pooled linked price."""
    rows = related.related_stats(products.select("asin", "price", "related"))
    return P.profile(rows, [P.row_count(), *P.moments("meanPriceAlsoViewed"), *P.moments("countAlsoViewed")])


def related_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the linked-price profile of the stored table."""
    report = profile_related_prices(tables.products(spark, data_dir))
    return sinks.save_result(report, "related_price_report", source=data_dir)


def related_stats_sql(relation: str = "also_viewed") -> str:
    """Per product row: link count and pooled mean linked price."""
    return f"""
WITH rows AS (
  SELECT asin, map_extract_value(related, '{relation}') AS ids FROM product_meta),
edges AS (SELECT asin, unnest(ids) AS target FROM rows),
means AS (
  SELECT e.asin, avg(p.price) AS mean_price
  FROM edges e JOIN product_meta p ON e.target = p.asin
  WHERE p.price > 0 GROUP BY e.asin)
SELECT r.asin,
       CASE WHEN len(r.ids) > 0 THEN len(r.ids) END::INTEGER AS link_count,
       m.mean_price
FROM rows r LEFT JOIN means m ON r.asin = m.asin
"""


RELATED_PRICE_REPORT_SQL = f"""
WITH s AS ({related_stats_sql()})
SELECT count(*)::BIGINT AS count_total,
       avg(mean_price) AS mean_meanPriceAlsoViewed, var_samp(mean_price) AS variance_meanPriceAlsoViewed,
       count_if(mean_price IS NULL)::BIGINT AS numNulls_meanPriceAlsoViewed,
       avg(link_count) AS mean_countAlsoViewed, var_samp(link_count) AS variance_countAlsoViewed,
       count_if(link_count IS NULL)::BIGINT AS numNulls_countAlsoViewed
FROM s
"""


def profile_imputation(products: DataFrame) -> DataFrame:
    """Fill prices (mean, approximate lower median) and titles, then profile."""
    return P.profile(impute.imputed_products(products.select("price", "title")), [
        P.row_count(),
        *P.moments("meanImputedPrice"),
        *P.moments("medianImputedPrice"),
        P.value_count("unknownImputedTitle", "unknown", "numUnknowns_unknownImputedTitle"),
    ])


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the profile of filled prices and titles of the stored table."""
    return sinks.save_result(profile_imputation(tables.products(spark, data_dir)), "imputation_report", source=data_dir)


# Exact lower median; equal to the approximate fill below 10,000 prices.
IMPUTED_SQL = """
WITH fills AS (SELECT avg(price) AS m, quantile_disc(price, 0.5) AS d FROM product_meta)
SELECT p.asin, p.price,
       coalesce(p.price, f.m) AS meanImputedPrice,
       coalesce(p.price, f.d) AS medianImputedPrice,
       coalesce(nullif(p.title, ''), 'unknown') AS unknownImputedTitle
FROM product_meta p, fills f
"""

IMPUTATION_REPORT_SQL = f"""
WITH rows AS ({IMPUTED_SQL})
SELECT count(*)::BIGINT AS count_total,
       avg(meanImputedPrice) AS mean_meanImputedPrice,
       var_samp(meanImputedPrice) AS variance_meanImputedPrice,
       count_if(meanImputedPrice IS NULL)::BIGINT AS numNulls_meanImputedPrice,
       avg(medianImputedPrice) AS mean_medianImputedPrice,
       var_samp(medianImputedPrice) AS variance_medianImputedPrice,
       count_if(medianImputedPrice IS NULL)::BIGINT AS numNulls_medianImputedPrice,
       count_if(unknownImputedTitle = 'unknown')::BIGINT AS numUnknowns_unknownImputedTitle
FROM rows
"""


def all_profiles(products: DataFrame, reviews: DataFrame, source: str) -> DataFrame:
    """Save the four profiles of any catalogue and its reviews, and return them as one row."""
    profiles = {
        "rating_report": profile_ratings(products, reviews),
        "catalog_report": profile_catalog(products),
        "related_price_report": profile_related_prices(products),
        "imputation_report": profile_imputation(products),
    }
    saved = [sinks.save_result(profile, name, source=source) for name, profile in profiles.items()]
    # Each has one row, with the same number of products.
    return reduce(lambda left, right: left.join(right, "count_total"), saved)


def json_catalog_reports(spark: SparkSession, products_path: str, reviews_path: str) -> DataFrame:
    """The four profiles of a catalogue and reviews that arrive as nested JSON files."""
    return all_profiles(tables.read_json_table(spark, products_path, tables.PRODUCTS),
                        tables.read_json_table(spark, reviews_path, tables.REVIEWS), source=products_path)
