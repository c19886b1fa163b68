"""Row-level product features and the wide feature table.

Each job returns one row per catalogue row (repeated rows included) unless
it says otherwise.  ``product_feature_table`` joins the per-row features
of the other jobs; it reads the catalogue once per aggregate it needs and
joins aggregates that have one row per key, so no join multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import impute_text, primary_category, related_count, related_ids
from ..operators import catalog, impute, joins, links, ratings, related, suggestions
from ..sources import sinks, tables
from .reports import CATALOG_FLAT_SQL, IMPUTED_SQL, related_stats_sql


def product_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """asin, meanRating, countRating for every catalogue row."""
    return ratings.with_ratings(tables.products(spark, data_dir).select("asin"),
                                tables.reviews(spark, data_dir))


PRODUCT_RATING_STATS_SQL = """
WITH stats AS (
  SELECT asin, avg(overall) AS meanRating, count(overall)::BIGINT AS countRating
  FROM reviews GROUP BY asin)
SELECT p.asin, s.meanRating, s.countRating
FROM product_meta p LEFT JOIN stats s ON p.asin = s.asin
"""


def review_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review key (catalogued or not): meanRating, countRating, review_rows."""
    return ratings.rating_stats(tables.reviews(spark, data_dir).select("asin", "overall"))


REVIEW_RATING_STATS_SQL = """
SELECT asin, avg(overall) AS meanRating, count(overall)::BIGINT AS countRating,
       count(*)::BIGINT AS review_rows
FROM reviews GROUP BY asin
"""


def product_category_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """asin, category, bestSalesCategory, bestSalesRank per catalogue row."""
    return catalog.category_rank(tables.products(spark, data_dir))


PRODUCT_CATEGORY_RANK_SQL = CATALOG_FLAT_SQL


def product_also_viewed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """asin, countAlsoViewed, meanPriceAlsoViewed per catalogue row."""
    return related.related_stats(tables.products(spark, data_dir).select("asin", "price", "related"))


PRODUCT_ALSO_VIEWED_STATS_SQL = f"""
SELECT asin, link_count AS countAlsoViewed, mean_price AS meanPriceAlsoViewed
FROM ({related_stats_sql()})
"""


def product_price_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """asin, price and the two price fills, plus the title fill."""
    products = tables.products(spark, data_dir).select("asin", "price", "title")
    return impute.imputed_products(products).select(
        "asin", "price", "meanImputedPrice", "medianImputedPrice", "unknownImputedTitle")


PRODUCT_PRICE_IMPUTED_SQL = IMPUTED_SQL


def priced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows with a present, strictly positive price."""
    return catalog.priced_products(tables.products(spark, data_dir).select("asin", "price"))


PRICED_PRODUCTS_SQL = "SELECT asin, price FROM product_meta WHERE price > 0"


def related_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per related link: asin, relation, position, target_asin."""
    return related.related_edges(tables.products(spark, data_dir).select("asin", "related"))


RELATED_EDGES_SQL = """
WITH rel AS (
  SELECT asin, unnest(map_keys(related)) AS relation, unnest(map_values(related)) AS ids
  FROM product_meta)
SELECT asin, relation, (generate_subscripts(ids, 1) - 1)::INTEGER AS position,
       unnest(ids) AS target_asin
FROM rel
"""


def also_viewed_priced_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also-viewed links joined to every usable price of their target."""
    return related.priced_edges(tables.products(spark, data_dir).select("asin", "price", "related"))


ALSO_VIEWED_PRICED_EDGES_SQL = """
WITH rows AS (SELECT asin, map_extract_value(related, 'also_viewed') AS ids FROM product_meta),
edges AS (
  SELECT asin, (generate_subscripts(ids, 1) - 1)::INTEGER AS position, unnest(ids) AS target_asin
  FROM rows)
SELECT e.asin, e.position, e.target_asin, p.price AS target_price
FROM edges e JOIN product_meta p ON e.target_asin = p.asin
WHERE p.price > 0
"""


def distinct_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct catalogue keys."""
    return tables.products(spark, data_dir).select("asin").distinct()


DISTINCT_PRODUCT_KEYS_SQL = "SELECT DISTINCT asin FROM product_meta"


def processed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return asin, imputed title and primary category."""
    rows = catalog.processed_catalog(tables.products(spark, data_dir))
    return sinks.save_result(rows, "processed_catalog", source=data_dir)


PROCESSED_CATALOG_SQL = """
SELECT asin, coalesce(nullif(title, ''), 'unknown') AS title,
       nullif(categories[1][1], '') AS category
FROM product_meta
"""


def feature_rows(products: DataFrame, reviews: DataFrame | None) -> DataFrame:
    """The wide feature row of every catalogue row.

    Row-local columns come from one projection of the catalogue; rating
    statistics and pooled also-viewed prices are aggregates with one row
    per key, attached by left joins on ``asin``.  Without ``reviews`` the
    rating columns are NULL.
    """
    mean_fill, median_fill = impute.fit_price_fills(products)
    entry = F.get(F.map_entries("salesRank"), 0)
    base = products.select(
        "asin",
        primary_category("categories").alias("category"),
        entry.getField("key").alias("bestSalesCategory"),
        entry.getField("value").alias("bestSalesRank"),
        related_count(related_ids("related", "also_viewed")).alias("countAlsoViewed"),
        F.coalesce("price", F.lit(mean_fill).cast("double")).alias("meanImputedPrice"),
        F.coalesce("price", F.lit(median_fill).cast("double")).alias("medianImputedPrice"),
        impute_text("title").alias("unknownImputedTitle"),
    )
    means = related.mean_related_price(products.select("asin", "price", "related")) \
        .withColumnRenamed("mean_price", "meanPriceAlsoViewed")
    hot = joins.hot_keys(products, ["asin"])
    if reviews is None:
        rated = base.withColumns({"meanRating": F.lit(None).cast("double"),
                                  "countRating": F.lit(None).cast("long")})
    else:
        stats = ratings.rating_stats(reviews.select("asin", "overall")).drop("review_rows")
        rated = joins.join_lookup(base, stats, ["asin"], "left", hot=hot)
    return (joins.join_lookup(rated, means, ["asin"], "left", hot=hot)
            .select("asin", "meanRating", "countRating", "category", "bestSalesCategory",
                    "bestSalesRank", "countAlsoViewed", "meanPriceAlsoViewed",
                    "meanImputedPrice", "medianImputedPrice", "unknownImputedTitle"))


def product_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the wide feature table."""
    rows = feature_rows(tables.products(spark, data_dir), tables.reviews(spark, data_dir))
    return sinks.save_result(rows, "product_feature_table", source=data_dir)


PRODUCT_FEATURE_TABLE_SQL = """
WITH stats AS (
  SELECT asin, avg(overall) AS meanRating, count(overall)::BIGINT AS countRating
  FROM reviews GROUP BY asin),
fills AS (SELECT avg(price) AS m, quantile_disc(price, 0.5) AS d FROM product_meta),
edges AS (
  SELECT asin, unnest(map_extract_value(related, 'also_viewed')) AS target FROM product_meta),
means AS (
  SELECT e.asin, avg(p.price) AS meanPriceAlsoViewed
  FROM edges e JOIN product_meta p ON e.target = p.asin
  WHERE p.price > 0 GROUP BY e.asin)
SELECT p.asin, s.meanRating, s.countRating,
       nullif(p.categories[1][1], '') AS category,
       map_entries(p.salesRank)[1].key AS bestSalesCategory,
       map_entries(p.salesRank)[1].value AS bestSalesRank,
       CASE WHEN len(map_extract_value(p.related, 'also_viewed')) > 0
            THEN len(map_extract_value(p.related, 'also_viewed')) END::INTEGER AS countAlsoViewed,
       m.meanPriceAlsoViewed,
       coalesce(p.price, f.m) AS meanImputedPrice,
       coalesce(p.price, f.d) AS medianImputedPrice,
       coalesce(nullif(p.title, ''), 'unknown') AS unknownImputedTitle
FROM product_meta p CROSS JOIN fills f
LEFT JOIN stats s ON p.asin = s.asin
LEFT JOIN means m ON p.asin = m.asin
"""


def product_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """asin, out_links, in_links, link_rank: how central each product is among also-viewed links."""
    return links.link_ranks(tables.products(spark, data_dir))


def also_viewed_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """asin, rank, suggested_asin, shared_reviewers for products without also-viewed links."""
    return suggestions.suggest_links(tables.products(spark, data_dir), tables.reviews(spark, data_dir))


ALSO_VIEWED_SUGGESTIONS_SQL = """
WITH unlinked AS (
  SELECT asin FROM product_meta GROUP BY asin
  HAVING max(coalesce(len(map_extract_value(related, 'also_viewed')), 0)) = 0),
reviewed AS (SELECT DISTINCT reviewerID, asin FROM reviews SEMI JOIN product_meta USING (asin)),
shared AS (
  SELECT a.asin, b.asin AS suggested_asin, count(*)::BIGINT AS shared_reviewers
  FROM reviewed a JOIN reviewed b ON a.reviewerID = b.reviewerID AND a.asin <> b.asin
  WHERE a.asin IN (SELECT asin FROM unlinked) GROUP BY ALL)
SELECT asin, (row_number() OVER best)::INTEGER AS rank, suggested_asin, shared_reviewers
FROM shared WINDOW best AS (PARTITION BY asin ORDER BY shared_reviewers DESC, suggested_asin)
QUALIFY rank <= 10
"""
