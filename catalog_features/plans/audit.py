"""Audits and grouped statistics over the catalogue and reviews.

Shuffle and skew notes, per job:

* column profile - one scan and one aggregation; the exact distinct counts
  shuffle each profiled column's values once.
* histograms, per-reviewer, per-category and per-rank-category statistics -
  one aggregation each; partial aggregation absorbs hot groups.
* medians - exact: values reduced to (value, count), range-partitioned and
  counted per partition; approximate: bounded quantile summaries per group.
* related price per relation - the same plan as the also-viewed profile for
  all four relations at once (four rows per product, fixed).
* top link targets - a partial/final count per target and a top-k that keeps
  at most k rows per partition; catalogue presence via a broadcast of the k.
* orphans, dangling links, duplicate keys - keys are made distinct (map-side)
  before they meet; duplicate versions are compared only for repeated keys.
* exact duplicates and dedup - one shuffle of whole review rows, with copies
  collapsed map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import primary_category, related_count
from ..operators import audit, catalog, quantiles, ratings, related
from ..operators.joins import join_lookup
from ..sources import sinks, tables
from .reports import CATALOG_FLAT_SQL, related_stats_sql


def catalog_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, empty values and distinct values of every catalogue column."""
    return audit.column_profile(tables.products(spark, data_dir))


CATALOG_COLUMN_PROFILE_SQL = """
WITH agg AS (SELECT count(*) AS n,
  count_if(asin IS NULL) AS asin_n, count_if(asin = '') AS asin_e, count(DISTINCT asin) AS asin_d,
  count_if(title IS NULL) AS title_n, count_if(title = '') AS title_e, count(DISTINCT title) AS title_d,
  count_if(price IS NULL) AS price_n, count(DISTINCT price) AS price_d,
  count_if(imUrl IS NULL) AS imUrl_n, count_if(imUrl = '') AS imUrl_e, count(DISTINCT imUrl) AS imUrl_d,
  count_if(brand IS NULL) AS brand_n, count_if(brand = '') AS brand_e, count(DISTINCT brand) AS brand_d,
  count_if(categories IS NULL) AS cat_n, count_if(len(categories) = 0) AS cat_e,
  count_if(salesRank IS NULL) AS sr_n, count_if(cardinality(salesRank) = 0) AS sr_e,
  count_if(related IS NULL) AS rel_n, count_if(cardinality(related) = 0) AS rel_e,
  count_if(description IS NULL) AS d_n, count_if(description = '') AS d_e,
  count(DISTINCT description) AS d_d
  FROM product_meta)
SELECT column_name, n::BIGINT AS total_rows, nulls::BIGINT AS null_count,
       empties::BIGINT AS empty_count, distincts::BIGINT AS distinct_count
FROM agg, (VALUES ('asin'), ('title'), ('price'), ('imUrl'), ('brand'), ('categories'),
                  ('salesRank'), ('related'), ('description')) c(column_name),
LATERAL (SELECT
  CASE column_name WHEN 'asin' THEN asin_n WHEN 'title' THEN title_n WHEN 'price' THEN price_n
    WHEN 'imUrl' THEN imUrl_n WHEN 'brand' THEN brand_n WHEN 'categories' THEN cat_n
    WHEN 'salesRank' THEN sr_n WHEN 'related' THEN rel_n ELSE d_n END AS nulls,
  CASE column_name WHEN 'asin' THEN asin_e WHEN 'title' THEN title_e WHEN 'price' THEN 0
    WHEN 'imUrl' THEN imUrl_e WHEN 'brand' THEN brand_e WHEN 'categories' THEN cat_e
    WHEN 'salesRank' THEN sr_e WHEN 'related' THEN rel_e ELSE d_e END AS empties,
  CASE column_name WHEN 'asin' THEN asin_d WHEN 'title' THEN title_d WHEN 'price' THEN price_d
    WHEN 'imUrl' THEN imUrl_d WHEN 'brand' THEN brand_d WHEN 'description' THEN d_d END AS distincts)
"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows per star rating, NULL included."""
    return ratings.rating_histogram(tables.reviews(spark, data_dir).select("overall"))


RATING_HISTOGRAM_SQL = "SELECT overall, count(*)::BIGINT AS review_rows FROM reviews GROUP BY overall"


def category_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating statistics of product rows grouped by primary category."""
    products = tables.products(spark, data_dir).select(
        "asin", primary_category("categories").alias("category"))
    rated = ratings.with_ratings(products, tables.reviews(spark, data_dir))
    return ratings.category_rating_stats(rated)


CATEGORY_RATING_STATS_SQL = """
WITH stats AS (
  SELECT asin, avg(overall) AS meanRating, count(overall) AS countRating FROM reviews GROUP BY asin),
rows AS (
  SELECT nullif(p.categories[1][1], '') AS category, s.meanRating, s.countRating
  FROM product_meta p LEFT JOIN stats s ON p.asin = s.asin)
SELECT category, count(*)::BIGINT AS products, count(countRating)::BIGINT AS reviewed_products,
       sum(countRating)::BIGINT AS ratings,
       sum(meanRating * countRating) / nullif(sum(countRating), 0) AS mean_rating,
       avg(meanRating) AS mean_of_means
FROM rows GROUP BY category
"""


def sales_rank_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales-rank statistics per first stored sales-rank category."""
    flat = catalog.category_rank(tables.products(spark, data_dir).select("asin", "categories", "salesRank"))
    return catalog.sales_rank_category_stats(flat)


SALES_RANK_CATEGORY_STATS_SQL = f"""
SELECT bestSalesCategory, count(*)::BIGINT AS products, avg(bestSalesRank) AS mean_rank,
       min(bestSalesRank) AS min_rank, max(bestSalesRank) AS max_rank
FROM ({CATALOG_FLAT_SQL}) WHERE bestSalesCategory IS NOT NULL GROUP BY bestSalesCategory
"""


def category_price_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per primary category: priced rows, mean price, approximate lower median."""
    rows = tables.products(spark, data_dir).select(
        primary_category("categories").alias("category"), "price")
    return rows.groupBy("category").agg(
        F.count("price").alias("priced"),
        F.avg("price").alias("mean_price"),
        quantiles.approx_lower_median("price").alias("median_price"),
    )


# Exact lower median; equal to the approximate one below 10,000 prices per group.
CATEGORY_PRICE_MEDIAN_APPROX_SQL = """
SELECT nullif(categories[1][1], '') AS category, count(price)::BIGINT AS priced,
       avg(price) AS mean_price, quantile_disc(price, 0.5) AS median_price
FROM product_meta GROUP BY category
"""


def _lower_median(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    prices = tables.products(spark, data_dir).select("price")
    if not exact:
        return prices.agg(F.count("price").alias("n_prices"),
                          quantiles.approx_lower_median("price").alias("median_price"))
    hit = quantiles.exact_lower_median(prices, "price")
    empty = prices.agg(F.count("price").alias("n_prices")).withColumn(
        "median_price", F.lit(None).cast("double"))
    # At most one median row; the count row makes the result exist for n = 0.
    return hit.unionByName(empty).agg(F.max("n_prices").alias("n_prices"),
                                      F.max("median_price").alias("median_price"))


def price_median_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median of the non-NULL prices."""
    return _lower_median(spark, data_dir, exact=True)


def price_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate lower median of the non-NULL prices (rank error <= n/10000)."""
    return _lower_median(spark, data_dir, exact=False)


PRICE_MEDIAN_SQL = """
SELECT count(price)::BIGINT AS n_prices, quantile_disc(price, 0.5) AS median_price FROM product_meta
"""


def related_price_by_relation(spark: SparkSession, data_dir: str,
                              relations=related.RELATIONS) -> DataFrame:
    """The related-price profile of each relation kind, in one pipeline."""
    products = tables.products(spark, data_dir).select("asin", "price", "related")
    kinds = F.array(*[F.lit(r) for r in relations])
    rows = products.select("asin", "related", F.explode(kinds).alias("relation")).select(
        "asin", "relation",
        related_count(F.try_element_at("related", F.col("relation"))).alias("link_count"))
    edges = (products.select("asin", F.explode("related").alias("relation", "ids"))
             .where(F.col("relation").isin(*relations))
             .select("asin", "relation", F.explode("ids").alias("target_asin")))
    means = related.mean_target_price(edges, products, ["asin", "relation"])
    per_row = join_lookup(rows, means, ["asin", "relation"], "left")
    return per_row.groupBy("relation").agg(
        F.count(F.lit(1)).alias("count_total"),
        F.avg("mean_price").alias("mean_mean_price"),
        F.var_samp("mean_price").alias("variance_mean_price"),
        F.count_if(F.col("mean_price").isNull()).alias("numNulls_mean_price"),
        F.avg("link_count").alias("mean_link_count"),
        F.var_samp("link_count").alias("variance_link_count"),
        F.count_if(F.col("link_count").isNull()).alias("numNulls_link_count"),
    )


def _relation_profile_sql(relation: str) -> str:
    return f"""
SELECT '{relation}' AS relation, count(*)::BIGINT AS count_total,
       avg(mean_price) AS mean_mean_price, var_samp(mean_price) AS variance_mean_price,
       count_if(mean_price IS NULL)::BIGINT AS numNulls_mean_price,
       avg(link_count) AS mean_link_count, var_samp(link_count) AS variance_link_count,
       count_if(link_count IS NULL)::BIGINT AS numNulls_link_count
FROM ({related_stats_sql(relation)})"""


RELATED_PRICE_BY_RELATION_SQL = "\nUNION ALL\n".join(
    _relation_profile_sql(r) for r in related.RELATIONS)


def also_viewed_top_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most linked also-viewed targets."""
    return related.top_link_targets(tables.products(spark, data_dir).select("asin", "related"))


ALSO_VIEWED_TOP_TARGETS_SQL = """
WITH e AS (
  SELECT asin, unnest(map_extract_value(related, 'also_viewed')) AS target_asin FROM product_meta),
c AS (
  SELECT target_asin, count(*)::BIGINT AS in_links, count(DISTINCT asin)::BIGINT AS distinct_sources
  FROM e WHERE target_asin IS NOT NULL GROUP BY target_asin)
SELECT row_number() OVER (ORDER BY in_links DESC, target_asin)::INTEGER AS rank, target_asin,
       in_links, distinct_sources,
       target_asin IN (SELECT asin FROM product_meta) AS in_catalog
FROM c ORDER BY in_links DESC, target_asin LIMIT 100
"""


def orphan_review_asins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review keys missing from the catalogue, with review and rating counts."""
    return ratings.orphan_reviews(tables.reviews(spark, data_dir).select("asin", "overall"),
                                  tables.products(spark, data_dir).select("asin"))


ORPHAN_REVIEW_ASINS_SQL = """
SELECT asin, count(*)::BIGINT AS review_rows, count(overall)::BIGINT AS ratings
FROM reviews WHERE asin NOT IN (SELECT asin FROM product_meta) GROUP BY asin
"""


def dangling_related_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per relation: links, dangling, self and repeated links, empty lists."""
    return related.dangling_links(tables.products(spark, data_dir).select("asin", "related"))


DANGLING_RELATED_LINKS_SQL = """
WITH l AS (
  SELECT asin, unnest(map_keys(related)) AS relation, unnest(map_values(related)) AS ids
  FROM product_meta),
lists AS (SELECT row_number() OVER () AS lid, * FROM l),
e AS (
  SELECT lid, asin, relation, generate_subscripts(ids, 1) AS pos, unnest(ids) AS t FROM lists),
f AS (
  SELECT *, row_number() OVER (PARTITION BY lid, t ORDER BY pos) AS occ FROM e WHERE t IS NOT NULL),
agg AS (
  SELECT relation, count(*) AS links,
         count_if(t NOT IN (SELECT asin FROM product_meta)) AS dangling,
         count_if(t = asin) AS self_links, count_if(occ > 1) AS repeated
  FROM f GROUP BY relation),
em AS (SELECT relation, count_if(ids IS NULL OR len(ids) = 0) AS empty_lists FROM lists GROUP BY relation)
SELECT em.relation, coalesce(links, 0)::BIGINT AS links, coalesce(dangling, 0)::BIGINT AS dangling,
       coalesce(self_links, 0)::BIGINT AS self_links, coalesce(repeated, 0)::BIGINT AS repeated,
       empty_lists::BIGINT AS empty_lists
FROM em LEFT JOIN agg ON em.relation = agg.relation
"""


def duplicate_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on several catalogue rows and their number of distinct versions."""
    return audit.duplicate_keys(tables.products(spark, data_dir))


DUPLICATE_PRODUCT_KEYS_SQL = """
WITH v AS (
  SELECT asin, count(*) AS n FROM product_meta
  GROUP BY asin, title, price, imUrl, brand, categories, map_entries(salesRank),
           map_entries(related), description)
SELECT asin, sum(n)::BIGINT AS product_rows, count(*)::BIGINT AS distinct_versions
FROM v GROUP BY asin HAVING sum(n) >= 2
"""


def review_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of exact repeated review rows."""
    return audit.exact_duplicate_summary(tables.reviews(spark, data_dir))


REVIEW_EXACT_DUPLICATES_SQL = """
WITH g AS (
  SELECT count(*) AS n FROM reviews
  GROUP BY reviewerID, asin, reviewerName, helpful, reviewText, overall, summary,
           unixReviewTime, reviewTime, ingested_at)
SELECT sum(n)::BIGINT AS total_rows, count(*)::BIGINT AS distinct_rows,
       count_if(n > 1)::BIGINT AS repeated_groups, (sum(n) - count(*))::BIGINT AS surplus_rows
FROM g
"""


def review_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the reviews with exact repeated rows removed."""
    return sinks.save_result(tables.reviews(spark, data_dir).dropDuplicates(), "review_dedup",
                             source=data_dir)


REVIEW_DEDUP_SQL = "SELECT DISTINCT * FROM reviews"


def reviewer_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: rows, ratings, mean rating and distinct products."""
    return ratings.reviewer_stats(tables.reviews(spark, data_dir).select("reviewerID", "asin", "overall"))


REVIEWER_RATING_STATS_SQL = """
SELECT reviewerID, count(*)::BIGINT AS review_rows, count(overall)::BIGINT AS ratings,
       avg(overall) AS mean_rating, count(DISTINCT asin)::BIGINT AS products
FROM reviews GROUP BY reviewerID
"""


def review_helpfulness_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product key: review rows, voted reviews, helpful and total votes
    and the helpful share, to audit the helpful-share model feature."""
    return ratings.helpfulness_stats(tables.reviews(spark, data_dir).select("asin", "helpful"))


REVIEW_HELPFULNESS_STATS_SQL = """
WITH v AS (
  SELECT asin, coalesce(helpful[1], 0)::BIGINT AS hv, coalesce(helpful[2], 0)::BIGINT AS tv
  FROM reviews)
SELECT asin, count(*)::BIGINT AS review_rows, count_if(tv > 0)::BIGINT AS voted_reviews,
       sum(hv)::BIGINT AS helpful_votes, sum(tv)::BIGINT AS total_votes,
       sum(hv) / nullif(sum(tv), 0) AS helpful_share
FROM v GROUP BY asin
"""


def product_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product key and UTC review year: rows, ratings and mean rating,
    to watch rating drift over time."""
    return ratings.rating_trend(tables.reviews(spark, data_dir).select(
        "asin", "unixReviewTime", "overall"))


PRODUCT_RATING_TREND_SQL = """
SELECT asin,
       year(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER))::INTEGER AS review_year,
       count(*)::BIGINT AS review_rows, count(overall)::BIGINT AS ratings, avg(overall) AS mean_rating
FROM reviews GROUP BY ALL
"""
