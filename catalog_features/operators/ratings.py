"""Rating aggregates per product and per reviewer.

Reviews are aggregated to one row per key *before* any join.  The partial
(map-side) aggregation also absorbs hot keys: a product holding a large
share of all reviews becomes one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .joins import join_lookup


def rating_stats(reviews: DataFrame, key: str = "asin", rating: str = "overall") -> DataFrame:
    """Per key: meanRating, countRating (non-NULL ratings) and review_rows."""
    return reviews.groupBy(key).agg(
        F.avg(rating).alias("meanRating"),
        F.count(rating).alias("countRating"),
        F.count(F.lit(1)).alias("review_rows"),
    )


def with_ratings(products: DataFrame, reviews: DataFrame, key: str = "asin") -> DataFrame:
    """Attach meanRating and countRating to every product row.

    Unreviewed products keep NULL for both; products whose reviews carry no
    rating get countRating 0.  Reviews of unknown products drop out.
    """
    stats = rating_stats(reviews.select(key, "overall"), key).drop("review_rows")
    return join_lookup(products, stats, [key], "left")


def reviewer_stats(reviews: DataFrame) -> DataFrame:
    """Per reviewer: rows, ratings, mean rating given, distinct products."""
    return reviews.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count("overall").alias("ratings"),
        F.avg("overall").alias("mean_rating"),
        F.count_distinct("asin").alias("products"),
    )


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Rows per distinct rating value, NULL ratings as their own row."""
    return reviews.groupBy("overall").agg(F.count(F.lit(1)).alias("review_rows"))


def orphan_reviews(reviews: DataFrame, products: DataFrame, key: str = "asin") -> DataFrame:
    """Review keys with no catalogue row, with their review and rating counts."""
    per_key = reviews.groupBy(key).agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count("overall").alias("ratings"),
    )
    # Distinct catalogue keys: repeats of a key collapse map-side first.
    return per_key.join(products.select(key).distinct(), key, "left_anti")


def category_rating_stats(rated_products: DataFrame) -> DataFrame:
    """Group product rows (with meanRating/countRating) by ``category``."""
    return rated_products.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("countRating").alias("reviewed_products"),
        F.sum("countRating").alias("ratings"),
        (F.sum(F.col("meanRating") * F.col("countRating"))
         / F.nullif(F.sum("countRating"), F.lit(0))).alias("mean_rating"),
        F.avg("meanRating").alias("mean_of_means"),
    )


def helpfulness_stats(reviews: DataFrame) -> DataFrame:
    """Per product key: reviews, reviews with votes, helpful and total votes,
    and the helpful share of all votes (NULL without votes).  ``helpful``
    holds ``[helpful votes, total votes]``."""
    helpful_votes = F.coalesce(F.get("helpful", 0), F.lit(0)).cast("long")
    total_votes = F.coalesce(F.get("helpful", 1), F.lit(0)).cast("long")
    return (reviews.select("asin", helpful_votes.alias("hv"), total_votes.alias("tv"))
            .groupBy("asin")
            .agg(F.count(F.lit(1)).alias("review_rows"),
                 F.count_if(F.col("tv") > 0).alias("voted_reviews"),
                 F.sum("hv").alias("helpful_votes"),
                 F.sum("tv").alias("total_votes"))
            .withColumn("helpful_share",
                        F.col("helpful_votes") / F.nullif(F.col("total_votes"), F.lit(0))))


def rating_trend(reviews: DataFrame) -> DataFrame:
    """Per product key and UTC review year: rows, ratings and mean rating."""
    year = F.year(F.date_from_unix_date(F.floor(F.col("unixReviewTime") / 86400).cast("int")))
    return (reviews.select("asin", year.alias("review_year"), "overall")
            .groupBy("asin", "review_year")
            .agg(F.count(F.lit(1)).alias("review_rows"),
                 F.count("overall").alias("ratings"),
                 F.avg("overall").alias("mean_rating")))


def ratings_before(reviews: DataFrame, key: str, count: str, mean: str) -> DataFrame:
    """Per ``key`` and review day: number and mean of the key's ratings on earlier days.

    Ratings are summed per day first, so a popular key has one row per day.
    """
    earlier = Window.partitionBy(key).orderBy("unixReviewTime").rowsBetween(Window.unboundedPreceding, -1)
    days = reviews.groupBy(key, "unixReviewTime").agg(F.count("overall").alias("_n"), F.sum("overall").alias("_sum"))
    prior = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    return days.select(key, "unixReviewTime", prior.alias(count),
                       F.try_divide(F.sum("_sum").over(earlier), prior).alias(mean))
