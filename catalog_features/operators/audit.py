"""Data-quality audits of the raw catalogue and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .joins import join_lookup

STRING_COLUMNS = ("asin", "title", "imUrl", "brand", "description")
NESTED_COLUMNS = ("categories", "salesRank", "related")
PROFILED_COLUMNS = ("asin", "title", "price", "imUrl", "brand", "categories", "salesRank",
                    "related", "description")


def column_profile(products: DataFrame) -> DataFrame:
    """Per column: total_rows, null_count, empty_count, distinct_count.

    All metrics are evaluated in one aggregation over one scan; the one-row
    result is then turned into one row per column.
    """
    metrics = [F.count(F.lit(1)).alias("total_rows")]
    for c in PROFILED_COLUMNS:
        metrics.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        if c in STRING_COLUMNS:
            metrics.append(F.count_if(F.col(c) == "").alias(f"{c}__empty"))
        elif c in NESTED_COLUMNS:
            metrics.append(F.count_if(F.size(F.col(c)) == 0).alias(f"{c}__empty"))
        if c not in NESTED_COLUMNS:
            metrics.append(F.count_distinct(F.col(c)).alias(f"{c}__distinct"))
    wide = products.agg(*metrics)
    entries = []
    for c in PROFILED_COLUMNS:
        empty = F.col(f"{c}__empty") if c != "price" else F.lit(0).cast("long")
        distinct = (F.col(f"{c}__distinct") if c not in NESTED_COLUMNS
                    else F.lit(None).cast(T.LongType()))
        entries.append(F.struct(
            F.lit(c).alias("column_name"),
            F.col("total_rows"),
            F.col(f"{c}__nulls").alias("null_count"),
            empty.alias("empty_count"),
            distinct.alias("distinct_count"),
        ))
    return wide.select(F.inline(F.array(*entries)))


def version_key(products: DataFrame) -> F.Column:
    """All nine catalogue columns as one comparable value.  Maps become
    their entry lists, which compare in stored order."""
    return F.struct(
        "title", "price", "imUrl", "brand", "categories",
        F.map_entries("salesRank").alias("salesRank"),
        F.map_entries("related").alias("related"),
        "description",
    )


def duplicate_keys(products: DataFrame) -> DataFrame:
    """Keys on two or more rows, with their number of different versions.

    Keys are counted on the narrow key column first; only rows of repeated
    keys are then shuffled with all their columns.
    """
    repeated = (products.groupBy("asin").agg(F.count(F.lit(1)).alias("product_rows"))
                .where(F.col("product_rows") >= 2))
    rows = join_lookup(products, repeated.select("asin"), ["asin"], "inner")
    versions = (rows.groupBy("asin", version_key(rows).alias("version"))
                .agg(F.count(F.lit(1)).alias("n"))
                .groupBy("asin").agg(F.count(F.lit(1)).alias("distinct_versions")))
    return repeated.join(versions, "asin").select("asin", "product_rows", "distinct_versions")


def exact_duplicate_summary(reviews: DataFrame) -> DataFrame:
    """total_rows, distinct_rows, repeated_groups and surplus_rows, where
    rows are copies when every column is equal (NULL equal to NULL)."""
    groups = reviews.groupBy(*reviews.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.sum("n").cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_groups"),
    ).select(
        F.coalesce("total_rows", F.lit(0).cast("long")).alias("total_rows"),
        "distinct_rows", "repeated_groups",
        (F.coalesce("total_rows", F.lit(0).cast("long")) - F.col("distinct_rows")).alias("surplus_rows"),
    )
