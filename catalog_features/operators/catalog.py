"""Flattening of the nested catalogue fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import first_rank_entry, impute_text, primary_category


def category_rank(products: DataFrame) -> DataFrame:
    """asin, category, bestSalesCategory, bestSalesRank per product row."""
    entry = first_rank_entry("salesRank")
    return products.select(
        "asin",
        primary_category("categories").alias("category"),
        entry.getField("key").alias("bestSalesCategory"),
        entry.getField("value").alias("bestSalesRank"),
    )


def processed_catalog(products: DataFrame) -> DataFrame:
    """asin, imputed title and primary category: the input of the text and
    category features."""
    return products.select(
        "asin",
        impute_text("title").alias("title"),
        primary_category("categories").alias("category"),
    )


def sales_rank_category_stats(flat: DataFrame) -> DataFrame:
    """Sales-rank statistics per first-entry category (non-NULL only)."""
    return (flat.where(F.col("bestSalesCategory").isNotNull())
            .groupBy("bestSalesCategory")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.avg("bestSalesRank").alias("mean_rank"),
                 F.min("bestSalesRank").alias("min_rank"),
                 F.max("bestSalesRank").alias("max_rank")))


def priced_products(products: DataFrame, price: str = "price") -> DataFrame:
    """Rows with a usable price: present and above 0.  NaN compares above
    every number in Spark, so NaN prices are kept."""
    return products.where(F.col(price) > 0)
