"""Readers for the catalogue, review, feed and example tables.

Tables are Parquet folders or files named ``<table>.parquet`` under a data
directory.  Readers return plain DataFrames so that column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRODUCTS = "product_meta"
REVIEWS = "reviews"
FEED_LINES = "meta_lines"
EXAMPLES = "rating_examples"
PROBES = "probe_words"

PRODUCT_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("imUrl", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("categories", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("salesRank", T.MapType(T.StringType(), T.IntegerType())),
    T.StructField("related", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    T.StructField("description", T.StringType()),
])

REVIEW_SCHEMA = T.StructType([
    T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("helpful", T.ArrayType(T.IntegerType())),
    T.StructField("reviewText", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("reviewTime", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

EXAMPLE_SCHEMA = T.StructType([
    T.StructField("example_id", T.LongType()),
    T.StructField("asin", T.StringType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("overall", T.DoubleType()),
    T.StructField("split", T.StringType()),
])

PROBE_SCHEMA = T.StructType([
    T.StructField("probe_id", T.IntegerType()),
    T.StructField("word", T.StringType()),
])

SCHEMAS = {
    PRODUCTS: PRODUCT_SCHEMA,
    REVIEWS: REVIEW_SCHEMA,
    FEED_LINES: FEED_LINE_SCHEMA,
    EXAMPLES: EXAMPLE_SCHEMA,
    PROBES: PROBE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_json_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read newline-delimited JSON records against the declared schema.

    Catalogue dumps arrive as nested JSON; reading with the declared schema
    skips inference (a full extra pass over the data) and keeps map entries
    in their stored order.
    """
    return spark.read.schema(SCHEMAS[name]).json(path)


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRODUCTS)


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REVIEWS)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_LINES)


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXAMPLES)


def probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROBES)
