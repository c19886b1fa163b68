"""Streaming review jobs: rating statistics per product, counts per review
day, and removal of exact repeated rows."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import tables
from . import runner

STATS_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("meanRating", T.DoubleType()),
    T.StructField("countRating", T.LongType()),
    T.StructField("review_rows", T.LongType()),
])

DAILY_SCHEMA = T.StructType([
    T.StructField("review_date", T.DateType()),
    T.StructField("review_rows", T.LongType()),
    T.StructField("ratings", T.LongType()),
    T.StructField("mean_rating", T.DoubleType()),
])


def _review_source(spark: SparkSession, data_dir: str, max_files: int | None) -> tuple[str, DataFrame]:
    path = tables.table_path(data_dir, tables.REVIEWS)
    return path, runner.read_stream(spark, path, tables.REVIEW_SCHEMA, max_files)


def _upsert_stream(spark: SparkSession, job: str, source: str, aggregated: DataFrame,
                   keys: list[str], schema: T.StructType, once: bool,
                   compact_every: int = 50) -> DataFrame:
    """Run a keyed streaming aggregation in update mode.

    Each micro-batch writes the keys it changed (with their full current
    values); the result table is the newest value of every key, compacted
    every ``compact_every`` batches.  The aggregation state lives in the
    checkpoint.
    """
    root = runner.stream_root(spark, job, source, aggregated)
    table = runner.KeyedUpdates(root, keys, schema, compact_every)
    writer = aggregated.writeStream.outputMode("update").foreachBatch(table.write)
    runner.run(writer, posixpath.join(root, "checkpoint"), once=once)
    return table.current(spark)


def rating_stats_stream(spark: SparkSession, data_dir: str, max_files: int | None = 100,
                        once: bool = True, compact_every: int = 50) -> DataFrame:
    """Per product key: meanRating, countRating, review_rows, kept current
    as reviews stream in.  Every row counts once, however late; the state
    is one row per product key, so no watermark is needed to bound it."""
    source, stream = _review_source(spark, data_dir, max_files)
    agg = stream.groupBy("asin").agg(
        F.avg("overall").alias("meanRating"),
        F.count("overall").alias("countRating"),
        F.count(F.lit(1)).alias("review_rows"))
    return _upsert_stream(spark, "rating_stats", source, agg, ["asin"], STATS_SCHEMA, once,
                          compact_every)


def review_day(unix_seconds: F.Column) -> F.Column:
    """UTC calendar day of a Unix time, independent of the session zone."""
    return F.date_from_unix_date(F.floor(unix_seconds / 86400).cast("int"))


def review_daily_counts_stream(spark: SparkSession, data_dir: str, max_files: int | None = 100,
                               once: bool = True, allowed_lateness: str | None = None,
                               compact_every: int = 50) -> DataFrame:
    """Per review day: rows, ratings and mean rating, updated as late rows
    arrive.

    The state is one row per calendar day, so by default every day stays
    open and no late row is ever dropped.  ``allowed_lateness`` (for
    example ``"1000 days"``) adds a watermark on the review day that lets
    Spark drop the state of older days; rows later than that are dropped.
    """
    source, stream = _review_source(spark, data_dir, max_files)
    days = stream.withColumn("review_date", review_day(F.col("unixReviewTime")))
    keys = ["review_date"]
    if allowed_lateness:
        # State is evicted only for event-time keys, so group by the one-day
        # window of the review time as well; it names the same UTC day.
        days = (days.withColumn("review_ts", F.timestamp_seconds("unixReviewTime"))
                .withWatermark("review_ts", allowed_lateness))
        keys = [F.window("review_ts", "1 day"), "review_date"]
    agg = days.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count("overall").alias("ratings"),
        F.avg("overall").alias("mean_rating")
    ).select("review_date", "review_rows", "ratings", "mean_rating")
    return _upsert_stream(spark, "review_daily_counts", source, agg, ["review_date"],
                          DAILY_SCHEMA, once, compact_every)


def row_fingerprint(df: DataFrame) -> F.Column:
    """SHA-256 of a canonical JSON form of the whole row.

    NULL fields are written out, timestamps become microseconds since the
    epoch (independent of the session time zone) and -0.0 is folded into
    0.0, so two rows share a fingerprint exactly when all their columns are
    equal (up to SHA-256 collisions), in any session.  Keying deduplication
    state on 32 bytes instead of the full row keeps the state small.
    """
    def canonical(field: T.StructField) -> F.Column:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DoubleType):
            c = c + F.lit(0.0)
        elif isinstance(field.dataType, T.TimestampType):
            c = F.unix_micros(c)
        return c.alias(field.name)

    text = F.to_json(F.struct(*[canonical(f) for f in df.schema.fields]),
                     {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(text, 256))


def review_dedup_stream(spark: SparkSession, data_dir: str, max_files: int | None = 100,
                        once: bool = True) -> DataFrame:
    """Append every distinct review row once, however late a copy arrives.

    The dedup state (one fingerprint per distinct row) is never expired,
    because a copy may arrive at any time."""
    source, stream = _review_source(spark, data_dir, max_files)
    distinct = (stream.withColumn("_fp", row_fingerprint(stream))
                .dropDuplicates(["_fp"]).drop("_fp"))
    root = runner.stream_root(spark, "review_dedup", source, distinct)
    out = posixpath.join(root, "rows")
    writer = distinct.writeStream.outputMode("append").format("parquet").option("path", out)
    runner.run(writer, posixpath.join(root, "checkpoint"), once=once)
    return spark.read.schema(tables.REVIEW_SCHEMA).parquet(out)


REVIEW_DAILY_COUNTS_SQL = """
SELECT (DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS review_date,
       count(*)::BIGINT AS review_rows, count(overall)::BIGINT AS ratings, avg(overall) AS mean_rating
FROM reviews GROUP BY review_date
"""
