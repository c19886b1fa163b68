"""Streaming ingest of catalogue feed lines: valid records to a typed
table, rejected lines with their reason to a quarantine table."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..sources import feed, tables
from . import runner

RECORD_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("brand", T.StringType()),
    T.StructField("categories", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("salesRank", T.MapType(T.StringType(), T.IntegerType())),
    T.StructField("related", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    T.StructField("received_at", T.TimestampType()),
])


def _write_both(batch: DataFrame, records: str, quarantine: str, batch_id: int) -> None:
    parsed = feed.parse_lines(batch).persist()
    try:
        runner.write_batch(feed.valid_records(parsed), records, batch_id)
        runner.write_batch(feed.quarantined(parsed), quarantine, batch_id)
    finally:
        parsed.unpersist()


def catalog_feed_stream_ingest(spark: SparkSession, data_dir: str, max_files: int | None = 100,
                               once: bool = True) -> DataFrame:
    """Validate and parse feed lines as they land; every line lands once,
    in the records table or in the quarantine table."""
    source = tables.table_path(data_dir, tables.FEED_LINES)
    stream = runner.read_stream(spark, source, tables.FEED_LINE_SCHEMA, max_files)
    root = runner.stream_root(spark, "catalog_feed_ingest", source, feed.parse_lines(stream))
    records = posixpath.join(root, "records")
    quarantine = posixpath.join(root, "quarantine")
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: _write_both(df, records, quarantine, batch_id))
    runner.run(writer, posixpath.join(root, "checkpoint"), once=once)
    return runner.read_batches(spark, records, RECORD_SCHEMA).drop("batch_id")
