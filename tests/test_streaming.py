"""Streams over several landing files, stopped and resumed, equal the
batch results; late copies are still dropped."""

from __future__ import annotations

import os
import posixpath

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from catalog_features.operators import ratings
from catalog_features.sources import feed, tables
from catalog_features.streaming import feed as feed_stream
from catalog_features.streaming import reviews as streams
from catalog_features.streaming import runner

from .conftest import rows_of


def land(df, folder: str, name: str, parts: int, first: int = 0):
    """Write ``df`` as ``parts`` files into the table folder."""
    path = posixpath.join(folder, f"{name}.parquet")
    for i in range(parts):
        chunk = df.where(F.pmod(F.hash(*df.columns), F.lit(parts)) == i)
        chunk.coalesce(1).write.mode("append").parquet(path)
    return path


@pytest.fixture
def review_source(spark, data_root):
    return tables.reviews(spark, posixpath.join(data_root, "sf0.001"))


def test_rating_stats_resume_without_loss_or_double_count(spark, review_source, scratch_dir):
    first = review_source.where(F.pmod(F.xxhash64("reviewerID", "asin"), F.lit(2)) == 0)
    rest = review_source.where(F.pmod(F.xxhash64("reviewerID", "asin"), F.lit(2)) == 1)
    assert not rest.isEmpty()
    land(first, scratch_dir, "reviews", 3)
    streams.rating_stats_stream(spark, scratch_dir, max_files=1, compact_every=2)
    # Late and repeated rows land after the stop; the run resumes.
    land(rest, scratch_dir, "reviews", 2)
    land(review_source.limit(20), scratch_dir, "reviews", 1)
    result = streams.rating_stats_stream(spark, scratch_dir, max_files=1, compact_every=2)
    everything = review_source.unionByName(review_source.limit(20))
    expected = ratings.rating_stats(everything.select("asin", "overall"))
    assert rows_of(result.collect()) == rows_of(expected.collect())


def test_daily_counts_equal_batch(spark, review_source, scratch_dir):
    land(review_source, scratch_dir, "reviews", 4)
    result = streams.review_daily_counts_stream(spark, scratch_dir, max_files=1)
    day = streams.review_day(F.col("unixReviewTime"))
    expected = review_source.groupBy(day.alias("review_date")).agg(
        F.count(F.lit(1)).alias("review_rows"), F.count("overall").alias("ratings"),
        F.avg("overall").alias("mean_rating"))
    assert rows_of(result.collect()) == rows_of(expected.collect())


def test_dedup_drops_copies_in_later_batches(spark, review_source, scratch_dir):
    land(review_source, scratch_dir, "reviews", 2)
    streams.review_dedup_stream(spark, scratch_dir, max_files=1)
    land(review_source.limit(30), scratch_dir, "reviews", 1)
    result = streams.review_dedup_stream(spark, scratch_dir, max_files=1)
    assert rows_of(result.collect()) == rows_of(review_source.dropDuplicates().collect())


def test_feed_stream_lands_every_line_once(spark, data_root, scratch_dir):
    lines = tables.feed_lines(spark, posixpath.join(data_root, "sf0.01"))
    land(lines, scratch_dir, "meta_lines", 3)
    records = feed_stream.catalog_feed_stream_ingest(spark, scratch_dir, max_files=1)
    source = tables.table_path(scratch_dir, tables.FEED_LINES)
    stream = runner.read_stream(spark, source, tables.FEED_LINE_SCHEMA, 1)
    root = runner.stream_root(spark, "catalog_feed_ingest", source, feed.parse_lines(stream))
    quarantine = spark.read.parquet(posixpath.join(root, "quarantine"))
    assert records.count() + quarantine.count() == lines.count()
    assert records.select("line_id").distinct().count() == records.count()


def test_daily_counts_with_a_watermark_keep_rows_within_lateness(spark, review_source, scratch_dir):
    land(review_source, scratch_dir, "reviews", 3)
    # Lateness longer than the whole review history: nothing may be dropped.
    result = streams.review_daily_counts_stream(spark, scratch_dir, max_files=1,
                                                allowed_lateness="10000 days")
    day = streams.review_day(F.col("unixReviewTime"))
    expected = review_source.groupBy(day.alias("review_date")).agg(
        F.count(F.lit(1)).alias("review_rows"), F.count("overall").alias("ratings"),
        F.avg("overall").alias("mean_rating"))
    assert rows_of(result.collect()) == rows_of(expected.collect())


def test_row_fingerprint_ignores_the_session_time_zone(spark, review_source):
    rows = review_source.limit(50)
    prints = []
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            prints.append(sorted(r[0] for r in rows.select(streams.row_fingerprint(rows)).collect()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert prints[0] == prints[1]


def make_old(folder: str, before: set[str], days: int = 10) -> set[str]:
    """Set back the modification time of the files that landed since ``before``."""
    files = {os.path.join(folder, name) for name in os.listdir(folder) if name.endswith(".parquet")}
    for file in files - before:
        moment = os.path.getmtime(file) - days * 86400
        os.utime(file, (moment, moment))
    return files


@pytest.mark.parametrize("job", ["rating", "daily", "dedup"])
def test_files_that_land_late_count(spark, review_source, scratch_dir, job):
    run = {"rating": streams.rating_stats_stream, "daily": streams.review_daily_counts_stream,
           "dedup": streams.review_dedup_stream}[job]
    half = F.pmod(F.xxhash64("reviewerID", "asin"), F.lit(2))
    path = land(review_source.where(half == 0), scratch_dir, "reviews", 1)
    run(spark, scratch_dir)
    before = {os.path.join(path, name) for name in os.listdir(path) if name.endswith(".parquet")}
    land(review_source.where(half == 1), scratch_dir, "reviews", 1)
    make_old(path, before)
    result = run(spark, scratch_dir)
    if job == "dedup":
        assert result.count() == review_source.dropDuplicates().count()
    else:
        assert result.agg(F.sum("review_rows")).first()[0] == review_source.count()


def test_late_feed_files_are_ingested(spark, data_root, scratch_dir):
    lines = tables.feed_lines(spark, posixpath.join(data_root, "sf0.001"))
    half = F.pmod(F.xxhash64("line_id"), F.lit(2))
    path = land(lines.where(half == 0), scratch_dir, "meta_lines", 1)
    feed_stream.catalog_feed_stream_ingest(spark, scratch_dir)
    before = {os.path.join(path, name) for name in os.listdir(path) if name.endswith(".parquet")}
    land(lines.where(half == 1), scratch_dir, "meta_lines", 1)
    make_old(path, before)
    result = feed_stream.catalog_feed_stream_ingest(spark, scratch_dir)
    assert result.count() == feed.valid_records(feed.parse_lines(lines)).count()


def test_a_replaced_table_file_is_read_again(spark, review_source, scratch_dir):
    path = os.path.join(scratch_dir, "reviews.parquet")
    for rows in (review_source.limit(50), review_source):
        pq.write_table(rows.toArrow(), path)
        result = streams.review_dedup_stream(spark, scratch_dir)
        assert result.count() == rows.dropDuplicates().count()
