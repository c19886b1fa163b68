"""Versions of feed records per product and the merge into the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .joins import join_lookup

RECORD_COLUMNS = ["title", "price", "brand", "categories", "salesRank", "related"]


def latest_versions(valid: DataFrame) -> DataFrame:
    """Per asin: versions (valid lines) and the newest record (largest
    received_at, then largest line_id).

    One aggregation carries the whole winning record, so the feed is read
    once; partial aggregation keeps one candidate per key and input
    partition, which also absorbs products updated very often.
    """
    record = F.struct(F.col("line_id").alias("latest_line_id"), "received_at", *RECORD_COLUMNS)
    winners = valid.groupBy("asin").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max_by(record, F.struct("received_at", "line_id")).alias("w"))
    return winners.select("asin", "versions", "w.latest_line_id", "w.received_at",
                          *[f"w.{c}" for c in RECORD_COLUMNS])


def in_slices(valid: DataFrame) -> DataFrame:
    """Feed records in ranges of (asin, received_at, line_id), numbered by ``slice``.

    ``content`` is a digest of the record's fields.  Ranges have similar row
    counts, so a product updated very often spreads over many of them.  Save
    the result before use: a range's number must not change between uses.
    """
    # Adding 0.0 makes the two zeros one.
    fields = [(F.col("price") + 0.0).alias("price") if c == "price" else F.col(c) for c in RECORD_COLUMNS]
    return (valid.withColumn("content", F.sha2(F.to_json(F.struct(*fields)), 256))
            .repartitionByRange("asin", "received_at", "line_id").withColumn("slice", F.spark_partition_id()))


def version_history(sliced: DataFrame) -> DataFrame:
    """Every version of each product's record and the period in which it was current.

    ``sliced`` comes from ``in_slices``.  Equal neighbours are first merged
    within each slice; a summary row per product and slice then tells how many
    versions came before it and whether its first one continues the last one of
    the slice before.  No task orders all records of a product.
    """
    in_order = Window.partitionBy("asin", "slice").orderBy("received_at", "line_id")
    runs = (sliced.withColumn("starts", (~F.lag("content").over(in_order).eqNullSafe(F.col("content"))).cast("int"))
            .withColumn("run", F.sum("starts").over(in_order))
            .groupBy("asin", "slice", "run").agg(
                F.count(F.lit(1)).alias("records"), F.min("received_at").alias("valid_from"),
                F.first("content").alias("content"),
                F.min_by(F.struct(*RECORD_COLUMNS), F.struct("received_at", "line_id")).alias("record")))
    by_slice = Window.partitionBy("asin").orderBy("slice")
    before = (runs.groupBy("asin", "slice").agg(
                  F.max("run").alias("runs"), F.min_by("content", "run").alias("first"), F.max_by("content", "run").alias("last"))
              .withColumn("continues", F.lag("last").over(by_slice).eqNullSafe(F.col("first")).cast("int"))
              .withColumn("before", F.sum(F.col("runs") - F.col("continues")).over(by_slice) - F.col("runs"))
              .select("asin", "slice", "before"))
    versions = (runs.join(before, ["asin", "slice"])
                .groupBy("asin", (F.col("before") + F.col("run")).cast("int").alias("version")).agg(
                    F.min_by("record", F.struct("slice", "run")).alias("record"), F.sum("records").alias("records"),
                    F.min("valid_from").alias("valid_from")))
    following = versions.select("asin", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["asin", "version"], "left").select(
        "asin", "version", *[f"record.{c}" for c in RECORD_COLUMNS], "records", "valid_from", "valid_to")


UPSERT_COLUMNS = ["asin", "title", "price", "brand", "categories", "salesRank", "related",
                  "imUrl", "description", "updated_at"]


def upsert(products: DataFrame, latest: DataFrame) -> DataFrame:
    """Replace every catalogue row of a product with its newest feed record.

    Products without a feed record keep all their rows (updated_at NULL).
    A replaced product keeps imUrl and description of one of its catalogue
    rows: a row with an image address first, then the smallest address,
    then a row with a description, then the smallest description, so the
    choice is deterministic.  A new product has NULL for both.  Applying the same feed to the result changes nothing.

    One full outer join on the key splits the catalogue into kept rows and
    rows to replace; only the latter are grouped.
    """
    feed_side = latest.select("asin", F.struct(*RECORD_COLUMNS, "received_at").alias("new"))
    joined = join_lookup(products, feed_side, ["asin"], "full")
    unchanged = (joined.where(F.col("new").isNull())
                 .withColumn("updated_at", F.lit(None).cast("timestamp"))
                 .select(*UPSERT_COLUMNS))
    replaced = (joined.where(F.col("new").isNotNull())
                .groupBy("asin")
                .agg(F.first("new").alias("new"),
                     F.min(F.struct(F.col("imUrl").isNull().alias("no_url"), "imUrl",
                                    F.col("description").isNull().alias("no_text"),
                                    "description")).alias("old"))
                .select("asin", *[F.col(f"new.{c}").alias(c) for c in RECORD_COLUMNS],
                        F.col("old.imUrl").alias("imUrl"),
                        F.col("old.description").alias("description"),
                        F.col("new.received_at").alias("updated_at")))
    return unchanged.unionByName(replaced)
