"""Shared plumbing: stream sources, checkpoints and batch-keyed tables."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ..session import file_system, file_versions, plan_fingerprint, result_root


# Version of the sink layout (update batches, snapshots, file sink), which
# the query plan does not show; raising it starts every stream afresh.
SINK_LAYOUT_VERSION = 4
# Longer than any file can be late.
ANY_AGE = "36500d"


def stream_root(spark: SparkSession, job: str, source: str, query: DataFrame | None = None) -> str:
    """Folder holding a stream's checkpoint and output.

    It is keyed by the source, the sink layout and, when given, the query's
    plan: a changed query starts from a fresh checkpoint instead of resuming
    state it cannot read, while a rerun of the same query resumes.  A table
    stored as a single file is keyed by its version too, as a stream never
    reads a file again that was replaced under the same name.
    """
    ident = f"{SINK_LAYOUT_VERSION}\n{source}"
    if not _is_directory(spark, source):
        ident += f"\n{file_versions(spark, [source])}"
    if query is not None:
        ident += "\n" + plan_fingerprint(query)
    key = hashlib.sha1(ident.encode()).hexdigest()[:12]
    return posixpath.join(result_root(spark), "streams", f"{job}-{key}")


def _is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def _has_batches(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath) and len(fs.listStatus(hpath)) > 0


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing under ``path`` as a stream.

    A table stored as a folder streams every file landing in it; a table
    stored as a single file streams from its folder, restricted by name to
    that file.
    """
    # By default a file over a week older than the newest one seen is skipped.
    reader = spark.readStream.schema(schema).format("parquet").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.load(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).load(folder)


def run(writer: DataStreamWriter, checkpoint: str, once: bool = True,
        processing_time: str | None = None) -> StreamingQuery:
    """Start a query; with ``once`` it drains what is available and stops.

    A continuous query goes on; ``spark.streams.active`` lists it, to stop it or
    to see whether it failed.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch into its own folder of ``table``; a replay of
    the same batch overwrites that folder, so output is written once."""
    df.write.mode("overwrite").parquet(posixpath.join(table, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All batches written to ``table`` (empty when none has been written)."""
    if _has_batches(spark, table):
        return spark.read.parquet(table)
    return spark.createDataFrame([], StructType(schema.fields).add("batch_id", "int"))


def committed_batches(spark: SparkSession, table: str) -> list[int]:
    """Batch ids of ``table`` whose write finished (a _SUCCESS marker)."""
    fs, hpath = file_system(spark, table)
    if not fs.exists(hpath):
        return []
    ids = []
    jvm = spark.sparkContext._jvm
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


class KeyedUpdates:
    """A table kept current from update-mode micro-batches.

    Every batch writes the keys it changed under ``updates/batch_id=N``.
    Every ``compact_every`` batches the newest value of every key is written
    as ``snapshots/batch_id=N``; the current table is the newest snapshot
    plus the updates after it, so reads do not grow with the stream's age.
    """

    def __init__(self, root: str, keys: list[str], schema: StructType, compact_every: int = 50):
        self.updates = posixpath.join(root, "updates")
        self.snapshots = posixpath.join(root, "snapshots")
        self.keys = keys
        self.schema = schema
        self.compact_every = compact_every

    def write(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.updates, batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            write_batch(self.current(batch.sparkSession, upto=batch_id), self.snapshots, batch_id)

    def current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        snaps = [b for b in committed_batches(spark, self.snapshots) if upto is None or b < upto]
        since = snaps[-1] if snaps else -1
        updates = read_batches(spark, self.updates, self.schema).where(F.col("batch_id") > since)
        if upto is not None:
            updates = updates.where(F.col("batch_id") <= upto)
        if snaps:
            base = (spark.read.parquet(posixpath.join(self.snapshots, f"batch_id={since}"))
                    .withColumn("batch_id", F.lit(since)))
            updates = base.unionByName(updates)
        return latest_per_key(updates, self.keys)


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The newest update of every key (largest batch id)."""
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    return (updates.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
            .select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]))
