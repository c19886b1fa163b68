"""Writers for named results and tables.

A job that "saves its result" writes it once and hands back a DataFrame
that reads the written files, so the caller's next action does not run the
whole plan a second time and the lineage is cut at the write.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame

from ..session import result_root


def result_path(spark, name: str, root: str | None = None, source: str | None = None) -> str:
    """``<root>/<name>``, or ``<root>/<name>/src=<hash>`` for a result of
    one input, so results of different inputs never overwrite each other."""
    path = posixpath.join(root or result_root(spark), name)
    if source:
        path = posixpath.join(path, "src=" + hashlib.sha1(source.encode()).hexdigest()[:12])
    return path


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df``; the write is a single Spark job."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def fresh_path(spark, name: str) -> str:
    """A folder of its own under the result folder, for one table or model of one run."""
    return posixpath.join(result_root(spark), name, uuid.uuid4().hex)


def save_scratch(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table of one run and return a reader of it.

    This cuts the lineage: a lost executor costs the tasks it was running, not the
    steps before.  No two runs share a folder."""
    path = fresh_path(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_result(df: DataFrame, name: str, root: str | None = None,
                fmt: str = "parquet", source: str | None = None) -> DataFrame:
    """Write ``df`` as the named result (of input ``source``) and return a
    reader of it."""
    spark = df.sparkSession
    path = result_path(spark, name, root, source)
    write_table(df, path, fmt)
    return spark.read.format(fmt).load(path)
