"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Hashable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from catalog_features.session import result_root


Tables = TypeVar("Tables")
_held: dict = {}


def held(key: Hashable, make: Callable[[], Tables]) -> Tables:
    """What ``make`` returns, remembered in this Python worker until another key asks.

    Workers outlive stages.  One operator's tables at a time keep their memory in bounds,
    however many operators follow each other.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    This cuts the lineage: a lost executor costs the tasks it was running, not
    the work before.  Each call has a folder of its own under the shared
    folder that ``spark.checkpoint.dir`` names.
    """
    spark: SparkSession = df.sparkSession
    path = posixpath.join(result_root(spark), "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def schema_with(df: DataFrame, **types: T.DataType) -> T.StructType:
    """The schema of ``df`` and further columns."""
    return T.StructType([*df.schema.fields, *(T.StructField(name, kind) for name, kind in types.items())])
