"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import math
import os
import posixpath
import tempfile

import pytest
from pyspark.sql import SparkSession

from catalog_features.session import RECOMMENDED_CONF, RESULT_DIR_CONF


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (SparkSession.builder.master("local[4]").appName("catalog-features-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config(RESULT_DIR_CONF, posixpath.join(scratch, "results")))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(posixpath.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def normalise(value, digits: int = 6):
    """Make a result value comparable across engines."""
    import datetime
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits + 3}g}") if abs(value) >= 1e6 else round(value, digits)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        # Collected maps lose their stored order; compare them as sets of entries.
        return tuple(sorted(((normalise(k), normalise(v)) for k, v in value.items()), key=repr))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(rows) -> list:
    return sorted((normalise(tuple(r)) for r in rows), key=repr)
