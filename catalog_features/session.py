"""Session settings and shared storage locations."""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession

# Settings every job here benefits from: adaptive execution re-plans joins
# and shuffle partition counts from runtime sizes and splits skewed join
# partitions (popular products are link and review hot spots).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state on disk: it grows with the number of keys.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

RESULT_DIR_CONF = "spark.catalog_features.resultDir"


def build_session(master: str | None = None, app_name: str = "catalog-features",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    return current.get() if current.isDefined() else None


def result_root(spark: SparkSession) -> str:
    """Folder under which named results and fitted models are written.

    Order of preference: an explicit ``spark.catalog_features.resultDir``,
    then a folder inside the shared checkpoint directory, then the SQL
    warehouse directory.  All three are cluster-wide locations.
    """
    explicit = spark.conf.get(RESULT_DIR_CONF, None)
    if explicit:
        return explicit
    shared = checkpoint_dir(spark)
    if shared:
        return posixpath.join(shared, "catalog_features")
    return posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "catalog_features")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` (local, HDFS, object store) and the path."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def file_versions(spark: SparkSession, paths: list[str]) -> list[tuple[str, int, int]]:
    """Path, length and modification time of files, so that saved work on a
    file that was replaced under the same name is not taken for current."""
    uri = spark.sparkContext._jvm.java.net.URI
    out = []
    for path in sorted(paths):
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri(path) if ":" in path else path)
        status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
        out.append((path, status.getLen(), status.getModificationTime()))
    return out


def plan_fingerprint(df: DataFrame) -> str:
    """The query's logical plan as text that is stable across sessions:
    expression ids, object addresses and the counters PySpark appends to
    lambda variable names are removed.  Used to key saved state (stream
    checkpoints, fitted models) by the query that produced it."""
    text = df._jdf.queryExecution().logical().toString()
    return re.sub(r"@[0-9a-f]+|#\d+L?|(?<=[A-Za-z])_\d+\b", "", text)
