"""The job table and the command line."""

from __future__ import annotations

import posixpath

from catalog_features import __main__ as cli
from catalog_features.jobs import JOBS


def test_every_job_takes_spark_and_a_folder():
    import inspect
    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "data_dir"], name


def test_command_line_writes_a_result(spark, data_root, scratch_dir):
    out = posixpath.join(scratch_dir, "histogram")
    cli.main(["rating_histogram", posixpath.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
