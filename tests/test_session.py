"""Where results, fits and stream checkpoints are written."""

from __future__ import annotations

from catalog_features.session import RESULT_DIR_CONF, checkpoint_dir, result_root


def test_explicit_result_folder_wins(spark, scratch_dir):
    old = spark.conf.get(RESULT_DIR_CONF, None)
    spark.conf.set(RESULT_DIR_CONF, scratch_dir)
    try:
        assert result_root(spark) == scratch_dir
    finally:
        if old is None:
            spark.conf.unset(RESULT_DIR_CONF)
        else:
            spark.conf.set(RESULT_DIR_CONF, old)


def test_checkpoint_folder_is_the_fallback(spark):
    old = spark.conf.get(RESULT_DIR_CONF, None)
    spark.conf.unset(RESULT_DIR_CONF)
    try:
        shared = checkpoint_dir(spark)
        assert shared
        assert result_root(spark).startswith(shared.rstrip("/") + "/")
    finally:
        if old is not None:
            spark.conf.set(RESULT_DIR_CONF, old)
