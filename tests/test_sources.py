"""Round trips through the JSON and Parquet sources and the result sinks."""

from __future__ import annotations

import posixpath

from pyspark.sql import functions as F

from catalog_features.plans import reports
from catalog_features.sources import sinks, tables

from .conftest import rows_of
from .fixtures import product_frame


def test_json_round_trip_keeps_values_and_map_order(spark, scratch_dir):
    products = product_frame(spark).withColumn(
        "salesRank", F.expr("map('Zeta', 5, 'Alpha', 1)"))
    path = posixpath.join(scratch_dir, "catalogue.json")
    products.write.mode("overwrite").json(path)
    back = tables.read_json_table(spark, path, tables.PRODUCTS)
    assert back.schema == tables.PRODUCT_SCHEMA
    assert rows_of(back.collect()) == rows_of(products.collect())
    keys = [r[0] for r in back.select(F.map_keys("salesRank")).collect()]
    assert keys == [["Zeta", "Alpha"]] * 7


def test_reports_agree_for_frames_json_and_tables(spark, scratch_dir):
    products = product_frame(spark)
    folder = posixpath.join(scratch_dir, "same-catalogue")
    products.write.mode("overwrite").parquet(tables.table_path(folder, tables.PRODUCTS))
    path = posixpath.join(folder, "catalogue.json")
    products.write.mode("overwrite").json(path)
    from_json = tables.read_json_table(spark, path, tables.PRODUCTS)
    for job, profile in [(reports.catalog_report, reports.profile_catalog),
                         (reports.related_price_report, reports.profile_related_prices),
                         (reports.imputation_report, reports.profile_imputation)]:
        stored = rows_of(job(spark, folder).collect())
        assert rows_of(profile(products).collect()) == stored
        assert rows_of(profile(from_json).collect()) == stored


def test_saved_results_are_kept_per_input(spark, scratch_dir):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    first = sinks.save_result(a, "probe", root=scratch_dir, source="input-a")
    second = sinks.save_result(b, "probe", root=scratch_dir, source="input-b")
    assert [r.x for r in first.collect()] == [1]
    assert [r.x for r in second.collect()] == [2]
