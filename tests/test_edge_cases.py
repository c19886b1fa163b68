"""Edge cases: empty input, NaN and all-NULL prices, nested NULLs, map order."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from catalog_features.functions.columns import as_double, first_rank_entry, primary_category
from catalog_features.operators import quantiles
from catalog_features.plans import audit, reports

from .fixtures import product_frame, review_frame, write_catalogue


def test_empty_tables_give_null_statistics(spark, scratch_dir):
    products = product_frame(spark).where(F.lit(False))
    folder = write_catalogue(spark, scratch_dir, products=products,
                             reviews=review_frame(spark).where(F.lit(False)))
    row = reports.rating_report(spark, folder).first()
    assert row["count_total"] == 0 and row["mean_meanRating"] is None
    assert row["numNulls_countRating"] == 0
    median = audit.price_median_exact(spark, folder).first()
    assert (median["n_prices"], median["median_price"]) == (0, None)


def test_all_prices_null(spark, scratch_dir):
    products = product_frame(spark).withColumn("price", F.lit(None).cast("double"))
    folder = write_catalogue(spark, scratch_dir, products=products)
    row = reports.imputation_report(spark, folder).first()
    assert row["numNulls_meanImputedPrice"] == 7 and row["mean_medianImputedPrice"] is None


def test_nan_price_stays_and_sorts_highest(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("nan"),), (None,)], "price double")
    exact = quantiles.exact_lower_median(df, "price").first()
    approx = df.agg(quantiles.approx_lower_median("price").alias("m")).first()["m"]
    # Three values, NaN highest: rank ceil(3/2) = 2 is NaN.
    assert exact["n_prices"] == 3 and math.isnan(exact["median_price"]) and math.isnan(approx)



def test_lower_median_of_even_count(spark):
    df = spark.createDataFrame([(float(x),) for x in (4, 1, 3, 2)], "price double")
    assert quantiles.exact_lower_median(df, "price").first()["median_price"] == 2.0
    assert df.agg(quantiles.approx_lower_median("price")).first()[0] == 2.0


def test_nested_nulls_and_map_order(spark):
    row = spark.sql("""
        SELECT array(CAST(NULL AS STRING)) AS a1, array(array(CAST(NULL AS STRING))) AS a2,
               array(CAST(NULL AS ARRAY<STRING>), array('x')) AS a3,
               map('Zeta', 5, 'Alpha', 1) AS m
    """).select(
        primary_category(F.array(F.col("a1"))).alias("c1"),
        primary_category("a2").alias("c2"),
        primary_category("a3").alias("c3"),
        first_rank_entry("m").alias("e"),
    ).first()
    assert (row["c1"], row["c2"], row["c3"]) == (None, None, None)
    # The first stored entry wins, not the lowest rank.
    assert (row["e"]["key"], row["e"]["value"]) == ("Zeta", 5)


def test_as_double_accepts_only_decimal_numbers(spark):
    values = [" 12.5 ", "\t7\r", "$12.99", "12,50", "N/A", "", "NaN", "1e3", "-4", "12.99d"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "s string")
           .select(as_double("s")).collect()]
    assert got == [12.5, 7.0, None, None, None, None, None, 1000.0, -4.0, None]


@pytest.mark.parametrize("job", [reports.catalog_report, reports.related_price_report,
                                 reports.imputation_report, reports.rating_report])
def test_ansi_on_and_off_agree(spark, scratch_dir, job):
    folder = write_catalogue(spark, scratch_dir)
    results = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            results.append(tuple(job(spark, folder).first()))
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    assert results[0] == results[1]


def test_feed_parsing_agrees_with_ansi_on_and_off(spark, data_root):
    import posixpath
    from catalog_features.plans import feed
    data_dir = posixpath.join(data_root, "odd")
    results = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            results.append(sorted(map(tuple, feed.feed_price_parse(spark, data_dir).collect())))
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    assert results[0] == results[1]


def test_approximate_median_rank_error_is_bounded(spark):
    import random
    rng = random.Random(11)
    # Made-up prices: many repeats and a long tail, 60,000 values.
    values = [float(rng.choice([rng.randint(1, 50), rng.randint(1, 100000)])) for _ in range(60000)]
    df = spark.createDataFrame([(v,) for v in values], "price double").repartition(8)
    got = df.agg(quantiles.approx_lower_median("price")).first()[0]
    ordered = sorted(values)
    n = len(ordered)
    target = -(-n // 2)
    first = ordered.index(got) + 1
    last = n - ordered[::-1].index(got)
    # Some rank r of the returned value lies within n/10000 of ceil(n/2).
    assert first - n / 10000 <= target <= last + n / 10000
