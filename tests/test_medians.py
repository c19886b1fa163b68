"""Lower medians, exact and approximate, with NaN above every number."""

from __future__ import annotations

import math

import pytest

from catalog_features.operators import quantiles

INF, NAN = float("inf"), float("nan")


@pytest.mark.parametrize("values", [[3.0, 1.0, 2.0], [1.0, 2.0], [INF, NAN, NAN], [1.0, INF, INF, NAN], [NAN], [5.0, 5.0, 1.0]])
def test_medians_take_the_value_at_the_middle_rank(spark, values):
    df = spark.createDataFrame([(v,) for v in [*values, None]], "x double")
    expected = sorted(values, key=lambda v: (math.isnan(v), v))[(len(values) + 1) // 2 - 1]
    approx = df.agg(quantiles.approx_lower_median("x")).first()[0]
    n, exact = quantiles.exact_lower_median(df, "x").first()
    assert n == len(values)
    assert repr(approx) == repr(exact) == repr(expected)


def test_exact_median_does_not_need_a_reused_shuffle(spark):
    df = spark.range(100_001).selectExpr("cast(id as double) as x")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert tuple(quantiles.exact_lower_median(df, "x").first()) == (100_001, 50_000.0)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_no_values_give_no_median(spark):
    assert quantiles.exact_lower_median(spark.createDataFrame([(None,)], "x double"), "x").collect() == []
