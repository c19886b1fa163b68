"""One-pass column profiles.

A profile is a single ``agg`` over a table, so all of its metrics share one
scan and one partial/final aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count(name: str = "count_total") -> Column:
    """All rows, NULLs included."""
    return F.count(F.lit(1)).alias(name)


def mean(col: str, prefix: str = "mean_") -> Column:
    return F.avg(col).alias(f"{prefix}{col}")


def sample_variance(col: str, prefix: str = "variance_") -> Column:
    """Variance dividing by n - 1; NULL below two values."""
    return F.var_samp(col).alias(f"{prefix}{col}")


def null_count(col: str, prefix: str = "numNulls_") -> Column:
    return F.count_if(F.col(col).isNull()).alias(f"{prefix}{col}")


def distinct_count(col: str, prefix: str = "countDistinct_") -> Column:
    """Exact number of distinct non-NULL values."""
    return F.count_distinct(F.col(col)).alias(f"{prefix}{col}")


def value_count(col: str, value, name: str) -> Column:
    """Rows whose value equals ``value`` exactly."""
    return F.count_if(F.col(col) == F.lit(value)).alias(name)


def moments(col: str) -> list[Column]:
    """Mean, sample variance and NULL count of one column."""
    return [mean(col), sample_variance(col), null_count(col)]


def profile(df: DataFrame, metrics: Iterable[Column]) -> DataFrame:
    """Evaluate all metrics in one aggregation; returns one row."""
    return df.agg(*metrics)
