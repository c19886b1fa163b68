"""Lower medians: an observed value at rank ceil(n/2), never an average.

Ordering is ascending with NaN above every number (Spark's ordering).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# percentile_approx keeps a quantile summary whose rank error is at most
# n / accuracy; 10000 gives the n/10000 bound promised by the median fill.
DEFAULT_ACCURACY = 10000


def approx_lower_median(col: Column | str, accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Approximate lower median as an aggregate expression.

    The summary is bounded in size (O(accuracy) per group and per partial
    aggregate), so it is safe on hot groups.  NaN is mapped to +inf for the
    summary, which orders it last; it is the median where the rank lies
    beyond all other values.
    """
    c = F.col(col) if isinstance(col, str) else col
    summarised = F.when(F.isnan(c), F.lit(float("inf"))).otherwise(c)
    value = F.percentile_approx(summarised, 0.5, accuracy)
    numbers = F.count_if(c.isNotNull() & ~F.isnan(c))
    return F.when(2 * numbers < F.count(c), F.lit(float("nan"))).otherwise(value)


def exact_lower_median(df: DataFrame, col: str, partitions: int | None = None) -> DataFrame:
    """Exact lower median: one row (n_prices, median_price), no row for n = 0.

    Approximate quantiles cut the values into fixed ranges.  Counting each
    range shows which one holds the median, and only its values are ranked, so
    no task ever sees more than one range.
    """
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("m"))
    shares = [i / partitions for i in range(1, partitions)] or [0.5]
    cuts = values.where(~F.isnan(col)).agg(F.percentile_approx(col, shares, DEFAULT_ACCURACY)).first()[0] or []
    bounds = F.array(*map(F.lit, sorted(set(cuts)))).cast("array<double>")
    ranged = values.withColumn("range", F.size(F.filter(bounds, lambda bound: bound <= F.col(col))))
    counts = sorted(tuple(row) for row in ranged.groupBy("range").agg(F.sum("m")).collect())
    n = sum(count for _, count in counts)
    target, before, found = -(-n // 2), 0, -1
    for number, count in counts:
        if before < target <= before + count:
            found = number
            break
        before += count
    upto = F.sum("m").over(Window.orderBy(F.col(col).asc())) + before
    return (ranged.where(F.col("range") == found).withColumn("upto", upto)
            .where((F.col("upto") - F.col("m") < target) & (F.col("upto") >= target))
            .select(F.lit(n).cast("long").alias("n_prices"), F.col(col).alias("median_price")))
