"""Missing-value fills for price and title.

Like ``pyspark.ml.feature.Imputer``, fitting computes the fill values in one
aggregation and applying them is a map-only projection.  Unlike Imputer,
only NULL is filled: NaN, zero and negative prices are kept as values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import impute_text
from .quantiles import DEFAULT_ACCURACY, approx_lower_median


def fit_price_fills(products: DataFrame, price: str = "price",
                    accuracy: int = DEFAULT_ACCURACY) -> tuple[float | None, float | None]:
    """Mean and approximate lower median of the non-NULL prices."""
    row = products.agg(F.avg(price).alias("m"), approx_lower_median(price, accuracy).alias("d")).first()
    return row["m"], row["d"]


def impute_prices(products: DataFrame, mean_fill, median_fill, price: str = "price") -> DataFrame:
    """Add meanImputedPrice, medianImputedPrice and unknownImputedTitle."""
    mean_lit = F.lit(mean_fill).cast("double")
    median_lit = F.lit(median_fill).cast("double")
    return products.withColumns({
        "meanImputedPrice": F.coalesce(F.col(price), mean_lit),
        "medianImputedPrice": F.coalesce(F.col(price), median_lit),
        "unknownImputedTitle": impute_text("title"),
    })


def imputed_products(products: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Fit the fills on ``products`` and apply them to the same rows."""
    mean_fill, median_fill = fit_price_fills(products, accuracy=accuracy)
    return impute_prices(products, mean_fill, median_fill)
