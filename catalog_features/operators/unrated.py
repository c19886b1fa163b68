"""Ratings for products that nobody has rated, learned from the catalogue alone.

Everything between a catalogue row and its predicted rating - filled gaps, category
ranks, the tree - is one saved pipeline, so new products are scored later, and
elsewhere, exactly as the model was trained.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import primary_category
from ..sources.sinks import fresh_path
from .model import LABEL, tree
from .ratings import with_ratings

#: Numbers the tree splits on, as SQL over catalogue columns.  A missing value is -1,
#: below all others, so a split can set it apart.
FEATURES = {
    "price": "price",
    "sales_rank": "get(map_values(salesRank), 0)",
    "category_rank": "category_index",
    "categories": "size(categories)",
    "title_words": "size(split(title, ' '))",
    "title_chars": "length(title)",
}
MISSING = -1.0


def rating_pipeline() -> Pipeline:
    """From ``title, price, category, categories, salesRank`` to ``prediction``."""
    finite = "if(abs({0}) < double('Infinity'), double({0}), NULL)"  # NaN is larger than infinity
    columns = ", ".join(f"coalesce({finite.format(sql)}, {MISSING}D) AS {name}_feature" for name, sql in FEATURES.items())
    return Pipeline(stages=[
        # The most frequent category has rank 0; unknown and missing ones come last.
        StringIndexer(inputCol="category", outputCol="category_index", handleInvalid="keep"),
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        VectorAssembler(inputCols=[f"{name}_feature" for name in FEATURES], outputCol="features"),
        tree(),
    ])


def _scorable(products: DataFrame) -> DataFrame:
    return products.withColumn("category", primary_category("categories"))


def fit_product_ratings(rated: DataFrame) -> str:
    """Fit on ``rated`` catalogue rows with a ``meanRating``, save the model, and return its path."""
    path = fresh_path(rated.sparkSession, "product_rating_model")
    rating_pipeline().fit(_scorable(rated).withColumn(LABEL, F.col("meanRating"))).save(path)
    return path


def predict_product_ratings(products: DataFrame, model_path: str) -> DataFrame:
    """asin, predictedRating of every catalogue row, by a model that was saved before."""
    scored = PipelineModel.load(model_path).transform(_scorable(products))
    return scored.select("asin", F.col("prediction").alias("predictedRating"))


def predict_unrated(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """asin, predictedRating of every catalogue row without a mean rating.

    Rows with a finite mean rating train the model, each with equal weight.  If there
    are none, predictions are NULL.  Repeated rows each get the same prediction.
    """
    rows = with_ratings(products.select("asin", "title", "price", "categories", "salesRank"), reviews)
    has_rating = F.coalesce(F.abs("meanRating") < float("inf"), F.lit(False))
    rated, unrated = rows.where(has_rating), rows.where(~has_rating)
    if rated.isEmpty():
        return unrated.select("asin", F.lit(None).cast("double").alias("predictedRating"))
    return predict_product_ratings(unrated, fit_product_ratings(rated))
