"""Category encoding jobs: index, one-hot vectors, shares and PCA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import primary_category
from ..operators import encoding
from ..sources import sinks, tables


def _categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.products(spark, data_dir).select(
        "asin", primary_category("categories").alias("category"))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ranked category index with the extra NULL index K."""
    return encoding.category_index(_categories(spark, data_dir))


CATEGORY_COUNTS_SQL = """
WITH c AS (SELECT nullif(categories[1][1], '') AS category FROM product_meta),
known AS (SELECT category, count(*) AS rows FROM c WHERE category IS NOT NULL GROUP BY category)
SELECT (row_number() OVER (ORDER BY rows DESC, category) - 1)::INTEGER AS category_index,
       category, rows::BIGINT AS rows FROM known
UNION ALL
SELECT (SELECT count(*) FROM known)::INTEGER, NULL, count_if(category IS NULL)::BIGINT FROM c
"""

CATEGORY_INDEX_SQL = CATEGORY_COUNTS_SQL


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """asin, category, category_index and the K-slot one-hot array."""
    rows = _categories(spark, data_dir)
    fitted = encoding.fit_encoding(rows)
    return fitted.transform(rows).select("asin", "category", "category_index", "one_hot")


CATEGORY_ONE_HOT_SQL = f"""
WITH idx AS ({CATEGORY_COUNTS_SQL}),
k AS (SELECT count(*) - 1 AS k FROM idx),
c AS (SELECT asin, nullif(categories[1][1], '') AS category FROM product_meta)
SELECT c.asin, c.category, idx.category_index,
       list_transform(range(0, (SELECT k FROM k)),
                      lambda i: CASE WHEN i = idx.category_index THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS one_hot
FROM c JOIN idx ON c.category IS NOT DISTINCT FROM idx.category
"""


def category_one_hot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slot: category_index, category and its share of all rows."""
    rows = _categories(spark, data_dir)
    index = encoding.category_index(rows)
    # The index has K + 1 rows; the total over it is every catalogue row.
    total = F.sum("rows").over(Window.partitionBy())
    return (index.select("category_index", "category", (F.col("rows") / total).alias("share"))
            .where(F.col("category").isNotNull()))


CATEGORY_ONE_HOT_MEAN_SQL = f"""
WITH idx AS ({CATEGORY_COUNTS_SQL})
SELECT category_index, category, rows / (SELECT sum(rows) FROM idx) AS share
FROM idx WHERE category IS NOT NULL
"""


def category_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """component (1-based) and its share of the total variance."""
    fitted = encoding.fit_components(encoding.category_index(_categories(spark, data_dir)))
    return spark.createDataFrame(list(enumerate(fitted.explained_variance(), 1)), "component int, explained_variance double")


def category_pca_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """asin, category, category_index and the 15-component projection."""
    rows = _categories(spark, data_dir)
    index = encoding.fit_encoding(rows)
    projections = encoding.fit_components(index.index).projections()
    return index.attach(rows, projections.select("category", "category_index", "category_pca"))


def encode_categories(categories: DataFrame) -> DataFrame:
    """count_total and the mean one-hot and mean PCA vectors of any rows with a ``category``."""
    return encoding.mean_vectors(encoding.fit_components(encoding.category_index(categories)))


def category_encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the mean category vectors of the stored catalogue."""
    return sinks.save_result(encode_categories(_categories(spark, data_dir)), "category_encoding_report", source=data_dir)
