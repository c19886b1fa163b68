"""A hand-checkable catalogue and its reviews, written as Parquet tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from catalog_features.sources import tables

# A made-up catalogue for the tests.  Seven products: A has repeated, unknown and unpriced links; B has an empty
# title; C a zero price and empty nested values; D the literal title
# 'unknown', no price and links of another relation only; E a blank title
# and an empty first category; F nothing but a title; G a self-link.
PRODUCTS_SQL = """
SELECT asin, title, price, CAST(NULL AS STRING) AS imUrl, CAST(NULL AS STRING) AS brand,
       categories, salesRank, related, CAST(NULL AS STRING) AS description
FROM VALUES
  ('A', 'Red  Bolt', 10D, array(array('Tools', 'Hand'), array('Home')), map('Tools', 30),
   map('also_viewed', array('B', 'B', 'C', 'D', 'E', 'Z'))),
  ('B', '', 20D, array(array('Toys')), map('Toys', 10), map('also_viewed', array('A'))),
  ('C', NULL, 0D, array(array()), map(), map('also_viewed', array())),
  ('D', 'unknown', NULL, array(), NULL, map('also_bought', array('A'))),
  ('E', ' ', 50D, array(array('', 'x')), map('Tools', 20), map('also_viewed', array('C', 'Z'))),
  ('F', 'Unknown', NULL, NULL, NULL, NULL),
  ('G', 'red gear', NULL, array(array('Tools')), NULL, map('also_viewed', array('G')))
AS t(asin, title, price, categories, salesRank, related)
"""

REVIEWS = [("A", 5.0), ("A", 3.0), ("A", None), ("B", 2.0), ("C", None), ("Z", 1.0)]


def product_frame(spark: SparkSession, sql: str = PRODUCTS_SQL) -> DataFrame:
    df = spark.sql(sql)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name)
                       for f in tables.PRODUCT_SCHEMA.fields])


def review_frame(spark: SparkSession, rows=REVIEWS) -> DataFrame:
    full = [(f"R{i}", asin, None, [0, 0], None, rating, None, 0, None, None)
            for i, (asin, rating) in enumerate(rows)]
    return spark.createDataFrame(full, tables.REVIEW_SCHEMA)


def write_catalogue(spark: SparkSession, folder: str, products: DataFrame | None = None,
                    reviews: DataFrame | None = None) -> str:
    """Write product_meta and reviews tables under ``folder``; return it."""
    (products if products is not None else product_frame(spark)).write.mode("overwrite") \
        .parquet(posixpath.join(folder, "product_meta.parquet"))
    (reviews if reviews is not None else review_frame(spark)).write.mode("overwrite") \
        .parquet(posixpath.join(folder, "reviews.parquet"))
    return folder
