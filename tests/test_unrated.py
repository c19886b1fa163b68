"""Predicted ratings come from a saved model whose leaves hold mean ratings."""

from __future__ import annotations

import posixpath

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from catalog_features.operators import ratings, unrated
from catalog_features.sources import tables

from .fixtures import product_frame, review_frame


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_predictions_are_leaf_means(spark, data_root, folder, monkeypatch):
    paths = []
    fit = unrated.fit_product_ratings
    monkeypatch.setattr(unrated, "fit_product_ratings", lambda rated: paths.append(fit(rated)) or paths[-1])
    data_dir = posixpath.join(data_root, folder)
    products, reviews = tables.products(spark, data_dir), tables.reviews(spark, data_dir)
    found = unrated.predict_unrated(products, reviews).collect()
    rows = ratings.with_ratings(products, reviews).persist()
    assert sorted(r["asin"] for r in found) == sorted(r[0] for r in rows.where("meanRating IS NULL").select("asin").collect())
    assert len({r["predictedRating"] for r in found}) <= 32
    # The saved model gives each training row the mean rating of its leaf.
    rated = rows.where("meanRating IS NOT NULL").withColumn("category", unrated.primary_category("categories"))
    scored = PipelineModel.load(paths[0]).transform(rated)
    leaves = {r[0]: r[1] for r in scored.groupBy("prediction").agg(F.avg("meanRating")).collect()}
    assert all(mean == pytest.approx(prediction) for prediction, mean in leaves.items())
    assert {r["predictedRating"] for r in found} <= leaves.keys() and len(leaves) > 5


def test_missing_features_and_repeated_rows(spark):
    products = product_frame(spark)
    odd = products.where("asin = 'G'").withColumn("asin", F.lit("H")).withColumn("price", F.lit(float("nan")))
    products = products.unionByName(odd).unionByName(odd)
    found = unrated.predict_unrated(products, review_frame(spark)).collect()
    assert sorted(r["asin"] for r in found) == ["C", "D", "E", "F", "G", "H", "H"]
    assert all(2 <= r["predictedRating"] <= 4 for r in found)
    assert len({r["predictedRating"] for r in found if r["asin"] == "H"}) == 1


def test_without_ratings_nothing_is_predicted(spark):
    found = unrated.predict_unrated(product_frame(spark), review_frame(spark, [("A", None)])).collect()
    assert len(found) == 7 and {r["predictedRating"] for r in found} == {None}
