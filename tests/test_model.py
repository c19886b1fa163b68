"""Regression-tree properties, the keyed holdout and the depth sweep."""

from __future__ import annotations

import math
import posixpath

import pytest
from pyspark.sql import functions as F

from catalog_features.operators import model as M
from catalog_features.plans import models
from catalog_features.sources import tables


def test_holdout_is_stable_and_complete(spark, data_root):
    ex = tables.examples(spark, posixpath.join(data_root, "sf0.01"))
    train = M.labelled(ex, "train").select("example_id")
    a = {r["example_id"]: r["part"] for r in M.holdout_split(train).collect()}
    b = {r["example_id"]: r["part"] for r in
         M.holdout_split(train.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b and len(a) == train.count()
    share = sum(p == "valid" for p in a.values()) / len(a)
    assert abs(share - 0.25) <= 4 * math.sqrt(0.1875 / len(a))


def test_tree_leaves_predict_training_means(spark):
    # Made-up examples: the label is a step function of the first feature plus noise.
    rows = [(float(i % 4), 1.0 + (i % 4) + (0.5 if i % 3 == 0 else 0.0)) for i in range(200)]
    df = spark.createDataFrame([(i, [x, 0.0], y, "train") for i, (x, y) in enumerate(rows)],
                               "example_id long, features array<double>, overall double, split string")
    train = M.labelled(df, "train")
    fitted = M.tree(5).fit(train)
    scored = fitted.transform(train)
    per_leaf = scored.groupBy("prediction").agg(F.avg("overall").alias("m")).collect()
    assert all(math.isclose(r["prediction"], r["m"], rel_tol=1e-9) for r in per_leaf)
    stump = M.tree(0).fit(train)
    mean = train.agg(F.avg("overall")).first()[0]
    assert all(math.isclose(r["prediction"], mean) for r in stump.transform(train).collect())


def test_sweep_picks_lowest_and_shallowest(spark, data_root):
    ex = tables.examples(spark, posixpath.join(data_root, "sf0.01"))
    _, scores = M.sweep(M.labelled(ex, "train"))
    best = [d for d, _, b in scores if b]
    assert len(best) == 1
    lowest = min(r for _, r, _ in scores)
    assert min(d for d, r, _ in scores if r == lowest) == best[0]


def test_reports_are_consistent(spark, data_root):
    data_dir = posixpath.join(data_root, "sf0.01")
    preds = models.rating_tree_predictions(spark, data_dir)
    assert preds.where((F.col("prediction") < 1) | (F.col("prediction") > 5)).count() == 0
    assert preds.select("prediction").distinct().count() <= 32
    rmse = preds.agg(M.rmse(preds)).first()[0]
    report = models.rating_model_report(spark, data_dir).first()["test_rmse"]
    baseline = models.rating_baseline_rmse(spark, data_dir).first()["test_rmse"]
    assert math.isclose(rmse, report, rel_tol=1e-9)
    assert 0 <= report < baseline
    tuning = models.depth_tuning_report(spark, data_dir).first()
    valid = [tuning[f"valid_rmse_depth_{d}"] for d in M.DEPTHS]
    assert tuning[f"valid_rmse_depth_{tuning['best_depth']}"] == min(valid)


def test_end_to_end_features_are_out_of_fold(spark, data_root):
    data_dir = posixpath.join(data_root, "sf0.001")
    train, test = models.review_examples(tables.products(spark, data_dir),
                                         tables.reviews(spark, data_dir))
    cols = ["asin", "fold", "overall", "meanRating", "countRating"]
    tr = train.select(*cols).toPandas()
    te = test.select(*cols).toPandas()
    for _, row in tr.sample(n=min(60, len(tr)), random_state=1).iterrows():
        others = tr[(tr.asin == row.asin) & (tr.fold != row.fold)]
        assert row.countRating == len(others)
        if len(others):
            assert math.isclose(row.meanRating, others.overall.mean(), rel_tol=1e-9)
        else:
            assert row.meanRating == -1.0
    for _, row in te.sample(n=min(30, len(te)), random_state=2).iterrows():
        mine = tr[tr.asin == row.asin]
        assert row.countRating == len(mine)


def test_cut_trees_predict_like_separate_fits(spark, data_root):
    examples = spark.read.parquet(posixpath.join(data_root, "sf0.01", "rating_examples.parquet"))
    train, test = M.labelled(examples, "train"), M.labelled(examples, "test")
    for depth, cut in M.fit_depths(train).items():
        alone = {r["example_id"]: r["prediction"] for r in M.tree(depth).fit(train).transform(test).collect()}
        found = {r["example_id"]: r["prediction"] for r in cut.transform(test).collect()}
        assert found == pytest.approx(alone, rel=1e-12)
