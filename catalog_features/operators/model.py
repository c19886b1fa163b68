"""Regression trees that predict star ratings.

Trees are ``pyspark.ml.regression.DecisionTreeRegressor`` with variance
splits, 32 bins, one row per leaf at least and no minimum gain; the seed is
always passed so fits repeat.  Split statistics are aggregated on the
executors level by level; only the tree itself lives on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.sinks import fresh_path

SEED = 42
DEPTHS = (5, 7, 9, 12)
VALID_FRACTION = 0.25
LABEL = "overall"


def labelled(examples: DataFrame, split: str) -> DataFrame:
    """Rows of one split with a label, features as an ML vector."""
    return (examples.where((F.col("split") == split) & F.col(LABEL).isNotNull())
            .select("example_id", LABEL, array_to_vector("features").alias("features")))


def tree(max_depth: int = 5, seed: int = SEED, max_bins: int = 32) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(featuresCol="features", labelCol=LABEL, maxDepth=max_depth,
                                 maxBins=max_bins, minInstancesPerNode=1, minInfoGain=0.0,
                                 impurity="variance", seed=seed)


def rmse(scored: DataFrame, label: str = LABEL, prediction: str = "prediction"):
    """Root mean squared error as an aggregate column."""
    return F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2)))


def holdout_split(train: DataFrame, seed: int = SEED, valid_fraction: float = VALID_FRACTION,
                  key: str = "example_id") -> DataFrame:
    """Add ``part`` ('fit' or 'valid'), drawn per row from a hash of its key
    and the seed: the same rows and seed give the same parts however the
    input is partitioned or ordered."""
    u = (F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    return train.withColumn("part", F.when(u < valid_fraction, F.lit("valid")).otherwise(F.lit("fit")))


@dataclass(frozen=True)
class CutTree:
    """A fitted tree that ends at some depth.

    Splits are chosen from the root down, so cutting a deep tree gives the one that a
    fit with this maximum depth gives.  ``means`` has the prediction for each leaf of
    the deep tree: that of the node above it at the depth of the cut.
    """
    model: DecisionTreeRegressionModel
    means: tuple[float, ...]

    def prediction(self):
        """The prediction as a column, for rows with a ``leaf`` of the deep tree."""
        means = F.split(F.lit(",".join(map(repr, self.means))), ",").cast("array<double>")
        return F.get(means, F.col("leaf").cast("int"))

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.model.transform(rows).withColumn("prediction", self.prediction()).drop("leaf")


def cut_predictions(nodes: dict, depth: int) -> tuple[float, ...]:
    """For each leaf, from left to right: the mean label of its ancestor at ``depth``, or
    its own if it is not as deep."""
    means, waiting = [], [(0, 0, None)]
    while waiting:
        at, level, mean = waiting.pop()
        node = nodes[at]
        mean = node["prediction"] if level <= depth else mean
        if node["leftChild"] < 0:
            means.append(mean)
        else:
            waiting += [(node["rightChild"], level + 1, mean), (node["leftChild"], level + 1, mean)]
    return tuple(means)


def fit_depths(fit: DataFrame, depths=DEPTHS, seed: int = SEED) -> dict[int, CutTree]:
    """One tree per depth, all cut from a single fit of the deepest."""
    model = tree(max(depths), seed).setLeafCol("leaf").fit(fit)
    path = fresh_path(fit.sparkSession, "rating_trees")
    model.save(path)
    # At most 2 ** (depth + 1) small rows.
    nodes = {row["id"]: row for row in fit.sparkSession.read.parquet(path + "/data").select(
        "id", "prediction", "leftChild", "rightChild").collect()}
    return {depth: CutTree(model, cut_predictions(nodes, depth)) for depth in depths}


def score_depths(models: dict[int, CutTree], valid: DataFrame) -> DataFrame:
    """max_depth, valid_rmse and is_best for every fitted depth, in one pass.

    The best depth has the lowest RMSE; ties go to the shallower depth."""
    leaves = next(iter(models.values())).model.transform(valid)
    per_depth = F.array(*(F.struct(F.lit(depth).cast("int").alias("max_depth"), cut.prediction().alias("prediction"))
                          for depth, cut in models.items()))
    scored = leaves.select(LABEL, F.inline(per_depth))
    per_depth = scored.groupBy("max_depth").agg(rmse(scored).alias("valid_rmse"))
    # Four rows: one per depth.
    best = F.row_number().over(Window.orderBy(F.asc("valid_rmse"), F.asc("max_depth"))) == 1
    return per_depth.select("max_depth", "valid_rmse", best.alias("is_best"))


def sweep(train: DataFrame, depths=DEPTHS, seed: int = SEED, key: str = "example_id"):
    """Split ``train`` by ``key``, fit every depth on the fit part and score
    the valid part.  Both parts are persisted for the passes of the fit (and a
    lost partition is recomputed identically: the split is a hash of the key,
    not a random draw)."""
    parts = holdout_split(train, seed, key=key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = parts.where(F.col("part") == "fit").drop("part")
        valid = parts.where(F.col("part") == "valid").drop("part")
        models = fit_depths(fit, depths, seed)
        scores = [tuple(r) for r in score_depths(models, valid).collect()]
    finally:
        parts.unpersist()
    return models, scores
