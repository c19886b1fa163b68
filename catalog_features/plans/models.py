"""Rating-model jobs over labelled examples, and an end-to-end model that
builds its features from the catalogue and the reviews.

Trees are fitted by Spark ML (split statistics aggregated on executors).
The holdout is a hash of each example's key and the seed, so it does not
depend on partitioning and a lost partition is recomputed identically; its
two parts are persisted for the whole sweep, and all depths are cut from one
deep tree.  The winner is scored without refitting.  The end-to-end examples are built once per job and persisted.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import primary_category, tokenize
from ..operators import joins, ratings, unrated
from ..operators import model as M
from ..sources import sinks, tables
from .features import feature_rows


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.examples(spark, data_dir)


def rating_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of always predicting the mean training label."""
    ex = _examples(spark, data_dir).where(F.col("overall").isNotNull())
    train_stats = ex.where(F.col("split") == "train").agg(
        F.count(F.lit(1)).alias("train_rows"), F.avg("overall").alias("train_mean"))
    row = train_stats.first()
    train_mean = row["train_mean"]
    test = ex.where(F.col("split") == "test")
    return test.agg(
        F.lit(row["train_rows"]).cast("long").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.lit(train_mean).cast("double").alias("train_mean"),
        F.sqrt(F.avg(F.pow(F.col("overall") - F.lit(train_mean).cast("double"), 2))).alias("test_rmse"),
    )


RATING_BASELINE_RMSE_SQL = """
WITH tr AS (SELECT count(*) AS n, avg(overall) AS m FROM rating_examples
            WHERE split = 'train' AND overall IS NOT NULL)
SELECT (SELECT n FROM tr)::BIGINT AS train_rows, count(*)::BIGINT AS test_rows,
       (SELECT m FROM tr) AS train_mean,
       sqrt(avg(power(overall - (SELECT m FROM tr), 2))) AS test_rmse
FROM rating_examples WHERE split = 'test' AND overall IS NOT NULL
"""


def _depth5(examples: DataFrame) -> DataFrame:
    return M.tree(5).fit(M.labelled(examples, "train")).transform(M.labelled(examples, "test"))


def rating_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """example_id, overall, prediction of a depth-5 tree for every test row."""
    return _depth5(_examples(spark, data_dir)).select("example_id", "overall", "prediction")


def evaluate_rating_model(examples: DataFrame) -> DataFrame:
    """test_rmse of a depth-5 tree, for any labelled ``examples`` (see the table of that name)."""
    scored = _depth5(examples)
    return scored.agg(M.rmse(scored).alias("test_rmse"))


def rating_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the test RMSE of a depth-5 tree trained on all stored training rows."""
    return sinks.save_result(evaluate_rating_model(_examples(spark, data_dir)), "rating_model_report", source=data_dir)


def rating_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """example_id and part ('fit' or 'valid') for every labelled training row."""
    train = M.labelled(_examples(spark, data_dir), "train").select("example_id")
    return M.holdout_split(train)


def depth_sweep_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of depths 5, 7, 9 and 12 and the best depth."""
    _, scores = M.sweep(M.labelled(_examples(spark, data_dir), "train"))
    return spark.createDataFrame(scores, "max_depth int, valid_rmse double, is_best boolean")


def tune_depth(examples: DataFrame) -> DataFrame:
    """Test RMSE of the depth chosen on the holdout, and every valid RMSE, for any
    labelled ``examples``.

    The chosen tree is the one fitted on the fit part; it is not refitted."""
    models, scores = M.sweep(M.labelled(examples, "train"))
    by_depth = {d: r for d, r, _ in scores}
    best = next(d for d, _, b in scores if b)
    test = models[best].transform(M.labelled(examples, "test"))
    return test.agg(
        M.rmse(test).alias("test_rmse"),
        *[F.lit(by_depth[d]).cast("double").alias(f"valid_rmse_depth_{d}") for d in M.DEPTHS],
        F.lit(best).cast("int").alias("best_depth"),
    )


def depth_tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the depth tuning of the stored examples."""
    return sinks.save_result(tune_depth(_examples(spark, data_dir)), "depth_tuning_report", source=data_dir)


REVIEW_SPLIT_SEED = 7
END_TO_END_DEPTHS = (2, 3, 5)
NUMERIC_FEATURES = ["meanRating", "countRating", "bestSalesRank", "countAlsoViewed",
                    "meanPriceAlsoViewed", "medianImputedPrice", "title_words", "helpful_share"]


FOLDS = 5


def review_examples(products: DataFrame, reviews: DataFrame, seed: int = REVIEW_SPLIT_SEED,
                    test_fraction: float = 0.2, folds: int = FOLDS,
                    hot_key_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Labelled review rows with product features, split into train and test
    (see ``review_example_rows``)."""
    rows = review_example_rows(products, reviews, seed, test_fraction, folds, hot_key_rows)
    return rows.where(~F.col("is_test")), rows.where(F.col("is_test"))


def review_example_rows(products: DataFrame, reviews: DataFrame, seed: int = REVIEW_SPLIT_SEED,
                        test_fraction: float = 0.2, folds: int = FOLDS,
                        hot_key_rows: int | None = None) -> DataFrame:
    """Labelled review rows with product features and an ``is_test`` flag.

    The split is drawn per review from a hash of its identifying columns
    (kept as ``review_key``).  Product rating features come from training
    reviews only, out of fold: a training review in fold f sees the
    statistics of its product's training reviews in the other folds, a
    test review those of all training reviews.  So no label - its own or,
    through a shared total, a neighbour's - leaks into a feature.  Products
    are reduced to one feature row per key before the join, so repeated
    catalogue rows do not repeat reviews.
    """
    rated = reviews.where(F.col("overall").isNotNull()).select(
        "reviewerID", "asin", "overall", "helpful", "unixReviewTime")
    rated = rated.withColumn("review_key", F.xxhash64("reviewerID", "asin", "unixReviewTime"))
    u = (F.xxhash64("review_key", F.lit(seed))
         .bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53)))
    rated = rated.withColumns({"is_test": u < test_fraction,
                               "fold": F.pmod(F.col("review_key"), F.lit(folds))})
    # Rating sums per (product, fold) over training reviews, gathered into
    # one lookup row per product (at most ``folds`` entries each).
    per_fold = (rated.where(~F.col("is_test")).groupBy("asin", "fold")
                .agg(F.sum("overall").alias("fold_sum"), F.count(F.lit(1)).alias("fold_n")))
    fold_stats = per_fold.groupBy("asin").agg(
        F.sum("fold_sum").alias("total_sum"), F.sum("fold_n").alias("total_n"),
        F.map_from_entries(F.collect_list(F.struct("fold", F.struct("fold_sum", "fold_n"))))
        .alias("by_fold"))
    feats = feature_rows(products, None).drop("meanRating", "countRating")
    one_per_key = (feats.groupBy("asin")
                   .agg(F.min(F.struct(*[c for c in feats.columns if c != "asin"])).alias("f"))
                   .select("asin", "f.*")
                   .withColumn("title_words", F.size(tokenize("unknownImputedTitle"))))
    lookup = one_per_key.join(fold_stats, "asin", "left")
    helpful = F.when(F.get("helpful", 1) > 0, F.get("helpful", 0) / F.get("helpful", 1))
    own = F.try_element_at("by_fold", F.col("fold"))
    own_sum = F.when(~F.col("is_test"), F.coalesce(own["fold_sum"], F.lit(0.0))).otherwise(F.lit(0.0))
    own_n = F.when(~F.col("is_test"), F.coalesce(own["fold_n"], F.lit(0))).otherwise(F.lit(0))
    count = F.coalesce(F.col("total_n"), F.lit(0)) - own_n
    # The most reviewed products hold a large share of all reviews.
    rows = (joins.join_lookup(rated, lookup, ["asin"], "inner", hot_key_rows)
            .withColumn("countRating", count)
            .withColumn("meanRating", F.when(count > 0, (F.col("total_sum") - own_sum) / count))
            .withColumn("helpful_share", helpful)
            .drop("by_fold")
            .fillna(-1.0, subset=NUMERIC_FEATURES)
            .fillna("", subset=["category"]))
    return rows


def feature_pipeline() -> Pipeline:
    """Category rank plus the numeric features, assembled into ``features``."""
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="category_index", handleInvalid="keep"),
        # The index is a frequency rank; used as an ordinal it needs no bin
        # per category, so any number of categories fits the 32 bins.
        SQLTransformer(statement="SELECT *, category_index + 0.0 AS category_rank FROM __THIS__"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + ["category_rank"], outputCol="features",
                        handleInvalid="keep"),
    ])


def rating_model_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build review-level features from the catalogue and training reviews,
    assemble them into vectors, choose the tree depth on a keyed holdout of
    the training reviews, and report test RMSE next to the baseline of
    predicting the mean training rating."""
    # The examples feed the indexer fit, the training vectors and the test
    # pass; they are built once.
    rows = review_example_rows(tables.products(spark, data_dir), tables.reviews(spark, data_dir)) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
        assembler = feature_pipeline().fit(train)
        train_vec = assembler.transform(train).select("review_key", "overall", "features")
        fitted, scores = M.sweep(train_vec, END_TO_END_DEPTHS, key="review_key")
        best, valid_rmse = next((d, r) for d, r, b in scores if b)
        train_rows, train_mean = train_vec.agg(F.count(F.lit(1)), F.avg("overall")).first()
        scored = fitted[best].transform(assembler.transform(test))
        report = scored.agg(
            F.lit(train_rows).cast("long").alias("train_rows"),
            F.count(F.lit(1)).alias("test_rows"),
            F.lit(best).cast("int").alias("best_depth"),
            F.lit(valid_rmse).cast("double").alias("valid_rmse"),
            M.rmse(scored).alias("test_rmse"),
            F.sqrt(F.avg(F.pow(F.col("overall") - F.lit(train_mean).cast("double"), 2)))
            .alias("baseline_rmse"),
        ).first()
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [tuple(report)], "train_rows long, test_rows long, best_depth int, valid_rmse double, "
                         "test_rmse double, baseline_rmse double")


def unrated_product_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """asin, predictedRating for every catalogue row without a rating, by a saved model of the rated ones."""
    return unrated.predict_unrated(tables.products(spark, data_dir), tables.reviews(spark, data_dir))


def rating_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one labelled example per rated review, with only what
    was known before the review's day, so a model can't learn from the future.

    Catalogue features join the per-day rating history of a product, which is
    far smaller than the reviews; the reviews then meet one row per key and day.
    """
    reviews = tables.reviews(spark, data_dir).select("reviewerID", "asin", "unixReviewTime", "overall")
    catalogue = (tables.products(spark, data_dir).groupBy("asin")
                 .agg(F.avg("price").alias("price"), F.min(primary_category()).alias("category")))
    product_days = ratings.ratings_before(reviews, "asin", "productPriorCount", "productPriorMean").join(
        catalogue, "asin", "left")
    reviewer_days = ratings.ratings_before(reviews, "reviewerID", "reviewerPriorCount", "reviewerPriorMean")
    rated = reviews.where(F.col("overall").isNotNull())
    with_product = sinks.save_result(joins.join_lookup(rated, product_days, ["asin", "unixReviewTime"], "left"),
                                     "rating_training_examples/with_product", source=data_dir)
    examples = joins.join_lookup(with_product, reviewer_days, ["reviewerID", "unixReviewTime"], "left")
    return sinks.save_result(examples.select(
        "reviewerID", "asin", "unixReviewTime", "overall", "productPriorCount", "productPriorMean",
        "reviewerPriorCount", "reviewerPriorMean", "price", "category"), "rating_training_examples/examples", source=data_dir)


RATING_TRAINING_EXAMPLES_SQL = """
WITH catalogue AS (
  SELECT asin, avg(price) AS price, min(nullif(categories[1][1], '')) AS category FROM product_meta GROUP BY asin),
history AS (
  SELECT *, count(overall) OVER p AS productPriorCount, avg(overall) OVER p AS productPriorMean,
         count(overall) OVER r AS reviewerPriorCount, avg(overall) OVER r AS reviewerPriorMean
  FROM reviews
  WINDOW p AS (PARTITION BY asin ORDER BY unixReviewTime RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         r AS (PARTITION BY reviewerID ORDER BY unixReviewTime RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT reviewerID, h.asin, unixReviewTime, overall, productPriorCount, productPriorMean,
       reviewerPriorCount, reviewerPriorMean, price, category
FROM history h LEFT JOIN catalogue c ON h.asin = c.asin WHERE overall IS NOT NULL
"""
