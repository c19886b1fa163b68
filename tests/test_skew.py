"""Hot keys: one product holds a third of the reviews and is named by most
link lists.  With broadcasts off, the hot keys go through shuffle joins
(with skew splitting allowed) and results equal a brute-force computation
in pandas: nothing is dropped or capped."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from catalog_features.operators import joins, ratings, related
from catalog_features.sources import tables

from .conftest import rows_of


@pytest.fixture
def skew_conf(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def skewed_catalogue(spark, n=300, seed=5):
    """Made-up products and reviews for the test, with one hot product."""
    rng = random.Random(seed)
    products, reviews = [], []
    for i in range(n):
        links = ["P0"] * rng.randint(1, 3) + [f"P{rng.randrange(n + 20)}" for _ in range(rng.randint(0, 3))]
        price = None if i % 7 == 0 else float(rng.randint(-2, 50))
        products.append((f"P{i}", None, price, None, None, None, None, {"also_viewed": links}, None))
    for j in range(3000):
        asin = "P0" if j % 3 == 0 else f"P{rng.randrange(n + 20)}"
        rating = None if j % 11 == 0 else float(rng.randint(1, 5))
        reviews.append((f"R{j}", asin, None, [0, 0], None, rating, None, 0, None, None))
    return (spark.createDataFrame(products, tables.PRODUCT_SCHEMA),
            spark.createDataFrame(reviews, tables.REVIEW_SCHEMA), products, reviews)


def test_hot_keys_give_whole_results(spark, skew_conf):
    products, reviews, prod_rows, review_rows = skewed_catalogue(spark)
    got_ratings = ratings.with_ratings(products.select("asin"), reviews).repartition(16)
    got_related = related.related_stats(products.select("asin", "price", "related"))

    rv = pd.DataFrame([(r[1], r[5]) for r in review_rows], columns=["asin", "overall"])
    stats = rv.groupby("asin")["overall"].agg(["mean", "count"])
    expected_ratings = []
    for p in prod_rows:
        if p[0] in stats.index:
            m, c = stats.loc[p[0]]
            expected_ratings.append((p[0], None if c == 0 else float(m), int(c)))
        else:
            expected_ratings.append((p[0], None, None))
    assert rows_of(got_ratings.collect()) == rows_of(expected_ratings)

    prices = {}
    for p in prod_rows:
        if p[2] is not None and p[2] > 0:
            prices.setdefault(p[0], []).append(p[2])
    expected_related = []
    for p in prod_rows:
        links = p[7]["also_viewed"]
        linked = [x for t in links for x in prices.get(t, [])]
        expected_related.append((p[0], len(links), sum(linked) / len(linked) if linked else None))
    assert rows_of(got_related.collect()) == rows_of(expected_related)


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_join_lookup_equals_a_plain_join(spark, how):
    from catalog_features.operators.joins import join_lookup
    _, reviews, _, _ = skewed_catalogue(spark)
    big = reviews.select("asin", "overall")
    # A made-up lookup with one row per key, missing some keys.
    lookup = big.select("asin").distinct().where("asin <> 'P7'").selectExpr("asin", "length(asin) AS n")
    got = join_lookup(big, lookup, ["asin"], how, min_rows=100)
    assert rows_of(got.collect()) == rows_of(big.join(lookup, ["asin"], how).collect())


def test_end_to_end_examples_do_not_depend_on_the_hot_key_route(spark, data_root):
    import posixpath
    from catalog_features.plans import models
    data_dir = posixpath.join(data_root, "sf0.001")
    cols = ["review_key", "meanRating", "countRating", "helpful_share", "category"]
    routes = []
    for min_rows in (10, 10 ** 9):
        train, test = models.review_examples(tables.products(spark, data_dir),
                                             tables.reviews(spark, data_dir), hot_key_rows=min_rows)
        routes.append(rows_of(train.select(*cols).unionByName(test.select(*cols)).collect()))
    assert routes[0] == routes[1]


def test_related_prices_join_one_row_per_link(spark):
    """One key that is both repeated in the catalogue and widely linked."""
    rows = [("hot", float(price), {"also_viewed": ["hot"] * 2}) for price in range(1, 201)]
    products = spark.createDataFrame(rows, "asin string, price double, related map<string,array<string>>")
    means = related.mean_related_price(products)
    assert [tuple(row) for row in means.collect()] == [("hot", 100.5)]
    edges = products.select("asin", F.explode("related.also_viewed").alias("target_asin"))
    sums = related.target_price_sums(products)
    assert edges.join(sums, "target_asin").count() == edges.count() == 400


def test_hot_keys_are_a_share_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 4)
    big = spark.createDataFrame([(k,) for k in [1] * 5 + [2] * 3 + [3] * 2 + [4] * 2], "k int")
    hot = joins.hot_keys(big, ["k"], min_rows=2)
    assert sorted(r[0] for r in big.where(F.xxhash64("k").isin(hot)).distinct().collect()) == [1, 2]


def test_tables_without_hot_keys_take_one_plain_join(spark):
    products, _, _, _ = skewed_catalogue(spark)
    plan = related.related_stats(products)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 2 and "Union" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_missing_keys_are_never_hot(spark, how):
    big = spark.createDataFrame([(None, "x")] * 5 + [("a", None)] * 3 + [("a", "x")] * 4 + [("b", "x")], "k string, l string")
    lookup = spark.createDataFrame([("a", "x", 1), (None, "x", 2), ("a", None, 3), ("c", "x", 4)], "k string, l string, n int")
    got = joins.join_lookup(big, lookup, ["k", "l"], how, min_rows=2)
    assert rows_of(got.collect()) == rows_of(big.join(lookup, ["k", "l"], how).collect())
