"""Row-level and report values on the hand-checkable catalogue."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from catalog_features.plans import features, reports, text

from .fixtures import write_catalogue


@pytest.fixture(scope="module")
def catalogue(spark):
    import tempfile
    return write_catalogue(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def close(a, b, tol=1e-4):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def by_asin(df):
    return {r["asin"]: r for r in df.collect()}


def test_rating_rows(spark, catalogue):
    rows = by_asin(features.product_rating_stats(spark, catalogue))
    assert (rows["A"]["meanRating"], rows["A"]["countRating"]) == (4.0, 2)
    assert (rows["B"]["meanRating"], rows["B"]["countRating"]) == (2.0, 1)
    assert (rows["C"]["meanRating"], rows["C"]["countRating"]) == (None, 0)
    for key in "DEFG":
        assert (rows[key]["meanRating"], rows[key]["countRating"]) == (None, None)
    assert "Z" not in rows


def test_category_and_rank_rows(spark, catalogue):
    rows = by_asin(features.product_category_rank(spark, catalogue))
    assert {k: r["category"] for k, r in rows.items()} == {
        "A": "Tools", "B": "Toys", "C": None, "D": None, "E": None, "F": None, "G": "Tools"}
    assert (rows["A"]["bestSalesCategory"], rows["A"]["bestSalesRank"]) == ("Tools", 30)
    assert (rows["E"]["bestSalesCategory"], rows["E"]["bestSalesRank"]) == ("Tools", 20)
    assert rows["C"]["bestSalesCategory"] is None and rows["D"]["bestSalesRank"] is None


def test_also_viewed_rows(spark, catalogue):
    rows = by_asin(features.product_also_viewed_stats(spark, catalogue))
    expected = {"A": (6, 30.0), "B": (1, 10.0), "C": (None, None), "D": (None, None),
                "E": (2, None), "F": (None, None), "G": (1, None)}
    assert {k: (r["countAlsoViewed"], r["meanPriceAlsoViewed"]) for k, r in rows.items()} == expected


def test_imputed_rows(spark, catalogue):
    rows = by_asin(features.product_price_imputed(spark, catalogue))
    expected = {"A": (10, 10), "B": (20, 20), "C": (0, 0), "D": (20, 10), "E": (50, 50),
                "F": (20, 10), "G": (20, 10)}
    assert {k: (r["meanImputedPrice"], r["medianImputedPrice"]) for k, r in rows.items()} == expected
    assert [k for k, r in sorted(rows.items()) if r["unknownImputedTitle"] == "unknown"] == ["B", "C", "D"]
    assert rows["E"]["unknownImputedTitle"] == " "


@pytest.mark.parametrize("job,expected", [
    (reports.rating_report, [7, 3, 2, 5, 1, 1, 4]),
    (reports.catalog_report, [7, 20, 100, 4, 2, 4, 2]),
    (reports.related_price_report, [7, 20, 200, 5, 2.5, 5.6667, 3]),
    (reports.imputation_report, [7, 20, 233.3333, 0, 15.7143, 261.9048, 0, 3]),
])
def test_reports(spark, catalogue, job, expected):
    row = job(spark, catalogue).collect()
    assert len(row) == 1
    assert all(close(a, b) for a, b in zip(row[0], expected)), (row[0], expected)


def test_title_tokens_keep_empty_tokens(spark, catalogue):
    rows = by_asin(text.title_tokens(spark, catalogue))
    assert rows["A"]["tokens"] == ["red", "", "bolt"]
    assert rows["E"]["tokens"] == ["", ""]
    assert rows["C"]["title"] == "unknown" and rows["C"]["tokens"] == ["unknown"]
    distinct = {t for r in rows.values() for t in r["tokens"]}
    assert distinct == {"red", "", "bolt", "unknown", "gear"}


def test_vocabulary_threshold_is_inclusive(spark, catalogue):
    tokens = text.title_tokens(spark, catalogue)
    from catalog_features.operators.text import vocabulary
    vocab = {r["token"]: r["occurrences"] for r in vocabulary(tokens, min_count=2).collect()}
    # B and C are filled, D is already "unknown", F lower-cases to it.
    assert vocab == {"red": 2, "": 3, "unknown": 4}


def test_feature_table_combines_parts(spark, catalogue):
    rows = by_asin(features.product_feature_table(spark, catalogue))
    a = rows["A"]
    assert (a["meanRating"], a["countRating"], a["category"], a["countAlsoViewed"],
            a["meanPriceAlsoViewed"], a["meanImputedPrice"]) == (4.0, 2, "Tools", 6, 30.0, 10.0)
    assert rows["D"]["medianImputedPrice"] == 10.0
    assert len(rows) == 7


def test_repeated_product_rows_share_pooled_mean(spark, scratch_dir):
    from .fixtures import product_frame
    products = product_frame(spark)
    doubled = products.unionByName(products.where(F.col("asin") == "E").withColumn(
        "related", F.create_map(F.lit("also_viewed"), F.array(F.lit("A")))))
    folder = write_catalogue(spark, scratch_dir, products=doubled)
    rows = [r for r in features.product_also_viewed_stats(spark, folder).collect() if r["asin"] == "E"]
    # Each E row keeps its own count; both share the mean of C(0 dropped), Z, A(10).
    assert sorted(r["countAlsoViewed"] for r in rows) == [1, 2]
    assert {r["meanPriceAlsoViewed"] for r in rows} == {10.0}
