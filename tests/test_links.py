"""Link ranks against an exact solution, and suggestions when one reviewer has reviewed everything."""

from __future__ import annotations

import posixpath
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from catalog_features.operators import links, suggestions
from catalog_features.plans import features

from .conftest import rows_of
from .fixtures import product_frame, review_frame, write_catalogue


def exact_ranks(products) -> dict[str, tuple[int, int, float]]:
    rows = products.selectExpr("asin", "related['also_viewed'] AS ids").collect()
    keys = sorted({r["asin"] for r in rows})
    at = {key: i for i, key in enumerate(keys)}
    counts = Counter((at[r["asin"]], at[t]) for r in rows for t in r["ids"] or [] if t in at)
    out, into = np.zeros(len(keys)), np.zeros(len(keys))
    passed = np.zeros((len(keys), len(keys)))
    for (source, target), n in counts.items():
        out[source] += n
        into[target] += n
        passed[target, source] = n
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / len(keys))
    ranks = np.linalg.solve(np.eye(len(keys)) - 0.85 * passed, np.full(len(keys), 0.15 / len(keys)))
    return {key: (out[i], into[i], ranks[i]) for key, i in at.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranks_equal_exact_solution(spark, data_root, folder):
    products = spark.read.parquet(posixpath.join(data_root, folder, "product_meta.parquet"))
    check_ranks(products)


def test_ranks_that_settle_slowly(spark):
    """A ring that is entered at one place, two products that link only to each other, and a self link."""
    rows = [(f"r{i}", [f"r{(i + 1) % 30}"]) for i in range(30)] + [("a", ["b"]), ("b", ["a"]), ("in", ["r0", "r0", "a", "gone", None]),
                                                                    ("self", ["self"]), ("end", []), ("none", None), ("none", None)]
    check_ranks(spark.createDataFrame([(a, {"also_viewed": ids} if ids is not None else None) for a, ids in rows],
                                      "asin string, related map<string,array<string>>"))


def check_ranks(products):
    found = {r["asin"]: r for r in links.link_ranks(products).collect()}
    expected = exact_ranks(products)
    assert found.keys() == expected.keys()
    for key, (out, into, rank) in expected.items():
        assert (found[key]["out_links"], found[key]["in_links"]) == (out, into)
        assert found[key]["link_rank"] == pytest.approx(rank, rel=2e-4)
    assert sum(r["link_rank"] for r in found.values()) == pytest.approx(1)


def test_no_products_and_no_links(spark):
    assert links.link_ranks(product_frame(spark).limit(0)).count() == 0
    alone = links.link_ranks(product_frame(spark).where("asin IN ('F', 'D')")).collect()
    assert {(r["asin"], r["out_links"], r["link_rank"]) for r in alone} == {("D", 0, 0.5), ("F", 0, 0.5)}


def test_reviewers_of_everything_are_split(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(suggestions, "BLOCK", 2)
    reviews = [(asin, 1.0) for asin in "ABCDEFGZ"]
    rows = review_frame(spark, reviews).selectExpr("'R' AS reviewerID", "* EXCEPT (reviewerID)")
    rows = rows.unionByName(rows).unionByName(rows.where("asin IN ('D', 'G')").withColumn("reviewerID", rows["asin"]))
    rows = rows.unionByName(rows.where("asin = 'D'").selectExpr("'G' AS reviewerID", "* EXCEPT (reviewerID)"))
    folder = write_catalogue(spark, scratch_dir, reviews=rows)
    con = duckdb.connect()
    for name in ("product_meta", "reviews"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet/*.parquet'")
    found = features.also_viewed_suggestions(spark, folder).collect()
    assert rows_of(found) == rows_of(con.sql(features.ALSO_VIEWED_SUGGESTIONS_SQL).fetchall()) and len(found) == 18


def test_only_the_best_pairs_of_an_active_reviewer_travel(spark, monkeypatch):
    """One reviewer of 60 products has 3540 pairs, of which two for each product leave a task."""
    monkeypatch.setattr(suggestions, "BLOCK", 50)
    asins = [f"P{i:02d}" for i in range(60)]
    products = spark.createDataFrame([(a, None) for a in asins], "asin string, related map<string,array<string>>")
    reviews = spark.createDataFrame([("R", a) for a in asins] + [("S", a) for a in asins[40:44]], "reviewerID string, asin string")
    every = suggestions.shared_reviewers(products, reviews)
    shared = {(a, b): 1 + (a in asins[40:44] and b in asins[40:44]) for a in asins for b in asins if a != b}
    assert {(r["asin"], r["suggested_asin"]): r["shared_reviewers"] for r in every.collect()} == shared
    assert suggestions.shared_reviewers(products, reviews, best=2).count() == 2 * 2 * 60  # two groups to suggest from
    found = {(r["asin"], r["rank"]): r["suggested_asin"] for r in suggestions.suggest_links(products, reviews, k=2).collect()}
    best = {a: sorted((b for b in asins if b != a), key=lambda b: (-shared[a, b], b))[:2] for a in asins}
    assert found == {(a, i): b for a, two in best.items() for i, b in enumerate(two, 1)}


def test_pairs_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(suggestions, "PAIRS", 5)
    lists = [(["b", "a"], ["a", "b", "c"]), (["b"], ["c", "b"]), (["d"], ["a", "d"]), (["a"], ["a"])]
    left, right = (pa.array(part, pa.list_(pa.string())) for part in zip(*lists, strict=True))
    every = [("a", "b", 1), ("a", "c", 1), ("b", "a", 1), ("b", "c", 2), ("d", "a", 1)]
    assert sorted(tuple(r.values()) for r in suggestions.count_pairs(left, right).to_pylist()) == every
    assert sorted(tuple(r.values()) for r in suggestions.count_pairs(left, right, 1).to_pylist()) == [every[i] for i in (0, 3, 4)]
