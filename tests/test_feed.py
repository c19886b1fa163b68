"""Feed-line validation, parsing, newest versions and the catalogue merge."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from catalog_features.operators import feed as feed_ops
from catalog_features.sources import feed, tables

# Made-up feed lines for the test, including broken ones.
LINES = [
    (1, '{"asin": "A1", "title": "Lamp", "price": 12.5, "salesRank": {"Home": 3, "All": 1}}', "ok"),
    (2, '  {"asin": "A2", "price": "$12.99"} \r', "ok"),
    (3, '{"asin": "A3", "price": " 7.25 "}', "ok"),
    (4, "{'asin': 'A4'}", "not_json"),
    (5, '{"asin": "A5", "title": "x"', "not_json"),
    (6, "", "not_json"),
    (7, "<html><body>503</body></html>", "not_json"),
    (8, '[{"asin": "A8"}]', "not_json"),
    (9, '{"asin": "A9"} {"asin": "A9b"}', "not_json"),
    (10, '{"asin": "A10"}]', "not_json"),
    (11, '{"title": "no key"}', "missing_asin"),
    (12, '{"asin": null}', "missing_asin"),
    (13, '{"asin": 13}', "missing_asin"),
    (14, '{"asin": ""}', "missing_asin"),
    (15, '{"asin": "A15", "categories": "Tools"}', "bad_field"),
    (16, '{"asin": "A16", "salesRank": {"Tools": "1,234"}}', "bad_field"),
    (17, '{"asin": "A17", "salesRank": {"Tools": 3000000000}}', "bad_field"),
    (18, '{"asin": "A18", "price": true}', "bad_field"),
    (19, '{"asin": "A19", "related": {"also_viewed": ["B1", 2]}}', "bad_field"),
    (20, '{"asin": "A20", "title": 5}', "bad_field"),
    (21, '{"asin": "A21", "categories": [["a", null], null, []], "related": {"z": ["q"], "a": []}}', "ok"),
    (22, '{"asin": "A22", "brand": null, "title": null, "price": null, "extra": [1, 2]}', "ok"),
    (23, '{"asin": "A23", "price": NaN}', "not_json"),
    (24, '{"asin": {"id": "A24"}}', "missing_asin"),
    (25, '{"asin": "A25", "salesRank": {"Toys": 1.5}}', "bad_field"),
    (26, '{"asin": "A26", "salesRank": null, "related": null, "categories": null}', "ok"),
    (27, '{"asin": "A27", "related": {"also_viewed": null}}', "bad_field"),
    (28, '{"asin": "A28", "categories": [["a"], "b"]}', "bad_field"),
    (29, " \t \r\n", "not_json"),
    (30, "null", "not_json"),
    (31, '{"asin": "A31", "price": [1]}', "bad_field"),
    (32, '{"asin": "A32", "salesRank": {}, "related": {}, "categories": []}', "ok"),
]


@pytest.fixture(scope="module")
def lines(spark):
    ts = datetime.datetime(2014, 8, 1)
    rows = [(i, "landing/f.json", i, ts + datetime.timedelta(hours=i), body) for i, body, _ in LINES]
    return spark.createDataFrame(rows, tables.FEED_LINE_SCHEMA)


def test_reasons(lines):
    got = {r["line_id"]: r["reason"] or "ok" for r in feed.parse_lines(lines).collect()}
    assert got == {i: reason for i, _, reason in LINES}


def test_parsed_values_keep_order_and_text(lines):
    rows = {r["line_id"]: r for r in feed.valid_records(feed.parse_lines(lines)).collect()}
    assert rows[1]["price"] == 12.5 and rows[1]["title"] == "Lamp"
    assert rows[2]["price"] is None
    assert rows[3]["price"] == 7.25
    assert rows[21]["categories"] == [["a", None], None, []]
    assert rows[22]["brand"] is None and rows[22]["price"] is None
    assert rows[26]["salesRank"] is None and rows[26]["categories"] is None
    assert rows[32]["salesRank"] == {} and rows[32]["related"] == {} and rows[32]["categories"] == []


def test_map_entries_keep_stored_order(lines):
    ordered = (feed.valid_records(feed.parse_lines(lines))
               .where(F.col("line_id").isin(1, 21))
               .select("line_id", F.map_keys("salesRank").alias("rank_keys"),
                       F.map_keys("related").alias("related_keys")).collect())
    got = {r["line_id"]: (r["rank_keys"], r["related_keys"]) for r in ordered}
    assert got[1][0] == ["Home", "All"]
    assert got[21][1] == ["z", "a"]


def test_price_kinds(lines):
    kinds = {r["line_id"]: r["price_kind"] for r in feed.parse_lines(lines).collect()}
    assert (kinds[1], kinds[2], kinds[11], kinds[22], kinds[31], kinds[4]) == \
        ("number", "string", "absent", "null", "other", None)


def test_every_line_lands_once(lines):
    parsed = feed.parse_lines(lines)
    valid = feed.valid_records(parsed).count()
    rejected = feed.quarantined(parsed).count()
    assert valid + rejected == len(LINES)


def test_latest_version_and_upsert(spark):
    ts = datetime.datetime(2014, 8, 1)
    # Made-up feed records: two versions of P1 with equal times (the larger
    # line id wins), one of P9 that is new to the catalogue.
    feed_rows = [
        (1, "P1", "old", 1.0, None, None, None, None, ts),
        (2, "P1", "new", 2.0, None, None, None, None, ts),
        (3, "P9", "fresh", 3.0, None, None, None, None, ts),
    ]
    valid = spark.createDataFrame(feed_rows, "line_id long, asin string, title string, price double, "
                                  "brand string, categories array<array<string>>, "
                                  "salesRank map<string,int>, related map<string,array<string>>, "
                                  "received_at timestamp")
    latest = feed_ops.latest_versions(valid)
    got = {r["asin"]: (r["versions"], r["latest_line_id"], r["title"]) for r in latest.collect()}
    assert got == {"P1": (2, 2, "new"), "P9": (1, 3, "fresh")}
    products = spark.createDataFrame(
        [("P1", "t1", 5.0, "u1", None, None, None, None, "d1"),
         ("P1", "t1b", 5.0, "u0", None, None, None, None, "d0"),
         ("P2", "t2", 6.0, "u2", None, None, None, None, "d2")], tables.PRODUCT_SCHEMA)
    merged = feed_ops.upsert(products, latest)
    rows = sorted((r["asin"], r["title"], r["imUrl"], r["updated_at"] is not None) for r in merged.collect())
    assert rows == [("P1", "new", "u0", True), ("P2", "t2", "u2", False), ("P9", "fresh", None, True)]
    again = feed_ops.upsert(merged.drop("updated_at").withColumn("brand", F.col("brand")), latest)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_upsert_laws_on_the_feed_table(spark, data_root):
    import posixpath
    from .conftest import rows_of
    data_dir = posixpath.join(data_root, "sf0.01")
    products = tables.products(spark, data_dir)
    valid = feed.valid_records(feed.parse_lines(tables.feed_lines(spark, data_dir)))
    latest = feed_ops.latest_versions(valid)
    merged = feed_ops.upsert(products, latest)
    again = feed_ops.upsert(merged.drop("updated_at"), latest)
    assert rows_of(again.collect()) == rows_of(merged.collect())
    keys = {r[0] for r in merged.select("asin").distinct().collect()}
    expected = {r[0] for r in products.select("asin").union(valid.select("asin")).distinct().collect()}
    assert keys == expected
    per_feed_key = merged.join(latest.select("asin"), "asin", "left_semi").groupBy("asin").count()
    assert per_feed_key.where("count > 1").count() == 0
