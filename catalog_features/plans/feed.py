"""Catalogue feed jobs: parse and quarantine lines, price parsing, reject
reasons, newest versions and the merge into the catalogue.

Parsing is a map-only projection (strict variant parsing for validation,
``from_json`` for order-keeping maps).  The newest version per product is
one aggregation carrying the whole winning record; the merge writes the
newest versions once and joins the catalogue to them through the hot-key
split, so a product updated or repeated very often never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import feed as feed_ops
from ..sources import feed, sinks, tables


# Feed validation in DuckDB's own JSON functions: one row per line with the
# trimmed body ``t`` and its ``reason`` (NULL for a valid record).
FEED_CHECKS_SQL = r"""
l AS (SELECT line_id, received_at, trim(body, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM meta_lines),
v AS (SELECT line_id, received_at, t, coalesce(json_valid(t), false) AS ok FROM l),
c AS (SELECT line_id, received_at, CASE WHEN ok THEN t END AS t,
             coalesce(CASE WHEN ok THEN json_type(t) = 'OBJECT' END, false) AS is_obj FROM v),
o AS (SELECT line_id, t FROM c WHERE is_obj),
sr AS (
  SELECT o.line_id, bool_and(e.type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(e.value AS INTEGER) IS NOT NULL) AS ok
  FROM o, json_each(o.t, '$.salesRank') e
  WHERE json_type(o.t, '$.salesRank') = 'OBJECT' GROUP BY o.line_id),
rel AS (
  SELECT o.line_id,
         bool_and(e.type = 'ARRAY' AND json_structure(e.value) IN ('["VARCHAR"]', '["NULL"]')
                  AND json_array_length(e.value)
                      = len(list_filter(from_json(e.value, '["VARCHAR"]'), lambda x: x IS NOT NULL))) AS ok
  FROM o, json_each(o.t, '$.related') e
  WHERE json_type(o.t, '$.related') = 'OBJECT' GROUP BY o.line_id),
f AS (
  SELECT c.line_id, c.received_at, c.is_obj, CASE WHEN c.is_obj THEN c.t END AS t,
    json_type(CASE WHEN c.is_obj THEN c.t END, '$.asin') AS asin_t,
    json_extract_string(CASE WHEN c.is_obj THEN c.t END, '$.asin') AS asin_v,
    coalesce(json_type(CASE WHEN c.is_obj THEN c.t END, '$.title'), 'NULL') AS title_t,
    coalesce(json_type(CASE WHEN c.is_obj THEN c.t END, '$.brand'), 'NULL') AS brand_t,
    coalesce(json_type(CASE WHEN c.is_obj THEN c.t END, '$.price'), 'NULL') AS price_t,
    coalesce(json_type(CASE WHEN c.is_obj THEN c.t END, '$.categories'), 'NULL') AS cat_t,
    json_structure(json_extract(CASE WHEN c.is_obj THEN c.t END, '$.categories')) AS cat_s,
    coalesce(json_type(CASE WHEN c.is_obj THEN c.t END, '$.salesRank'), 'NULL') AS sr_t,
    coalesce(sr.ok, true) AS sr_ok,
    coalesce(json_type(CASE WHEN c.is_obj THEN c.t END, '$.related'), 'NULL') AS rel_t,
    coalesce(rel.ok, true) AS rel_ok
  FROM c LEFT JOIN sr ON c.line_id = sr.line_id LEFT JOIN rel ON c.line_id = rel.line_id),
checked AS (
  SELECT line_id, received_at, t, price_t,
    CASE WHEN NOT is_obj THEN 'not_json'
         WHEN asin_t IS DISTINCT FROM 'VARCHAR' OR asin_v = '' THEN 'missing_asin'
         WHEN NOT (title_t IN ('NULL', 'VARCHAR') AND brand_t IN ('NULL', 'VARCHAR')
                   AND price_t IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                   AND (cat_t = 'NULL' OR (cat_t = 'ARRAY' AND
                        regexp_full_match(cat_s, '\[("NULL"|\[("VARCHAR"|"NULL")\])\]')))
                   AND (sr_t = 'NULL' OR (sr_t = 'OBJECT' AND sr_ok))
                   AND (rel_t = 'NULL' OR (rel_t = 'OBJECT' AND rel_ok)))
         THEN 'bad_field' END AS reason
  FROM f)
"""

CATALOG_JSON_INGEST_SQL = f"""
WITH {FEED_CHECKS_SQL}
SELECT line_id,
       json_extract_string(t, '$.asin') AS asin,
       json_extract_string(t, '$.title') AS title,
       CASE WHEN price_t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(t, '$.price') AS DOUBLE)
            WHEN price_t = 'VARCHAR' AND regexp_full_match(
                   trim(json_extract_string(t, '$.price'), ' ' || chr(9) || chr(10) || chr(13)),
                   '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(json_extract_string(t, '$.price'), ' ' || chr(9) || chr(10) || chr(13))
                            AS DOUBLE) END AS price,
       json_extract_string(t, '$.brand') AS brand,
       CAST(json_extract(t, '$.categories') AS VARCHAR[][]) AS categories,
       CAST(json_extract(t, '$.salesRank') AS MAP(VARCHAR, INTEGER)) AS salesRank,
       CAST(json_extract(t, '$.related') AS MAP(VARCHAR, VARCHAR[])) AS related,
       received_at
FROM checked WHERE reason IS NULL
"""

FEED_LATEST_VERSIONS_SQL = f"""
WITH valid AS ({CATALOG_JSON_INGEST_SQL}),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY asin) AS versions,
         row_number() OVER (PARTITION BY asin ORDER BY received_at DESC, line_id DESC) AS rn
  FROM valid)
SELECT asin, versions::BIGINT AS versions, line_id AS latest_line_id, received_at, title, price,
       brand, categories, salesRank, related
FROM ranked WHERE rn = 1
"""

PRODUCT_VERSION_HISTORY_SQL = f"""
WITH valid AS ({CATALOG_JSON_INGEST_SQL}),
marked AS (
  SELECT *, {{'a': title, 'b': price, 'c': brand, 'd': categories, 'e': map_entries(salesRank),
             'f': map_entries(related)}} AS content FROM valid),
starts AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR lag(content) OVER w IS DISTINCT FROM content THEN 1 ELSE 0 END AS s
  FROM marked WINDOW w AS (PARTITION BY asin ORDER BY received_at, line_id)),
numbered AS (SELECT *, sum(s) OVER (PARTITION BY asin ORDER BY received_at, line_id) AS version FROM starts),
sizes AS (SELECT asin, version, count(*) AS records FROM numbered GROUP BY ALL)
SELECT asin, version::INTEGER AS version, title, price, brand, categories, salesRank, related,
       records::BIGINT AS records, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY asin ORDER BY version) AS valid_to
FROM numbered JOIN sizes USING (asin, version) WHERE s = 1
"""

CATALOG_FEED_UPSERT_SQL = f"""
WITH latest AS ({FEED_LATEST_VERSIONS_SQL}),
old AS (
  SELECT asin, min({{'no_url': imUrl IS NULL, 'imUrl': imUrl, 'no_text': description IS NULL,
                     'description': description}}) AS x
  FROM product_meta WHERE asin IN (SELECT asin FROM latest) GROUP BY asin)
SELECT asin, title, price, brand, categories, salesRank, related, imUrl, description,
       CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM product_meta WHERE asin NOT IN (SELECT asin FROM latest)
UNION ALL
SELECT l.asin, l.title, l.price, l.brand, l.categories, l.salesRank, l.related,
       o.x.imUrl, o.x.description, l.received_at
FROM latest l LEFT JOIN old o ON l.asin = o.asin
"""


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_lines(tables.feed_lines(spark, data_dir))


def ingest(lines: DataFrame, name: str = "catalog_feed", source: str | None = None) -> DataFrame:
    """Write valid records and quarantined lines as two tables; every line
    lands in exactly one of them.  Returns a reader of the valid table."""
    parsed = feed.parse_lines(lines).persist()
    try:
        valid = sinks.save_result(feed.valid_records(parsed), f"{name}/records", source=source)
        sinks.save_result(feed.quarantined(parsed), f"{name}/quarantine", source=source)
    finally:
        parsed.unpersist()
    return valid


def catalog_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalogue records of all valid feed lines (rejects quarantined)."""
    return ingest(tables.feed_lines(spark, data_dir), source=data_dir)


def feed_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per reason."""
    return (_parsed(spark, data_dir).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("lines")))


FEED_REJECT_REASONS_SQL = f"""
WITH {FEED_CHECKS_SQL}
SELECT reason, count(*)::BIGINT AS lines FROM checked WHERE reason IS NOT NULL GROUP BY reason
"""


def feed_price_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, price_kind and price of every line that is one JSON object."""
    parsed = _parsed(spark, data_dir)
    return parsed.where(F.col("price_kind").isNotNull()).select(
        "line_id", "price_kind", F.col("_price").alias("price"))


# JSON white space: space, tab, line feed, carriage return.
FEED_PRICE_PARSE_SQL = r"""
WITH l AS (SELECT line_id, trim(body, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM meta_lines),
o AS (SELECT line_id, t FROM l WHERE json_valid(t) AND json_type(t) = 'OBJECT'),
k AS (SELECT line_id, t, json_type(t, '$.price') AS pk FROM o)
SELECT line_id,
  CASE WHEN pk IS NULL THEN 'absent' WHEN pk = 'NULL' THEN 'null'
       WHEN pk IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'number'
       WHEN pk = 'VARCHAR' THEN 'string' ELSE 'other' END AS price_kind,
  CASE WHEN pk IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(t, '$.price') AS DOUBLE)
       WHEN pk = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(t, '$.price'), ' ' || chr(9) || chr(10) || chr(13)),
            '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(json_extract_string(t, '$.price'), ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS price
FROM k
"""


def feed_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest valid record and number of valid versions per product."""
    return feed_ops.latest_versions(feed.valid_records(_parsed(spark, data_dir)))


def catalog_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the catalogue merged with the newest feed records.

    The newest versions are written first, so the merge reads a small
    typed table instead of parsing the feed again for each of its uses.
    """
    latest = sinks.save_result(
        feed_ops.latest_versions(feed.valid_records(_parsed(spark, data_dir))),
        "catalog_feed_upsert/latest_versions", source=data_dir)
    merged = feed_ops.upsert(tables.products(spark, data_dir), latest)
    return sinks.save_result(merged, "catalog_feed_upsert/catalogue", source=data_dir)


def product_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each product's feed record, with the
    period in which it was current, to see what the catalogue said at any time."""
    sliced = sinks.save_result(feed_ops.in_slices(feed.valid_records(_parsed(spark, data_dir))),
                               "product_version_history/records", source=data_dir)
    return sinks.save_result(feed_ops.version_history(sliced), "product_version_history/versions", source=data_dir)
