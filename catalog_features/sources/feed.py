"""Validation and parsing of raw catalogue feed lines.

Each line should hold one JSON object with the catalogue record fields.
Lines are validated with Spark's variant type, which parses strict JSON
(no single quotes, no NaN, no duplicate keys) and reports the JSON type of
every field, so the record schema is checked field by field without any
row-at-a-time Python.  Map fields are then extracted with ``from_json``,
which keeps the object's key order (the variant form sorts keys).

A line gets the first reason that applies:

* ``not_json``      the body, ignoring surrounding white space, is not
                    exactly one JSON object;
* ``missing_asin``  asin is absent, null, not a string or '';
* ``bad_field``     a present, non-null field does not fit the schema;

and no reason when it is a valid record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import as_double
from ..operators.barrier import computed_once

RECORD_FIELDS = ("asin", "title", "price", "brand", "categories", "salesRank", "related")
MAP_SCHEMA = "struct<salesRank: map<string,int>, related: map<string,array<string>>>"
NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _trimmed(body: Column) -> Column:
    return F.regexp_replace(body, r"^\s+|\s+$", "")


def _kind(value: Column) -> Column:
    """JSON type of a variant value: NULL when absent, 'VOID' for null."""
    return F.schema_of_variant(value)


def _is_number(kind: Column) -> Column:
    return kind.isin(*NUMBER_TYPES) | kind.startswith("DECIMAL")


def _absent_or_null(kind: Column) -> Column:
    return kind.isNull() | (kind == "VOID")


def _int32_map_ok(value: Column) -> Column:
    entries = F.try_variant_get(value, "$", "map<string,variant>")
    fits = F.forall(
        F.map_values(entries),
        lambda x: (F.schema_of_variant(x) == "BIGINT")
        & F.try_variant_get(x, "$", "bigint").between(INT_MIN, INT_MAX))
    return _kind(value).startswith("OBJECT") & entries.isNotNull() & fits


def _string_list_ok(x: Column) -> Column:
    kind = F.schema_of_variant(x)
    items = F.try_variant_get(x, "$", "array<string>")
    typed = (kind == "ARRAY<STRING>") | ((kind == "ARRAY<VOID>") & (F.array_size(items) == 0))
    return typed & F.forall(items, lambda e: e.isNotNull())


def _list_map_ok(value: Column) -> Column:
    entries = F.try_variant_get(value, "$", "map<string,variant>")
    return (_kind(value).startswith("OBJECT") & entries.isNotNull()
            & F.forall(F.map_values(entries), _string_list_ok))


def parse_lines(lines: DataFrame, body: str = "body") -> DataFrame:
    """Add ``reason`` and the typed record fields to every feed line.

    Fields are NULL unless the line is a valid record.  ``price_kind`` is
    set for every line that is one JSON object.  Casts that may run before
    their type check use ``try_variant_get``, so no line can fail the job.
    """
    t = _trimmed(F.col(body))
    # Jackson stops after the first value, so "one value" is checked by
    # wrapping: both wrappers parse only when nothing follows the value.
    wrapped = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    keyed = F.try_parse_json(F.concat(F.lit('{"k":'), t, F.lit("}")))
    single = (wrapped.isNotNull() & keyed.isNotNull()
              & (F.array_size(F.try_variant_get(wrapped, "$", "array<variant>")) == 1))
    staged = lines.withColumns({
        "_t": t,
        "_v": F.when(single, F.variant_get(wrapped, "$[0]", "variant")),
    })
    v = F.col("_v")
    kinds = {f: _kind(F.variant_get(v, f"$.{f}", "variant")) for f in RECORD_FIELDS}
    raw = {f: F.variant_get(v, f"$.{f}", "variant") for f in RECORD_FIELDS}
    # A single JSON value that starts with '{' is an object; this avoids
    # computing the schema of the whole record.
    is_object = F.coalesce(v.isNotNull() & F.col("_t").startswith("{"), F.lit(False))
    asin_ok = (kinds["asin"] == "STRING") & (F.try_variant_get(v, "$.asin", "string") != "")
    fields_ok = (
        (_absent_or_null(kinds["title"]) | (kinds["title"] == "STRING"))
        & (_absent_or_null(kinds["brand"]) | (kinds["brand"] == "STRING"))
        & (_absent_or_null(kinds["price"]) | (kinds["price"] == "STRING") | _is_number(kinds["price"]))
        & (_absent_or_null(kinds["categories"])
           | kinds["categories"].rlike(r"^ARRAY<(VOID|ARRAY<(STRING|VOID)>)>$"))
        & (_absent_or_null(kinds["salesRank"]) | _int32_map_ok(raw["salesRank"]))
        & (_absent_or_null(kinds["related"]) | _list_map_ok(raw["related"]))
    )
    reason = (F.when(~is_object, F.lit("not_json"))
              .when(~F.coalesce(asin_ok, F.lit(False)), F.lit("missing_asin"))
              .when(~F.coalesce(fields_ok, F.lit(False)), F.lit("bad_field")))
    price_kind = (F.when(~is_object, F.lit(None).cast("string"))
                  .when(kinds["price"].isNull(), F.lit("absent"))
                  .when(kinds["price"] == "VOID", F.lit("null"))
                  .when(_is_number(kinds["price"]), F.lit("number"))
                  .when(kinds["price"] == "STRING", F.lit("string"))
                  .otherwise(F.lit("other")))
    price = (F.when(_is_number(kinds["price"]), F.try_variant_get(v, "$.price", "double"))
             .when(kinds["price"] == "STRING", as_double(F.try_variant_get(v, "$.price", "string"))))
    staged = staged.withColumns({"reason": reason, "price_kind": price_kind, "_price": price})
    valid = F.col("reason").isNull()
    maps = F.from_json(F.col("_t"), MAP_SCHEMA)
    parsed = staged.withColumns({
        "asin": F.when(valid, F.variant_get(v, "$.asin", "string")),
        "title": F.when(valid, F.variant_get(v, "$.title", "string")),
        "price": F.when(valid, F.col("_price")),
        "brand": F.when(valid, F.variant_get(v, "$.brand", "string")),
        "categories": F.when(valid, F.variant_get(v, "$.categories", "array<array<string>>")),
        "salesRank": F.when(valid, maps.getField("salesRank")),
        "related": F.when(valid, maps.getField("related")),
    }).drop("_t", "_v")
    return computed_once(parsed)  # a filter on the result must not parse again


VALID_COLUMNS = ["line_id", "asin", "title", "price", "brand", "categories", "salesRank",
                 "related", "received_at"]
QUARANTINE_COLUMNS = ["line_id", "src_file", "line_no", "body", "reason"]


def valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*VALID_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
