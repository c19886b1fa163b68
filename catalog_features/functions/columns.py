"""Row-level column expressions over the nested catalogue fields.

Every function maps ``Column -> Column`` with built-in expressions only, so
they stay inside whole-stage code generation and never raise on missing
elements, whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_TITLE = "unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def primary_category(categories: Column | str = "categories") -> Column:
    """First element of the first category path.

    NULL when the list, the first path or its first element is missing, or
    the element is the empty string.  Later paths are never consulted and
    the value is not trimmed or re-cased.
    """
    first = F.get(F.get(_col(categories), 0), 0)
    return F.nullif(first, F.lit(""))


def first_rank_entry(sales_rank: Column | str = "salesRank") -> Column:
    """The first stored ``(key, value)`` entry of the sales-rank map.

    This is the entry the data lists first, not the lowest rank.  NULL for
    a NULL or empty map.
    """
    return F.get(F.map_entries(_col(sales_rank)), 0)


def related_ids(related: Column | str = "related", relation: str = "also_viewed") -> Column:
    """The product-key list stored under ``relation``; NULL when absent."""
    return F.try_element_at(_col(related), F.lit(relation))


def related_count(ids: Column) -> Column:
    """Raw list length (repeats included); NULL for a NULL or empty list."""
    return F.nullif(F.array_size(ids), F.lit(0))


def impute_text(text: Column | str = "title", fill: str = UNKNOWN_TITLE) -> Column:
    """Replace a NULL or empty string with ``fill``; white space is kept."""
    return F.coalesce(F.nullif(_col(text), F.lit("")), F.lit(fill))


def tokenize(text: Column | str) -> Column:
    """Lower-case and split at every single space.

    Leading, trailing and repeated spaces produce empty tokens; tabs and
    punctuation stay inside tokens.
    """
    return F.split(F.lower(_col(text)), " ", -1)


# A decimal number as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def as_double(text: Column | str) -> Column:
    """Convert text to double the way a double cast does, NULL otherwise.

    Surrounding white space is ignored.  Anything that is not a plain
    decimal number ('$12.99', '12,50', 'N/A', '', 'NaN') gives NULL.
    """
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.try_cast("double"))
