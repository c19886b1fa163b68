"""Joins that stay balanced when one key holds a large share of the rows.

Adaptive execution splits a skewed sort-merge join only when both inputs
are plain shuffles.  When the small side is an aggregate already
partitioned by the key (one row per key), every row of a hot key would
meet it in a single task.  ``join_lookup`` routes hot keys through a
broadcast join instead: there are never more than ``MAX_HOT_KEYS`` hot keys,
which bounds the part of the lookup that is broadcast.
Any key may be hot - a product named by a third of all reviews, or one
catalogue key repeated on a third of the rows - so every join of a table
to a per-key aggregate goes through here.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with at least this many rows on the big side is joined by broadcast.
HOT_KEY_ROWS = 1_000_000
# And at least this share of all rows, so there are never more hot keys.
MAX_HOT_KEYS = 10_000
# Keys that the sketch follows at once.  It finds every key with a larger share than about
# one in half as many rows, so no hot key is missed.
FOLLOWED_KEYS = 100_000


def hot_keys(big: DataFrame, keys: list[str], min_rows: int | None = None) -> list[int]:
    """Fingerprints of the keys with at least ``min_rows`` rows and one in MAX_HOT_KEYS of all rows.

    One pass over the key columns fills a small sketch per task; keys aren't shuffled.
    """
    min_rows = HOT_KEY_ROWS if min_rows is None else min_rows
    prints = big.where(_present(keys)).select(F.xxhash64(*keys).alias("print"))
    total, top = prints.agg(F.count(F.lit(1)), F.expr(f"approx_top_k(print, {MAX_HOT_KEYS}, {FOLLOWED_KEYS})")).first()
    return [item for item, rows in top or [] if rows >= min_rows and rows * MAX_HOT_KEYS >= total]


def _present(keys: list[str]) -> Column:
    return reduce(and_, (F.col(key).isNotNull() for key in keys))


def join_lookup(big: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner",
                min_rows: int | None = None, hot: list[int] | None = None) -> DataFrame:
    """Join ``big`` to ``lookup`` (one row per key) with hot keys split off.

    Rows of hot keys join a broadcast of their few lookup rows on the map
    side; all other rows take the ordinary shuffle join.  Without hot keys that is
    the whole plan.  The result equals ``big.join(lookup, keys, how)`` for ``how`` in
    inner, left and full (for a full join, lookup rows of hot keys always find their
    big rows).  Callers that join the same keys twice pass ``hot``, from ``hot_keys``.
    """
    hot = hot_keys(big, keys, min_rows) if hot is None else hot
    if not hot:
        return big.join(lookup, keys, how)
    is_hot = _present(keys) & F.xxhash64(*keys).isin(hot)
    hot_part = big.where(is_hot).join(F.broadcast(lookup.where(is_hot)), keys, "left" if how == "full" else how)
    cold_part = big.where(~is_hot).join(lookup.where(~is_hot), keys, how)
    return hot_part.unionByName(cold_part)
