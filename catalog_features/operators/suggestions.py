"""Suggested links for products that have none, from the reviewers they share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import related_ids
from ..sources.sinks import save_scratch

SUGGESTIONS = 10
#: Groups of products without links, and reviews in each group of products to suggest.
#: Every pair of groups is counted by itself.
GROUPS, BLOCK = 16, 2_000_000
#: Pairs of products counted at once (more if one product has more).
PAIRS = 1 << 20


def unlinked_products(products: DataFrame, relation: str = "also_viewed") -> DataFrame:
    """The distinct keys of which no row has a link of this relation."""
    has_links = F.coalesce(F.size(related_ids("related", relation)) > 0, F.lit(False))
    return (products.groupBy("asin").agg(F.max(has_links).alias("linked"))
            .where(~F.col("linked")).select("asin"))


def shared_reviewers(products: DataFrame, reviews: DataFrame, relation: str = "also_viewed", best: int | None = None) -> DataFrame:
    """asin, suggested_asin, shared_reviewers: every unlinked product with every other
    catalogue product that at least one reviewer has reviewed as well.

    The pairs of an active reviewer's products are far more than the products.  So lists of
    products travel instead of pairs: those of a reviewer are dealt into groups, and each two
    groups meet in a task that counts their pairs for all reviewers.  With ``best``, only so
    many suggestions for a product leave each task, those with most shared reviewers, ties by key.
    """
    keys = products.select("asin").distinct().join(
        unlinked_products(products, relation).withColumn("unlinked", F.lit(True)), "asin", "left")
    # Repeated reviews collapse before they meet anything.
    reviewed = reviews.select("reviewerID", "asin").distinct().join(keys, "asin")
    reviewed = save_scratch(reviewed.select("reviewerID", "asin", F.coalesce("unlinked", F.lit(False)).alias("unlinked")), "suggestions/reviewed")
    columns = reviewed.count() // BLOCK + 1
    place = F.xxhash64("asin")
    dealt = reviewed.repartition("reviewerID")
    left = (dealt.where("unlinked").groupBy("reviewerID", F.pmod(place, F.lit(GROUPS)).alias("row"))
            .agg(F.collect_list("asin").alias("asins")))
    right = (dealt.groupBy("reviewerID", F.pmod(place, F.lit(columns)).alias("column"))
             .agg(F.collect_list("asin").alias("suggested")))

    def count(lists: pa.Table) -> pa.Table:
        return count_pairs(lists.column("asins").combine_chunks(), lists.column("suggested").combine_chunks(), best)

    return (left.join(right, "reviewerID").where("size(asins) > 1 OR size(suggested) > 1 OR asins[0] != suggested[0]")
            .select("row", "column", "asins", "suggested").groupBy("row", "column")
            .applyInArrow(count, "asin string, suggested_asin string, shared_reviewers long"))


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each stretch of equal values begins, and the end."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def _numbered(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different keys in order, the number of each entry's key, and the sizes of the lists."""
    entries = lists.flatten().dictionary_encode()
    order = pc.sort_indices(entries.dictionary).to_numpy()
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    return entries.dictionary.take(pa.array(order)), number[entries.indices.to_numpy()], pc.list_value_length(lists).to_numpy()


def count_pairs(asins: pa.ListArray, suggested: pa.ListArray, best: int | None = None) -> pa.Table:
    """asin, suggested_asin, shared_reviewers for lists of one reviewer each, side by side."""
    keys, product, sizes = _numbered(asins)
    others, other, lengths = _numbered(suggested)
    same = pc.fill_null(pc.index_in(keys, others), -1).to_numpy()
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(product, kind="stable")
    product, owner = product[order], owner[order]
    begins, many = (np.cumsum(lengths) - lengths)[owner], lengths[owner]
    # Whole products are counted together, about PAIRS pairs at once.
    first = _starts(product)
    before = np.append(0, np.cumsum(many))[first]
    cuts = first[np.unique(np.append(_starts(before[:-1] // PAIRS), len(first) - 1))]
    found = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        n = many[a:b]
        entry = np.repeat(begins[a:b] - np.cumsum(n) + n, n) + np.arange(n.sum())
        pairs = np.repeat(product[a:b] * len(others), n) + other[entry]
        pairs.sort()
        at = _starts(pairs)
        pairs, shared = pairs[at[:-1]], np.diff(at)
        left, right = np.divmod(pairs, len(others))
        apart = same[left] != right
        left, right, shared = left[apart], right[apart], shared[apart]
        if best is not None and len(left):
            order = np.lexsort((-shared, left))  # stable, so ties stay in the order of keys
            starts = _starts(left)
            rank = np.arange(len(left)) - np.repeat(starts[:-1], np.diff(starts))
            order = order[rank < best]
            left, right, shared = left[order], right[order], shared[order]
        found.append((left, right, shared))
    left, right, shared = map(np.concatenate, zip(*found, strict=True))
    return pa.table({"asin": keys.take(pa.array(left)), "suggested_asin": others.take(pa.array(right)), "shared_reviewers": pa.array(shared, pa.int64())})


def suggest_links(products: DataFrame, reviews: DataFrame, relation: str = "also_viewed", k: int = SUGGESTIONS) -> DataFrame:
    """asin, rank, suggested_asin, shared_reviewers: up to ``k`` suggestions for every
    unlinked product, most shared reviewers first, ties by key.

    Ratings, dates and repeated rows don't matter; a product that shares no reviewer
    has no rows.  Only the best of each group of products are ranked together, so a
    product with very many candidates never fills one task.
    """
    order = Window.partitionBy("asin").orderBy(F.desc("shared_reviewers"), "suggested_asin")
    found = shared_reviewers(products, reviews, relation, best=k).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("asin", F.col("rank").cast("int").alias("rank"), "suggested_asin", "shared_reviewers")
