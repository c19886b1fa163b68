"""How central each product is in the network of links, by repeated joins.

A reader who follows links at random, and starts afresh at a random product with
probability 1 - DAMPING or where a product has no links, is at each product for some
share of the time: its rank.  Up to a common factor, ranks solve ``x = 1 + DAMPING *
(what links pass on)``, so products without links need no part in the iteration.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import related_ids
from ..sources.sinks import save_scratch

DAMPING = 0.85
#: Steps before the ranks are written and looked at.
STEPS = 6
#: Ranks are settled when no unscaled rank, of which the least is 1, changes by more in a
#: step.  No rank is then off by a larger share than this.
SETTLED = 1e-4


def catalogue_links(products: DataFrame, relation: str = "also_viewed") -> DataFrame:
    """asin, target_asin, links: how many links of one relation lead from one catalogue
    key to another, over all rows of a key.  Self links and repeats count."""
    links = (products.select("asin", F.explode(related_ids("related", relation)).alias("target_asin"))
             .where(F.col("target_asin").isNotNull())
             # One row per pair, so a key that is repeated or linked very often stays small.
             .groupBy("asin", "target_asin").agg(F.count(F.lit(1)).alias("links")))
    return links.join(products.select(F.col("asin").alias("target_asin")).distinct(), "target_asin", "left_semi")


def link_ranks(products: DataFrame, relation: str = "also_viewed") -> DataFrame:
    """asin, out_links, in_links, link_rank: one row per distinct catalogue key.

    ``link_rank`` sums to 1.  The links of a popular product are spread over tasks by
    where they come from and summed there first, so no task holds them all.  Ranks
    are written every STEPS steps, which keeps plans short and survives lost executors.
    """
    links = save_scratch(catalogue_links(products, relation), "link_ranks/links")
    out = links.groupBy("asin").agg(F.sum("links").alias("out_links"))
    into = links.groupBy(F.col("target_asin").alias("asin")).agg(F.sum("links").alias("in_links"))
    keys = save_scratch(products.select("asin").distinct().join(out, "asin", "left").join(into, "asin", "left")
                        .fillna(0, ["out_links", "in_links"]), "link_ranks/keys")
    # Only products that are linked to ever change; the others pass on the same all the time.
    shares = links.join(keys.where("out_links > 0"), "asin").select(
        "asin", "target_asin", (DAMPING * F.col("links") / F.col("out_links")).alias("share"), (F.col("in_links") == 0).alias("steady"))
    shares = save_scratch(shares, "link_ranks/shares")
    ranks = shares.groupBy(F.col("target_asin").alias("asin")).agg(
        (F.lit(1.0) + F.sum(F.when(F.col("steady"), F.col("share")).otherwise(0.0))).alias("base"))
    ranks = ranks.select("asin", "base", F.col("base").alias("rank"))
    # A row without a share hands each product its own past.
    moving = save_scratch(shares.where(~F.col("steady")).select("asin", "target_asin", "share").unionByName(
        ranks.select("asin", F.col("asin").alias("target_asin"), F.lit(None).cast("double").alias("share"))), "link_ranks/moving")
    settled = False
    while not settled:
        path = ranks.select("asin", "base", F.array("rank").alias("path"))
        for _ in range(STEPS):
            path = _step(path, moving)
        path = save_scratch(path, "link_ranks/ranks")
        settled, weights = _best_mixture(path)
        mixed = sum((F.get("path", i + 1) * w for i, w in enumerate(weights)), F.lit(0.0))
        ranks = path.select("asin", "base", mixed.alias("rank"))
    unscaled = keys.join(ranks.select("asin", "rank"), "asin", "left").fillna(1.0, ["rank"])
    total = unscaled.agg(F.sum("rank")).first()[0]
    return unscaled.select("asin", "out_links", "in_links", (F.col("rank") / F.lit(total).cast("double")).alias("link_rank"))


def _step(path: DataFrame, shares: DataFrame) -> DataFrame:
    """``path``, the ranks of each product so far, longer by one round of passing on."""
    own = F.col("share").isNull()
    sent = shares.join(path, "asin").select(
        F.col("target_asin").alias("asin"), F.when(own, F.col("base")).alias("base"), F.when(own, F.col("path")).alias("path"),
        F.coalesce(F.col("share") * F.element_at("path", -1), F.lit(0.0)).alias("more"))
    # What a product receives is summed where it comes from first.
    received = sent.groupBy("asin").agg(F.max("base").alias("base"), F.max("path").alias("path"), F.sum("more").alias("more"))
    return received.select("asin", "base", F.concat("path", F.array(F.col("base") + F.col("more"))).alias("path"))


def _best_mixture(path: DataFrame) -> tuple[bool, list[float]]:
    """Whether the last step changed no rank noticeably, and weights, with sum 1, for the ranks of the STEPS steps.

    Products that link only among themselves settle slowly, step by step.  The mixture whose
    next change is smallest leaves such slow parts out; only sums over all products are
    needed to find it.  Settled ranks are taken as they are.
    """
    changes = [F.get("path", i + 1) - F.get("path", i) for i in range(STEPS)]
    pairs = [(i, j) for i in range(STEPS) for j in range(i, STEPS)]
    last, *sums = path.agg(F.max(F.abs(changes[-1])), *(F.sum(changes[i] * changes[j]) for i, j in pairs)).first()
    latest = [0.0] * (STEPS - 1) + [1.0]
    if last is None or last <= SETTLED:
        return True, latest
    products = np.zeros((STEPS, STEPS))
    for (i, j), total in zip(pairs, sums):
        products[i, j] = products[j, i] = total
    size = np.sqrt(np.diag(products))
    if not size.all():
        return False, latest
    weights = np.linalg.pinv(products / np.outer(size, size), rcond=1e-13, hermitian=True) @ (1 / size) / size
    return False, (weights / weights.sum()).tolist() if weights.sum() > 0 else latest
