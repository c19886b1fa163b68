"""Related-product links and the prices behind them.

The catalogue is a directed multigraph stored as adjacency lists.  Links
are exploded into an edge table and joined to the usable price rows of the
catalogue.  Both join inputs are plain shuffles on the target key, so when
one popular product is named by a large share of all links, adaptive
execution splits that target's partition into several tasks (the plan shows
``SortMergeJoin(skew=true)``) instead of sending all its links to one task.
A pre-aggregated price table would be partitioned by the key already and
would take that option away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import related_count, related_ids
from .catalog import priced_products
from .joins import join_lookup

RELATIONS = ("also_bought", "also_viewed", "bought_together", "buy_after_viewing")


def related_edges(products: DataFrame) -> DataFrame:
    """One row per list element of every relation: asin, relation,
    position (0-based) and target_asin as stored."""
    by_relation = products.select("asin", F.explode("related").alias("relation", "ids"))
    return by_relation.select(
        "asin", "relation",
        F.posexplode("ids").alias("position", "target_asin"),
    )


def priced_edges(products: DataFrame, relation: str = "also_viewed") -> DataFrame:
    """Links of one relation joined to every usable price of the target:
    asin, position, target_asin, target_price."""
    edges = products.select(
        "asin", F.posexplode(related_ids("related", relation)).alias("position", "target_asin"))
    prices = priced_products(products.select(F.col("asin").alias("target_asin"),
                                             F.col("price").alias("target_price")))
    return edges.join(prices, "target_asin").select("asin", "position", "target_asin", "target_price")


def mean_related_price(products: DataFrame, relation: str = "also_viewed") -> DataFrame:
    """Per source key: the pooled mean usable price over all links of all
    its rows (each link adds every usable price row of its target)."""
    edges = products.select("asin", F.explode(related_ids("related", relation)).alias("target_asin"))
    return mean_target_price(edges, products, ["asin"])


def mean_target_price(edges: DataFrame, products: DataFrame, keys: list[str]) -> DataFrame:
    """The mean usable price behind the links of each group: ``keys``, mean_price.

    Prices are summed per target first, so a link meets one row however often
    its target is repeated in the catalogue.
    """
    return (join_lookup(edges, target_price_sums(products), ["target_asin"]).groupBy(*keys)
            .agg((F.sum("total") / F.sum("n")).alias("mean_price")))


def target_price_sums(products: DataFrame) -> DataFrame:
    """Per key with usable prices: target_asin, their total and number."""
    prices = priced_products(products.select(F.col("asin").alias("target_asin"), F.col("price").alias("target_price")))
    return prices.groupBy("target_asin").agg(F.sum("target_price").alias("total"), F.count(F.lit(1)).alias("n"))


def related_stats(products: DataFrame, relation: str = "also_viewed",
                  count_name: str = "countAlsoViewed",
                  mean_name: str = "meanPriceAlsoViewed") -> DataFrame:
    """Per product row: link count (raw list length) and pooled mean price."""
    rows = products.select(
        "asin", related_count(related_ids("related", relation)).alias(count_name))
    means = mean_related_price(products, relation).withColumnRenamed("mean_price", mean_name)
    return join_lookup(rows, means, ["asin"], "left")


def top_link_targets(products: DataFrame, relation: str = "also_viewed", k: int = 100) -> DataFrame:
    """The ``k`` most linked targets: rank, target_asin, in_links,
    distinct_sources and whether the target is in the catalogue."""
    edges = (products.select("asin", F.explode(related_ids("related", relation)).alias("target_asin"))
             .where(F.col("target_asin").isNotNull()))
    counts = edges.groupBy("target_asin").agg(
        F.count(F.lit(1)).alias("in_links"),
        F.count_distinct("asin").alias("distinct_sources"))
    order = [F.desc("in_links"), F.asc("target_asin")]
    # Top-k keeps at most k rows per partition before the final merge, so
    # everything after this line handles at most k rows.
    top = counts.orderBy(*order).limit(k)
    present = (products.select(F.col("asin").alias("target_asin"))
               .join(F.broadcast(top.select("target_asin")), "target_asin")
               .distinct()
               .withColumn("in_catalog", F.lit(True)))
    ranked = top.join(present, "target_asin", "left")
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "target_asin", "in_links", "distinct_sources",
        F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"))


def dangling_links(products: DataFrame) -> DataFrame:
    """Per relation key: non-NULL links, links to keys outside the
    catalogue, self links, links repeating an earlier element of the same
    list, and NULL or empty lists."""
    lists = products.select("asin", F.explode("related").alias("relation", "ids"))
    present = F.filter("ids", lambda x: x.isNotNull())
    per_list = lists.groupBy("relation").agg(
        F.sum(F.coalesce(F.array_size(present), F.lit(0))).alias("links"),
        F.sum(F.coalesce(F.array_size(F.filter("ids", lambda x: x == F.col("asin"))), F.lit(0)))
        .alias("self_links"),
        # Every distinct value's first occurrence is not a repeat; the rest are.
        F.sum(F.coalesce(F.array_size(present) - F.array_size(F.array_distinct(present)), F.lit(0)))
        .alias("repeated"),
        F.count_if(F.coalesce(F.array_size("ids"), F.lit(0)) == 0).alias("empty_lists"),
    )
    # Pre-aggregate links per (relation, target) so a popular target is one
    # row before it meets the catalogue keys.
    targets = (lists.select("relation", F.explode("ids").alias("target_asin"))
               .where(F.col("target_asin").isNotNull())
               .groupBy("relation", "target_asin").agg(F.count(F.lit(1)).alias("n")))
    keys = products.select(F.col("asin").alias("target_asin")).distinct()
    dangling = (targets.join(keys, "target_asin", "left_anti")
                .groupBy("relation").agg(F.sum("n").alias("dangling")))
    return (per_list.join(dangling, "relation", "left")
            .select("relation",
                    F.col("links").cast("long").alias("links"),
                    F.coalesce("dangling", F.lit(0)).cast("long").alias("dangling"),
                    F.col("self_links").cast("long").alias("self_links"),
                    F.col("repeated").cast("long").alias("repeated"),
                    "empty_lists"))
