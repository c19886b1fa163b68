"""Exact similarity join of documents over their word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 3/4.  The join is exact and size-aware:

1. Equal sets are one class; only classes are compared.
2. Shingles get one order, frequent ones last.  Sets that link must share one
   of the first quarter of their shingles, or two of a slightly longer prefix.
   Small sets list all pairs of that prefix (few, and rarely shared by chance);
   large sets put single shingles into inverted lists.  The boundary between
   the two is where the estimated rows and comparisons are fewest.
3. In every list each set is first compared with the list's most typical set.
   Links join lists into components, and only the other sets of a list that are
   in different components are compared further.  A large group of near copies costs about one comparison
   per copy, while no link between components is missed.
4. Sketches with a proven bound discard most pairs; shingle sets decide the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from catalog_features.llm.storage import written
from catalog_features.llm.words import _mix, shingle_sets
from catalog_features.operators.joins import join_lookup

#: Similarity of at least MIN_SHARED / MIN_UNION.
MIN_SHARED, MIN_UNION = 3, 4
#: 64-bit words of a sketch.
SKETCH_WORDS = 16
#: Shingles known as frequent, most frequent first; this bounds a broadcast and
#: only affects the order of comparison, never which pairs link.
FREQUENT_SHINGLES = 100_000
#: Documents whose texts are picked by a broadcast of their keys; more are joined.
BROADCAST_DOCUMENTS = 1_000_000
#: Set sizes considered for the boundary.
SIZES = 64


def _class_id(shingles: np.ndarray) -> int:
    """A 64-bit fingerprint of a whole set."""
    return int(_mix(np.array([shingles.sum() + np.uint64(len(shingles))]))[0].view(np.int64))


def _sketch(shingles: np.ndarray, size: int = SKETCH_WORDS) -> np.ndarray:
    """Parities of the set in hashed cells: two sketches differ in no more bits
    than the sets differ in shingles."""
    cells = np.bincount((shingles >> np.uint64(7)).astype(np.int64) % (64 * size), minlength=64 * size)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64)


def _wide_sketch(shingles: np.ndarray) -> np.ndarray | None:
    """A sketch with a cell or more per shingle, for sets that overfill the short one."""
    cells = 1 << (len(shingles) - 1).bit_length() if len(shingles) else 0
    return _sketch(shingles, cells // 64) if cells > 64 * SKETCH_WORDS else None


def profile_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, class_id, sketch, wide`` of each row; no class without
    words, and ``wide`` for large sets only."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, sketches, wide = [], [], [], []
            for shingles in shingle_sets(batch.column("text")):
                sizes.append(len(shingles))
                classes.append(_class_id(shingles) if len(shingles) else None)
                sketches.append(_sketch(shingles) if len(shingles) else None)
                wide.append(_wide_sketch(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                 pa.array(sketches, pa.list_(pa.int64())), pa.array(wide, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "class_id", "sketch", "wide"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        profile, f"doc_id {doc_id}, n_shingles long, class_id long, sketch array<long>, wide array<long>")


def _distinct_sets(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
    return {_class_id(s): s for s in shingle_sets(batch.column("text")) if len(s)}


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several different sets of a batch share, and their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_distinct_sets(batch).values())
            if sets:
                found, counts = np.unique(np.concatenate(sets), return_counts=True)
                often = counts > 2
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(counts[often])],
                                                 ["shingle", "n"])

    top = (docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).toPandas().sort_values("shingle"))
    shingles = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], top["n"].to_numpy(np.int64)[order]


def prefix_length(n: int | np.ndarray, shared: int) -> int | np.ndarray:
    """How many first shingles of a set of ``n`` hold ``shared`` of each partner's."""
    return n + n * -MIN_SHARED // MIN_UNION + shared


def choose_boundary(sizes: dict[int, int], mean_list: float) -> int:
    """The largest size of a small set, by estimated rows and comparisons.

    ``sizes`` counts the sets of each size; ``mean_list`` is how many other sets
    an inverted list holds on average.
    """
    def cost(boundary: int) -> float:
        pairs = sum(count * prefix_length(n, 2) * (prefix_length(n, 2) - 1) / 2
                    for n, count in sizes.items() if n * MIN_SHARED <= boundary * MIN_UNION)
        lists = sum(count * prefix_length(n, 1) * (1 + mean_list) for n, count in sizes.items() if n > boundary)
        return pairs + lists

    return min(range(2, SIZES), key=cost)


def _keys(shingles: np.ndarray, boundary: int) -> np.ndarray:
    """The lists that a set, ordered, belongs to."""
    n, keys = len(shingles), []
    if n * MIN_SHARED <= boundary * MIN_UNION:
        prefix = shingles[:prefix_length(n, 2)]
        i, j = np.triu_indices(len(prefix), 1)
        low, high = np.minimum(prefix[i], prefix[j]), np.maximum(prefix[i], prefix[j])
        keys.append(_mix(_mix(low) + high))
    if n > boundary:
        keys.append(shingles[:prefix_length(n, 1)])
    return np.concatenate(keys)


def shared_lists(docs: DataFrame, boundary: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``key, class_id`` of the lists that hold two or more classes."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = shared.value
        for batch in batches:
            keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for class_id, shingles in _distinct_sets(batch).items():
                if len(known):
                    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    shingles = shingles[np.argsort(np.where(known[at] == shingles, counts[at], 0), kind="stable")]
                keys.append(_keys(shingles, boundary))
                owners.append(np.full(len(keys[-1]), class_id))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(owners))], ["key", "class_id"])

    in_list = Window.partitionBy("key").orderBy("class_id")
    smallest = F.min("class_id").over(in_list.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Of repeated rows, the last one counts.
    return (docs.select("text").mapInArrow(post, "key long, class_id long")
            .withColumn("smallest", smallest).withColumn("after", F.lead("class_id").over(in_list))
            .where((F.col("after").isNull() & (F.col("smallest") != F.col("class_id"))) | (F.col("after") != F.col("class_id")))
            .select("key", "class_id"))


def _may_link(a: str, b: str) -> Column:
    """False only for pairs whose sizes or sketches rule a link out."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differ = reduce(Column.__add__, (F.bit_count(F.get(f"{a}.sketch", F.lit(i)).bitwiseXOR(F.get(f"{b}.sketch", F.lit(i))))
                                     for i in range(SKETCH_WORDS)))
    # shared >= (n + m) * 3 / 7, so the sets differ in at most (n + m) / 7.
    return ((MIN_UNION * n >= MIN_SHARED * m) & (MIN_UNION * m >= MIN_SHARED * n)
            & ((MIN_UNION + MIN_SHARED) * differ <= (MIN_UNION - MIN_SHARED) * (n + m)))


def _folded(sketch: str, other: str) -> Column:
    """A wide sketch brought to the size of one half as long."""
    half = F.size(other)
    return F.when(F.size(sketch) > half, F.zip_with(F.slice(sketch, 1, half), F.slice(sketch, half + 1, half),
                                                    lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(sketch))


def _close_pairs(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs that wide sketches don't rule out; sets without one stay."""
    first, second = (classes.select(F.col("class_id").alias(x), F.col("n_shingles").alias(f"n_{x}"),
                                    F.col("wide").alias(f"wide_{x}")) for x in "ab")
    differ = F.aggregate(F.zip_with(_folded("wide_a", "wide_b"), _folded("wide_b", "wide_a"),
                                    lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    ruled_out = (MIN_UNION + MIN_SHARED) * differ > (MIN_UNION - MIN_SHARED) * (F.col("n_a") + F.col("n_b"))
    return written(pairs.join(first, "a").join(second, "b").where(~F.coalesce(ruled_out, F.lit(False))).select("a", "b"), "close")


def verified_links(pairs: DataFrame, docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Those ``pairs(a, b)`` of classes that link, by the whole shingle sets of one
    document of each class."""
    pairs = _close_pairs(pairs, classes)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("class_id")).distinct()
    chosen = written(ends.join(classes, "class_id").select("doc_id").distinct(), "ends")
    few = chosen.count() <= BROADCAST_DOCUMENTS
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen) if few else chosen, "doc_id", "left_semi")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _distinct_sets(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.int64()),
                 pa.array([s.view(np.int64) for s in found.values()], pa.list_(pa.int64()))], ["class_id", "shingles"])

    found = written(texts.select("text").mapInArrow(sets, "class_id long, shingles array<long>"), "sets")
    first, second = (found.select(F.col("class_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    linked = MIN_UNION * both >= MIN_SHARED * (F.size("set_a") + F.size("set_b") - both)
    return written(pairs.join(first, "a").join(second, "b").where(linked).select("a", "b").distinct(), "links")


def connected(links: DataFrame) -> DataFrame:
    """``class_id, component``: the smallest class that links lead to.

    Each round takes the smallest label among neighbours, then follows labels
    once, so long chains shrink by half.
    """
    edges = written(links.union(links.select("b", "a")).distinct(), "edges")
    labels = written(edges.groupBy(F.col("a").alias("class_id"))
                     .agg(F.least(F.min("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = (edges.join(labels, edges["b"] == labels["class_id"]).groupBy("a").agg(F.min("component").alias("near")))
        lower = written(labels.join(near, labels["class_id"] == near["a"])
                        .select("class_id", "component", F.least("component", "near").alias("next")), "lower")
        parents = lower.select(F.col("class_id").alias("next"), F.col("next").alias("last"))
        moved = written(lower.join(parents, "next").select("class_id", F.col("last").alias("component"),
                                                           (F.col("last") != F.col("component")).alias("moved")), "moved")
        labels = moved.select("class_id", "component")
        if moved.where("moved").isEmpty():
            return labels


def beside_hubs(ranked: DataFrame) -> DataFrame:
    """``key, class_id, hub, alone`` for ``ranked(key, class_id, rank)``: the sets of each
    list but the one with the highest rank, its hub.  ``alone`` marks the only one beside a hub."""
    by_rank = Window.partitionBy("key").orderBy(F.desc("rank"), F.desc("class_id"))
    hub = F.first("class_id").over(by_rank.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    place = F.row_number().over(by_rank)
    return (ranked.withColumn("hub", hub).withColumn("place", place).withColumn("after", F.lead("class_id").over(by_rank))
            .where("place > 1").select("key", "class_id", "hub", (F.col("after").isNull() & (F.col("place") == 2)).alias("alone")))


def one_of_equal_lists(member: DataFrame) -> DataFrame:
    """``key`` of the lists in ``member(key, class_id, component)`` that span components.

    Near copies share many shingles, so many lists hold the same sets and thus the
    same pairs; one of them is enough.
    """
    lists = member.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                      F.count("*").alias("size"), F.bit_xor("class_id").alias("members"))
    return lists.where("low < high").groupBy("size", "members").agg(F.min("key").alias("key")).select("key")


def link_classes(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """``class_id, component`` of every class that links with another."""
    classes = written(profiles.where(F.col("class_id").isNotNull()).groupBy("class_id")
                      .agg(F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("n_shingles"),
                           F.any_value("sketch").alias("sketch"), F.any_value("wide").alias("wide")), "classes")
    frequent = frequent_shingles(docs)
    sizes = {r["n_shingles"]: r["count"] for r in
             classes.where(F.col("n_shingles") < 2 * SIZES).groupBy("n_shingles").count().collect()}
    total = classes.agg(F.sum("n_shingles")).first()[0] or 1
    boundary = choose_boundary(sizes, float((frequent[1].astype(float) ** 2).sum()) / total)
    lists = written(shared_lists(docs, boundary, frequent), "lists")

    # A set is typical if its prefix has few shingles of its own.
    typical = lists.groupBy("class_id").agg(F.count("*").alias("shared")).join(classes.drop("wide"), "class_id")
    typical = written(typical.withColumn("rank", F.col("shared") / F.col("n_shingles")), "typical")
    others = written(beside_hubs(lists.join(typical.select("class_id", "rank"), "class_id")), "others")
    pairs = others.select(F.col("hub").alias("a"), F.col("class_id").alias("b")).distinct()
    links = verified_links(_possible(pairs, typical), docs, classes)
    labels = connected(links)

    # Every pair with a hub is settled, so only the others of a list are left to compare.
    member = (others.where(~F.col("alone")).select("key", "class_id").join(labels, "class_id", "left")
              .withColumn("component", F.coalesce("component", "class_id")))
    open_lists = one_of_equal_lists(member)
    rest = written(member.join(open_lists, "key", "left_semi")
                   .join(typical.select("class_id", "n_shingles", "sketch"), "class_id"), "rest")
    crossing = (rest.alias("a").join(rest.alias("b"), (F.col("a.key") == F.col("b.key"))
                                     & (F.col("a.class_id") < F.col("b.class_id"))
                                     & (F.col("a.component") != F.col("b.component")) & _may_link("a", "b"))
                .select(F.col("a.class_id").alias("a"), F.col("b.class_id").alias("b")).distinct())
    return connected(links.union(verified_links(written(crossing, "crossing"), docs, classes)))


def _possible(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs that sizes and sketches don't rule out."""
    profile = classes.select("class_id", "n_shingles", "sketch")
    joined = (pairs.join(profile.alias("x"), F.col("a") == F.col("x.class_id"))
              .join(profile.alias("y"), F.col("b") == F.col("y.class_id")))
    return written(joined.where(_may_link("x", "y")).select("a", "b"), "pairs")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` that links lead to, itself included.

    Texts of fewer than five words have one shingle, their whole sequence.  Null
    texts and texts without words have none and link with nothing.  Repeated rows
    link with each other.  Other columns are ignored; an empty table stays empty.
    """
    profiles = written(profile_sets(docs), "profiles")
    labels = link_classes(docs, profiles)
    first = profiles.where(F.col("class_id").isNotNull()).groupBy("class_id").agg(F.min("doc_id").alias("first"))
    grouped = first.join(labels, "class_id", "left").withColumn("component", F.coalesce("component", "class_id"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    of_class = written(grouped.join(smallest, "component").select("class_id", "component_id"), "components")
    rows = profiles.select("doc_id", "n_shingles", "class_id")
    return (join_lookup(rows.where(F.col("class_id").isNotNull()), of_class, ["class_id"])
            .select("doc_id", "n_shingles", "component_id")
            .unionByName(rows.where(F.col("class_id").isNull()).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))
