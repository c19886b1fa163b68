"""Balanced label propagation: shards of equal size that keep linked documents together.

Groups above one in PARTS of all rows are few, so they are packed into shards first,
each into as few as possible.  All other documents start in a shard that their key's
hash picks.  In each round every group of linked documents counts its members per
shard, and members elsewhere ask to move to the group's largest shard.  A shard lets
in no more than its free places; documents without links make room.  At the end the
shards are levelled to the row: documents that have no links move before any group
is split.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from catalog_features.llm.storage import written

#: Rounds of moves, and places beyond its size that a shard may fill meanwhile (1/8).
ROUNDS, SLACK = 6, 8
#: Slices of a shard that are numbered separately, so no task sorts a whole shard.
SLICES = 1024
#: Groups up to this size are kept side by side when places are numbered.
LARGE_GROUP = 10_000
#: Joins on groups are dealt out so that none holds more than one in so many of all rows.
PARTS = 2000


def _share(*columns: Column | str) -> Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / F.lit(float(1 << 30))


def with_groups(rows: DataFrame) -> DataFrame:
    """``rows(row_key, link)`` with the size of each row's group, null for a row alone.

    ``part`` deals the rows of a large group out to ``parts`` joins, so no task
    meets more than one in PARTS of all rows for one group.
    """
    groups = rows.where(F.col("link").isNotNull()).groupBy("link").agg(F.count("*").alias("members")).where("members > 1")
    groups = groups.join(F.broadcast(rows.agg(F.count("*").alias("_total")))).select(
        "link", "members", F.ceil(F.col("members") * PARTS / F.col("_total")).cast("int").alias("parts"))
    # At most PARTS groups have more than one part.
    large = groups.where("parts > 1").select("link", F.col("parts").alias("_parts"))
    dealt = rows.join(F.broadcast(large), "link", "left").withColumn("part", F.pmod(
        F.xxhash64("row_key", F.lit("part")),
        F.when(F.col("link").isNull(), PARTS).otherwise(F.coalesce("_parts", F.lit(1)))).cast("int")).drop("_parts")
    return dealt.join(_every_part(groups), ["link", "part"], "left")


def _every_part(groups: DataFrame) -> DataFrame:
    """``groups(link, parts, ...)`` with a row for each part."""
    return groups.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))


def pack_groups(sizes: list[tuple[object, int]], room: list[int]) -> list[tuple[object, int, int, int]]:
    """``group, begin, end, shard``: where the members of each group go, the largest group
    first and each into as few shards as possible.  Takes the places from ``room``."""
    pieces = []
    for group, size in sorted(sizes, key=lambda own: (-own[1], repr(own[0]))):
        begin = 0
        while begin < size:
            fits = [k for k, free in enumerate(room) if free >= size - begin]
            shard = min(fits, key=room.__getitem__) if fits else max(range(len(room)), key=room.__getitem__)
            end = min(size, begin + room[shard])
            pieces.append((group, begin, end, shard))
            room[shard] -= end - begin
            begin = end
    return pieces


def place_large_groups(large: DataFrame, room: list[int]) -> DataFrame:
    """``large`` with ``shard``; takes the places from ``room``."""
    spark = large.sparkSession
    sizes = [(row["link"], row["members"]) for row in large.select("link", "members").distinct().collect()]
    pieces = pack_groups(sizes, room)
    link = large.schema["link"]
    schema = T.StructType([link, *(T.StructField(name, T.LongType()) for name in ("_begin", "_end")), T.StructField("shard", T.IntegerType())])
    known = dict(sizes)
    whole = spark.createDataFrame([p for p in pieces if p[2] - p[1] == known[p[0]]], schema)
    split = spark.createDataFrame([p for p in pieces if p[2] - p[1] < known[p[0]]], schema)
    # Only members of groups in several shards are numbered; there are fewer such groups than shards.
    members = number_rows(large.join(F.broadcast(split.select("link").distinct()), "link", "left_semi")
                          .withColumn("_near", F.xxhash64("row_key", F.lit("near"))), "link", F.lit(0)).withColumnRenamed("link", "_link")
    inside = (F.col("_link") == F.col("link")) & (F.col("place") >= F.col("_begin")) & (F.col("place") < F.col("_end"))
    columns = [*large.columns, "shard"]
    return (large.join(F.broadcast(whole), "link").select(columns)
            .unionByName(members.join(F.broadcast(split), inside).select(columns)))


def propagate(rows: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """``rows`` of ``with_groups`` with ``shard``, moved towards linked rows.

    Rows without a group stay where their key puts them.  Only one row per
    group and shard is shuffled to find a group's goal, however large it is.
    """
    total = rows.count()
    room = [total // shards + (k < total % shards) for k in range(shards)]
    is_large = F.coalesce(F.col("parts") > 1, F.lit(False))
    large = written(place_large_groups(rows.where(is_large), room), "large-groups")
    # Shards get other rows in proportion to the places that large groups left.
    ends = F.array(*(F.lit(end).cast("long") for end in accumulate(room)))
    at = F.pmod(F.xxhash64("row_key"), F.lit(max(1, sum(room))))
    placed = rows.where(~is_large).withColumn("shard", F.size(F.filter(ends, lambda end: end <= at)))
    for round_no in range(rounds):
        members = placed.where(F.col("members").isNotNull()).groupBy("link", "shard").agg(
            F.count("*").alias("n"), F.first("parts").alias("parts"))
        by_group = members.groupBy("link").agg(
            F.max_by("shard", F.struct("n", F.xxhash64("link", "shard"))).alias("goal"), F.sum("n").alias("size"),
            F.max("n").alias("there"), F.first("parts").alias("parts")).where(F.col("size") > F.col("there"))
        # A group too large for the places left stays where it is.
        wishes = (by_group.join(F.broadcast(_free_places(placed, room)), F.col("goal") == F.col("to"))
                  .where(F.col("size") - F.col("there") <= F.col("free")))
        asked = wishes.groupBy("goal").agg(F.sum(F.col("size") - F.col("there")).alias("asked"))
        # Whole groups are let in, as many as the free places hold on average.
        moving = (wishes.join(F.broadcast(asked), "goal")
                  .where(_share("link", F.lit(round_no)) * F.col("asked") <= F.col("free"))
                  .select("link", "goal", "parts"))
        placed = written(placed.join(_every_part(moving).drop("parts"), ["link", "part"], "left")
                         .withColumn("shard", F.coalesce("goal", "shard")).drop("goal").select(*placed.columns), "shards")
    return placed.unionByName(large)


def _free_places(placed: DataFrame, room: list[int]) -> DataFrame:
    """One row per shard: places that groups can still fill.  Rows without links make room."""
    taken = placed.groupBy(F.col("shard").alias("to")).agg(F.count("*").alias("taken"), F.count("members").alias("linked"))
    every = placed.sparkSession.createDataFrame(list(enumerate(room)), "to int, room long")
    return every.join(taken, "to", "left").select("to", F.greatest(
        F.col("room") - F.coalesce("linked", F.lit(0)),
        F.col("room") + F.ceil(F.col("room") / SLACK) - F.coalesce("taken", F.lit(0)), F.lit(0)).alias("free"))


def number_rows(rows: DataFrame, group: str, first: Column) -> DataFrame:
    """``rows`` with ``place``, gapless from 0 within each ``group``; rows with a
    smaller ``first`` (0, 1 or 2) come first, rows of one ``_near`` together."""
    sliced = rows.withColumn("_slice", first * SLICES + F.pmod("_near", F.lit(SLICES)))
    sizes = sliced.groupBy(group, "_slice").agg(F.count("*").alias("_n"))
    # At most 3 * SLICES rows per group.
    before = sizes.withColumn("_before", F.sum("_n").over(Window.partitionBy(group).orderBy("_slice")) - F.col("_n"))
    within = F.row_number().over(Window.partitionBy(group, "_slice").orderBy("_near", "row_key"))
    return (sliced.withColumn("_at", within).join(F.broadcast(before.drop("_n")), [group, "_slice"])
            .withColumn("place", F.col("_before") + F.col("_at") - 1).drop("_slice", "_at", "_before"))


def assign_shards(rows: DataFrame, shards: int) -> DataFrame:
    """``rows(row_key, link, ...)`` with ``shard`` and ``slot``.

    Row counts of the shards differ by one at most; ``slot`` counts from 0
    without gaps.  Rows with the same non-null ``link`` share a shard wherever
    its places allow; a group larger than a shard fills as few as possible.  ``row_key`` should
    be unique; rows that repeat it still get slots of their own.  An empty table
    stays empty; other columns stay.
    """
    placed = propagate(written(with_groups(rows), "groups"), shards)
    # Members of a group stay side by side, unless it is too large for one task.
    near = F.when(F.col("members") <= LARGE_GROUP, F.xxhash64("link")).otherwise(F.xxhash64("row_key", F.lit("near")))
    # Of a shard that is too full, rows without links leave first, and large groups last.
    order = F.when(F.col("members").isNull(), 2).when(F.col("parts") > 1, 0).otherwise(1)
    flagged = placed.select(*rows.columns, "shard", near.alias("_near"), order.alias("_order"))
    numbered = written(number_rows(flagged, "shard", F.col("_order")).drop("_order"), "slots")
    total = numbered.count()
    quota = F.when(F.col("shard") < total % shards, total // shards + 1).otherwise(total // shards)
    stay = numbered.where(F.col("place") < quota).withColumnRenamed("place", "slot")
    # Rows beyond a shard's quota fill the gaps of the others, in order.
    over = number_rows(numbered.where(F.col("place") >= quota).drop("place").withColumn("_all", F.lit(0)), "_all", F.lit(0))
    taken = numbered.groupBy("shard").agg(F.count("*").alias("taken"))
    gaps = (rows.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard")).join(taken, "shard", "left")
            .withColumn("taken", F.coalesce("taken", F.lit(0))).where(F.col("taken") < quota)
            .withColumn("gap", quota - F.col("taken"))
            .withColumn("end", F.sum("gap").over(Window.orderBy("shard"))))
    filled = (over.drop("shard", "_all").join(F.broadcast(gaps), (F.col("place") < F.col("end"))
                                              & (F.col("place") >= F.col("end") - F.col("gap")))
              .withColumn("slot", F.col("place") - F.col("end") + F.col("gap") + F.col("taken")))
    return stay.unionByName(filled.select(*stay.columns)).drop("_near")


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shards of ``docs(doc_id, text)`` that keep equal texts together.

    Returns ``doc_id, size`` (UTF-8 bytes plus 1; 1 for a null text),
    ``text_crc32, law, shard, slot, grown_shard``.  The law is ``rows``: counts
    differ by one at most.  It makes no promise about adding a shard, so
    ``grown_shard`` is null.  Null texts are not linked; empty ones are.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(docs.select(
        F.struct("doc_id", F.xxhash64(text)).alias("row_key"), "doc_id",
        F.when(F.col("text").isNotNull(), F.struct(F.xxhash64("text").alias("h"), F.length("text").alias("n"))).alias("link"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")), "documents")
    return assign_shards(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
