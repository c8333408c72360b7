"""Sharding: equal-sized shards as consecutive ranges of the order of text hashes.

Size-weighted key samples give quantile boundaries; records are range-partitioned by them,
and the ranges are cut further where a shard is full, at exact running sizes.  Equal texts
lie next to each other and share a shard; large groups are given theirs first, and the other
records fill what room is left.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitwright.llm.ranges import range_count, range_of, splitters

#: A group of equal texts larger than this part of a shard is placed by itself: there are at most
#: ``shards / LARGE_GROUP`` of them.
LARGE_GROUP = 0.02


def _place_groups(groups: list[tuple[int, int, int]], shards: int, room: float) -> tuple[dict[int, tuple[int, int, int]], list[float], list[int]]:
    """Shards for whole groups of (hash, records, size), the largest first, each where it leaves least room.

    Returns shard, records and first slot of each group that some shard can take, and the room left and
    the records placed in each shard.
    """
    placed, left, taken = {}, [room] * shards, [0] * shards
    for value, n, size in sorted(groups, key=lambda g: (-g[2], g[0])):
        shard = min((i for i in range(shards) if left[i] >= size), key=lambda i: (left[i], i), default=None)
        if shard is not None:
            placed[value] = (shard, n, taken[shard])
            left[shard] -= size
            taken[shard] += n
    return placed, left, taken


def _longs(values: list[int]) -> Column:
    return F.lit(values).cast("array<long>")


def assign_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``size``, ``text_crc32``, ``shard`` (0 to ``shards`` - 1) and ``slot``.

    The size of a record is the bytes of its text in UTF-8 (null: none) plus 16.  Sizes of
    shards differ by no more than the largest record, or ``LARGE_GROUP`` of a shard if that
    is more.  Equal texts share a shard; only a group that no shard has room for is cut.  ``slot`` numbers the records of a shard from 0 without gaps.  Input columns of
    these names are replaced.  An empty table gives an empty result; fewer records than
    shards leave shards empty.
    """
    added = ["size", "text_crc32", "shard", "slot"]
    own = [c for c in docs.columns if c not in added or c in (id_col, text_col)]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), F.col(id_col).alias("id"),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("hash"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"))
    key = ["hash", "id"]
    cuts, n, total = splitters(rows.select(*key, "size"), key, "size", range_count(docs))
    if not n:
        return docs.select(*own).select("*", *[F.lit(0).cast(t).alias(c) for c, t in zip(added, ("long", "long", "int", "long"))
                                             if c not in own]).limit(0)
    # A hash between two splitters of its own fills a range by itself; any other keeps to one range.
    times = Counter(c[0] for c in cuts)
    cuts = [c if times[c[0]] > 1 else (c[0], None) for c in cuts]

    groups = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    large = groups.where(F.col("size").between(F.lit(LARGE_GROUP * total / shards), F.lit(total / shards)))
    whole, room, taken = _place_groups([tuple(r) for r in large.collect()], shards, total / shards)
    hashes, group_start, n = sorted(whole), [], 0
    for value in hashes:
        group_start.append(n)
        n += whole[value][1]
    group = range_of(rows, ["hash"], [(h,) for h in hashes])
    ranged = rows.withColumns({"range": range_of(rows, key, cuts), "group": group})
    ranged = ranged.withColumn("group", F.when(F.get(_longs(hashes), "group") == F.col("hash"), F.col("group")))
    ranged = ranged.withColumn("loose", F.col("group").isNull().cast("long"))

    # One row for each range, so the tables below are bounded by the number of ranges and of shards.
    before, n, loose, size = {}, 0, 0, 0
    counts = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.sum("loose").alias("loose"), F.sum(F.col("size") * F.col("loose")).alias("size"))
    for r in sorted(counts.collect()):
        before[r["range"]] = (n, loose, size)
        n, loose, size = n + r["n"], loose + r["loose"], size + r["size"]
    n_before, loose_before, size_before = (F.get(_longs([before.get(i, (0, 0, 0))[k] for i in range(max(before) + 1)]), "range") for k in range(3))

    order = Window.partitionBy("range").orderBy("hash", "id", "size")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranged.withColumns({"place": F.row_number().over(order) + n_before, "loose_place": F.sum("loose").over(upto) + loose_before,
                                 "end": F.sum(F.col("size") * F.col("loose")).over(upto) + size_before})
    equal = Window.partitionBy("range", "hash")
    placed = placed.withColumns({"group_end": F.max("end").over(equal), "group_size": F.sum("size").over(equal)})
    small = F.col("group_size") <= F.lit(LARGE_GROUP * total / shards)
    placed = placed.withColumn("middle", F.when(small, F.col("group_end") - F.col("group_size") / 2).otherwise(F.col("end") - F.col("size") / 2))
    filled = [(x,) for x in accumulate(room)][:-1]
    placed = placed.withColumn("shard", F.coalesce(F.get(_longs([whole[h][0] for h in hashes]), "group"), range_of(placed, ["middle"], filled)).cast("int"))

    starts = dict(placed.where("loose = 1").groupBy("shard").agg(F.min("loose_place")).collect())
    loose_slot = F.col("loose_place") - F.get(_longs([starts.get(i, 0) - taken[i] for i in range(shards)]), "shard")
    group_slot = F.col("place") - F.col("loose_place") - 1 - F.get(_longs([s - whole[h][2] for h, s in zip(hashes, group_start)]), "group")
    return placed.select("row.*", *[c for c in ("size", "text_crc32", "shard") if c not in own],
                         *[F.when(F.col("loose") == 1, loose_slot).otherwise(group_slot).cast("long").alias("slot")] * ("slot" not in own))
