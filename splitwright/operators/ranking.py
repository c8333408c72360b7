"""Exact row ranks that scale past one task per group.

A window partitioned by class puts a whole class into one task, and an unpartitioned
window puts the whole table into one.  Both break when one class (or one meter) holds a
third of all rows.  Ranks here are built in two levels instead:

1. every row gets a *bucket* that is consistent with the sort order: a prefix of the
   seeded digest for a random order, or an equal-width range of the leading sort value
   for a time order;
2. rows are counted per (group, bucket); a running sum over that small table gives each
   bucket's offset within its group;
3. the offsets are joined back and the rank is ``offset + row_number() - 1`` within
   (group, bucket).

Only step 3 shuffles the data rows, on (group, bucket), so a hot group is spread over
many tasks.  The result equals a plain ``row_number`` over the whole group.

For a time order, one range bucket can still hold a large share of the rows (a busy
minute, one instant shared by every meter).  Such buckets are cut again: into narrower
value ranges, and a single value that alone holds more rows than a task should is cut into
pieces by the range of its tie-break column.  The extra keys stay consistent with the sort
order, so the rank is unchanged; only the number of tasks grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitwright.functions.hashing import digest_bucket, seeded_digest

BUCKET = "_rank_bucket"
BUCKET_ROWS = "_bucket_rows"
BUCKET_OFFSET = "_bucket_offset"
DIGEST = "_rank_digest"

# 2**16 buckets per group keeps a bucket near 1.5 million rows at 10**11 rows per group,
# while the per-bucket count table stays at most 65,536 rows per group.
DEFAULT_BUCKET_BITS = 16
DEFAULT_RANGE_BUCKETS = 1 << 16
# Rows one ranking task may hold before its range bucket is cut again.
DEFAULT_TASK_ROWS = 2_000_000
# Sub-ranges a hot range bucket is cut into per ``task_rows`` it holds.
SUB_RANGES_PER_TASK = 8

SUB = "_rank_sub"
SEGMENT = "_rank_segment"
HOT = "_rank_hot"
PIECE = "_rank_piece"
ORDER_KEYS = (BUCKET, SUB, SEGMENT, HOT, PIECE)


def _names(bucket: str | Sequence[str]) -> list[str]:
    return [bucket] if isinstance(bucket, str) else list(bucket)


def bucket_offsets(df: DataFrame, by: Sequence[str], bucket: str | Sequence[str] = BUCKET) -> DataFrame:
    """Rows and starting rank of every (group, bucket): columns ``*by, *bucket, _bucket_rows, _bucket_offset``."""
    keys = _names(bucket)
    counts = df.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias(BUCKET_ROWS))
    earlier = Window.partitionBy(*by).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn(BUCKET_OFFSET, F.coalesce(F.sum(BUCKET_ROWS).over(earlier), F.lit(0)).cast("long"))


def rank_with_offsets(
    df: DataFrame,
    offsets: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    rank_col: str,
    bucket: str | Sequence[str] = BUCKET,
) -> DataFrame:
    """Join per-bucket offsets (plus any columns riding on them) and add the 0-based rank.

    Rows whose (group, bucket) is missing from ``offsets`` are dropped, which is how callers
    filter out rare or unwanted groups in the same join.

    The join deals the rows by (group, bucket), as the rank needs them.  Left to itself, Spark would
    broadcast rows that compress well, and rank them all in the one task that holds the offsets.
    """
    keys = _names(bucket)
    within = Window.partitionBy(*by, *keys).orderBy(*order)
    joined = df.join(offsets.drop(BUCKET_ROWS).hint("shuffle_hash"), [*by, *keys], "inner")
    return joined.withColumn(rank_col, F.col(BUCKET_OFFSET) + F.row_number().over(within) - 1).drop(BUCKET_OFFSET)


def with_digest_bucket(df: DataFrame, key: Sequence[str], seed: int, bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Add the seeded digest and its leading-bits bucket."""
    return df.withColumn(DIGEST, seeded_digest(key, seed)).withColumn(BUCKET, digest_bucket(F.col(DIGEST), min(bits, 32)))


def seeded_rank(
    df: DataFrame,
    key: Sequence[str],
    by: Sequence[str] = (),
    seed: int = 42,
    rank_col: str = "rank",
    bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """0-based rank within each ``by`` group in a repeatable pseudo-random order.

    Rows are ordered by the MD5 digest of ``seed`` and ``key``, then by ``key``.  Rows that
    tie on every key column are interchangeable, so the result is the same multiset on
    every run.  Group columns must be non-null to be ranked.
    """
    d = with_digest_bucket(df, key, seed, bits)
    offsets = bucket_offsets(d, by)
    ranked = rank_with_offsets(d, offsets, by, [DIGEST, *key], rank_col)
    return ranked.drop(DIGEST, BUCKET)


def _range_piece(v: Column, lo: Column, hi: Column, pieces: Column) -> Column:
    """Equal-width piece ``0 .. pieces - 1`` of ``v`` between ``lo`` and ``hi`` (null for a null ``v``); never decreases with ``v``."""
    width = (hi - lo + 1).cast("double")
    raw = F.floor((v - lo).cast("double") / width * pieces.cast("double")).cast("long")
    return F.when(v.isNotNull(), F.least(F.greatest(raw, F.lit(0).cast("long")), (pieces - 1).cast("long")))


def _integral(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def ordered_buckets(
    df: DataFrame,
    order_by: Sequence[str],
    bucket_value: Column | None = None,
    buckets: int = DEFAULT_RANGE_BUCKETS,
    task_rows: int = DEFAULT_TASK_ROWS,
) -> tuple[DataFrame, DataFrame, int]:
    """Order-consistent bucket keys for a global rank by ``order_by``.

    Returns ``(keyed, offsets, total)``: ``df`` with the ``ORDER_KEYS`` columns, one row per
    key with ``_bucket_rows`` and ``_bucket_offset``, and the number of ranked rows.  Rows
    whose leading value is null get a null key and are left out of ``offsets`` and ``total``.

    1. ``bucket_value`` (default: the first order column, read as a whole number) is cut
       into ``buckets`` equal-width ranges between its minimum and maximum;
    2. a range holding more than ``limit`` rows is cut into ``8 * ceil(rows / limit)``
       equal-width sub-ranges of its own minimum and maximum (one per value when its
       values are fewer), and every value in it that
       alone holds more than ``limit`` rows gets its own segment, cut into
       ``ceil(rows / limit)`` pieces by the range of the second order column (when that
       column is integral; by a row hash when the order has one column, since ties are
       then unordered).

    ``limit`` is ``task_rows`` or ``total / buckets``, whichever is larger, so there are at
    most ``buckets`` hot values and the key table stays about ten times ``buckets`` rows.
    A cluster of many distinct values, each below ``limit``, packed into one sub-range still
    shares one task; a range whose values are fewer than its sub-ranges never does.  All
    bounds are collected summaries of at most that size and go into the plan as literals
    or a broadcast table, so every branch that reads ``keyed`` sees the same keys.
    """
    spark = df.sparkSession
    v = (bucket_value if bucket_value is not None else F.col(order_by[0])).cast("long")
    lo, hi = df.agg(F.min(v), F.max(v)).first()
    lo = 0 if lo is None else int(lo)
    hi = lo if hi is None else int(hi)
    d = df.withColumn(BUCKET, _range_piece(v, F.lit(lo), F.lit(hi), F.lit(buckets)))
    per_bucket = [r for r in d.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("n")).collect() if r[BUCKET] is not None]
    total = sum(int(r["n"]) for r in per_bucket)
    limit = max(task_rows, -(-total // buckets), 1)
    hot_buckets = {r[BUCKET]: int(r["n"]) for r in per_bucket if r["n"] > limit}

    if not hot_buckets:
        keyed = d.withColumns({c: F.when(F.col(BUCKET).isNotNull(), F.lit(0).cast("long")) for c in ORDER_KEYS[1:]})
        table = sorted((int(r[BUCKET]), 0, 0, 0, 0, int(r["n"])) for r in per_bucket)
    else:
        tie_name = order_by[1] if len(order_by) > 1 else None
        split_ties = tie_name is None or _integral(df, tie_name)
        t = F.col(tie_name).cast("long") if tie_name is not None else F.lit(0).cast("long")
        hot_list = spark.createDataFrame([(b,) for b in sorted(hot_buckets)], f"{BUCKET} long")
        per_value = (d.join(F.broadcast(hot_list), BUCKET)
                     .groupBy(BUCKET, v.alias("_v"))
                     .agg(F.count(F.lit(1)).alias("n"), F.min(t).alias("tlo"), F.max(t).alias("thi")))
        hot_value = F.struct(F.col("_v").alias("v"), "n", "tlo", "thi")
        detail = (per_value.groupBy(BUCKET)
                  .agg(F.min("_v").alias("blo"), F.max("_v").alias("bhi"),
                       F.sort_array(F.collect_list(F.when(F.col("n") > limit, hot_value))).alias("hot"))
                  .collect())
        rows = []
        for r in detail:
            b = int(r[BUCKET])
            hot = r["hot"] or []
            pieces = [max(1, -(-int(h["n"]) // limit)) if split_ties else 1 for h in hot]
            sub_ranges = min(SUB_RANGES_PER_TASK * -(-hot_buckets[b] // limit), int(r["bhi"]) - int(r["blo"]) + 1)
            rows.append((b, int(r["blo"]), int(r["bhi"]), sub_ranges,
                         [int(h["v"]) for h in hot], [h["tlo"] for h in hot], [h["thi"] for h in hot], pieces))
        schema = (f"{BUCKET} long, _blo long, _bhi long, _nsub long, _hv array<long>, _tlo array<long>, "
                  "_thi array<long>, _np array<long>")
        hot_table = spark.createDataFrame(rows, schema)
        j = d.join(F.broadcast(hot_table), BUCKET, "left")
        idx = F.coalesce(F.array_position(F.col("_hv"), v), F.lit(0)).cast("int")
        hot_tlo, hot_thi, hot_np = (F.try_element_at(F.col(c), F.greatest(idx, F.lit(1))) for c in ("_tlo", "_thi", "_np"))
        if tie_name is None:
            piece = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), hot_np)
        else:
            piece = F.coalesce(_range_piece(t, hot_tlo, hot_thi, hot_np), F.lit(0).cast("long"))
        nonnull = F.col(BUCKET).isNotNull()
        keyed = j.withColumns({
            SUB: F.when(nonnull, F.coalesce(_range_piece(v, F.col("_blo"), F.col("_bhi"), F.col("_nsub")),
                                            F.lit(0).cast("long"))),
            SEGMENT: F.when(nonnull, F.coalesce(F.size(F.filter(F.col("_hv"), lambda x: x < v)).cast("long"),
                                                F.lit(0).cast("long"))),
            HOT: F.when(nonnull, (idx > 0).cast("long")),
            PIECE: F.when(nonnull, F.when(idx > 0, piece).otherwise(F.lit(0).cast("long"))),
        }).drop("_blo", "_bhi", "_nsub", "_hv", "_tlo", "_thi", "_np")
        counts = keyed.where(nonnull).groupBy(*ORDER_KEYS).agg(F.count(F.lit(1)).alias("n")).collect()
        table = sorted(tuple(int(r[c]) for c in ORDER_KEYS) + (int(r["n"]),) for r in counts)

    offsets, running = [], 0
    for *key, n in table:
        offsets.append((*key, n, running))
        running += n
    schema = ", ".join(f"{c} long" for c in ORDER_KEYS) + f", {BUCKET_ROWS} long, {BUCKET_OFFSET} long"
    return keyed, spark.createDataFrame(offsets, schema), total


def ordered_rank(
    df: DataFrame,
    order_by: Sequence[str],
    bucket_value: Column | None = None,
    rank_col: str = "rank",
    buckets: int = DEFAULT_RANGE_BUCKETS,
    task_rows: int = DEFAULT_TASK_ROWS,
) -> DataFrame:
    """0-based global rank by ``order_by`` (non-null columns, ties broken by later columns).

    ``bucket_value`` is a numeric expression that never decreases along the order; it
    defaults to the first order column.  Rows with equal ``order_by`` values get distinct
    consecutive ranks in an unspecified order.
    """
    keyed, offsets, _ = ordered_buckets(df, order_by, bucket_value, buckets, task_rows)
    return rank_with_offsets(keyed, offsets, (), list(order_by), rank_col, ORDER_KEYS).drop(*ORDER_KEYS)
