"""Range partitioning by sampled splitters, shared by sorting and sharding.

A small, size-weighted sample of row keys is collected, its quantiles become splitters,
and every row finds its range by binary search.  Splitters only balance the work: results
do not depend on which rows were sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sampled keys per range; about 3% spread of range sizes, and a few MB for thousands of ranges.
KEYS_PER_RANGE = 60


def range_count(df: DataFrame) -> int:
    """Ranges to cut: a few per shuffle partition, so that none outgrows a task."""
    return min(4096, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def splitters(df: DataFrame, key: list[str], size: str, ranges: int) -> tuple[list[tuple], int, int]:
    """Quantile boundaries of ``key`` weighted by ``size``, with the row count and total size.

    A row is drawn with a probability in proportion to its size (at most 1), by a hash of
    the last column of its key, the identifier.  So the draw is the same when a lost task
    runs again, and keys are only made for rows that are drawn.
    """
    rows, total = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    if not rows or ranges < 2:
        return [], rows, total
    chance = F.lit(float(ranges * KEYS_PER_RANGE)) * F.col(size) / F.lit(float(max(total, 1)))
    draw = F.pmod(F.xxhash64(key[-1], F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # A row heavier than one draw stands for several, so that it gets the ranges its size asks for.
    picked = df.where(draw < chance).select(*key, F.greatest(F.lit(1.0), chance).alias("_weight"))
    sample = sorted((tuple(r) for r in picked.collect()), key=lambda r: tuple((x is not None, x) for x in r[:-1]))
    step, filled, cuts = sum(r[-1] for r in sample) / ranges, 0.0, []
    for r in sample:
        filled += r[-1]
        if filled >= step * (len(cuts) + 1) and (not cuts or cuts[-1] != r[:-1]):
            cuts.append(r[:-1])
            filled = max(filled, step * len(cuts))
    return cuts, rows, total


def range_of(df: DataFrame, key: list[str], cuts: list[tuple]) -> Column:
    """Number of the range that holds a row's key: how many splitters lie below it."""
    if not cuts:
        return F.lit(0)
    kinds = [df.schema[k].dataType for k in key]
    table = F.array(*[F.struct(*[F.lit(v).cast(t).alias(k) for v, t, k in zip(c, kinds, key)]) for c in cuts])
    own = F.struct(*[F.col(k) for k in key])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))])

    def search(at: Column, step: Column) -> Column:
        return F.when((at + step <= len(cuts)) & (F.get(table, at + step - 1) < own), at + step).otherwise(at)

    return F.aggregate(steps, F.lit(0), search)
