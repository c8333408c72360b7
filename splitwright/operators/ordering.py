"""Rows that arrive out of order: a value smaller than one already seen earlier in its group.

A row is *late* when its value (a recorded time, say) is below the largest value of the
rows before it in the same group, "before" meaning a smaller position (file order).  How
far back it reaches is that running maximum minus its own value.

The running maximum is a prefix aggregate, and a window partitioned by group would put a
whole group into one task.  It is built in two levels instead, like the ranks in
:mod:`.ranking`:

1. positions are cut into equal-width ranges over the whole table (one small aggregate
   gives the bounds); every row gets its range as a bucket;
2. the data rows are shuffled once on (group, bucket), so a hot group is spread over as
   many tasks as it has buckets;
3. the maximum per (group, bucket) is taken in place, and a window over that table (at
   most ``buckets`` rows per group) gives each bucket the maximum of all earlier buckets
   of its group;
4. that carried maximum is joined back and combined with the running maximum inside the
   bucket; both keep the layout of step 2, so no data row moves again.

The per-(group, bucket) table has at most ``min(rows, groups * buckets)`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitwright.operators.ranking import DEFAULT_RANGE_BUCKETS

PRIOR_MAX = "prior_max"
LAG = "lag"
LATE = "late"
_BUCKET = "_order_bucket"


def position_buckets(df: DataFrame, position: str, buckets: int = DEFAULT_RANGE_BUCKETS) -> DataFrame:
    """Add ``_order_bucket``: equal-width ranges of ``position`` over the whole table, consistent with its order."""
    bounds = df.agg(F.min(position).alias("_lo"), F.max(position).alias("_hi"))
    width = F.greatest(F.lit(1), F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.lit(buckets)))
    # One row of bounds: the cross join is a broadcast of a single row.
    bucket = F.floor((F.col(position) - F.col("_lo")) / width).cast("long")
    return df.crossJoin(F.broadcast(bounds)).withColumn(_BUCKET, bucket).drop("_lo", "_hi")


def late_rows(df: DataFrame, group: str, position: str, value: str,
              buckets: int = DEFAULT_RANGE_BUCKETS) -> DataFrame:
    """All rows of ``df`` with ``prior_max`` (largest earlier ``value`` of the group, null for none),
    ``lag`` (``prior_max - value`` when positive, else null) and ``late`` (lag is not null).

    ``position`` must be unique within a group; rows with a null ``value`` are never late and
    do not raise the running maximum.
    """
    # The rows are laid out by (group, bucket) once; the per-bucket maximum, the join and the
    # window below all keep that layout, so the source is read for the bounds and once more.
    rows = position_buckets(df, position, buckets).repartition(group, _BUCKET)
    per_bucket = rows.groupBy(group, _BUCKET).agg(F.max(value).alias("_bucket_max"))
    earlier_buckets = Window.partitionBy(group).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(group, _BUCKET, F.max("_bucket_max").over(earlier_buckets).alias("_carried"))

    within = Window.partitionBy(group, _BUCKET).orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.join(carried, [group, _BUCKET], "inner")
    prior = F.greatest(F.col("_carried"), F.max(value).over(within))
    out = joined.withColumn(PRIOR_MAX, prior)
    lag = F.when(F.col(value) < F.col(PRIOR_MAX), F.col(PRIOR_MAX) - F.col(value))
    return out.withColumn(LAG, lag).withColumn(LATE, F.col(LAG).isNotNull()).drop(_BUCKET, "_carried")
