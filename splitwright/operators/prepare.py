"""Cleaning and feature steps applied before a dataset is split.

Every step is a ``DataFrame -> DataFrame`` function on built-in expressions, so a chain of
them stays one optimised plan: filters reach the scan, unused columns are pruned, and
per-column work happens in a single projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitwright.functions.parsing import nan_to_null, parse_decimal
from splitwright.operators.ranking import (
    BUCKET_OFFSET,
    DEFAULT_RANGE_BUCKETS,
    DEFAULT_TASK_ROWS,
    ORDER_KEYS,
    ordered_buckets,
    rank_with_offsets,
)
from splitwright.operators.selection import GATHER, values_at_ranks

_STAT_FUNCTIONS = {
    "mean": F.avg,
    "std": F.stddev_samp,
    "min": F.min,
    "max": F.max,
    "count": F.count,
}


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the listed text columns as doubles (junk becomes null); absent columns are skipped."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_decimal(c) for c in present})


def nan_as_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn floating NaN into null in the listed columns (default: every float or double column)."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: nan_to_null(c) for c in columns})


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null; nulls elsewhere are kept."""
    return df.where(F.col(column).isNotNull())


def encode_indicators(df: DataFrame, indicators: Mapping[str, tuple[str, object]]) -> DataFrame:
    """Add 0/1 columns ``name -> (column, value)``: 1 where the column equals the value exactly, else 0 (also null)."""
    return df.withColumns({name: F.col(c).eqNullSafe(F.lit(v)).cast("int") for name, (c, v) in indicators.items()})


def filter_labels(df: DataFrame, label: str, values: Sequence[object]) -> DataFrame:
    """Keep rows whose label is one of ``values`` (exact, case-sensitive); null labels are dropped."""
    return df.where(F.col(label).isin(list(values)))


def binarize_label(df: DataFrame, label: str, positive: object) -> DataFrame:
    """Replace the label by 1 for the positive class and 0 otherwise."""
    return df.withColumn(label, F.col(label).eqNullSafe(F.lit(positive)).cast("int"))


def label_last(df: DataFrame, label: str, key: Sequence[str] = ()) -> DataFrame:
    """Key columns first, then the features in their order, then the label."""
    features = [c for c in df.columns if c != label and c not in key]
    return df.select(*key, *features, label)


def entity_stats(df: DataFrame, key: str, stats: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per ``key``: statistics named ``<column>_<stat>`` (mean, std = sample deviation, min, max, count).

    Nulls are skipped; a statistic over no values is null and a count is then 0.  Rows with
    a null key are dropped.  This is one hash aggregate with a map-side partial step, so a
    hot key costs one partial row per task before the shuffle.
    """
    aggs = [_STAT_FUNCTIONS[s](c).alias(f"{c}_{s}") for c, names in stats.items() for s in names]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def exact_medians(df: DataFrame, columns: Sequence[str], gather: int = GATHER) -> DataFrame:
    """One row with the exact median of every column (as double, null if it has no values).

    The median is the mean of the two middle values, which :func:`.values_at_ranks` selects
    in a few aggregate passes; at most ``gather`` values are ever held together.
    """
    cast = {c: F.col(c).cast("double") for c in columns}
    _, found = values_at_ranks(df, cast, lambda n: [(c, r) for c in columns for r in sorted({(n[c] - 1) // 2, n[c] // 2}) if n[c]], gather)
    middle = {c: [t.value for t in found if t.column == c] for c in columns}
    row = tuple(sum(middle[c]) / len(middle[c]) if middle[c] else None for c in columns)
    return df.sparkSession.createDataFrame([row], T.StructType([T.StructField(c, T.DoubleType()) for c in columns]))


def median_table(
    df: DataFrame, columns: Sequence[str], approx: bool = False, accuracy: int = 10000
) -> DataFrame:
    """One row per column: ``feature, median, n_missing``.

    Exact medians (:func:`exact_medians`) average the two middle values and ignore nulls;
    ``approx`` uses ``percentile_approx`` whose rank error is at most ``n / accuracy``.  An
    all-null column gives a null median.
    """
    if approx:
        meds = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).cast("double").alias(c)
                        for c in columns])
    else:
        meds = exact_medians(df, columns)
    missing = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    entries_m = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("median")) for c in columns])
    entries_n = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("n_missing")) for c in columns])
    return meds.select(F.inline(entries_m)).join(missing.select(F.inline(entries_n)), "feature")


def impute_median(
    df: DataFrame,
    columns: Sequence[str],
    fit_on: DataFrame | None = None,
    approx: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Fill nulls of each column with its median, fitted on ``fit_on`` (default ``df`` itself).

    The medians are one small aggregate whose single row is embedded in the plan as
    literals, so the data is not joined to anything.  Filled columns become double.
    """
    source = fit_on if fit_on is not None else df
    if approx:
        meds = source.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).cast("double").alias(c)
                            for c in columns])
    else:
        meds = exact_medians(source, columns)
    m = meds.first()
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(m[c]).cast("double")) for c in columns})


def cap_rows(df: DataFrame, n: int, order_by: Sequence[str], buckets: int = DEFAULT_RANGE_BUCKETS, task_rows: int = DEFAULT_TASK_ROWS) -> DataFrame:
    """Keep the first ``n`` rows in ``order_by`` order, without sorting them; rows without the leading value go.

    The leading value of the first row beyond the cap is selected.  Rows below it stay and rows
    above it go as they are read; only those that share it are ranked by the other columns.
    """
    lead = F.col(order_by[0])
    _, (beyond,) = values_at_ranks(df, {"": lead}, lambda _: [("", n)])
    if beyond.value is None:
        return df.where(lead.isNotNull())
    keyed, offsets, _ = ordered_buckets(df.where(lead == F.lit(beyond.value)), order_by, None, buckets, task_rows)
    ranked = rank_with_offsets(keyed, offsets.where(F.col(BUCKET_OFFSET) < n - beyond.before), (), list(order_by), "_cap_rank", ORDER_KEYS)
    tied = ranked.where(F.col("_cap_rank") < n - beyond.before).select(*[F.col(f"`{c}`") for c in df.columns])
    return df.where(lead < F.lit(beyond.value)).unionByName(tied)
