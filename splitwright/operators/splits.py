"""Exact stratified and sequential splits and cross-validation folds.

Sizes never come from random sampling.  For a stratified split of N kept rows::

    held  = ceil(N * holdout)          train = N - held
    test  = ceil(held * test_share)    val   = held - test

Each class gets ``(n_c * train) div N`` training rows, and the leftover rows go one each to
the classes with the largest ``(n_c * train) mod N`` (ties to the smaller label): the
largest-remainder method.  The held-out class counts share ``val`` the same way.  Within a
class, rows take their quota in a seeded pseudo-random order (:mod:`.ranking`), so the
same seed and input always give the same rows.

Training rows form a contiguous run ``offset_c + r`` over the classes in label order, so
``fold = (offset_c + r) mod k + 1`` keeps every class's fold counts, and the fold totals,
within one of each other.

A sequential split keeps row order: the first ``floor(N * train)`` rows train, the next
``floor(N * val)`` validate and the rest test; training folds are contiguous blocks of
``train div k`` rows with the remainder in fold k (not ``ntile``).

Quotas are computed on the class-count table (one row per class) with Spark windows;
products are taken in ``decimal(38,0)`` so they cannot overflow.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitwright.functions.hashing import seeded_digest
from splitwright.operators.ranking import (
    BUCKET,
    BUCKET_ROWS,
    DEFAULT_BUCKET_BITS,
    DEFAULT_RANGE_BUCKETS,
    DEFAULT_TASK_ROWS,
    DIGEST,
    ORDER_KEYS,
    bucket_offsets,
    ordered_buckets,
    rank_with_offsets,
    with_digest_bucket,
)
from splitwright.operators.selection import GATHER, values_at_ranks

SPLIT = "split"
FOLD = "fold"
_RANK = "_split_rank"
_DEC = "decimal(38,0)"


def as_ratio(x: float | Fraction) -> Fraction:
    """A fraction such as 0.2 as the exact ratio 1/5."""
    return x if isinstance(x, Fraction) else Fraction(str(x)).limit_denominator(10**9)


def _idiv(a: Column, b: Column) -> Column:
    """Exact integer division (SQL ``div``) of non-negative integers, taken in ``decimal(38,0)``.

    The quotients here are row counts, so they always fit the ``bigint`` that ``div`` returns.
    """
    return F.call_function("div", a.cast(_DEC), b.cast(_DEC))


def _ceil_ratio(n: Column, r: Fraction) -> Column:
    return _idiv(n.cast(_DEC) * F.lit(r.numerator).cast(_DEC) + F.lit(r.denominator - 1).cast(_DEC), F.lit(r.denominator))


def _floor_ratio(n: Column, r: Fraction) -> Column:
    return _idiv(n.cast(_DEC) * F.lit(r.numerator).cast(_DEC), F.lit(r.denominator))


def _largest_remainder(table: DataFrame, weight: str, weight_total: str, target: str, label: str, out: str) -> DataFrame:
    """Share ``target`` rows over the classes in proportion to ``weight`` (largest remainder).

    ``weight_total`` is the sum of ``weight`` over the table.  Ties of the remainder go to the
    smaller label.
    """
    everything = Window.partitionBy()
    t = (
        table.withColumn("_prod", F.col(weight).cast(_DEC) * F.col(target).cast(_DEC))
        .withColumn("_base", _idiv(F.col("_prod"), F.col(weight_total)))
        .withColumn("_rem", F.col("_prod") - F.col("_base").cast(_DEC) * F.col(weight_total).cast(_DEC))
        .withColumn("_left", F.col(target) - F.sum("_base").over(everything))
        .withColumn("_order", F.row_number().over(everything.orderBy(F.desc("_rem"), F.asc(label))))
    )
    return t.withColumn(out, F.col("_base") + F.when(F.col("_order") <= F.col("_left"), 1).otherwise(0)).drop(
        "_prod", "_base", "_rem", "_left", "_order"
    )


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per non-null class: columns ``label, n``."""
    return df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def stratified_quotas(
    counts: DataFrame,
    label: str,
    holdout: float | Fraction = 0.2,
    test_share: float | Fraction = 0.5,
    min_count: int = 10,
) -> DataFrame:
    """Per kept class: ``n, train_n, val_n, test_n`` and ``fold_offset``.

    ``counts`` has one row per class with its size ``n``.  Classes below ``min_count`` and
    null labels are dropped first; exactly ``min_count`` rows is kept.
    """
    h, ts = as_ratio(holdout), as_ratio(test_share)
    everything = Window.partitionBy()
    kept = counts.where(F.col(label).isNotNull() & (F.col("n") >= min_count))
    t = (
        kept.withColumn("_total", F.sum("n").over(everything))
        .withColumn("_held", _ceil_ratio(F.col("_total"), h))
        .withColumn("_train", F.col("_total") - F.col("_held"))
        .withColumn("_test", _ceil_ratio(F.col("_held"), ts))
        .withColumn("_val", F.col("_held") - F.col("_test"))
    )
    t = _largest_remainder(t, "n", "_total", "_train", label, "train_n")
    t = t.withColumn("_held_c", F.col("n") - F.col("train_n"))
    t = _largest_remainder(t, "_held_c", "_held", "_val", label, "val_n")
    earlier = everything.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("test_n", F.col("_held_c") - F.col("val_n")).withColumn(
        "fold_offset", F.coalesce(F.sum("train_n").over(earlier), F.lit(0)).cast("long")
    )
    return t.select(label, "n", "train_n", "val_n", "test_n", "fold_offset")


def _ranked_by_class(
    df: DataFrame, label: str, key: Sequence[str], seed: int, bits: int, quotas_of, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Rank rows within their class and attach that class's quota columns (one data shuffle)."""
    # The digest is taken again where the rows are ranked: it doesn't compress, so moving it costs more.
    d = with_digest_bucket(df.where(F.col(label).isNotNull()), key, seed, bits).drop(DIGEST)
    offsets = bucket_offsets(d, [label])
    counts = offsets.groupBy(label).agg(F.sum(BUCKET_ROWS).alias("n"))
    table = offsets.join(quotas_of(counts), [label], "inner")
    return rank_with_offsets(d, table, [label], [seeded_digest(key, seed), *key, *tie_break], _RANK).drop(BUCKET)


def stratified_split(
    df: DataFrame,
    label: str,
    key: Sequence[str],
    seed: int = 42,
    holdout: float | Fraction = 0.2,
    test_share: float | Fraction = 0.5,
    min_count: int = 10,
    k: int = 10,
    bits: int = DEFAULT_BUCKET_BITS,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add ``split`` ('train', 'val', 'test') and ``fold`` (1..k for train, else null).

    Rows with a null label and classes under ``min_count`` rows are dropped.  ``key`` is a
    list of non-null columns that feed the seeded order; ``tie_break`` orders rows that share
    a key.  Rows equal on both are interchangeable (for a table without a key, pass every
    column as the key).
    """
    ranked = _ranked_by_class(
        df, label, key, seed, bits, lambda c: stratified_quotas(c, label, holdout, test_share, min_count), tie_break
    )
    r = F.col(_RANK)
    split = (
        F.when(r < F.col("train_n"), F.lit("train"))
        .when(r < F.col("train_n") + F.col("val_n"), F.lit("val"))
        .otherwise(F.lit("test"))
    )
    fold = F.when(r < F.col("train_n"), (F.pmod(F.col("fold_offset") + r, F.lit(k)) + 1).cast("int"))
    return ranked.withColumn(SPLIT, split).withColumn(FOLD, fold).drop(
        _RANK, "n", "train_n", "val_n", "test_n", "fold_offset"
    )


def _round_ratio(n: Column, r: Fraction) -> Column:
    return _idiv(n.cast(_DEC) * F.lit(2 * r.numerator).cast(_DEC) + F.lit(r.denominator).cast(_DEC), F.lit(2 * r.denominator))


def grow_stratified_split(
    kept: DataFrame,
    rows: DataFrame,
    label: str,
    key: Sequence[str],
    seed: int = 42,
    holdout: float | Fraction = 0.2,
    test_share: float | Fraction = 0.5,
    min_count: int = 10,
    k: int = 10,
) -> DataFrame:
    """``kept``, an earlier :func:`stratified_split`, with those of ``rows`` added that it doesn't hold yet.

    No earlier row moves.  Within each class the new rows fill val and test up to their share of
    all rows and train otherwise, and the folds with fewer rows come first, so fold sizes stay
    within one of each other.  Classes that reach ``min_count`` rows only now are taken in whole.
    Both tables have the same columns, ``kept`` also ``split`` and ``fold``.
    """
    test, val = as_ratio(holdout) * as_ratio(test_share), as_ratio(holdout) * (1 - as_ratio(test_share))
    sizes = F.array(*[F.struct(F.count_if(F.col(FOLD) == i).alias("n"), F.lit(i).alias(FOLD)) for i in range(1, k + 1)])
    before = kept.groupBy(label).agg(
        F.count(F.lit(1)).alias("_had"), F.count_if(F.col(SPLIT) == "val").alias("_had_val"),
        F.count_if(F.col(SPLIT) == "test").alias("_had_test"), F.array_sort(sizes)[FOLD].alias("_folds"))

    def quotas(counts: DataFrame) -> DataFrame:
        t = counts.join(before, label, "left").fillna(0, ["_had", "_had_val", "_had_test"])
        t = t.withColumn("_all", F.col("n") + F.col("_had")).where(F.col("_all") >= min_count)
        t = t.withColumn("_test", F.greatest(F.lit(0), F.least("n", _round_ratio(F.col("_all"), test) - F.col("_had_test"))))
        t = t.withColumn("_val", F.greatest(F.lit(0), F.least(F.col("n") - F.col("_test"), _round_ratio(F.col("_all"), val) - F.col("_had_val"))))
        folds = F.coalesce("_folds", F.array(*[F.lit(i) for i in range(1, k + 1)]))
        return t.select(label, (F.col("n") - F.col("_test") - F.col("_val")).alias("_train"), "_val", folds.alias("_folds"))

    new = _ranked_by_class(rows.join(kept.select(*key), list(key), "left_anti"), label, key, seed, DEFAULT_BUCKET_BITS, quotas)
    r = F.col(_RANK)
    split = F.when(r < F.col("_train"), F.lit("train")).when(r < F.col("_train") + F.col("_val"), F.lit("val")).otherwise(F.lit("test"))
    fold = F.when(r < F.col("_train"), F.get("_folds", F.pmod(r, F.lit(k)).cast("int")))
    return kept.unionByName(new.withColumn(SPLIT, split).withColumn(FOLD, fold).select(*rows.columns, SPLIT, FOLD))


def stratified_holdout(
    df: DataFrame,
    label: str,
    key: Sequence[str],
    seed: int = 42,
    holdout: float | Fraction = 0.2,
    side_col: str = "side",
) -> DataFrame:
    """Two-way stratified split: ``side`` is 'train' or 'held'; null labels dropped, every class kept."""
    ranked = _ranked_by_class(df, label, key, seed, DEFAULT_BUCKET_BITS, lambda c: stratified_quotas(c, label, holdout, 0.5, 0))
    side = F.when(F.col(_RANK) < F.col("train_n"), F.lit("train")).otherwise(F.lit("held"))
    return ranked.withColumn(side_col, side).drop(_RANK, "n", "train_n", "val_n", "test_n", "fold_offset")


def stratified_kfold(df: DataFrame, label: str, key: Sequence[str], k: int = 10, seed: int = 42) -> DataFrame:
    """Add ``fold`` 1..k to every row with a label: per class and overall, fold sizes differ by at most 1."""

    def offsets_only(counts: DataFrame) -> DataFrame:
        earlier = Window.partitionBy().orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
        return counts.withColumn("fold_offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("long")).drop("n")

    ranked = _ranked_by_class(df, label, key, seed, DEFAULT_BUCKET_BITS, offsets_only)
    fold = (F.pmod(F.col("fold_offset") + F.col(_RANK), F.lit(k)) + 1).cast("int")
    return ranked.withColumn(FOLD, fold).drop(_RANK, "fold_offset")


def stratified_split_counts(df: DataFrame, label: str, k: int = 10, min_count: int = 10) -> DataFrame:
    """Rows of each class in each part of :func:`stratified_split`: ``label, split, fold, n`` (n above 0).

    They follow from the class counts alone, so no row is ranked or moved.
    """
    quotas = stratified_quotas(class_counts(df, label), label, min_count=min_count)
    place = F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold")
    extra = F.pmod(F.col("fold") - 1 - F.col("fold_offset"), F.lit(k)) < F.col("train_n") % k
    train = quotas.select("*", place).select(label, F.lit("train").alias(SPLIT), F.col("fold").cast("int").alias(FOLD),
                                             (_idiv(F.col("train_n"), F.lit(k)) + extra.cast("int")).alias("n"))
    held = F.array(*[F.struct(F.lit(s).alias(SPLIT), F.lit(None).cast("int").alias(FOLD), F.col(f"{s}_n").alias("n")) for s in ("val", "test")])
    return train.unionByName(quotas.select(label, F.inline(held))).where("n > 0")


def sequential_split_counts(df: DataFrame, train: float | Fraction = 0.8, val: float | Fraction = 0.1, k: int = 10) -> DataFrame:
    """Rows of each part of :func:`sequential_split`: ``split, fold, n`` (n above 0), from the row count alone."""
    total = df.agg(F.count(F.lit(1)).alias("total"))
    sized = total.withColumns({"train_n": _floor_ratio(F.col("total"), as_ratio(train)), "val_n": _floor_ratio(F.col("total"), as_ratio(val))})
    size = _idiv(F.col("train_n"), F.lit(k))
    fold = lambda i: size if i < k else F.col("train_n") - size * (k - 1)
    held = {"val": F.col("val_n"), "test": F.col("total") - F.col("train_n") - F.col("val_n")}
    parts = [("train", i, fold(i)) for i in range(1, k + 1)] + [(s, None, n) for s, n in held.items()]
    return sized.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias(SPLIT), F.lit(i).cast("int").alias(FOLD), n.cast("long").alias("n")) for s, i, n in parts]))).where("n > 0")


def _parts_of(n: int, train: Fraction, val: Fraction, k: int) -> tuple[int, int, int]:
    """Rows of train and val, and of each fold but the last, of a sequence of ``n`` rows."""
    train_n = n * train.numerator // train.denominator
    return train_n, n * val.numerator // val.denominator, train_n // k


def _cut_keys(df: DataFrame, order_by: Sequence[str], train: Fraction, val: Fraction, k: int) -> tuple[int, dict[int, tuple]] | None:
    """Number of rows, and the order key of the row at each place where a fold or part begins.

    None if such a place lies between rows with the same key.
    """
    wanted, total = [], 0

    def starts(counts) -> list[tuple[str, int]]:
        nonlocal total
        total = counts[""]
        train_n, val_n, size = _parts_of(total, train, val, k)
        return [("", at) for at in sorted({*(size * i for i in range(1, k) if size), train_n, train_n + val_n} - {0}) if at < total]

    for i, name in enumerate(order_by):
        if i == 0:
            _, found = values_at_ranks(df, {"": F.col(name)}, starts)
            wanted = [(t.rank, (t.value,), t.rank - t.before) for t in found]
            if wanted and len(order_by) > 1:
                values = sorted({t.value for t in found})
                tied = df.where(F.col(name).isin(values)).select(*order_by).limit(GATHER + 1).collect()
                if len(tied) <= GATHER and not any(None in r for r in tied):  # few enough to be sorted here
                    rows = {v: sorted(tuple(r) for r in tied if r[0] == v) for v in values}
                    keys = [(at, rows[v], rank) for at, (v,), rank in wanted]
                    wanted = [(at, own[rank], rank - own.index(own[rank])) for at, own, rank in keys]
                    break
        else:  # among the rows that agree in the columns before
            columns = {str(at): F.when(reduce(and_, [F.col(c) == F.lit(v) for c, v in zip(order_by, key)]), F.col(name)) for at, key, _ in wanted}
            _, found = values_at_ranks(df, columns, lambda _: [(str(at), rank) for at, _, rank in wanted])
            wanted = [(at, (*key, t.value), rank - t.before) for (at, key, rank), t in zip(wanted, found)]
        if not wanted:
            break
    return None if any(rank for *_, rank in wanted) else (total, {at: key for at, key, _ in wanted})


def _labelled_by_cuts(df: DataFrame, order_by: Sequence[str], total: int, cuts: dict[int, tuple], train: Fraction, val: Fraction, k: int) -> DataFrame:
    """Split and fold of every row by comparing its order key with the cut keys: no row moves."""
    def before(at: int) -> Column:
        """Whether a row comes before the place ``at``."""
        if at >= total or at == 0:
            return F.lit(at > 0)
        earlier = F.lit(False)
        for c, v in reversed(list(zip(order_by, cuts[at]))):
            earlier = (F.col(c) < F.lit(v)) | ((F.col(c) == F.lit(v)) & earlier)
        return earlier

    train_n, val_n, size = _parts_of(total, train, val, k)
    split = F.when(before(train_n), F.lit("train")).when(before(train_n + val_n), F.lit("val")).otherwise(F.lit("test"))
    fold = F.lit(k)
    for i in reversed(range(1, k) if size else ()):
        fold = F.when(before(size * i), F.lit(i)).otherwise(fold)
    return df.withColumns({SPLIT: split, FOLD: F.when(before(train_n), fold).cast("int")})


def sequential_split(
    df: DataFrame,
    order_by: Sequence[str],
    bucket_value: Column | None = None,
    train: float | Fraction = 0.8,
    val: float | Fraction = 0.1,
    k: int = 10,
    buckets: int = DEFAULT_RANGE_BUCKETS,
    rank_col: str | None = None,
    task_rows: int = DEFAULT_TASK_ROWS,
) -> DataFrame:
    """Add ``split`` and ``fold`` by position in ``order_by`` order (blocked, not shuffled).

    ``train = floor(N * train)``, ``val = floor(N * val)``, test the rest; with
    ``size = train div k`` a training row's fold is ``min(r div size, k - 1) + 1``, or k for
    every training row when ``size`` is 0.  ``bucket_value`` must not decrease along the
    order (default: the first order column).

    Only the rows where a part or fold begins are looked up (:mod:`.selection`); all others are
    told by comparing with them, so no row moves.  Rows are ranked one by one if ``rank_col``
    asks for it, if a cut falls between rows with the same order key, or if that isn't numeric.
    """
    tr, va = as_ratio(train), as_ratio(val)
    if not rank_col and all(isinstance(df.schema[c].dataType, T.NumericType) for c in order_by):
        rows = df.where(F.col(order_by[0]).isNotNull())
        found = _cut_keys(rows, order_by, tr, va, k)
        if found:
            return _labelled_by_cuts(rows, order_by, *found, tr, va, k)
    keyed, offsets, total = ordered_buckets(df, order_by, bucket_value, buckets, task_rows)
    ranked = rank_with_offsets(keyed, offsets, (), list(order_by), _RANK, ORDER_KEYS).drop(*ORDER_KEYS)
    n = F.lit(total).cast("long")
    train_n = _floor_ratio(n, tr)
    val_n = _floor_ratio(n, va)
    size = _idiv(train_n, F.lit(k))
    r = F.col(_RANK)
    split = F.when(r < train_n, F.lit("train")).when(r < train_n + val_n, F.lit("val")).otherwise(F.lit("test"))
    fold = F.when(
        r < train_n,
        F.when(size == 0, F.lit(k)).otherwise(F.least(_idiv(r, size), F.lit(k - 1)) + 1).cast("int"),
    )
    out = ranked.withColumn(SPLIT, split).withColumn(FOLD, fold)
    if rank_col:
        out = out.withColumnRenamed(_RANK, rank_col)
    return out.drop(_RANK)
