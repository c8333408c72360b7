"""Counts, shares and rankings that describe a prepared or split dataset.

All of these aggregate first and only then rank or divide, so the data rows are shuffled
at most once per report (by the grouping keys, after a map-side partial aggregate); the
windows that follow run over the small aggregated tables.  A hot class or split costs one
partial row per task before the shuffle, so skew does not concentrate work in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitwright.functions.percent import percent

SPLITS = ("train", "val", "test")


def label_text(c: str | Column) -> Column:
    """A label as exact text (integers such as 0/1 become '0'/'1')."""
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def row_count(df: DataFrame) -> Column:
    """Number of rows of a group; tables that are counted already have it in a column ``n``."""
    return F.sum("n") if "n" in df.columns else F.count(F.lit(1))


def with_share(counts: DataFrame, within: Sequence[str], n: str = "n", share: str = "share") -> DataFrame:
    """Add ``share = n / sum(n)`` within each ``within`` group (the whole table if empty)."""
    w = Window.partitionBy(*within)
    return counts.withColumn(share, F.col(n) / F.sum(n).over(w))


def top_k(counts: DataFrame, within: Sequence[str], label: str, k: int, n: str = "n", rank: str = "rank") -> DataFrame:
    """The ``k`` largest rows of ``n`` per group, ties by ascending ``label``, ranked from 1."""
    w = Window.partitionBy(*within).orderBy(F.desc(n), F.asc(label))
    return counts.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def class_summary(df: DataFrame, label: str, min_count: int = 10) -> DataFrame:
    """One row: classes, smallest class, rows and classes of classes with at least ``min_count`` rows, null labels.

    The label is counted per class first (one partial aggregate per task), then the class
    table is summarised.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    is_class = F.col(label).isNotNull()
    kept = is_class & (F.col("n") >= min_count)
    return counts.agg(
        F.count_if(is_class).cast("long").alias("n_classes"),
        F.min(F.when(is_class, F.col("n"))).cast("long").alias("min_class_rows"),
        F.coalesce(F.sum(F.when(kept, F.col("n"))), F.lit(0)).cast("long").alias("kept_rows"),
        F.count_if(kept).cast("long").alias("kept_classes"),
        F.coalesce(F.sum(F.when(~is_class, F.col("n"))), F.lit(0)).cast("long").alias("null_label_rows"),
    )


def split_size_table(assigned: DataFrame, split: str = "split") -> DataFrame:
    """Rows and percentage of each of train, val and test, also when a split is empty."""
    spark = assigned.sparkSession
    names = spark.createDataFrame([(s, i) for i, s in enumerate(SPLITS)], "split string, _order int")
    counts = assigned.groupBy(F.col(split).alias("split")).agg(row_count(assigned).alias("rows"))
    out = names.join(counts, "split", "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
    out = out.withColumn("_total", F.sum("rows").over(Window.partitionBy()))
    return out.select("split", "rows", percent("rows", "_total").alias("percent"), "_order")


def fold_size_table(assigned: DataFrame, k: int = 10, fold: str = "fold") -> DataFrame:
    """Training rows per fold 1..k (0 for empty folds), then a total row with a null fold."""
    spark = assigned.sparkSession
    folds = spark.range(1, k + 1).select(F.col("id").cast("int").alias("fold"))
    counts = assigned.where(F.col(fold).isNotNull()).groupBy(F.col(fold).cast("int").alias("fold")).agg(
        row_count(assigned).alias("rows"))
    per_fold = folds.join(counts, "fold", "left").select("fold", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    total = per_fold.agg(F.lit(None).cast("int").alias("fold"), F.sum("rows").cast("long").alias("rows"))
    return per_fold.unionByName(total)


def fold_class_table(assigned: DataFrame, label: str, k: int = 10, fold: str = "fold") -> DataFrame:
    """Per fold 1..k and every label with training rows: ``n`` (0 included) and its share of the fold."""
    train = assigned.where(F.col(fold).isNotNull())
    counts = train.groupBy(F.col(fold).cast("int").alias("fold"), label_text(label).alias("label")).agg(
        row_count(assigned).alias("n"))
    labels = counts.select("label").distinct()
    grid = labels.select(F.explode(F.sequence(F.lit(1), F.lit(k)).cast("array<int>")).alias("fold"), "label")
    full = grid.join(counts, ["fold", "label"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    total = F.sum("n").over(Window.partitionBy("fold"))
    return full.withColumn("share", F.when(total > 0, F.col("n") / total))


def sorted_fold_sizes(assigned: DataFrame, fold: str = "fold", k: int = 10) -> DataFrame:
    """One row: ``train_rows`` and the ``k`` fold sizes in ascending order (empty folds as 0)."""
    sizes = fold_size_table(assigned, k, fold).where(F.col("fold").isNotNull())
    return sizes.agg(
        F.sum("rows").cast("long").alias("train_rows"),
        F.sort_array(F.collect_list("rows")).alias("sorted_fold_sizes"),
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Per column: nulls (NaN counted as null) and their share of the rows, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull() | F.isnan(c) if f.dataType.typeName() in ("double", "float") else c.isNull()
        aggs.append(F.count_if(missing).cast("long").alias(f"_m{i}"))
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("n_missing"))
        for i, f in enumerate(df.schema.fields)
    ])
    out = wide.select("_rows", F.inline(entries))
    share = F.when(F.col("_rows") > 0, F.col("n_missing") / F.col("_rows")).otherwise(F.lit(0.0))
    return out.select("column_name", "n_missing", share.alias("share"))
