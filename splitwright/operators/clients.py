"""Hand one split to several simulated clients with rotated fold numbers.

Clients do not receive disjoint shards: every client of a configuration gets every row,
with the same split.  Only the numbering of the training folds differs.  For client c of K
and k folds::

    start      = ((c - 1) * (k div K)) mod k
    local_fold = ((fold - 1 - start) mod k) + 1      (non-negative mod)

so local fold 1 of the two clients of K = 2 is source fold 1 and 6.  When K > k the step
is 0 and all clients are identical.  The copies are made with ``explode`` over a literal
schedule, a narrow operation: no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CLIENT_COUNTS = (2, 3, 4, 5)


def rotation_start(client_id: Column, num_clients: Column, k: int) -> Column:
    return F.pmod((client_id - 1) * F.call_function("div", F.lit(k), num_clients), F.lit(k))


def local_fold(fold: Column, client_id: Column, num_clients: Column, k: int) -> Column:
    """Client-local number of a source fold (null stays null)."""
    return (F.pmod(fold - 1 - rotation_start(client_id, num_clients, k), F.lit(k)) + 1).cast("int")


def source_fold(local: Column, client_id: Column, num_clients: Column, k: int) -> Column:
    """Source fold behind a client-local fold number."""
    return (F.pmod(rotation_start(client_id, num_clients, k) + local - 1, F.lit(k)) + 1).cast("int")


def _schedule(client_counts: Sequence[int]) -> Column:
    pairs = [F.struct(F.lit(n).cast("int").alias("num_clients"), F.lit(c).cast("int").alias("client_id"))
             for n in client_counts for c in range(1, n + 1)]
    return F.array(*pairs)


def rotation_schedule(spark, client_counts: Sequence[int] = DEFAULT_CLIENT_COUNTS, k: int = 10) -> DataFrame:
    """One row per configuration, client and local fold with the source fold behind it."""
    base = spark.range(1).select(F.inline(_schedule(client_counts)))
    out = base.withColumn("local_fold", F.explode(F.sequence(F.lit(1), F.lit(k)).cast("array<int>")))
    return out.withColumn("fold", source_fold(F.col("local_fold"), F.col("client_id"), F.col("num_clients"), k))


def client_sweep(
    assigned: DataFrame,
    client_counts: Sequence[int] = DEFAULT_CLIENT_COUNTS,
    k: int = 10,
    fold_col: str = "fold",
    keep_fold: bool = False,
) -> DataFrame:
    """Every row once per configuration and client, with ``num_clients``, ``client_id`` and ``local_fold``.

    Rows outside training (null fold) get a null ``local_fold``.  The source fold column is
    dropped unless ``keep_fold``.
    """
    out = assigned.select(F.inline(_schedule(client_counts)), "*")
    out = out.withColumn("local_fold", local_fold(F.col(fold_col), F.col("client_id"), F.col("num_clients"), k))
    return out if keep_fold else out.drop(fold_col)


def cv_iteration(client_rows: DataFrame, iteration: int, role_col: str = "role") -> DataFrame:
    """Local training and validation rows of one cross-validation iteration of one client.

    ``client_rows`` are that client's rows; the shared val and test rows are left out.
    Local fold ``iteration`` validates and the other folds train.
    """
    train = client_rows.where(F.col("split") == "train")
    role = F.when(F.col("local_fold") == iteration, F.lit("validate")).otherwise(F.lit("train"))
    return train.withColumn(role_col, role)


def cv_all_iterations(client_rows: DataFrame, k: int = 10, role_col: str = "role") -> DataFrame:
    """:func:`cv_iteration` for iterations 1..k at once, with an ``iteration`` column."""
    train = client_rows.where(F.col("split") == "train")
    out = train.select(F.explode(F.sequence(F.lit(1), F.lit(k)).cast("array<int>")).alias("iteration"), "*")
    role = F.when(F.col("local_fold") == F.col("iteration"), F.lit("validate")).otherwise(F.lit("train"))
    return out.withColumn(role_col, role)


def forward_iterations(train_rows: DataFrame, k: int = 10, fold_col: str = "fold", role_col: str = "role") -> DataFrame:
    """Time-ordered cross-validation: iteration i = 1..k-1 trains on folds 1 to i, stacked, and validates on fold i + 1.

    ``train_rows`` have blocked folds 1..k; each row comes once for every iteration it takes part in.
    """
    if k < 2:
        raise ValueError("forward cross-validation needs two folds or more")
    fold = F.col(fold_col)
    taken = F.sequence(F.greatest(fold - 1, F.lit(1)), F.lit(k - 1)).cast("array<int>")
    out = train_rows.select(F.explode(taken).alias("iteration"), "*")
    return out.withColumn(role_col, F.when(F.col("iteration") == fold - 1, F.lit("validate")).otherwise(F.lit("train")))


def union_folds(client_rows: DataFrame, folds: Sequence[int]) -> DataFrame:
    """Stack the listed local folds of a client, keeping repeated rows."""
    return client_rows.where((F.col("split") == "train") & F.col("local_fold").isin(list(folds)))
