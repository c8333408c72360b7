"""Exact deduplication by sorting whole texts.

Sampled splitters cut the order of the normalised texts into ranges, each range is sorted
externally so that equal texts are neighbours, and every text is compared in full with the
one before it.  The range key ends in the row's identifier, so a text with millions of
copies fills several ranges instead of one task; its parts are joined again through a
table with at most two rows for each range.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitwright.llm.ranges import range_count, range_of, splitters
from splitwright.sources.storage import ensure_checkpoint_dir

#: Bytes of text that go into the range key; the hash behind it separates texts with a common start.
PREFIX = 16


def normalised(text: Column) -> Column:
    """Null as empty text, and A-Z in lower case; all other characters stay."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row for each row of ``docs``: its identifier and its group of equal texts.

    Columns: ``id_col``, ``keep_id`` (identifier of the row that stays: the ``smallest`` or
    the ``largest`` of the group), ``group_size``, ``kept`` and ``text_sha256`` (of the
    normalised text in UTF-8).  Null and empty texts are equal.  Null identifiers come last
    as candidates to stay.  If the identifier that stays repeats within its group, one of
    those rows is kept.  An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    best = F.min if keep == "smallest" else F.max
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"),
                       (F.coalesce(F.octet_length(text_col), F.lit(0)) + 16).cast("long").alias("size"))
    # The hash comes before the text in the order: equal texts still meet, and few long comparisons are needed.
    rows = rows.select("id", "text", F.substring("text", 1, PREFIX).alias("head"), F.xxhash64("text").alias("hash"), "size")
    key = ["head", "hash", "id"]
    cuts, _, _ = splitters(rows, key, "size", range_count(docs))
    ranged = rows.select("id", "text", "head", "hash", range_of(rows, key, cuts).alias("range"))

    id_order = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    order = Window.partitionBy("range").orderBy("head", "hash", "text", id_order)
    starts = ranged.select("id", "range", F.sha2("text", 256).alias("sha"), F.row_number().over(order).alias("at"),
                           (~F.col("text").eqNullSafe(F.lag("text").over(order))).cast("int").alias("first"))
    # From here on the rows are narrow: the text has done its work.
    runs = starts.select("id", "sha", "range", "at", F.sum("first").over(Window.partitionBy("range").orderBy("at")).alias("run"))
    run = Window.partitionBy("range", "run")
    parts = runs.select("id", "sha", "range", "run", best("id").over(run).alias("part_keep"), F.count(F.lit(1)).over(run).alias("part_size"),
                        F.row_number().over(run.orderBy("at")).alias("place")).checkpoint()

    # A text that goes on in another range starts or ends a range: at most two parts for each range.
    ends = parts.where("place = 1").groupBy("range").agg(F.min("run").alias("low"), F.max("run").alias("high"))
    edge = parts.where("place = 1").join(F.broadcast(ends), "range").where("run = low or run = high")
    spread = edge.groupBy("sha").agg(best("part_keep").alias("all_keep"), F.sum("part_size").alias("all_size"), F.count(F.lit(1)).alias("n")).where("n > 1")
    keep_id = F.when(F.col("n").isNull(), F.col("part_keep")).otherwise(F.col("all_keep"))
    found = parts.join(F.broadcast(spread), "sha", "left").withColumn("keep_id", keep_id)
    # The row that stays leads its part; of parts without any identifier the one in the lowest range has it.
    kept = (F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))
    return found.select(F.col("id").alias(id_col), "keep_id", F.coalesce("all_size", "part_size").alias("group_size"),
                        kept.alias("kept"), F.col("sha").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    Rows that repeat both identifier and text count as copies too: one of them stays.
    """
    kept = duplicate_groups(docs, id_col, text_col, keep).where("kept").select(F.struct(F.col(id_col).alias("id"), F.col("text_sha256").alias("sha")).alias("__key"))
    keyed = docs.withColumn("__key", F.struct(F.col(id_col).alias("id"), F.sha2(normalised(F.col(text_col)), 256).alias("sha")))
    nth = F.row_number().over(Window.partitionBy("__key").orderBy(F.lit(1)))
    return keyed.join(kept, "__key", "left_semi").withColumn("__nth", nth).where("__nth = 1").select(*[F.col(f"`{c}`") for c in docs.columns])
