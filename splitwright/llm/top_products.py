"""Exact top-k search by inner product, with vectors in buckets of similar length.

Vectors are range-partitioned by length, longest first.  The bucket of the longest gives
each query a first threshold, and a query is sent only to the buckets whose greatest length can
still reach it.  There the threshold becomes a local one on the
cosine: beyond 1 the bucket is skipped; if it is high, the query's largest coordinate rules out
most vectors; if it is low, only their length does.  Products of what is left are computed
in full, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitwright.llm.ranges import range_of, splitters

#: Vectors in a bucket and queries in a block: what one task multiplies at a time.
BUCKET, BLOCK = 4096, 2048
#: From this cosine on, a bucket is pruned by coordinate.
HIGH_COSINE = 0.5
_FOUND = "query_id long, vec_id long, score long"


def _matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def _search(k: int):
    def search(key: tuple, vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3]
        if len(vectors) and len(queries):
            ids, v, q = vectors["id"].to_numpy(), _matrix(vectors), _matrix(queries)
            exact = np.abs(v).max(initial=0).astype(float) * np.abs(q).max(initial=0) * v.shape[1] < 2**53
            v, q = (x.astype(np.float64 if exact else np.int64) for x in (v, q))
            length = np.sqrt(np.square(v.astype(float)).sum(axis=1))
            order = np.lexsort((ids, -length))
            ids, v, length = ids[order], v[order], length[order]
            unit = v / np.maximum(length, 1e-300)[:, None]
            rest = np.sqrt(np.maximum(1 - unit * unit, 0))
            for one, x, least in zip(queries["id"].to_numpy(), q, queries["least"].to_numpy(zero_copy_only=False)):
                own, near = np.sqrt(np.square(x.astype(float)).sum()), slice(None)
                if np.isfinite(least) and least > 0:
                    cosine = least / max(own * length[0], 1e-300) * (1 - 1e-9)
                    if cosine > 1:
                        continue
                    if cosine >= HIGH_COSINE:
                        at = int(np.abs(x).argmax())
                        share = x[at] / own
                        near = np.flatnonzero(unit[:, at] * share + rest[:, at] * np.sqrt(max(1 - share * share, 0)) >= cosine - 1e-9)
                    else:
                        near = slice(0, int(np.searchsorted(-length, -least / own * (1 - 1e-9), side="right")))
                score, found = (v[near] @ x).astype(np.int64), ids[near]
                keep = found != one
                if np.isfinite(least):
                    keep &= score >= least
                score, found = score[keep], found[keep]
                best = np.lexsort((found, -score))[:k]
                out.append((np.full(len(best), one), found[best], score[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    return search


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` largest integer inner products of each query with all other vectors.

    Each component x counts as floor(``scale`` * x).  Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller identifier, and a query with fewer candidates has fewer rows.  Vectors that
    are null, empty or hold null or non-finite components take no part, nor do rows without identifier; vectors of another dimension don't
    meet.  Identifiers should be unique; a row never finds one with its own.
    """
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & sound).select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"), is_query.alias("is_query"))
    rows = rows.withColumns({"size": F.lit(1), "shortness": -F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x), "dimension": F.size("vector")})
    spark = vectors.sparkSession
    n = rows.count()
    buckets = max(-(-n // BUCKET), min(int(spark.conf.get("spark.sql.shuffle.partitions")), n // 512))
    cuts, _, _ = splitters(rows, ["shortness", "id"], "size", buckets)
    asked = rows.where("is_query").select("id", "vector", "dimension", "shortness")
    blocks = max(1, -(-asked.count() // BLOCK))

    bucketed = rows.select("id", "vector", "dimension", range_of(rows, ["shortness", "id"], cuts).alias("bucket"))
    sides = bucketed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    tile = ["dimension", "bucket", "block"]

    def against(first: int, last: Column, queries: DataFrame) -> DataFrame:
        spread = queries.where(last >= first).withColumn("bucket", F.explode(F.sequence(F.lit(first), last)))
        spread = spread.select(*[F.col(c).alias(c) for c in ("id", "vector", "least", *tile)])  # both sides come from one table
        return sides.where(F.col("bucket") >= first if first else F.col("bucket") == 0).groupBy(*tile).cogroup(spread.groupBy(*tile)).applyInArrow(_search(k), _FOUND)

    found = against(0, F.lit(0), asked.withColumn("least", F.lit(None).cast("double")))
    if cuts:
        least = found.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("least"))
        asked = asked.join(least, F.col("id") == F.col("query_id"), "left").drop("query_id")
        # Length times length must reach the threshold; the longest vector of a bucket is its splitter or shorter.
        needed = asked.select("*", (F.try_divide(F.pow("least", F.lit(2)), "shortness") * (1 - 1e-9)).alias("needed"), F.lit((1 << 63) - 1).alias("last_id"))
        last = F.when(F.col("least") > 0, range_of(needed, ["needed", "last_id"], cuts)).otherwise(len(cuts))
        found = found.unionByName(against(1, last, needed))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
