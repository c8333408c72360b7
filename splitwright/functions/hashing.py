"""Seeded, engine-independent pseudo-random order.

Rows are shuffled by the MD5 digest of ``'<seed>|<key_1>|<key_2>|...'``.  The digest is the
same in any engine that formats the key columns identically (integers and strings do), so a
split can be re-checked row for row outside Spark, and a new seed reshuffles every row while
leaving all counts unchanged.  Key columns must be non-null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_digest(key: Sequence[str], seed: int) -> Column:
    """32 hex characters that order rows repeatably for ``seed``."""
    parts = [F.col(c).cast("string") for c in key]
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *parts))


def digest_bucket(digest: Column, bits: int) -> Column:
    """Leading ``bits`` bits of a hex digest as an integer.

    Because the digest is fixed-width hex, ordering by bucket and then by digest is the
    same as ordering by digest alone, which is what lets a rank be split across buckets.
    """
    if bits <= 0:
        return F.lit(0).cast("long")
    prefix = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.shiftright(prefix, 32 - bits)


def multiset_digest(columns: Sequence[str]) -> list[Column]:
    """Aggregates that tell multisets of rows apart whatever their order: the count, and the sums of two hashes.

    The digests of parts add up to that of the whole.  Nulls count, also in which column they stand.
    """
    values = [F.col(f"`{c}`") for c in columns]
    marked = [*values, *[v.isNull() for v in values]]
    total = lambda *more: F.coalesce(F.sum(F.xxhash64(*more, *marked).cast("decimal(28,0)")), F.lit(0).cast("decimal(38,0)"))
    return [F.count(F.lit(1)).alias("rows"), total().alias("digest"), total(F.lit("second")).alias("second_digest")]
