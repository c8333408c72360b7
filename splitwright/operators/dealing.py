"""Deal whole groups of rows, such as the flows of a device, to clients of nearly equal size."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitwright.operators.clients import DEFAULT_CLIENT_COUNTS

#: Groups smaller than this part of all rows are dealt in so many bundles.
BUNDLES = 4096


def deal(sizes: Sequence[int], clients: int) -> list[int]:
    """A client from 1 for each size: from the largest down, each goes to the client that has least so far.

    So a client without its smallest part never has more than any other client.
    """
    loads, dealt = [(0, c) for c in range(1, clients + 1)], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, client = loads[0]
        heapq.heapreplace(loads, (load + sizes[i], client))
        dealt[i] = client
    return dealt


def deal_groups(rows: DataFrame, group: str, client_counts: Sequence[int] = DEFAULT_CLIENT_COUNTS, seed: int = 42, bundles: int = BUNDLES) -> DataFrame:
    """Every row once for each number of clients, with ``num_clients`` and the ``client_id`` that gets its whole group.

    Groups with more than one in ``bundles`` rows are dealt one by one and all others by bundles, which
    a seeded hash makes up.  So at most ``2 * bundles`` sizes are brought together, however many
    groups there are, and joining the clients back moves no rows.  A null group is a group too.
    """
    spark, total = rows.sparkSession, rows.count()
    large = F.col("n") * bundles > total
    bundle = F.pmod(F.xxhash64(F.lit(seed), F.col(group)), F.lit(bundles))
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    parts = sizes.groupBy(large.alias("large"), F.when(large, F.col(group)).alias("name"), F.when(~large, bundle).alias("bundle")).agg(F.sum("n").alias("n")).collect()
    parts = sorted(parts, key=lambda p: (not p["large"], str(p["name"]), p["bundle"] or 0))
    dealt = {k: deal([p["n"] for p in parts], k) for k in client_counts}
    kind = rows.schema[group].dataType.simpleString()
    named = spark.createDataFrame([(p["name"], bundles + i) for i, p in enumerate(parts) if p["large"]], f"_name {kind}, _named long")
    places = [(bundles + i if p["large"] else p["bundle"], [(k, dealt[k][i]) for k in client_counts]) for i, p in enumerate(parts)]
    owners = spark.createDataFrame(places, "_part long, _owners array<struct<num_clients:int,client_id:int>>")
    placed = rows.join(F.broadcast(named), F.col(group).eqNullSafe(F.col("_name")), "left").withColumn("_part", F.coalesce("_named", bundle))
    return placed.join(F.broadcast(owners), "_part").select(F.inline("_owners"), *[F.col(f"`{c}`") for c in rows.columns])
