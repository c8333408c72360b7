"""Connected components of a link table, by alternating star contractions.

Each step replaces links by links to the smallest neighbour, until every component is a
star around its smallest node.  Only minima are joined back, so a node with very many links
costs no more than its links do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitwright.sources.storage import ensure_checkpoint_dir


#: Links that one task contracts at a time.
LINKS_PER_TASK = 500_000


def components(links: DataFrame) -> DataFrame:
    """For each node of the links ``a``-``b`` (numbers): ``node`` and ``component``, its smallest node.

    Links of a node to itself and null ends are left out; without links the result is empty.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("a <> b").checkpoint()
    # Links are few beside documents: as many tasks as their number asks for write each exchange.
    tasks = 1 + stars.count() // LINKS_PER_TASK
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to"))).coalesce(tasks)
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        # Large star: larger neighbours link to the smallest one.
        stars = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).coalesce(tasks).distinct()
        # Small star: a node and its smaller neighbours link to the smallest of them.
        least = stars.groupBy("node").agg(F.min("to").alias("least"))
        stars = stars.join(least, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to")).where("node <> to").coalesce(tasks).distinct().coalesce(tasks).checkpoint()
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == seen:
            return stars.select("node", F.col("to").alias("component"))
        seen = now
