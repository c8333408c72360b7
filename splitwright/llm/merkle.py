"""A Merkle manifest of a table: one root hash, and for each row the proof that it belongs.

Rows are the leaves of one binary tree for each value of a column, and the roots of those
trees are the leaves of a last one, the forest.  Levels are built bottom-up in blocks of
``WIDTH`` neighbours, and each node is stored with a link to its ancestor at the top of its
block: the siblings on the way there, up to nine of them.  A recursive query then climbs
from each row's leaf link by link, appends the siblings and folds the claimed hash.

Above the first blocks, many leaves follow one link.  Links are therefore stored once for
each first block below them, so that no join key has more than ``WIDTH`` rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitwright.llm.ranges import range_count, range_of, splitters
from splitwright.sources.storage import run_dir

#: Levels that a block spans, and its nodes.
BITS = 9
WIDTH = 1 << BITS

#: ``last`` links lead to the root; with link ``forest`` a row leaves its own tree.
_CLIMB = """
WITH RECURSIVE climb AS (
    SELECT tree, block, id, leaf, folded, siblings, CAST(NULL AS STRING) AS subroot, 1 AS step FROM {leaves}
    UNION ALL
    SELECT c.tree, c.block, c.id, c.leaf,
           aggregate(l.path, c.folded, (h, s) -> sha2(concat(lower(hex(s.before)), h, lower(hex(s.after))), 256)),
           concat(c.siblings, l.siblings), IF(l.step = :forest, l.hash, c.subroot), c.step + 1
    FROM climb c JOIN {links} l ON c.tree = l.tree AND c.block = l.block AND c.step = l.step
    WHERE c.step <= :last
)
SELECT * FROM climb LIMIT ALL
"""


def hashed(*values: Column) -> Column:
    """SHA-256 of the values one after the other, as lower-case hex."""
    return F.sha2(F.concat(*values), 256)


def leaf_hash(values: Sequence[Column]) -> Column:
    """Hash of a row: each value as its size in bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return hashed(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _fold(start: Column, path: Column) -> Column:
    return F.aggregate(path, start, lambda h, s: hashed(F.lower(F.hex(s["before"])), h, F.lower(F.hex(s["after"]))))


def _siblings(path: Column) -> Column:
    return F.aggregate(path, F.lit(b""), lambda found, s: F.concat(found, s["before"], s["after"]))


def _placed(rows: DataFrame, by: str, ties: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` from 0 in their ``tree`` by a column and ``ties``, and its number ``n`` of rows.

    Sampled splitters cut the order into ranges, so that a tree of any size is ranked in many tasks.
    """
    keyed = rows.withColumn("size", F.lit(1))
    cuts, _, _ = splitters(keyed, [by], "size", range_count(rows))
    ranged = rows.withColumn("range", range_of(rows, [by], cuts))
    tree = Window.partitionBy("tree")
    before = F.sum("count").over(tree.orderBy("range")) - F.col("count")
    sizes = ranged.groupBy("tree", "range").count().select("tree", "range", before.alias("before"), F.sum("count").over(tree).alias("n"))
    number = F.row_number().over(Window.partitionBy("tree", "range").orderBy(by, *ties)) - 1
    return ranged.withColumn("place", number).join(sizes, ["tree", "range"]).withColumn("place", F.col("place") + F.col("before")).drop("range", "before")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (``tree, place, n, hash, own``) by block: the hash at its ``top``, and ``members`` with their ``path`` there.

    A tree of more than one block has all levels of a block everywhere, so lone nodes are hashed on.
    """
    steps = F.array(*[F.lit(k) for k in range(BITS)])

    def parents(level: Column) -> Column:
        pairs = F.sequence(F.lit(0), F.call_function("div", F.size(level) - 1, F.lit(2)).cast("int"))
        return F.transform(pairs, lambda i: hashed(F.get(level, 2 * i), F.coalesce(F.get(level, 2 * i + 1), F.lit(""))))

    def sibling(level: Column, node: Column) -> Column:
        right = node % 2 == 1
        return F.struct(F.when(right, F.unhex(F.get(level, node - 1))).otherwise(F.lit(b"")).alias("before"),
                        F.when(right, F.lit(b"")).otherwise(F.coalesce(F.unhex(F.get(level, node + 1)), F.lit(b""))).alias("after"))

    def member(m: Column, i: Column) -> Column:
        path = F.transform(F.slice(steps, F.lit(1), F.col("height")), lambda k: sibling(F.get("levels", k), F.call_function("shiftright", i, k)))
        return F.struct(m["place"].alias("place"), m["hash"].alias("hash"), m["own"].alias("own"), path.alias("path"))

    height = F.when(F.col("n") > WIDTH, BITS).when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0)
    held = F.sort_array(F.collect_list(F.struct("place", "hash", "own")))  # WIDTH of them at most
    grouped = nodes.groupBy("tree", "n", F.shiftright("place", BITS).alias("block")).agg(held.alias("held")).withColumn("height", height)
    levels = F.aggregate(F.slice(steps, F.lit(1), F.col("height")), F.array(F.col("held")["hash"]), lambda found, _: F.concat(found, F.array(parents(F.element_at(found, -1)))))
    return grouped.withColumn("levels", levels).select(
        "tree", "n", "block", F.element_at(F.element_at("levels", -1), 1).alias("top"), F.transform("held", member).alias("members"))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again, so that nothing before it runs twice."""
    path = run_dir(df.sparkSession, "manifest")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _climbable(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Nodes of each step (``tree, block, place, hash, own, path``) up to the tops of their trees, and these.

    ``most`` is the size of the largest tree.  From the second step on, ``own`` is the number of the tree's first blocks.
    """
    steps = []
    while True:
        blocks = _stored(_blocks(nodes))
        own = F.col("members")[0]["own"] if steps else F.ceil(F.col("n") / WIDTH)
        nodes = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("n") / WIDTH).alias("n"), F.col("top").alias("hash"), own.alias("own"))
        steps.append(blocks.select("tree", "block", F.inline("members")))
        most = -(-most // WIDTH)
        if most <= 1:
            return steps, nodes


def _below(links: DataFrame, steps: int) -> DataFrame:
    """Each link once for every first block below it, ``steps`` further down, of the ``own`` ones of its tree."""
    for left in reversed(range(steps)):
        first = F.col("place") * WIDTH
        end = F.least(first + (WIDTH - 1), F.shiftright(F.col("own") - 1, BITS * left))
        links = links.repartition("tree", "place").withColumn("place", F.explode(F.sequence(first, end)))
    return links.select("tree", F.col("place").alias("block"), "hash", "path")


def prove_rows(docs: DataFrame, fields: Sequence[str], claimed: Mapping[str, Column] | None = None, id_col: str = "doc_id", tree_col: str = "lang") -> DataFrame:
    """Root hash of ``docs``, and whether rows as ``claimed`` still belong to it.

    A leaf is the hash of a row's ``fields``.  The leaves of each ``tree_col`` value ascend by ``id_col``;
    every two neighbours become their joint hash, a last odd one its own, until one is left: the subroot.
    Subroots, by their value, make the root in the same way.  ``claimed`` gives other values of fields,
    as a receiver of the table might hold them.

    One row for each row of ``docs``: ``id_col``, ``leaf``, ``subroot``, ``root``, ``siblings`` (the digests beside the
    way to the root, 32 bytes each), ``folded_root`` (from the claimed row and the siblings) and ``verified``.
    Nulls come first and form a tree of their own; rows that share an identifier are ordered by their hash.  An
    empty table gives an empty result.
    """
    values = {f: F.col(f"`{f}`") for f in fields}
    rows = docs.select(F.struct(F.col(f"`{tree_col}`").alias("value")).alias("tree"), F.col(f"`{id_col}`").alias("id"),
                       leaf_hash(list(values.values())).alias("hash"), leaf_hash(list((values | dict(claimed or {})).values())).alias("claimed"))
    leaves = _placed(rows, "id", ["hash", "claimed"]).withColumn("own", F.struct("id", "claimed"))
    most = rows.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    steps, tops = _climbable(leaves, most)
    trees = _stored(_placed(tops.select(F.col("place").alias("tree"), "tree.value", "hash", F.col("own").alias("blocks")), "value", []).withColumn("own", F.lit(0)))
    forest, root = _climbable(trees, trees.count())
    root = root.first()

    links = [_below(s, k) for k, s in enumerate(steps[1:])]
    for k, s in enumerate(forest):
        way = trees.select(F.struct("value").alias("tree"), F.col("blocks").alias("own"), F.shiftright("place", BITS * k).alias("at")).join(s.select(F.col("place").alias("at"), "hash", "path"), "at")
        links.append(_below(way.withColumn("place", F.lit(0).cast("long")), len(steps) - 1))
    table = None
    for k, s in enumerate(links, 1):
        s = s.withColumns({"step": F.lit(k), "siblings": _siblings(F.col("path"))})
        table = s if table is None else table.unionByName(s)
    start = steps[0].select("tree", "block", F.col("own.id").alias("id"), F.col("hash").alias("leaf"), _fold(F.col("own.claimed"), F.col("path")).alias("folded"), _siblings(F.col("path")).alias("siblings"))
    climbed = docs.sparkSession.sql(_CLIMB, args={"last": len(links), "forest": len(steps)}, leaves=start, links=_stored(table))
    top = F.lit(root["hash"] if root else None).cast("string")
    return climbed.where(F.col("step") > len(links)).select(
        F.col("id").alias(id_col), "leaf", "subroot", top.alias("root"), "siblings", F.col("folded").alias("folded_root"), (F.col("folded") == top).alias("verified"))
