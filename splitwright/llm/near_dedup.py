"""Near-duplicate documents with an LSH forest over MinHash signatures.

Each tree of the forest sorts the documents by another part of their signatures.  Similar
documents share long prefixes there, so the candidates are neighbours in that order: where
documents are dense, neighbours share more, and the depth adapts by itself.  Documents with
equal shingle sets are taken together first.  Candidates are confirmed on their full sets in
rounds that skip pairs already connected, so a group of thousands of near copies needs
about one comparison for each document and not one for each pair.  Neighbours alone would miss
links in crowded places, such as those of many edited copies to the one original.  So where
documents with a common prefix are still in several components, all of them are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitwright.llm.components import components
from splitwright.llm.words import Words, hold, mix, one_array, slices, words_of
from splitwright.sources.storage import ensure_checkpoint_dir

#: Trees, hashes along a tree, and the common prefix that makes neighbours candidates.  Of pairs
#: with similarity 0.85 one in 100,000 shares no such prefix; with 0.8, one in 5,000.
TREES, DEPTH, LEAST_DEPTH = 16, 8, 4
#: Neighbours on either side that are compared, besides the first document with the same prefix.
NEIGHBOURS = 2
#: Estimated similarities may fall so many standard errors below the threshold.
ERRORS = 5
#: Crowded places are compared in pairs of parts that hold about so many shingles, each document counting as some more.
PART, MORE = 1 << 18, 100
_DRAW = np.random.default_rng(7).integers(1, 1 << 32, (2, TREES * DEPTH), dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def _sets(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of each different shingle; a text of fewer words is one shingle."""
    n, doc = np.diff(w.first), w.text_of()
    hashes, inside = w.sequences(size)
    of, hashes = doc[: len(hashes)][inside], hashes[inside]
    short = np.flatnonzero((n > 0) & (n < size))
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        more = n[short] > k
        whole[more] = mix(whole[more] * np.uint64(3) + w.hash[w.first[short[more]] + k])
    of, hashes = np.concatenate((of, short)), np.concatenate((hashes, whole))
    order = np.lexsort((hashes, of))
    of, hashes = of[order], hashes[order]
    new = np.concatenate(([True], (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])))[: len(of)]
    return of[new], hashes[new]


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """``id``, ``n`` (shingles), ``same`` (a digest of the whole set) and ``signature`` of ``id`` and ``text``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hold()
        for batch in batches:
            for part in slices(batch):
                of, hashes = _sets(words_of(one_array(part["text"]), lower=True), size)
                n = np.bincount(of, minlength=len(part))
                full = np.flatnonzero(n)
                first = (np.cumsum(n) - n)[full]
                digest, signature = np.zeros((len(part), 2), np.uint64), np.zeros((len(part), TREES * DEPTH), np.uint16)
                if len(full):
                    digest[full, 0], digest[full, 1] = np.add.reduceat(mix(hashes), first), np.add.reduceat(mix(~hashes), first)
                    low = (hashes >> np.uint64(32)).astype(np.uint32)
                    for k, (a, b) in enumerate(_DRAW.T):
                        least = np.minimum.reduceat((low ^ b) * a, first)
                        signature[full, k] = mix(least.astype(np.uint64)).astype(np.uint16)
                yield pa.record_batch({"id": part["id"], "n": pa.array(n), "same": pa.array([x.tobytes() for x in digest], pa.binary()),
                                       "signature": pa.array([x.tobytes() for x in signature], pa.binary())})

    return docs.select("id", "text").mapInArrow(sign, "id long, n long, same binary, signature binary")


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs from rows sorted by tree, signature part and identifier."""
    width = 2 * DEPTH
    last_ids, last_keys = np.zeros(0, np.int64), np.zeros((0, width + 1), np.uint8)
    head_id, head_key = None, None
    for batch in batches:
        if not len(batch):
            continue
        keys = np.frombuffer(b"".join(batch["key"].to_pylist()), np.uint8).reshape(len(batch), width + 1)
        ids = np.concatenate((last_ids, batch["id"].to_numpy()))
        keys, old = np.concatenate((last_keys, keys)), len(last_ids)
        region = keys[:, : 1 + 2 * LEAST_DEPTH]
        pairs = []
        for lag in range(1, NEIGHBOURS + 1):
            at = np.flatnonzero((region[lag:] == region[:-lag]).all(axis=1)) + lag
            at = at[at >= old]
            pairs.append((ids[at], ids[at - lag]))
        start = np.concatenate(([True], (region[1:] != region[:-1]).any(axis=1)))
        heads = np.maximum.accumulate(np.where(start, np.arange(len(ids)), 0))
        head_ids = ids[heads]
        if head_key is not None and (region[0] == head_key).all():
            head_ids[heads == 0] = head_id
        pairs.append((ids[old:], head_ids[old:]))
        head_id, head_key = head_ids[-1], region[-1].copy()
        last_ids, last_keys = ids[-NEIGHBOURS:], keys[-NEIGHBOURS:]
        x, y = (np.concatenate(p) for p in zip(*pairs))
        found = np.unique(np.column_stack((np.minimum(x, y), np.maximum(x, y)))[x != y], axis=0)
        yield pa.record_batch({"a": pa.array(found[:, 0]), "b": pa.array(found[:, 1])})


def _linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose full sets are similar enough."""
    both = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").join(texts.select(F.col("id").alias("a"), "text"), "a")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = [_sets(words_of(one_array(part[c]), lower=True), size) for c in ("text", "text_b")]
                total = sum(np.bincount(of, minlength=len(part)) for of, _ in sets)
                of, hashes = (np.concatenate(x) for x in zip(*sets))
                order = np.lexsort((hashes, of))
                of, hashes = of[order], hashes[order]
                shared = np.bincount(of[1:][(of[1:] == of[:-1]) & (hashes[1:] == hashes[:-1])], minlength=len(part))
                ok = pa.array(100 * shared >= percent * (total - shared))
                yield pa.record_batch({"a": part["a"].filter(ok), "b": part["b"].filter(ok)})

    return both.select("a", "b", "text", "text_b").mapInArrow(confirm, "a long, b long")


def _all_links(places: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect what is similar enough within each region of ``places``.

    ``places`` has ``id``, ``n`` (shingles), ``region`` and ``of``, the component so far.  Regions that
    neighbours cover or that lie in one component have nothing to add.
    """
    crowded = places.groupBy("region").agg(F.count("id").alias("ids"), F.bit_xor(F.xxhash64("id")).alias("digest"), F.min("of").alias("low"), F.max("of").alias("high"),
                                           F.ceil(F.sum(F.col("n") + MORE) / PART).alias("parts")).where((F.col("ids") > NEIGHBOURS + 1) & (F.col("low") != F.col("high")))
    # Trees often agree on who is together: one of them is enough.
    crowded = crowded.groupBy("ids", "digest").agg(F.min(F.struct("region", "parts")).alias("one")).select("one.*")
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda x: (x != F.col("part")) | (F.col("parts") == 1))
    met = places.join(crowded, "region").withColumn("part", part).withColumn("other", F.explode(others))
    blocks = met.select("id", "of", "region", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y")).join(texts, "id")

    def link(block: pa.Table) -> pa.Table:
        sets, rows = [], 0
        for some in slices(block):
            of, hashes = _sets(words_of(one_array(some["text"]), lower=True), size)
            sets.append((of + rows, hashes))
            rows += len(some)
        of, hashes = (np.concatenate(x) for x in zip(*sets))
        number = np.unique(hashes, return_inverse=True)[1]
        n, ids = np.bincount(of, minlength=rows), block["id"].to_numpy()
        end, group = np.cumsum(n), np.unique(block["of"].to_numpy(), return_inverse=True)[1]
        own, links = np.zeros(len(number), bool), []
        for k in np.flatnonzero(group != np.bincount(group).argmax()):  # of two components, one is not the largest
            mine = number[end[k] - n[k] : end[k]]
            own[mine] = True
            shared = np.bincount(of[own[number]], minlength=rows)
            own[mine] = False
            for m in np.flatnonzero((100 * shared >= percent * (n + n[k] - shared)) & (group != group[k])):
                if group[m] != group[k]:
                    links.append((ids[k], ids[m]))
                    group[group == group[m]] = group[k]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return blocks.groupBy("region", "x", "y").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its shingle count and its component of linked documents.

    Documents are linked if the Jaccard similarity of their sets of ``shingle`` lower-cased
    words (A-Z only) is at least ``percent`` / 100.  Columns: ``id_col``, ``n_shingles``,
    ``component_id`` (the smallest identifier that links reach, itself included) and ``kept``
    (whether that is its own).  Texts of fewer words count as one shingle; null and empty
    texts have none and link with nothing.  Identifiers are whole numbers that should be
    unique: rows that repeat one count as one document.  Rows without identifier are not linked by search.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = _signatures(rows, shingle).checkpoint()
    # Equal sets are one node, named after their first document.
    nodes = signed.where("n > 0").groupBy("same").agg(F.min(F.struct("id", "signature", "n")).alias("first")).select("same", "first.*").where("id is not null").checkpoint()

    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    branches = nodes.select("id", "n", "signature", tree.alias("tree"))
    key = F.concat(F.unhex(F.lpad(F.hex("tree"), 2, "0")), F.substring("signature", F.col("tree") * (2 * DEPTH) + 1, F.lit(2 * DEPTH)))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    forest = branches.select("id", key.alias("key")).repartitionByRange(partitions, "key", "id").sortWithinPartitions("key", "id")
    pairs = forest.mapInArrow(_neighbours, "a long, b long").distinct()
    side = lambda c: nodes.select(F.col("id").alias(c), F.col("signature").alias(f"signature_{c}"))
    least = percent / 100 - ERRORS * math.sqrt(percent / 100 * (1 - percent / 100) / (TREES * DEPTH))

    @F.pandas_udf("float")
    def likeness(a, b):
        x, y = (np.frombuffer(b"".join(s), np.uint16).reshape(len(s), -1) for s in (a, b))
        return (a.str.len() * 0 + (x == y).mean(axis=1)).astype("float32")

    pairs = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", likeness("signature_a", "signature_b").alias("like")).where(F.col("like") >= least).checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = rows.join(wanted, "id", "left_semi").checkpoint()

    # First one pair for each document, then a few for each component, then all that could still connect any.
    sure = F.struct(F.least("like", F.lit((1 + percent / 100) / 2)), -F.col("a"))
    chosen = pairs.groupBy("b").agg(F.max_by("a", sure).alias("a"))
    links = _linked(chosen.select("a", "b"), texts, shingle, percent)
    for few in (4, None):
        found = components(links)
        label = lambda c: found.select(F.col("node").alias(c), F.col("component").alias(f"of_{c}"))
        open_pairs = pairs.join(label("a"), "a", "left").join(label("b"), "b", "left").withColumns({"of_a": F.coalesce("of_a", "a"), "of_b": F.coalesce("of_b", "b")}).where("of_a <> of_b")
        if few:
            place = F.row_number().over(Window.partitionBy(F.greatest("of_a", "of_b")).orderBy(F.desc("like"), "a", "b"))
            open_pairs = open_pairs.withColumn("place", place).where(F.col("place") <= few)
        known = found.select(F.col("component").alias("a"), F.col("node").alias("b"))
        links = known.unionByName(_linked(open_pairs.select("a", "b"), texts, shingle, percent))
    found = components(links)
    places = branches.select("id", "n", F.substring(key, 1, 1 + 2 * LEAST_DEPTH).alias("region")).join(found.select(F.col("node").alias("id"), "component"), "id", "left")
    more = _all_links(places.withColumn("of", F.coalesce("component", "id")), rows, shingle, percent)
    found = components(found.select(F.col("component").alias("a"), F.col("node").alias("b")).unionByName(more))
    sets = nodes.select("same", "id").join(found, F.col("id") == F.col("node"), "left").select("same", F.coalesce("component", "id").alias("component"))
    placed = signed.select("id", "n", F.when(F.col("n") > 0, F.col("same")).alias("same")).join(sets, "same", "left")
    component = F.coalesce("component", "id")
    return placed.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def drop_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the first document of each component, all columns unchanged; rows without identifier stay."""
    gone = near_duplicates(docs, shingle, percent, id_col, text_col).where("not kept").select(id_col).distinct()
    return docs.join(gone, id_col, "left_anti")
