"""Removal of word passages that already occur in an earlier document.

A passage of ``LENGTH`` words repeats if an earlier document holds it too.  Hashing every
position of the corpus would be too much to shuffle, so only short sequences at the
positions of a difference cover are: 1, 2 and 4 modulo 7 are such that for any two places
of a passage some shift below 7 puts both on the cover.  Two copies of a passage therefore
share an aligned anchor of ``LENGTH`` - 6 words, wherever they stand.  Passages around
anchors of more than one document are then compared in full length.

Documents are dealt into groups by identifier, and hashes into buckets.  What travels is
one row for each group and bucket, with sorted hashes, each once: a passage in a third of
all documents counts once for each group, and no pairs of documents are made.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from splitwright.llm import hash_sets
from splitwright.llm.hash_sets import hashes_of, member, numbers, packs_of, replaced, shared
from splitwright.llm.words import hold, one_array, slices, words_of

LENGTH = 13
PERIOD, COVER = 7, (1, 2, 4)
#: Bytes of text in a group of documents: what one task holds at a time.
GROUP_BYTES = 8 << 20
#: Stands for a missing identifier: no document comes before it.
_NOWHERE = -(1 << 63)


def _least(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each hash once, sorted, with its smallest identifier and whether it has another one."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))[: len(hashes)])
    last = np.concatenate((first[1:], [len(hashes)])).astype(int)[: len(first)] - 1
    return hashes[first], ids[first], ids[first] != ids[last]


def _texts(table: pa.Table) -> Iterator[tuple]:
    """Slices of a group's documents with their words and, for each word, its document."""
    for part in slices(table):
        w, ids = words_of(one_array(part["text"])), pc.fill_null(one_array(part["id"]), _NOWHERE).to_numpy(zero_copy_only=False)
        yield part, w, ids, np.repeat(ids, np.diff(w.first))


def _anchors(w) -> tuple[np.ndarray, np.ndarray]:
    """Positions on the cover where an anchor fits into its document, and their hashes.

    Hashes are even: the lowest bit says later whether two documents of a group have one.
    """
    hashes, inside = w.sequences(LENGTH - PERIOD + 1)
    place = np.arange(len(hashes)) - np.repeat(w.first[:-1], np.diff(w.first))[: len(hashes)]
    at = np.flatnonzero(inside & np.isin(place % PERIOD, COVER))
    return at, hashes[at] & ~np.uint64(1)


def _summary(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Results of ``_least`` for slices of a group as one: the flag goes into the hash."""
    hashes = [x for h, _, more in parts for x in (h, h[more])]
    ids = [x for _, i, more in parts for x in (i, i[more] + 1)]  # i + 1 stands for any other document
    h, i, more = _least(np.concatenate(hashes), np.concatenate(ids)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool))
    return h | more.astype(np.uint64), i


def _earliest(packs: pa.Table) -> pa.Table:
    """For each group's passages, the first document that has them, if that matters there."""
    lists = list(zip(hashes_of(packs), [numbers(b.as_py()) for b in packs["ids"]]))
    least_h, least_i, _ = _least(np.concatenate([h for h, _ in lists]) & ~np.uint64(1), np.concatenate([i for _, i in lists]))
    found = []
    for h, i in lists:
        plain = h & ~np.uint64(1)
        least = least_i[np.searchsorted(least_h, plain)]
        needed = (least < i) | (h != plain)
        found.append((plain[needed], least[needed]))
    return replaced(packs, found)


def _passages(w, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the passages around shared anchors, and their hashes."""
    hashes, inside = w.sequences(LENGTH)
    at, anchor = _anchors(w)
    hit = at[member(anchor, known)]
    near = np.zeros(len(w.hash) + 1, np.int32)
    near[: len(w.hash)] = np.bincount(np.maximum(hit - PERIOD + 1, 0), minlength=len(w.hash))
    near[1:] -= np.bincount(hit, minlength=len(w.hash)).astype(np.int32)
    at = np.flatnonzero(inside & (np.cumsum(near)[: len(hashes)] > 0))
    return at, hashes[at] & ~np.uint64(1)


def _cut(part: pa.Table, w, gone: np.ndarray) -> tuple[list, list]:
    """The texts of a slice without the words marked in ``gone``, and the hash of what stays."""
    texts, sums = [], []
    for k, text in enumerate(part["text"]):
        a, b = w.first[k], w.first[k + 1]
        text = text.as_py()
        words, lost = (text or "").encode().split(), gone[a:b]
        if lost.any():
            words = [x for x, y in zip(words, lost.tolist()) if not y]
            edge = np.flatnonzero(np.diff(np.concatenate(([True], lost, [True])).astype(np.int8)))
            runs = zip(edge[::2].tolist(), edge[1::2].tolist())
            text = b"".join(w.data[w.start[a + x] : w.start[a + y] if a + y < b else w.end[b - 1]].tobytes() for x, y in runs).decode()
        texts.append(text)
        sums.append(hashlib.sha256(b" ".join(words)).hexdigest())
    return texts, sums


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut, and ``n_words``, ``n_removed``, ``kept_sha256`` added.

    Every word covered by a passage of 13 words that also starts in a document with a
    smaller identifier goes; passages are judged on the input, and those within one document
    don't count.  Texts keep their own spacing between words that stay, and texts that lose
    nothing stay as they are (null stays null, with no words).  ``kept_sha256`` is of the kept words
    joined by one space.  Identifiers are whole numbers; rows that repeat an identifier count
    as one document, and rows without one keep their text and take no part.  Input columns
    with the names of added ones are replaced.
    """
    added = ["n_words", "n_removed", "kept_sha256"]
    rest = [c for c in docs.columns if c not in (id_col, text_col, *added)]
    size = docs.select(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // GROUP_BYTES))
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), parts // 4)
    rows = docs.select(
        F.pmod(F.xxhash64(F.col(id_col), F.lit("part")), F.lit(parts)).cast("int").alias("part"), F.col(id_col).cast("long").alias("id"),
        F.col(text_col).cast("string").alias("text"), F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in rest]).alias("rest"))

    def anchors(key: tuple, table: pa.Table) -> pa.Table:
        hold()
        found = []
        for _, w, _, doc in _texts(table.filter(pc.is_valid(table["id"]))):
            at, h = _anchors(w)
            found.append(_least(h, doc[at]))
        return packs_of(key[0].as_py(), _summary(found)[0], None, buckets)

    def passages(key: tuple, table: pa.Table, packs: pa.Table) -> pa.Table:
        known, found = np.sort(np.concatenate([np.zeros(0, np.uint64), *hashes_of(packs)])), []
        for _, w, _, doc in _texts(table.filter(pc.is_valid(table["id"]))) if len(known) else ():
            at, h = _passages(w, known)
            found.append(_least(h, doc[at]))
        return packs_of(key[0].as_py() or 0, *_summary(found), buckets)

    def cut(key: tuple, table: pa.Table, packs: pa.Table) -> pa.Table:
        known = np.concatenate([np.zeros(0, np.uint64), *hashes_of(packs)])
        first = np.concatenate([np.zeros(0, np.int64), *[numbers(b.as_py()) for b in packs["ids"]]])
        order, out = np.argsort(known), []
        known, first = known[order], first[order]
        for part, w, _, doc in _texts(table):
            hashes, inside = w.sequences(LENGTH)
            hashes = hashes & ~np.uint64(1)
            at = member(hashes, known)
            at = at[inside[at]]
            at = at[first[np.searchsorted(known, hashes[at])] < doc[at]]
            cover = np.zeros(len(w.hash) + 1, np.int32)
            cover[at] = 1
            cover[at + LENGTH] -= 1
            gone = np.cumsum(cover)[: len(w.hash)] > 0
            lost = np.concatenate(([0], np.cumsum(gone)))
            texts, sums = _cut(part, w, gone)
            out.append(pa.table({"id": part["id"], "text": pa.array(texts, pa.string()), "rest": part["rest"],
                                 "n_words": np.diff(w.first), "n_removed": lost[w.first[1:]] - lost[w.first[:-1]], "kept_sha256": pa.array(sums, pa.string())}))
        return pa.concat_tables(out) if out else empty

    fields = [*rows.schema.fields[1:], *[T.StructField(c, t) for c, t in zip(added, (T.LongType(), T.LongType(), T.StringType()))]]
    empty = to_arrow_schema(T.StructType(fields)).empty_table()
    groups = rows.groupBy("part")
    packs = groups.applyInArrow(anchors, hash_sets.SCHEMA).groupBy("bucket").applyInArrow(shared, hash_sets.SCHEMA)
    packs = groups.cogroup(packs.groupBy("part")).applyInArrow(passages, hash_sets.SCHEMA).groupBy("bucket").applyInArrow(_earliest, hash_sets.SCHEMA)
    done = groups.cogroup(packs.groupBy("part")).applyInArrow(cut, T.StructType(fields))
    columns = {id_col: F.col("id").cast(docs.schema[id_col].dataType), text_col: F.col("text")} | {c: F.col(f"rest.`{c}`") for c in rest}
    return done.select(*[columns[c].alias(c) for c in docs.columns if c in columns], *[F.col(c) for c in added])
