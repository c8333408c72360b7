"""Packing tokenised documents into training sequences as a cutting-stock problem.

Documents longer than a sequence are cut into full pieces and a rest.  The histogram of
piece lengths, in classes, is all that is needed to plan: column generation solves the
linear program over packing patterns, with an unbounded knapsack that prices new ones.
Patterns are rounded down to whole sequences, the few pieces left over are packed largest
first, and every piece finds its place from its rank within its length class.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from splitwright.llm.words import hold, one_array, slices
from splitwright.sources.storage import ensure_checkpoint_dir

#: Length classes of a sequence.  A piece counts as long as its class allows.
CLASSES = 256
#: The plan may use so much more than the linear program's lower bound.
GAP = 1e-3
#: Parts in which a length class is ranked: one length may belong to a third of all pieces.
RANK_PARTS = 256
#: Words whose ids a worker remembers, about 200 bytes each; at the limit it starts anew.
REMEMBERED = 600_000
#: New words that are tokenised as one text, which bounds what the tokenizer needs for it.
TOGETHER = 5_000


class _Ids(dict):
    """Ids of space-separated words as bytes.  The tokenizer's own rules never join words."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        self.last = np.array([n.endswith("</w>") for n in names])  # tokens that end a word

    @staticmethod
    def parts(word: str) -> tuple[str, str]:
        """The letters of a word as the tokenizer reads them, in lower case, and a mark after them.

        The first is empty if the word is anything else.
        """
        mark = word[-1] if len(word) > 1 and word[-1] in ".,!?|" else ""
        letters = word[:-1] if mark else word
        lower = letters.lower()  # İ gives a combining dot, which belongs with the mark
        return (lower, mark) if lower.isalpha() and "Σ" not in letters else ("", "")

    def learn(self, words: set[str]) -> None:
        """Ids of many new words at once: ``TOGETHER`` as one text, cut after the tokens that end a word."""
        every = sorted({self.parts(w)[0] for w in words if w not in self}.difference(self, [""]))
        for at in range(0, len(every), TOGETHER):
            new = every[at : at + TOGETHER]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(new):  # else each word is looked up on its own
                self.update(zip(new, (ids[a:b].tobytes() for a, b in zip([0, *ends.tolist()], ends.tolist()))))

    def __missing__(self, word: str) -> bytes:
        letters, mark = self.parts(word)
        if letters and letters + mark != word or letters and mark:
            found = self[letters] + (self[mark] if mark else b"")
        else:
            found = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = found
        return found


def cut_into_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int, id_col: str = "doc_id", text_col: str = "text",
                    remembered: int = REMEMBERED) -> DataFrame:
    """The pieces of every document: ``id_col``, ``start``, ``length``, ``ids_crc32`` and ``doc_tokens``.

    ``tokenizer`` is the JSON of a tokenizer that lowers case and splits at white space.  Each document ends in
    ``end_id``; a null or empty text has that id alone.
    """
    rows = docs.select(F.struct(F.col(id_col).alias("id")).alias("row"), F.col(text_col).alias("text"))
    name = f"ids {hashlib.sha256(tokenizer.encode()).hexdigest()}"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = hold(name, lambda: _Ids(Tokenizer.from_str(tokenizer)))
        end, size = int(end_id).to_bytes(4, "little"), 4 * length
        for batch in batches:
            for part in slices(batch):
                found = []
                if len(known) > remembered:
                    known.clear()
                words = [(t or "").replace("\n", " ").split(" ") for t in one_array(part["text"]).to_pylist()]
                known.learn(set().union(*words))
                for k, own in enumerate(words):
                    ids = b"".join(map(known.__getitem__, own)) + end
                    found += [(k, at // 4, len(p := ids[at : at + size]) // 4, zlib.crc32(p), len(ids) // 4) for at in range(0, len(ids), size)]
                of, *values = zip(*found)
                yield pa.record_batch([part["row"].take(pa.array(of)), *[pa.array(v, pa.int64()) for v in values]], ["row", "start", "length", "ids_crc32", "doc_tokens"])

    found = rows.mapInArrow(cut, f"row {rows.schema['row'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long")
    return found.select(F.col("row.id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens")


def _best_pattern(sizes: np.ndarray, value: np.ndarray, room: int) -> np.ndarray:
    """Unbounded knapsack: how many of each class make the most valuable sequence."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for w in range(1, room + 1):
        fit = int(np.searchsorted(sizes, w, side="right"))
        best[w] = best[w - 1]
        if fit:
            total = best[w - sizes[:fit]] + value[:fit]
            k = int(total.argmax())
            if total[k] > best[w] + 1e-12:
                best[w], last[w] = total[k], k
    pattern, w = np.zeros(len(sizes)), room
    while w > 0:
        if last[w] < 0:
            w -= 1
        else:
            pattern[last[w]] += 1
            w -= sizes[last[w]]
    return pattern


def plan_patterns(counts: dict[int, int], room: int = CLASSES) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces of each size) and how many sequences use each, for ``counts`` of sizes 1 to ``room``.

    Together they hold all pieces; the number of sequences is near the least possible.
    """
    sizes = np.array(sorted(k for k, n in counts.items() if n))
    if not len(sizes):
        return []
    need = np.array([counts[k] for k in sizes], float)
    patterns = np.diag(room // sizes).astype(float)  # a column for each pattern in use
    inverse, used = np.diag(1 / np.diag(patterns)), need / np.diag(patterns)
    for _ in range(20 * room):
        price = inverse.sum(axis=0)  # what one more piece of each class costs
        new = _best_pattern(sizes, np.maximum(price, 0), room)
        worth = price @ new
        if worth <= 1 + GAP:
            break
        step = inverse @ new
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        used -= ratio[out] * step
        used[out] = ratio[out]
        patterns[:, out] = new
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    plan, left = [], need.astype(np.int64)
    for pattern, times in zip(patterns.T.astype(np.int64), np.floor(np.maximum(used, 0) + 1e-6).astype(np.int64)):
        held = pattern > 0
        times = min(int(times), int((left[held] // pattern[held]).min()))
        if times:
            plan.append((pattern, times))
            left -= times * pattern
    while left.any():  # a few for each pattern remain
        pattern, space = np.zeros_like(left), room
        for k in np.flatnonzero(left)[::-1]:
            pattern[k] = min(left[k], space // sizes[k])
            space -= pattern[k] * sizes[k]
        held = pattern > 0
        times = int((left[held] // pattern[held]).min())
        plan.append((pattern, times))
        left -= times * pattern
    return [({int(sizes[k]): int(p[k]) for k in np.flatnonzero(p)}, n) for p, n in plan]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, id_col: str = "doc_id", text_col: str = "text",
                   remembered: int = REMEMBERED) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and its ``offset`` there.

    Columns: those of ``cut_into_pieces`` and the two.  Sequences are numbered from 0 and filled
    from offset 0 without gaps, up to ``length`` ids.  An empty table gives an empty result;
    rows that repeat an identifier are packed like any others.  ``remembered`` words at most have their
    ids kept by each worker: fewer take less memory and more time.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    width = -(-length // CLASSES)
    pieces = cut_into_pieces(docs, tokenizer, end_id, length, id_col, text_col, remembered)
    order = [id_col, "start", "ids_crc32"]
    pieces = pieces.withColumns({"size": F.ceil(F.col("length") / width).cast("int"), "rank_part": F.pmod(F.xxhash64(*order), F.lit(RANK_PARTS)).cast("int")}).checkpoint()
    parts = pieces.groupBy("size", "rank_part").count().collect()  # at most CLASSES * RANK_PARTS rows
    counts, before = {}, []
    for r in sorted(parts):
        before.append((r["size"], r["rank_part"], counts.get(r["size"], 0)))
        counts[r["size"]] = counts.get(r["size"], 0) + r["count"]
    places, sequence, taken = [], 0, dict.fromkeys(counts, 0)
    for pattern, times in plan_patterns(counts, -(-length // width)):
        for size, each in pattern.items():
            places.append((size, taken[size], taken[size] + times * each, each, sequence))
            taken[size] += times * each
        sequence += times
    before = spark.createDataFrame(before, "size int, rank_part int, ranked_before long")
    places = spark.createDataFrame(places, "size int, low long, high long, each long, first_sequence long")
    number = F.row_number().over(Window.partitionBy("size", "rank_part").orderBy(*order)) - 1
    ranked = pieces.withColumn("number", number).join(F.broadcast(before), ["size", "rank_part"]).withColumn("rank", F.col("number") + F.col("ranked_before"))
    placed = ranked.join(F.broadcast(places), "size").where("rank >= low and rank < high").withColumn("sequence_id", F.expr("first_sequence + (rank - low) div each"))
    upto = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.select(id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", (F.sum("length").over(upto) - F.col("length")).alias("offset"))
