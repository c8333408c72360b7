"""Fixed phrases of a language, found by dynamic itemset counting.

Phrases are counted in steps, each over one of ``SHARDS`` shards of the documents, round and
round.  Single words are counted from the first step on.  A longer phrase is only worth
counting if it can be frequent: it starts as soon as both phrases that are one word shorter
have reached the threshold, whatever the shard, and stops after one full cycle.  So all
lengths are counted side by side, and every count is complete.

Which phrases are ready is told by a table of fixed size: for each hash slot, the step in which
a phrase there reached the threshold.  Phrases that share a slot may be counted in vain, but
never missed, and the table tells when each phrase started, so nothing is counted twice.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitwright.llm.words import Words, hold, lower_case, mix, one_array, slices, words_of
from splitwright.sources.storage import run_dir

SHARDS = 3
#: Bits of a hash that choose its slot: the table takes 16 MB, however large the corpus is.
SLOT_BITS = 24
#: Stands for the step of a slot whose phrases are not frequent.
NEVER = 250
#: Different phrases that a task gathers before it passes their counts on.
GATHERED = 500_000
#: Tasks in which a frequent phrase is first looked for, to get its words.
NAMING_TASKS = 8
#: Up to so many languages, their totals go to every task.
FEW = 100_000
_END = np.zeros(256, bool)
_END[[*b".,;:!?", *range(10, 14)]] = True
_APART = _END.copy()
_APART[[9, 32]] = True
_COUNTS = "length int, phrase long, since int, count long"


def _phrases(part: pa.RecordBatch, longest: int) -> Iterator[tuple[int, Words, np.ndarray, np.ndarray]]:
    """For lengths from 1: the words of a slice, the hash of the phrase from each word on, and whether it ends in the same piece.

    The language goes into the hash.
    """
    w = words_of(one_array(part["text"]), lower=True, apart=_APART)
    codes = one_array(part["lang"]).dictionary_encode()
    seeds = np.array([_seed(x) for x in codes.dictionary.to_pylist()], np.uint64)
    doc = w.text_of()
    hashes = mix(w.hash ^ seeds[codes.indices.to_numpy()[doc]]) if len(doc) else w.hash
    piece = np.concatenate(([0], np.cumsum(_END[w.data])))[w.start] + doc
    for length in range(1, longest + 1):
        if length > 1:
            hashes = mix(hashes[:-1] * np.uint64(3) ^ w.hash[length - 1 :])
        yield length, w, hashes, piece[: len(hashes)] == piece[length - 1 :]


def _seed(lang: str) -> int:
    return int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little")


def _look_up(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """What a table of slots, as many as a power of two, has for each phrase."""
    return table[hashes >> np.uint64(65 - len(table).bit_length())]


def _share(df: DataFrame, table: np.ndarray) -> Broadcast[bytes]:
    """A table of slots for all tasks.  Most slots are empty, so it takes little space until a worker unpacks it."""
    return df.sparkSession.sparkContext.broadcast(zlib.compress(table.tobytes(), 1))


def _count_step(shard: DataFrame, ready: np.ndarray, step: int, longest: int) -> DataFrame:
    """Counts of one step: phrases that started in ``since``, from their hash.  Length 0 counts the words of a language."""
    shared = _share(shard, ready)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hold()
        when, found, rows = np.frombuffer(zlib.decompress(shared.value), np.uint8), [], 0
        for part in (s for batch in batches for s in slices(batch)):
            before = None
            # Sharing a slot, a phrase can start before any shorter one here has: every length is looked at.
            for length, w, hashes, inside in _phrases(part, longest if step > 1 else 1):
                if length == 1:
                    since = np.ones(len(hashes), np.uint8)
                    if step <= SHARDS:
                        n = pc.value_counts(one_array(part["lang"]).take(pa.array(w.text_of())))
                        found.append(_rows(0, np.array([_seed(x) for x in n.field("values").to_pylist()], np.uint64), n.field("counts").to_numpy(), 1))
                else:
                    since = np.maximum(before[:-1], before[1:]) + np.uint8(1)
                now = inside & (since <= step) & (step < since + np.uint8(SHARDS))
                for start in np.unique(since[now]).tolist():
                    found.append(_rows(length, *np.unique(hashes[now & (since == start)], return_counts=True), start))
                    rows += len(found[-1])
                before = np.where(inside, _look_up(when, hashes), np.uint8(NEVER))
            if rows > GATHERED:
                found = [_summed(found)]
                if len(found[0]) > GATHERED // 2:
                    yield from found.pop().to_batches()
                rows = sum(map(len, found))
        if found:
            yield from _summed(found).to_batches()

    return shard.mapInArrow(count, _COUNTS)


def _rows(length: int, hashes: np.ndarray, counts: np.ndarray, since: int) -> pa.Table:
    n = len(hashes)
    return pa.table({"length": np.full(n, length, np.int32), "phrase": hashes.astype(np.uint64).view(np.int64), "since": np.full(n, since, np.int32), "count": counts.astype(np.int64)})


def _summed(tables: list[pa.Table]) -> pa.Table:
    keys = ["length", "phrase", "since"]
    return pa.concat_tables(tables).group_by(keys).aggregate([("count", "sum")]).rename_columns([*keys, "count"])


def _slots_of(phrases: DataFrame) -> np.ndarray:
    """Which slots hold any of the phrases, brought together as bitmaps of 2 MB in all."""
    slot = F.shiftrightunsigned("phrase", 64 - SLOT_BITS) + 1
    maps = phrases.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    held = np.zeros(1 << SLOT_BITS, bool)
    for bucket, bits in maps.collect():
        bits = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
        held[(bucket - 1) * len(bits) :][: len(bits)] = bits
    return held


def _named(langs: pa.Array, length: int, phrases: np.ndarray, words: list[str]) -> pa.RecordBatch:
    return pa.record_batch({"lang": langs, "length": np.full(len(langs), length, np.int32), "phrase": phrases.view(np.int64), "words": pa.array(words, pa.string())})


def _names(docs: DataFrame, frequent: np.ndarray, wanted: np.ndarray, longest: int, everywhere: bool) -> DataFrame:
    """``lang``, ``length``, ``phrase`` and ``words`` of phrases in the ``wanted`` slots, which are some of the ``frequent`` ones.

    Each phrase is looked for in about ``NAMING_TASKS`` tasks, unless ``everywhere``.
    """
    shared = _share(docs, frequent.astype(np.uint8) + wanted)
    deal = 1 if everywhere else max(1, docs.rdd.getNumPartitions() // NAMING_TASKS)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known = np.frombuffer(zlib.decompress(shared.value), np.uint8), np.zeros(0, np.uint64)
        own = np.uint64(TaskContext.get().partitionId() % deal)
        for part in (s for batch in batches for s in slices(batch)):
            langs = one_array(part["lang"]).unique()
            yield _named(langs, 0, np.array([_seed(x) for x in langs.to_pylist()], np.uint64), [""] * len(langs))
            for length, w, hashes, inside in _phrases(part, longest):
                there = _look_up(held, hashes)
                likely = inside & (there > 0)
                if length > 1:  # both shorter phrases are frequent too
                    likely &= before[:-1] & before[1:]
                at, before = np.flatnonzero(likely & (there > 1) & (hashes % np.uint64(deal) == own)), likely
                new, first = np.unique(hashes[at], return_index=True)
                fresh = ~np.isin(new, known, assume_unique=True)
                at, new, text = at[first[fresh]], new[fresh], lower_case(w.data).tobytes()
                known = np.union1d(known if len(known) < GATHERED else new[:0], new)
                words = [b" ".join(text[a:b] for a, b in zip(w.start[k : k + length].tolist(), w.end[k : k + length].tolist())).decode() for k in at.tolist()]
                yield _named(one_array(part["lang"]).take(pa.array(w.text_of()[at])), length, new, words)

    return docs.mapInArrow(name, "lang string, length int, phrase long, words string").dropDuplicates(["length", "phrase"])


def count_phrases(docs: DataFrame, least: int = 100, longest: int = 5, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Every phrase of 1 to ``longest`` words that occurs ``least`` times or more in a language.

    Columns: ``lang`` (null as ``und``), ``length``, ``words`` (lower-cased A-Z, joined by spaces) and ``count``.
    Phrases end at ``. , ; : ! ?`` and line ends; overlapping occurrences count.  One more row for each
    language has length 0, no words and the number of all its words, if that is ``least`` or more.  Null texts
    have no words, and an empty table gives an empty result.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "phrases")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    rows = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text_col}`").alias("text")).where("text <> ''")
    rows.withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(SHARDS))).write.partitionBy("shard").parquet(f"{path}/documents")
    texts = spark.read.schema("lang string, text string, shard int").parquet(f"{path}/documents")
    ready, counts, step, changed = np.full(1 << SLOT_BITS, NEVER, np.uint8), None, 0, 0
    while step < changed + SHARDS:
        step += 1
        new = _count_step(texts.where(F.col("shard") == (step - 1) % SHARDS).select("lang", "text"), ready, step, longest)
        summed = (new if counts is None else counts.unionByName(new)).groupBy("length", "phrase", "since").agg(F.sum("count").alias("count"))
        # A phrase that has seen all shards has its final count.
        counts = stored(summed.where((F.col("count") >= least) | (F.col("since") + SHARDS - 1 > step)), f"counts_{step}")
        fresh = _slots_of(counts.where((F.col("count") >= least) & F.col("length").between(1, longest - 1))) & (ready == NEVER)
        if fresh.any():
            ready = np.where(fresh, np.uint8(step), ready)
            changed = step
    frequent = counts.select("length", "phrase", "count")
    held, left, named = _slots_of(frequent), frequent, None
    # A frequent phrase is mostly found in the first shard; the others are read only for what is left.
    for k, shard in enumerate([*range(SHARDS), 0]):
        names = _names(texts.where(F.col("shard") == shard).select("lang", "text"), held, _slots_of(left), longest, k > 0)
        new = stored(names.join(left, ["length", "phrase"]), f"names_{k}")
        named = new if named is None else named.unionByName(new)
        left = left.join(new, ["length", "phrase"], "left_anti")
        if left.isEmpty():
            break
    return named.select("lang", "length", "words", "count")


def _whole(x: str | Column) -> Column:
    return (F.col(x) if isinstance(x, str) else x).cast("decimal(38,0)")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, most: int = 2000, percent: int = 100, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``most`` closely tied phrases of each language, of 2 to ``longest`` words that occur ``least`` times or more.

    A phrase is as strong as its weakest cut: 1000 times its count ``a`` times the language's words ``n``, over the
    product of the counts ``l`` and ``r`` of the two parts, rounded down; of equal cuts the first counts.  Phrases inside
    a longer one that has ``percent`` of their occurrences are left out.  Columns: ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` and ``score``; ties go to the more frequent, then to the first in byte order.
    """
    found = count_phrases(docs, least, longest, lang_col, text_col)
    totals = found.where("length = 0").select("lang", F.col("count").alias("n"))
    if totals.count() <= FEW:
        totals = F.broadcast(totals)
    part = lambda side: found.where("length > 0").select("lang", F.col("words").alias(side), F.col("count").alias(side[0]))
    phrases = found.where("length > 1").select("lang", "length", F.col("words").alias("phrase"), F.col("count").alias("a"))
    cut = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).withColumns({
        "left": F.call_function("substring_index", "phrase", F.lit(" "), F.col("cut")), "right": F.call_function("substring_index", "phrase", F.lit(" "), F.col("cut") - F.col("length"))})
    sized = cut.join(part("left"), ["lang", "left"]).join(part("right"), ["lang", "right"]).join(totals, "lang")
    score = F.call_function("div", _whole(_whole(F.lit(1000)) * _whole("a")) * _whole("n"), _whole("l") * _whole("r"))
    weakest = sized.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))

    words = F.split("phrase", " ")
    inner = [F.concat_ws(" ", F.slice(words, F.lit(i), F.lit(k))) for k in range(2, longest) for i in range(1, longest - k + 2)]
    ends = [i + k - 1 for k in range(2, longest) for i in range(1, longest - k + 2)]
    sizes = [k for k in range(2, longest) for _ in range(1, longest - k + 2)]
    held = F.filter(F.array(*[F.when((F.col("length") >= e) & (F.col("length") > k), x) for x, e, k in zip(inner, ends, sizes)]), lambda x: x.isNotNull())
    around = phrases.where("length > 2").select("lang", F.explode(held).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    free = weakest.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < percent * F.col("a")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return free.withColumn("rank", rank.cast("long")).where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
