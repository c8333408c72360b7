"""Removal of long strings that occur elsewhere too, with a sampled suffix array.

Sorting the suffix at every byte would move hundreds of times the corpus.  A window of
``length`` bytes therefore belongs to the suffix that starts at its *anchor*, the least hashed
of the ``LEADING``-byte tokens in it.  The anchor follows from the window's bytes alone, so
equal windows have equal leading tokens; neighbouring windows mostly share one.

Suffixes are range-partitioned by leading token with sampled splitters, each range is sorted by
multikey quicksort (its second token covers all windows of the suffix), and neighbours are
compared, across range boundaries too.  Suffixes that differ in the first token hold no
repeated window, and those that are equal in both hold nothing else.  Only where a repeat
begins or ends the windows are compared one by one, and where the anchor comes twice in one
suffix: a text that goes round in a short circle repeats its windows inside it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from splitwright.llm import hash_sets
from splitwright.llm.words import hold, mix, one_array, slices
from splitwright.sources.storage import run_dir

#: Bytes of a leading token.
LEADING = 128
#: Bytes of text in a group of documents, and suffixes in a range: what one task holds at a time.
GROUP_BYTES, RANGE_ROWS = 8 << 20, 500_000
_SUFFIX = "first long, second long, text_key long, at int, windows int, circular boolean"


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two strings one after the other (or overlapping by a fixed size), from their hashes."""
    return mix(a * np.uint64(0x9E3779B97F4A7C15) ^ b)


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes (8 or more) from each byte on, by doubling."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    found, have = mix(np.ndarray(len(data) - 7, "<u8", data.tobytes(), strides=(1,)).astype(np.uint64)), 8
    while have < size:
        step = min(have, size - have)
        found, have = _joined(found[:-step], found[step:]), have + step
    return found


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each on."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = np.minimum(values[:-step], values[step:]), have + step
    return values


def _text_bytes(part: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a slice of texts, and where each begins and the last ends."""
    texts = one_array(part["text"]).fill_null("").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    return data, at - at[0]


def _suffixes(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and second token of each suffix, with its text, its first window in that, its number of windows and whether two may be equal."""
    tokens = string_hashes(data, LEADING)
    size = np.diff(at)
    whole = np.maximum(size - length + 1, 0)
    text = np.repeat(np.arange(len(size)), whole)
    window = np.arange(len(text)) - np.repeat(np.cumsum(whole) - whole, whole)
    if not len(text):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool),)
    place = at[text] + window
    first = _least(tokens, length - LEADING + 1)[place]
    new = np.concatenate(([True], (first[1:] != first[:-1]) | (text[1:] != text[:-1])))
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, len(text)))
    # A token that comes again and again, as in a run of one letter, makes long suffixes: they are cut.
    pieces = -(-count // length)
    again = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start, count = np.repeat(start, pieces) + again * length, np.minimum(np.repeat(count, pieces) - again * length, length)
    # Equal windows of one suffix share their anchor, so one window begins with it and the next still has it.
    twice = np.concatenate(([0], np.cumsum((tokens[place[:-1]] == first[:-1]) & ~new[1:])))
    covered = count + length - 1
    second, begin = mix(covered.astype(np.uint64)), place[start]
    for k in range(0, 2 * length, LEADING):
        more = np.flatnonzero(covered > k)
        second[more] = _joined(second[more], tokens[begin[more] + np.minimum(k, covered[more] - LEADING)])
    return first[start], second, text[start], window[start], count, twice[start + count - 1] > twice[start]


def _multikey_order(first: np.ndarray, second: np.ndarray, rest: tuple[np.ndarray, ...]) -> np.ndarray:
    """Sorted order: by the first token, and only among equals by the next ones."""
    order = np.argsort(first, kind="stable")
    key = first[order]
    same = np.concatenate(([False], key[1:] == key[:-1], [False]))
    equal = np.flatnonzero(same[:-1] | same[1:])
    among = order[equal]
    order[equal] = among[np.lexsort((*[r[among] for r in reversed(rest)], second[among], first[among]))]
    return order


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where any of the sorted keys changes."""
    changes = np.zeros(max(0, len(keys[0]) - 1), bool)
    for k in keys:
        changes |= k[1:] != k[:-1]
    return np.concatenate(([True], changes))[: len(keys[0])]


def _sort_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one range, the suffixes that may hold a repeated window, or might share a first token with a neighbouring range.

    ``repeated`` ones are equal to another; ``open`` ones stand for their equals where suffixes go on differently,
    or may repeat a window of their own.
    """
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    first, second, key, at = (table[c].to_numpy() for c in ("first", "second", "text_key", "at"))
    order = _multikey_order(first, second, (key, at))
    first, second = first[order], second[order]
    new, fresh = _starts(first), _starts(first, second)
    group, kind = np.cumsum(new) - 1, np.cumsum(fresh) - 1
    repeated = np.bincount(kind)[kind] > 1
    mixed = np.bincount(group[fresh])[group] > 1
    mixed |= table["circular"].to_numpy()[order] & ~repeated
    edge = (group == 0) | (group == group[-1])
    keep = np.flatnonzero(repeated | mixed | edge)
    out = table.take(pa.array(order[keep]))
    for name, values in (("leads", fresh[keep]), ("repeated", repeated[keep]), ("open", (mixed & fresh)[keep])):
        out = out.append_column(name, pa.array(values))
    yield from out.append_column("range", pa.array(np.full(len(keep), TaskContext.get().partitionId(), np.int32))).to_batches()


def _compare_suffixes(suffixes: DataFrame) -> DataFrame:
    """``text_key``, ``at``, ``windows``, ``repeated`` and ``open`` of all suffixes that may hold a repeated window."""
    spark, path = suffixes.sparkSession, run_dir(suffixes.sparkSession, "suffixes")
    suffixes.write.parquet(f"{path}/all")  # the splitters are sampled from what is written
    suffixes = spark.read.parquet(f"{path}/all")
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-suffixes.count() // RANGE_ROWS))
    ranged = suffixes.repartitionByRange(ranges, "first", "second", "text_key", "at")
    ranged.mapInArrow(_sort_range, f"{_SUFFIX}, leads boolean, repeated boolean, open boolean, range int").write.parquet(f"{path}/sorted")
    found = spark.read.parquet(f"{path}/sorted")
    tokens = F.struct("first", "second")
    ends = sorted(found.groupBy("range").agg(F.min(tokens), F.max(tokens)).collect())  # two suffixes for each range
    met = {}
    for (_, _, last), (_, head, _) in zip(ends, ends[1:]):
        if last["first"] == head["first"]:
            met.setdefault(head["first"], set()).update({head["second"]} if last == head else ())
    across = spark.createDataFrame([(k, sorted(v)) for k, v in met.items()], "first long, equal array<long>")
    found = found.join(F.broadcast(across), "first", "left")
    repeated = F.col("repeated") | F.coalesce(F.array_contains("equal", F.col("second")), F.lit(False))
    return found.select("text_key", "at", "windows", repeated.alias("repeated"), (F.col("open") | (F.col("leads") & F.col("equal").isNotNull())).alias("open")).where("repeated or open")


def _marks(keys: np.ndarray, at: np.ndarray, spans: pa.Table, reach: int) -> np.ndarray:
    """For each byte of some texts, whether it is in one of the ``spans``, which are ``reach`` bytes longer than their windows."""
    known, place = np.unique(spans["text_key"].to_numpy(), return_inverse=True)
    order = np.argsort(place, kind="stable")
    begin, windows = spans["at"].to_numpy()[order].astype(np.int64), spans["windows"].to_numpy()[order].astype(np.int64)
    bound = np.searchsorted(place[order], np.arange(len(known) + 1))
    cover = np.zeros(at[-1] + 1, np.int32)
    for k, n in zip(*(x.tolist() for x in (np.flatnonzero(np.isin(keys, known)), np.searchsorted(known, keys[np.isin(keys, known)])))):
        own = slice(bound[n], bound[n + 1])
        np.add.at(cover, at[k] + begin[own], 1)
        np.add.at(cover, at[k] + begin[own] + windows[own] + reach, -1)
    return np.cumsum(cover)[:-1] > 0


def remove_repeated_strings(docs: DataFrame, keep: list[str], length: int = 400, text_col: str = "text") -> DataFrame:
    """``keep`` columns of every row, and its text without each byte that a repeated string of ``length`` bytes covers.

    A string is repeated if it starts anywhere else, in the same text or another; strings overlap, and are judged on
    the input.  Added: ``kept`` (bytes: a cut may fall inside a character), ``n_bytes``, ``n_removed`` and ``n_spans``
    (removed runs) and ``kept_sha256``.  Null counts as empty.  Rows that repeat a text lose all of it from ``length``
    bytes on.  An empty table gives an empty result.
    """
    if length < 2 * LEADING:
        raise ValueError(f"strings of {2 * LEADING} bytes or more can be looked for")
    spark = docs.sparkSession
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(parallel, -(-(docs.select(F.sum(F.octet_length(text_col))).first()[0] or 0) // GROUP_BYTES))
    rows = docs.select(F.xxhash64(text_col, *keep).alias("text_key"), F.col(text_col).cast("string").alias("text"), F.struct(F.lit(0).alias("_"), *keep).alias("row"))

    def cut_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hold()
        for part in (s for batch in batches for s in slices(batch)):
            first, second, text, at, windows, circular = _suffixes(*_text_bytes(part), length)
            yield pa.record_batch({"first": first.view(np.int64), "second": second.view(np.int64), "text_key": part["text_key"].take(pa.array(text)), "at": at.astype(np.int32), "windows": windows.astype(np.int32), "circular": circular})

    part = F.pmod("text_key", F.lit(parts)).cast("int").alias("part")
    compared = _compare_suffixes(rows.select("text_key", "text").where(F.octet_length("text") >= length).mapInArrow(cut_suffixes, _SUFFIX)).select(part, "*")
    groups = rows.select(part, "*").groupBy("part")

    def windows_of(table: pa.Table, spans: pa.Table) -> Iterator[tuple]:
        """Slices of texts with the hashes of the windows that are in open suffixes."""
        spans = spans.filter(spans["open"])
        for some in slices(table):
            data, at = _text_bytes(some)
            place = np.flatnonzero(_marks(some["text_key"].to_numpy(), at, spans, 0)) if len(spans) and len(data) else np.zeros(0, np.int64)
            yield some, data, at, place, string_hashes(data, length)[place] & ~np.uint64(1) if len(place) else np.zeros(0, np.uint64)

    def open_windows(key: tuple, table: pa.Table, spans: pa.Table) -> pa.Table:
        found, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *[h for *_, h in windows_of(table, spans)]]), return_counts=True)
        return hash_sets.packs_of(key[0].as_py() or 0, found | (counts > 1).astype(np.uint64), None, parts)

    def cut(key: tuple, table: pa.Table, spans: pa.Table) -> pa.Table:
        known = np.sort(np.concatenate([np.zeros(0, np.uint64), *[np.frombuffer(b.as_py(), np.uint64) for b in spans["hashes"] if b.is_valid]]))
        spans, out = spans.filter(pc.is_valid(spans["at"])), []
        same = spans.filter(spans["repeated"])
        for some, data, at, place, hashes in windows_of(table, spans):
            gone = _marks(some["text_key"].to_numpy(), at, same, length - 1)
            hit = place[hash_sets.member(hashes, known)]
            cover = np.zeros(len(data) + 1, np.int32)
            cover[hit] += 1
            cover[hit + length] -= 1
            gone |= np.cumsum(cover)[:-1] > 0
            out.append(_without(some, data, at, gone))
        return pa.concat_tables(out) if out else empty

    added = [("kept", T.BinaryType()), ("n_bytes", T.LongType()), ("n_removed", T.LongType()), ("n_spans", T.LongType()), ("kept_sha256", T.StringType())]
    schema = T.StructType([rows.schema["row"], *[T.StructField(c, t) for c, t in added]])
    empty = to_arrow_schema(schema).empty_table()
    packs = groups.cogroup(compared.groupBy("part")).applyInArrow(open_windows, hash_sets.SCHEMA).groupBy("bucket").applyInArrow(hash_sets.shared, hash_sets.SCHEMA)
    verdicts = compared.unionByName(packs.select("part", "hashes"), allowMissingColumns=True)
    done = groups.cogroup(verdicts.groupBy("part")).applyInArrow(cut, schema)
    return done.select(*[F.col(f"row.`{c}`") for c in keep], *[c for c, _ in added])


def _without(part: pa.Table, data: np.ndarray, at: np.ndarray, gone: np.ndarray) -> pa.Table:
    """A slice of texts without the bytes that are ``gone``."""
    kept, spans = [], []
    for a, b in zip(at.tolist(), at[1:].tolist()):
        lost = gone[a:b]
        spans.append(int(np.count_nonzero(lost[1:] & ~lost[:-1]) + lost[0]) if b > a else 0)
        kept.append(data[a:b][~lost].tobytes() if spans[-1] else data[a:b].tobytes())
    size = np.diff(at)
    return pa.table({"row": part["row"], "kept": pa.array(kept, pa.binary()), "n_bytes": size, "n_removed": size - np.array([len(x) for x in kept], np.int64),
                     "n_spans": pa.array(spans, pa.int64()), "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string())})
