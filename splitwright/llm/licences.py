"""Licence notices in documents, by MinHash bands over overlapping text windows.

A notice of m shingles lies whole in one of the windows of 2s shingles that start every s
shingles, s being the power of two from m on.  Windows and notices meet if they agree in any
of the bands; their number follows from the least possible similarity, so that a notice is
missed with a probability of at most ``MISS``.  What is retrieved is then verified exactly: the
window must contain ``CONTAINED`` of the notice's shingles.  A notice of fewer than ``SHINGLE``
words is one shingle of its own length.  Where found notices overlap, the one stays that explains
most: the most shingles that are there, less those that are missing.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitwright.llm.licence_notices import NOTICES
from splitwright.llm.words import hold, one_array, slices, words_of

SHINGLE, CONTAINED, MISS = 5, 0.8, 1e-6
#: Punctuation stands between words: letters, digits and bytes of other scripts make them.
_APART = np.ones(256, bool)
_APART[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _band(hashes: np.ndarray, k: int) -> np.ndarray:
    """The k-th order of shingles: the least one in a window is its value in band k."""
    x = (hashes.astype(np.uint32) ^ np.uint32(k * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
    return (x ^ (x >> np.uint32(15))) * np.uint32(0xC2B2AE35)


def _characters(data: np.ndarray) -> int:
    """Characters in bytes of UTF-8: all but continuation bytes begin one."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


class _Finder:
    def __init__(self, notices: dict[str, list[str]]):
        self.notices, self.classes = [], defaultdict(list)
        for name, texts in sorted(notices.items()):
            for text in texts:
                words = words_of(pa.array([text]), lower=True, apart=_APART)
                size = min(SHINGLE, len(words.hash))
                if not size:
                    raise ValueError(f"a notice of {name} has no word to look for: {text!r}")
                found, place, times = np.unique(words.sequences(size)[0], return_index=True, return_counts=True)
                self.classes[size, 1 << (len(found) - 1).bit_length()].append(len(self.notices))
                self.notices.append((name, found, np.where(times == 1, place, -1)))
        self.sizes = sorted({size for size, _ in self.classes})

    def bands(self, size: int, s: int) -> int:
        """Bands that make a window with a notice of this class collide with it almost surely."""
        if s == 1:  # a single shingle is looked for itself
            return 1
        m = min(len(self.notices[t][1]) for t in self.classes[size, s])
        alike = math.ceil(CONTAINED * m) / (2 * s + m - math.ceil(CONTAINED * m))
        return 1 if alike >= 1 else math.ceil(math.log(MISS) / math.log(1 - alike))

    def windows(self, hashes: np.ndarray, size: int) -> set[tuple[int, int]]:
        """Candidates among notices with shingles of ``size`` words: a notice, and the shingle where a window starts."""
        found = set()
        if not len(hashes):
            return found
        classes = sorted((s, self.bands(size, s), members) for (n, s), members in self.classes.items() if n == size)
        for k in range(max(bands for _, bands, _ in classes)):
            block, width = _band(hashes, k), 1
            for s, bands, members in classes:
                if s > width:
                    block, width = np.minimum.reduceat(block, np.arange(0, len(block), s // width)), s
                if k < bands:
                    window = np.minimum(block, np.append(block[1:], block[-1])) if s > 1 else block
                    for t in members:
                        found.update((t, int(w) * s) for w in np.flatnonzero(window == _band(self.notices[t][1], k).min()))
        return found

    def find(self, texts: pa.Array) -> list[tuple[int, str, float, int, int]]:
        """Text number, licence, contained share, and the span in characters."""
        w = words_of(texts, lower=True, apart=_APART)
        doc, best = w.text_of(), {}
        for size in self.sizes:
            hashes, inside = w.sequences(size)
            for t, at in self.windows(hashes, size):
                _, notice, place = self.notices[t]
                near = np.arange(at, min(at + (2 << (len(notice) - 1).bit_length()), len(hashes)))
                hit = near[inside[near] & np.isin(hashes[near], notice)]
                for d in np.unique(doc[hit]):  # a window may reach into the next text
                    own = hit[doc[hit] == d]
                    # Where the notice goes back, another copy begins; one in another order is taken as a whole.
                    order = place[np.searchsorted(notice, hashes[own])]
                    once = np.flatnonzero(order >= 0)  # shingles that the notice repeats don't tell
                    back = once[1:][np.diff(order[once]) <= 0]
                    copies = [x for x in np.split(own, back) if len(x) / len(notice) >= CONTAINED]
                    for copy in copies or [own]:
                        share = len(np.unique(hashes[copy])) / len(notice)
                        if share >= CONTAINED:
                            a, b = int(copy[0]), int(copy[-1]) + size
                            best[int(d), t, a] = max(best.get((int(d), t, a), (0, 0.0, 0)), (round((2 * share - 1) * len(notice)), share, b))
        found, taken = [], defaultdict(list)
        for (d, t, a), (_, share, b) in sorted(best.items(), key=lambda x: (-x[1][0], -x[1][1], x[0])):
            spans = taken[d]
            k = bisect(spans, (a, b))
            if (k == 0 or spans[k - 1][1] <= a) and (k == len(spans) or b <= spans[k][0]):
                spans.insert(k, (a, b))
                first, start, end = w.start[w.first[d]], w.start[a], w.end[b - 1]
                lead, size = self._lead(texts[d].as_py()) + _characters(w.data[first:start]), _characters(w.data[start:end])
                found.append((d, self.notices[t][0], share, lead, lead + size))
        return found

    @staticmethod
    def _lead(text: str) -> int:
        """Characters before the first word."""
        return next((k for k, c in enumerate(text) if ord(c) > 127 or not _APART[ord(c)]), 0)


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """Every licence notice in every whole text: ``id_col``, ``licence``, ``contained``, ``start`` and ``end``.

    ``contained`` is the share of the notice's five-word shingles that are there (0.8 or more), case and
    punctuation aside; where notices overlap, the one that explains most is reported.  ``start`` and ``end``
    are characters of the text, counted from 0.  Null and empty texts have none.  Notices of fewer than five words are looked for as a whole; one without any word is an error.
    """
    _Finder(notices)
    rows = docs.select(F.struct(F.col(id_col).alias("id")).alias("row"), F.col(text_col).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hold()
        finder = _Finder(notices)
        for batch in batches:
            for part in slices(batch):
                found = finder.find(one_array(part["text"]))
                of, name, share, start, end = zip(*found) if found else ((),) * 5
                yield pa.record_batch({"row": part["row"].take(pa.array(of, pa.int64())), "licence": pa.array(name, pa.string()), "contained": pa.array(share, pa.float64()),
                                       "start": pa.array(start, pa.int64()), "end": pa.array(end, pa.int64())})

    found = rows.mapInArrow(scan, f"row {rows.schema['row'].dataType.simpleString()}, licence string, contained double, start long, end long")
    return found.select(F.col("row.id").alias(id_col), "licence", "contained", "start", "end")
