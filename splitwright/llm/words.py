"""Words and word sequences of many texts at once, as NumPy arrays.

A word is a run of UTF-8 bytes other than space, tab, line feed, vertical tab, form feed
and carriage return.  Words are known by 64-bit hashes of their bytes; sequences of words
by 64-bit hashes of those.  All functions work on one Arrow batch of texts.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about so many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 21
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Longer words are hashed by BLAKE2 one by one: they are few.
LONG = 64
#: The first k bytes of eight.
_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


_held: dict[str, object] = {}


def hold(key: str | None = None, make: Callable[[], object] | None = None) -> object:
    """What an operator keeps in a worker process from task to task, made when it isn't there.

    A process serves many operators in turn, so it keeps one such thing at a time: whatever is asked for
    next, or nothing (``key`` None), takes the place of what is there, and its memory goes back to the system.
    """
    if key not in _held:
        if _held:
            _held.clear()
            gc.collect()
            pa.system_memory_pool().release_unused()
        pa.default_memory_pool().release_unused()
        if key is not None:
            _held[key] = make()
    return _held.get(key)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that any part of them serves as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lower_case(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z as a-z."""
    return _LOWER[data]


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte runs ``start`` to ``end``, eight bytes at a time."""
    size = end - start
    eight = np.ndarray(len(data) + 1, "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,))
    found, at = mix(size.astype(np.uint64)), np.arange(len(size))
    for k in range(0, LONG, 8):
        at = at[size[at] > k]
        found[at] = mix(found[at] ^ (eight[start[at] + k] & _BYTES[np.minimum(size[at] - k, 8)]))
    for k in at[size[at] > LONG].tolist():
        found[k] = int.from_bytes(blake2b(data[start[k] : end[k]], digest_size=8).digest(), "little")
    return found


@dataclass
class Words:
    """The words of some texts in order; ``first[i]`` to ``first[i + 1]`` are those of text i."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def sequences(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``n`` words from each word on, and where they end inside one text."""
        size = max(0, len(self.hash) - n + 1)
        total = np.zeros(size, np.uint64)
        for k in range(n):
            total *= np.uint64(0xD6E8FEB86659FD93)
            total += self.hash[k : k + size]
        last = np.repeat(self.first[1:], np.diff(self.first))[:size]
        return mix(total), np.arange(size) + n <= last


def words_of(texts: pa.Array, lower: bool = False, apart: np.ndarray = _SPACE) -> Words:
    """The words of ``texts``; null has none.  ``lower`` takes A-Z as a-z; ``apart`` marks the bytes between words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    at = at - at[0]
    n = len(data)
    word = np.zeros(n + 2, bool)
    word[1:-1] = ~apart[data]
    fresh = np.zeros(n + 1, bool)
    fresh[at] = True
    start = np.flatnonzero(word[1:-1] & (~word[:-2] | fresh[:-1]))
    end = np.flatnonzero(word[1:-1] & (~word[2:] | fresh[1:])) + 1
    return Words(data, start, end, hash_words(lower_case(data) if lower else data, start, end), np.searchsorted(start, at))


def slices(batch: pa.RecordBatch | pa.Table, column: str = "text") -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch between rows, so that each part holds about ``SLICE_BYTES`` of text."""
    if not len(batch):
        return
    size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.unique(np.searchsorted(size, np.arange(SLICE_BYTES, size[-1], SLICE_BYTES)) + 1) if size[-1] > SLICE_BYTES else np.zeros(0, int)
    edges = [0, *(int(c) for c in cuts if c < len(batch)), len(batch)]
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a)


def one_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column of a table or batch as one array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
