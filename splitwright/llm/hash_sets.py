"""Sets of hashes that groups of documents compare with each other.

What travels is one row for each group and bucket of hashes, with the sorted hashes as
bytes, each once: what a third of all documents have counts once for each group.  Hashes are
even; the lowest bit says that a group has one more than once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SCHEMA = "bucket int, part int, hashes binary, ids binary"


def planes(x: np.ndarray) -> bytes:
    """Numbers byte by byte, all first bytes first: equal high bytes then compress away."""
    return np.ascontiguousarray(x.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def numbers(b: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def member(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Positions of the hashes that are in ``known``, which is sorted."""
    if not len(known) or not len(hashes):
        return np.zeros(0, np.int64)
    bits = np.uint64(64 - max(16, min(26, 4 + int(len(known)).bit_length())))
    seen = np.zeros(1 << (64 - int(bits)), bool)  # most hashes are ruled out here
    seen[known >> bits] = True
    at = np.flatnonzero(seen[hashes >> bits])
    place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
    return at[known[place] == hashes[at]]


def packs_of(part: int, hashes: np.ndarray, ids: np.ndarray | None, buckets: int) -> pa.Table:
    """Sorted hashes cut into one row for each bucket, which is the high end of the hash."""
    bucket = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    cut = [*np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))[: len(bucket)]).tolist(), len(bucket)]
    full = list(zip(cut, cut[1:]))
    return pa.table({
        "bucket": pa.array([int(bucket[a]) for a, _ in full], pa.int32()), "part": pa.array([part] * len(full), pa.int32()),
        "hashes": pa.array([hashes[a:b].tobytes() for a, b in full], pa.binary()),
        "ids": pa.array([None if ids is None else planes(ids[a:b]) for a, b in full], pa.binary())})


def hashes_of(packs: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(b.as_py(), np.uint64) for b in packs["hashes"]]


def replaced(packs: pa.Table, found: list[tuple[np.ndarray, np.ndarray | None]]) -> pa.Table:
    """The rows of ``packs`` with other contents, without those that are empty now."""
    new = pa.table({
        "bucket": packs["bucket"], "part": packs["part"], "hashes": pa.array([h.tobytes() for h, _ in found], pa.binary()),
        "ids": pa.array([None if i is None else planes(i) for _, i in found], pa.binary())})
    return new.filter(pa.array([len(h) > 0 for h, _ in found], pa.bool_()))


def shared(packs: pa.Table) -> pa.Table:
    """Of each group's anchors, those that occur in more than one document of the corpus."""
    lists = hashes_of(packs)
    every = np.sort(np.concatenate(lists))
    plain = every & ~np.uint64(1)
    twice = np.unique(np.concatenate((plain[1:][plain[1:] == plain[:-1]], plain[every != plain])))
    return replaced(packs, [(np.intersect1d(x & ~np.uint64(1), twice, assume_unique=True), None) for x in lists])
