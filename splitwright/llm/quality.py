"""Text quality by regularised quadratic discriminant analysis of document statistics.

Each class is a normal distribution over a dozen transformed statistics of the text.  Means
and covariances come from sums over all labelled documents; covariances are shrunk towards
their diagonal, and their Cholesky factors are kept for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitwright.llm.words import one_array, slices, words_of

STATISTICS = ("words", "word_length", "capitals", "digits", "symbols", "marks", "lines", "distinct", "repeats", "top_word", "sequences", "other_bytes")
SHRINKAGE = 0.1
_ROW = ", ".join(f"{s} double" for s in STATISTICS)


def _table(chars: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(chars)] = True
    return found


_CAPITALS = _table(bytes(range(65, 91)))
_DIGITS = _table(b"0123456789")
_SYMBOLS = _table(b"#$%&*+/<=>@[\\]^_`{|}~")
_MARKS = _table(b"!?\"'(),-.:;")
_LINES = _table(b"\n")
_OTHER = _table(bytes(range(128, 256)))


def _statistics(texts: pa.Array) -> np.ndarray:
    """One row for each text; null and empty texts have no words, and shares of 0."""
    w = words_of(texts, lower=True)
    n, doc = np.diff(w.first), w.text_of()
    sizes = np.bincount(doc, w.end - w.start, len(n))

    def share(kind: np.ndarray) -> np.ndarray:
        """Part of the words' bytes that are of this kind."""
        total = np.concatenate(([0], np.cumsum(kind[w.data], dtype=np.int64)))
        return np.bincount(doc, total[w.end] - total[w.start], len(n)) / np.maximum(sizes, 1)

    def different(hashes: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text, how many different values there are, and the count of the commonest."""
        order = np.lexsort((hashes, of))
        h, d = hashes[order], of[order]
        first = np.flatnonzero(np.concatenate(([True], (h[1:] != h[:-1]) | (d[1:] != d[:-1])))[: len(h)])
        most = np.zeros(len(n))
        np.maximum.at(most, d[first], np.diff(np.concatenate((first, [len(h)])))[: len(first)])
        return np.bincount(d[first], minlength=len(n)), most

    kinds, most = different(w.hash, doc)
    again = (w.hash[1:] == w.hash[:-1]) & (doc[1:] == doc[:-1])
    triples, inside = w.sequences(3)
    sets, _ = different(triples[inside], doc[: len(triples)][inside])
    breaks = np.concatenate(([0], np.cumsum(_LINES[w.data], dtype=np.int64)))
    lines = np.zeros(len(n))
    full = np.flatnonzero(n)
    lines[full] = breaks[w.end[w.first[full + 1] - 1]] - breaks[w.start[w.first[full]]]
    some = np.maximum(n, 1)
    log = lambda x: np.log(x + 0.002)
    return np.column_stack([
        np.log1p(n), np.log1p(sizes / some), log(share(_CAPITALS)), log(share(_DIGITS)), log(share(_SYMBOLS)), log(share(_MARKS)), log(lines / some),
        log(kinds / some) / np.log(some + 2), log(np.bincount(doc[1:][again], minlength=len(n)) / some), log(most / some), log(sets / np.maximum(n - 2, 1)), log(share(_OTHER))])


def document_statistics(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns and the transformed statistics of every whole text."""
    rows = docs.select(F.struct(F.lit(0).alias("_"), *keep).alias("row"), F.col(text_col).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = _statistics(one_array(part["text"]))
                yield pa.record_batch({"row": part["row"]} | {s: pa.array(found[:, i]) for i, s in enumerate(STATISTICS)})

    found = rows.mapInArrow(measure, f"row {rows.schema['row'].dataType.simpleString()}, {_ROW}")
    return found.select(*[F.col(f"row.`{c}`") for c in keep], F.struct(*STATISTICS).alias("statistics"))


@dataclass
class Discriminant:
    """For each class, 0 and 1: log prior and normaliser, mean, and inverse Cholesky factor."""

    offset: list[float]
    mean: list[np.ndarray]
    factor: list[np.ndarray]


def fit_quality(measured: DataFrame, label_col: str = "quality") -> Discriminant | float:
    """Fit on every row of ``document_statistics`` whose label is 0 or 1.

    If a class has fewer than two rows, the share of label 1 (0.5 without any label) stands
    in for a model.
    """
    x = [F.col(f"statistics.{s}") for s in STATISTICS]
    d = len(x)
    sums = [F.sum(a).alias(f"m{i}") for i, a in enumerate(x)] + [F.sum(x[i] * x[j]).alias(f"s{i}_{j}") for i in range(d) for j in range(i, d)]
    found = {r["label"]: r for r in measured.where(F.col(label_col).isin(0, 1)).groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"), *sums).collect()}
    n = [found[k]["n"] if k in found else 0 for k in (0, 1)]
    if min(n) < 2:
        return n[1] / sum(n) if sum(n) else 0.5
    out = Discriminant([], [], [])
    for k in (0, 1):
        mean = np.array([found[k][f"m{i}"] for i in range(d)]) / n[k]
        second = np.array([[found[k][f"s{min(i, j)}_{max(i, j)}"] for j in range(d)] for i in range(d)]) / n[k]
        spread = second - np.outer(mean, mean)
        spread = (1 - SHRINKAGE) * spread + SHRINKAGE * np.diag(np.diag(spread)) + 1e-3 * np.eye(d)
        lower = np.linalg.cholesky(spread)
        out.offset.append(float(np.log(n[k] / sum(n)) - np.log(np.diag(lower)).sum()))
        out.mean.append(mean)
        out.factor.append(np.linalg.inv(lower))
    return out


def score_quality(measured: DataFrame, model: Discriminant | float) -> DataFrame:
    """``measured`` with ``score`` from 0 to 1 in place of the statistics: how likely label 1 is."""
    if not isinstance(model, Discriminant):
        return measured.drop("statistics").withColumn("score", F.lit(float(model)))

    @F.pandas_udf("double")
    def chance(statistics):
        x = statistics[list(STATISTICS)].to_numpy()
        logs = [o - 0.5 * np.square((x - m) @ f.T).sum(axis=1) for o, m, f in zip(model.offset, model.mean, model.factor)]
        return statistics.iloc[:, 0] * 0 + 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))

    chance_type = chance(F.col("statistics"))
    return measured.withColumn("score", chance_type).drop("statistics")
