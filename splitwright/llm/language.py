"""Language identification with string kernels.

A text is the set of its character n-grams of several lengths (a blended spectrum), and two
texts are as alike as their sets: shared n-grams over the geometric mean of the set sizes.
A bounded sample of labelled texts fits one ridge regression for each language in the space
that some landmark texts span (the Nyström approximation).  Scoring a batch of texts is then
two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitwright.llm.words import hold, one_array, slices

#: N-grams of 1 to 4 bytes, hashed to this many places.
LENGTHS, PLACES = (1, 2, 3, 4), 1 << 14
#: At most so many labelled texts for each language are fitted; a part of them serve as landmarks.
SAMPLE, LANDMARKS = 300, 40
RIDGE = 1e-4
UNDETERMINED = "und"
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def has_letter(text: str) -> Column:
    """Whether a text has a letter of any script; numbers such as ½ or Ⅷ are none."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of few texts each, since every text takes a row of ``PLACES`` numbers."""
    return (s.slice(i, 128) for s in slices(batch) for i in range(0, len(s), 128))


def _ngram_sets(texts: pa.Array) -> np.ndarray:
    """One row of 0 and 1 for each text: which hashed n-grams it has, A-Z taken as a-z."""
    texts = texts.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    found = np.zeros((len(texts), PLACES), np.float32)
    if at[-1] == at[0]:
        return found
    data = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[at[0] : at[-1]]]
    size = np.diff(at)
    row, left = np.repeat(np.arange(len(texts)) * PLACES, size), np.repeat(at[1:] - at[0], size) - np.arange(len(data))
    gram = np.zeros(len(data), np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        gram = gram[: len(data) - n + 1] * np.uint32(257) + data[n - 1 :] + np.uint32(1)
        if n in LENGTHS:
            inside = left[: len(gram)] >= n
            place = (gram * np.uint32(2654435761)) >> np.uint32(32 - PLACES.bit_length() + 1)
            found.ravel()[(row[: len(gram)] + place)[inside]] = 1
    return found


@dataclass
class LanguageModel:
    """Languages, landmark sets (scaled by their size) and the weight of each landmark for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, sets: np.ndarray) -> np.ndarray:
        return sets @ self.landmarks.T / np.sqrt(np.maximum(sets.sum(axis=1, keepdims=True), 1))


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """Fit on up to about ``SAMPLE`` texts of each language of ``docs``, drawn by a hash of the identifier.

    Rows without text or language are left out.  Without any labelled text the model knows
    no language and finds every text undetermined.
    """
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.pmod(F.xxhash64(id_col), F.lit(1 << 30)).alias("draw"))
    counts = dict(known.groupBy("lang").count().collect())
    if not counts:
        return LanguageModel([], np.zeros((0, PLACES), np.float32), np.zeros((0, 0), np.float32))
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, SAMPLE / n)).otherwise(share)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _portions(batch):
                packed = np.packbits(_ngram_sets(one_array(part["text"])).astype(bool), axis=1)
                yield pa.record_batch({"lang": part["lang"], "draw": part["draw"], "sets": pa.array([x.tobytes() for x in packed], pa.binary())})

    sample = known.where(F.col("draw") < share * float(1 << 30)).mapInArrow(sets, "lang string, draw long, sets binary").collect()
    sample.sort(key=lambda r: (r["draw"], r["lang"], r["sets"]))
    languages = sorted(counts)
    x = np.unpackbits(np.frombuffer(b"".join(r["sets"] for r in sample), np.uint8).reshape(len(sample), -1), axis=1).astype(np.float32)
    y = np.array([[r["lang"] == lang for lang in languages] for r in sample], np.float64)
    marks = np.unique(np.concatenate([np.flatnonzero(y[:, k])[:LANDMARKS] for k in range(len(languages))]))
    scaled = x[marks] / np.sqrt(np.maximum(x[marks].sum(axis=1, keepdims=True), 1))
    model = LanguageModel(languages, scaled, np.zeros((len(marks), len(languages)), np.float32))
    spread, turn = np.linalg.eigh(model.kernel(x[marks]).astype(np.float64))
    use = spread > 1e-6 * spread[-1]
    onto = turn[:, use] / np.sqrt(spread[use])  # from kernel values to the landmarks' own space
    seen = model.kernel(x) @ onto
    ridge = np.linalg.solve(seen.T @ seen + RIDGE * len(seen) * np.eye(seen.shape[1]), seen.T @ y)
    model.weights = (onto @ ridge).astype(np.float32)
    return model


def predict_language(docs: DataFrame, model: LanguageModel, keep: list[str | Column], text_col: str = "text") -> DataFrame:
    """``keep`` columns of every row of ``docs``, with ``lang_pred`` and its ``score`` from 0 to 1.

    Whole texts count.  A text that is null or has no letter is ``und`` with score 0.  Of
    equally likely languages the first in alphabetical order is taken.
    """
    rows = docs.select(F.struct(F.lit(0).alias("_"), *keep).alias("row"), F.col(text_col).alias("text"), has_letter(text_col).alias("letters"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by LANDMARKS for each language

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hold()
        known = shared.value
        for batch in batches:
            for part in _portions(batch):
                texts = one_array(part["text"])
                letters = part["letters"].to_numpy(zero_copy_only=False)
                if known.languages:
                    scores = known.kernel(_ngram_sets(texts)) @ known.weights
                    best, top = scores.argmax(axis=1), np.clip(scores.max(axis=1), 0, 1)
                else:
                    letters[:] = False
                    best, top = np.zeros(len(part), int), np.zeros(len(part))
                yield pa.record_batch({
                    "row": part["row"], "lang_pred": pa.array([known.languages[k] if ok else UNDETERMINED for k, ok in zip(best, letters)], pa.string()),
                    "score": pa.array(np.where(letters, top, 0.0).astype(np.float64))})

    found = rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")
    names = [c for c in rows.schema["row"].dataType.names if c not in ("_", "lang_pred", "score")]
    return found.select(*[F.col(f"row.`{c}`") for c in names], "lang_pred", "score")
