"""Naive Bayes classifiers made of counts.

A model is how often each label occurs with each cell (a number from 0 to 255) of each
feature.  Counts add up, so one aggregate over the rows gives the models of all folds: a model
that never saw a fold is the total without that fold's counts.  What reaches the driver is
bounded by groups, labels, features and cells, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 256
#: Added to every count, so that a cell not seen with a label doesn't rule the label out.
SMOOTHING = 0.1


def magnitude_cell(value: Column) -> Column:
    """Cell of a number: four for each doubling of its size; null and NaN have their own."""
    size = F.least(F.round(4 * F.log2(1 + F.abs(value.cast("double")))), F.lit(CELLS - 2))
    return F.when(value.isNull() | F.isnan(value.cast("double")), F.lit(CELLS - 1)).otherwise(size.cast("int"))


def text_cell(value: Column) -> Column:
    """Cell of a text: a hash, as there may be any number of texts; null has its own."""
    return F.when(value.isNull(), F.lit(CELLS - 1)).otherwise(F.pmod(F.xxhash64(value), F.lit(CELLS - 1)).cast("int"))


def _with_constant(cells: Sequence[Column]) -> Column:
    """The cells of a row, after a first one that all rows share: its counts are those of the labels."""
    return F.array(F.lit(0), *[c.cast("int") for c in cells])


def count_cells(rows: DataFrame, by: Sequence[str], label: str, cells: Sequence[Column]) -> tuple[dict[tuple, np.ndarray], np.ndarray]:
    """For each group of ``by``, an array of counts by feature, cell and label; and the labels in order.

    Rows without a label are left out.
    """
    long = rows.where(F.col(label).isNotNull()).select(*by, F.col(label).alias("label"), F.posexplode(_with_constant(cells)).alias("feature", "cell"))
    found = long.groupBy(*by, "label", "feature", "cell").agg(F.count(F.lit(1)).alias("n")).toPandas()
    labels, models = np.array(sorted(found["label"].unique()), object), {}
    for group, part in found.groupby(list(by)):
        models[group] = np.zeros((len(cells) + 1, CELLS, len(labels)))
        models[group][part["feature"], part["cell"], np.searchsorted(labels, part["label"])] = part["n"]
    return models, labels


def average(models: Sequence[np.ndarray], weights: Sequence[float]) -> np.ndarray:
    """The weighted mean of models."""
    return sum(m * w for m, w in zip(models, weights)) / sum(weights)


def _scores(model: np.ndarray) -> np.ndarray:
    """What each cell adds to the log-likelihood of each label; labels without rows can't win."""
    rows = model[0, 0]
    used = np.maximum((model.sum(axis=2) > 0).sum(axis=1), 1)
    found = np.log((model + SMOOTHING) / (rows + SMOOTHING * used[:, None, None]))
    found[0, 0] = np.log(rows, where=rows > 0, out=np.full(len(rows), -np.inf))
    return found.astype(np.float32)


def predict(models: Sequence[np.ndarray], labels: np.ndarray, which: Column, cells: Sequence[Column]) -> Column:
    """The likeliest label by model number ``which`` (from 0); ties go to the first label."""
    scores = np.stack([_scores(m) for m in models]) if len(models) else np.zeros((0, len(cells) + 1, CELLS, len(labels)), np.float32)

    @F.pandas_udf("string")
    def likeliest(at: pd.Series, model: pd.Series) -> pd.Series:
        at, model = np.stack(at.to_numpy()), model.to_numpy()
        return pd.Series(labels[sum(scores[model, k, at[:, k]] for k in range(at.shape[1])).argmax(axis=1)])

    return likeliest(_with_constant(cells), which.cast("int"))
