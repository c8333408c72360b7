"""Classifiers trained on the client exports, as their consumers train them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitwright.operators.counting import average, count_cells, magnitude_cell, predict, text_cell
from splitwright.plans.pipeline import K, dataset_rows
from splitwright.plans.specs import GLYPHS, NET_FLOWS
from splitwright.sources.storage import run_dir
from splitwright.sources.tables import GLYPH_FEATURES


def share_right(predictions: DataFrame, by: str, label: str) -> DataFrame:
    """Rows and the share of them predicted right, for each value of ``by``."""
    right = F.avg((F.col("predicted") == F.col(label)).cast("double"))
    return predictions.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), right.alias("share_right")).orderBy(by)


def cross_validate(train: DataFrame, label: str, features: list[str], k: int = K) -> DataFrame:
    """``train`` with ``predicted``: the label by a model of all local folds but the row's own."""
    text = {f.name for f in train.schema if isinstance(f.dataType, T.StringType)}
    cells = [(text_cell if c in text else magnitude_cell)(F.col(c)) for c in features]
    folds, labels = count_cells(train, ["local_fold"], label, cells)
    total = sum(folds.values())
    models = [total - folds.get((i,), 0) for i in range(1, k + 1)] if folds else []
    return train.withColumn("predicted", predict(models, labels, F.col("local_fold") - 1, cells))


def flow_cv_predictions(spark: SparkSession, tables: str, num_clients: int = 2, client_id: int = 1, root: str | None = None) -> DataFrame:
    """Attack type of each of a client's training flows, predicted by a model that never saw its fold.

    The predictions and the share that is right in each iteration (``scores``, as JSON) are
    written to a new folder of the shared one.
    """
    rows = dataset_rows(spark, tables, NET_FLOWS.name, root)
    train = rows.where((F.col("num_clients") == num_clients) & (F.col("client_id") == client_id) & (F.col("split") == "train"))
    found = cross_validate(train, NET_FLOWS.label, NET_FLOWS.features(rows.columns))
    out = run_dir(spark, "flow_cv")
    found.select("flow_id", "attack_type", F.col("local_fold").alias("iteration"), "predicted").write.parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    share_right(predictions, "iteration", "attack_type").coalesce(1).write.json(f"{out}/scores")
    return predictions


def federated_rounds(clients: dict[tuple[int, int], np.ndarray], k: int = K) -> list[np.ndarray]:
    """The shared model after each round, from the counts of every client's local folds.

    In round r each client adds its fold r to the shared model; the mean of what they return,
    weighted by the rows of those folds, is the new shared model.  Clients with an empty fold
    sit out.
    """
    shared, rounds = np.zeros_like(next(iter(clients.values()))), []
    for r in range(1, k + 1):
        own = [counts for (_, fold), counts in clients.items() if fold == r]
        if own:
            shared = average([shared + c for c in own], [c[0, 0].sum() for c in own])
        rounds.append(shared)
    return rounds


def glyph_federated_training(spark: SparkSession, tables: str, num_clients: int = 5, root: str | None = None) -> DataFrame:
    """The shared test glyphs with the letter predicted by a model that the clients trained together.

    Clients pass on only counts.  The share of validation glyphs labelled right after each
    round is written as JSON to a new folder of the shared one.
    """
    rows = dataset_rows(spark, tables, GLYPHS.name, root).where(F.col("num_clients") == num_clients)
    cells = [F.col(c) for c in GLYPH_FEATURES]  # whole numbers from 0 to 15
    clients, letters = count_cells(rows.where(F.col("split") == "train"), ["client_id", "local_fold"], GLYPHS.label, cells)
    rounds = federated_rounds(clients) if clients else []
    holdouts = rows.where(F.col("client_id") == 1)  # all clients share them
    val = holdouts.where(F.col("split") == "val").withColumn("round", F.explode(F.sequence(F.lit(1), F.lit(K))))
    scored = val.withColumn("predicted", predict(rounds, letters, F.col("round") - 1, cells))
    share_right(scored, "round", GLYPHS.label).coalesce(1).write.json(f"{run_dir(spark, 'glyph_rounds')}/scores")
    test = holdouts.where(F.col("split") == "test")
    return test.select(*GLYPH_FEATURES, GLYPHS.label, predict(rounds, letters, F.lit(K - 1), cells).alias("predicted"))
