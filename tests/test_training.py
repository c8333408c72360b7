"""Classifiers made of counts: against a plain version on made-up rows, and by their accuracy on whole exports."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from splitwright.operators.counting import SMOOTHING, count_cells
from splitwright.plans import training


def test_each_fold_is_predicted_from_the_others(spark):
    rng = random.Random(2)
    rows = [(i % 4 + 1, rng.choice("abc"), rng.choice([0.0, 1.0, 3.0, None])) for i in range(80)]
    rows.append((2, "only here", 3.0))
    train = spark.createDataFrame(rows, "local_fold int, label string, x double")
    got = {(r["local_fold"], r["x"]): r["predicted"] for r in training.cross_validate(train, "label", ["x"], k=4).collect()}

    def likeliest(fold, x):
        seen = [(y, v) for f, y, v in rows if f != fold]
        n, pairs, used = Counter(y for y, _ in seen), Counter(seen), len({v for _, v in seen})
        return max(sorted(n), key=lambda y: round(math.log(n[y]) + math.log((pairs[y, x] + SMOOTHING) / (n[y] + SMOOTHING * used)), 5))

    assert got == {(f, x): likeliest(f, x) for f, _, x in rows}
    assert "only here" not in {p for (f, _), p in got.items() if f == 2}


def test_rounds_average_what_the_clients_trained(spark):
    rows = [(1, 1, "a", 0)] * 3 + [(2, 1, "b", 1)] + [(2, 2, "a", 1)] * 2
    df = spark.createDataFrame(rows, "client_id int, local_fold int, letter string, x int")
    clients, letters = count_cells(df, ["client_id", "local_fold"], "letter", [F.col("x")])
    first, second, third = training.federated_rounds(clients, k=3)
    assert letters.tolist() == ["a", "b"]
    assert np.allclose(first[0, 0], [(3 * 3 + 0) / 4, 1 / 4]) and np.allclose(first[1, :2], [[9 / 4, 0], [0, 1 / 4]])
    assert np.allclose(second[0, 0], [9 / 4 + 2, 1 / 4]) and np.array_equal(second, third)  # no client has a third fold


def test_flows_of_a_client_are_predicted_well(spark, small, tmp_path):
    found = training.flow_cv_predictions(spark, small, root=str(tmp_path)).toPandas()
    right = found["predicted"] == found["attack_type"]
    assert found["flow_id"].is_unique and found["predicted"].notna().all() and set(found["iteration"]) == set(range(1, 11))
    assert right.mean() >= 0.7 and right.groupby(found["attack_type"]).mean().mean() >= 0.4


def test_clients_learn_letters_together(spark, small, odd, tmp_path):
    found = training.glyph_federated_training(spark, small, root=str(tmp_path / "a")).toPandas()
    assert len(found) > 100 and (found["predicted"] == found["letter"]).mean() >= 0.85
    assert "predicted" in training.glyph_federated_training(spark, odd, root=str(tmp_path / "b")).toPandas()
