"""Selected values and cut points against sorted lists, on rows made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from splitwright.operators import splits
from splitwright.operators.selection import values_at_ranks
from splitwright.operators.splits import sequential_split


@pytest.mark.parametrize("gather", [3, 10_000])
def test_selected_values_are_those_of_the_sorted_column(spark, gather):
    rng = random.Random(6)
    columns = {"spread": [rng.uniform(-1, 1) * 10.0 ** rng.randint(-200, 200) for _ in range(4000)],
               "tied": [rng.choice([1, 1, 1, 2, 7]) * 1.0 for _ in range(3500)] + [None] * 500, "few": [5.0, -1.0] + [None] * 3998, "none": [None] * 4000}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns)).repartition(6)
    ranks = [(c, r) for c in columns for r in (0, 1, 17, 1999, 2000, 3499, 3999)]
    counts, found = values_at_ranks(df, {c: F.col(c) for c in columns}, lambda n: ranks, gather)
    values = {c: sorted(x for x in v if x is not None) for c, v in columns.items()}
    assert counts == {c: len(v) for c, v in values.items()}
    for (c, r), t in zip(ranks, found):
        want = values[c][r] if r < len(values[c]) else None
        assert t.value == want and (want is None or t.before == values[c].index(want))


@pytest.mark.parametrize("n, gather", [(0, splits.GATHER), (1, splits.GATHER), (12, splits.GATHER), (109, splits.GATHER), (2500, splits.GATHER), (109, 3)])
def test_cut_points_give_the_places_of_a_sorted_list(spark, monkeypatch, n, gather):
    monkeypatch.setattr(splits, "GATHER", gather)  # rows that share a time are then too many to sort at once
    rng = random.Random(n)
    rows = [(rng.choice([3, 3, 3, 8, i]), i, f"r{i}") for i in range(n)]
    split = splits.sequential_split(spark.createDataFrame(rows, "t long, id long, name string").repartition(5), ["t", "id"])
    train, val = n * 8 // 10, n // 10
    want = [(r[2], *(("train", min(i // (train // 10), 9) + 1 if train >= 10 else 10) if i < train else ("val" if i < train + val else "test", None))) for i, r in enumerate(sorted(rows))]
    assert sorted((r["name"], r["split"], r["fold"]) for r in split.collect()) == sorted(want)


def test_rows_are_told_without_moving_them(spark):
    split = sequential_split(spark.range(1000).selectExpr("id", "id % 7 AS t"), ["t", "id"])
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()


def test_cuts_between_equal_keys_still_give_exact_sizes(spark):
    split = sequential_split(spark.range(1000).selectExpr("id div 500 AS t", "id AS row"), ["t"])
    assert {r["split"]: r["count"] for r in split.groupBy("split").count().collect()} == {"train": 800, "val": 100, "test": 100}
