"""Every check of the export audit fires on its own kind of damage, and on no other it shouldn't."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from splitwright.operators.splits import sequential_split, stratified_split
from splitwright.plans.pipeline import class_distribution

CLIENTS = (2, 3)
SIZES = {"a": 100, "b": 57, "c": 13}


@pytest.fixture(scope="module")
def prepared(spark):
    rows = [(i, label, None if i % 3 else i) for i, label in enumerate(x for x, n in SIZES.items() for _ in range(n))]
    return spark.createDataFrame(rows, "id long, label string, other long").cache()


@pytest.fixture(scope="module")
def assigned(prepared):
    return stratified_split(prepared, "label", ["id"]).cache()


def test_sizes_follow_the_rule_of_largest_remainders(assigned):
    total = sum(SIZES.values())
    held = -(-total // 5)

    def shares(sizes, target):
        whole = {x: n * target // sum(sizes.values()) for x, n in sizes.items()}
        order = sorted(sizes, key=lambda x: (-(sizes[x] * target % sum(sizes.values())), x))
        return {x: whole[x] + (order.index(x) < target - sum(whole.values())) for x in sizes}

    train = shares(SIZES, total - held)
    val = shares({x: n - train[x] for x, n in SIZES.items()}, held - -(-held // 2))
    got = Counter((r["label"], r["split"]) for r in assigned.collect())
    assert {x: (got[x, "train"], got[x, "val"], got[x, "test"]) for x in SIZES} == {x: (train[x], val[x], n - train[x] - val[x]) for x, n in SIZES.items()}


# Each damage is made up for the test, on the row with the smallest identifier of a part.
def one(assigned, split):
    return assigned.where(F.col("split") == split).agg(F.min("id")).first()[0]


def test_only_labels_of_few_values_are_counted(spark):
    rows = [(2, 1, float(i % 49)) for i in range(500)] + [(2, 2, float(i % 50)) for i in range(500)] + [(3, 1, i / 7) for i in range(500)] + [(3, 2, None)]
    val = spark.createDataFrame(rows, "num_clients int, client_id int, label double")
    got = {(r[0], r[1]): r[2] for r in class_distribution(val, "label", False).collect()}
    assert got == {(2, 1): {str(float(v)): n for v, n in Counter(i % 49 for i in range(500)).items()}}
    assert len(class_distribution(val, "label", True).collect()) == 3
