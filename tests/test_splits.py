"""Exact split sizes, fold balance, ranks and client rotation, checked by brute force."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from splitwright.operators.clients import client_sweep, cv_all_iterations, rotation_schedule
from splitwright.operators.ranking import ordered_rank, seeded_rank
from splitwright.operators.splits import sequential_split, stratified_holdout, stratified_kfold, stratified_split


def largest_remainder(weights: dict, target: int) -> dict:
    total = sum(weights.values())
    base = {c: (n * target) // total for c, n in weights.items()}
    left = target - sum(base.values())
    order = sorted(weights, key=lambda c: (-((weights[c] * target) % total), c))
    for c in order[:left]:
        base[c] += 1
    return base


def expected_split(class_sizes: dict, min_count: int = 10) -> dict:
    kept = {c: n for c, n in class_sizes.items() if c is not None and n >= min_count}
    n = sum(kept.values())
    held = math.ceil(n / 5)
    train = largest_remainder(kept, n - held)
    held_c = {c: kept[c] - train[c] for c in kept}
    test_total = math.ceil(held / 2)
    val = largest_remainder(held_c, held - test_total) if held else {c: 0 for c in kept}
    return {c: (train[c], val[c], held_c[c] - val[c]) for c in kept}


def make_rows(spark, class_sizes: dict):
    rows, i = [], 0
    for c, n in class_sizes.items():
        for _ in range(n):
            rows.append((i, c))
            i += 1
    return spark.createDataFrame(rows, "id long, label string")


@pytest.mark.parametrize("sizes", [
    {"a": 55, "b": 30, "c": 10, "d": 9, None: 4},
    {"x": 1, "y": 200},
    {"p": 11, "q": 13, "r": 17, "s": 19, "t": 23},
    {"hot": 500, "cold": 12},
])
def test_stratified_split_matches_quota_rules(spark, sizes):
    df = make_rows(spark, sizes)
    out = stratified_split(df, "label", ["id"], k=10).collect()
    want = expected_split(sizes)
    got = Counter((r["label"], r["split"]) for r in out)
    for c, (tr, va, te) in want.items():
        assert (got[(c, "train")], got[(c, "val")], got[(c, "test")]) == (tr, va, te), c
    assert {r["label"] for r in out} == set(want)
    assert len({r["id"] for r in out}) == len(out)
    folds = Counter(r["fold"] for r in out if r["split"] == "train")
    assert max(folds.values()) - min(folds.values()) <= 1
    for c in want:
        per = Counter(r["fold"] for r in out if r["split"] == "train" and r["label"] == c)
        counts = [per.get(f, 0) for f in range(1, 11)]
        assert max(counts) - min(counts) <= 1
    assert all((r["fold"] is None) == (r["split"] != "train") for r in out)


def test_stratified_split_repeats_and_seed_changes_rows_not_counts(spark):
    df = make_rows(spark, {"a": 40, "b": 25})
    one = sorted((r["id"], r["split"], r["fold"]) for r in stratified_split(df, "label", ["id"]).collect())
    two = sorted((r["id"], r["split"], r["fold"]) for r in stratified_split(df.repartition(5), "label", ["id"]).collect())
    other = sorted((r["id"], r["split"], r["fold"]) for r in stratified_split(df, "label", ["id"], seed=7).collect())
    assert one == two
    assert one != other
    assert Counter(s for _, s, _ in one) == Counter(s for _, s, _ in other)


def test_two_level_rank_equals_plain_window(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7919 % 3001).alias("id"), (F.col("id") % 3).cast("string").alias("g"))
    ranked = seeded_rank(df, ["id"], by=["g"], seed=42, bits=4)
    digest = F.md5(F.concat_ws("|", F.lit("42"), F.col("id").cast("string")))
    plain = df.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy(digest, "id")) - 1)
    joined = ranked.join(plain, ["id", "g"])
    assert joined.where(F.col("rank") != F.col("want")).count() == 0
    assert joined.count() == 3000


def test_ordered_rank_is_global_position(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 37) % 1000).alias("v"))
    out = ordered_rank(df, ["v"], buckets=16).collect()
    assert all(r["rank"] == r["v"] for r in out)


def skewed_instants(spark):
    """A third of the rows share one instant, a dense cluster sits in one range bucket,
    the rest is spread thin, and two rows have no instant."""
    hot = spark.range(0, 1200).select(F.lit(500).cast("long").alias("t"), (F.col("id") * 7 + 3).alias("rid"))
    dense = spark.range(0, 900).select((F.lit(10_000) + F.col("id") % 30).alias("t"), (F.col("id") + 50_000).alias("rid"))
    thin = spark.range(0, 1500).select((F.col("id") * 997 % 1_000_000).alias("t"), (F.col("id") + 90_000).alias("rid"))
    none = spark.createDataFrame([(None, 1), (None, 2)], "t long, rid long")
    return hot.unionByName(dense).unionByName(thin).unionByName(none)


def test_ordered_rank_splits_hot_instants_and_keeps_exact_positions(spark):
    df = skewed_instants(spark)
    plain = df.where("t is not null").withColumn("want", F.row_number().over(Window.orderBy("t", "rid")) - 1)
    for task_rows in (50, 2_000_000):
        ranked = ordered_rank(df, ["t", "rid"], buckets=64, task_rows=task_rows)
        assert ranked.count() == 3600
        joined = ranked.join(plain, ["t", "rid"])
        assert joined.count() == 3600
        assert joined.where(F.col("rank") != F.col("want")).count() == 0


def test_ordered_rank_hot_path_spreads_a_shared_instant(spark):
    from splitwright.operators.ranking import ORDER_KEYS, ordered_buckets

    keyed, offsets, total = ordered_buckets(skewed_instants(spark), ["t", "rid"], buckets=64, task_rows=50)
    assert total == 3600
    assert offsets.agg(F.sum("_bucket_rows")).first()[0] == 3600
    # limit = max(50, 3600 / 64) = 57, so the 1200 rows of one instant form 22 pieces.
    shared = keyed.where("t = 500").groupBy(*ORDER_KEYS).count().collect()
    assert len(shared) == 22 and max(r["count"] for r in shared) <= 2 * 57
    assert keyed.where("t is null").where(F.col("_rank_bucket").isNotNull()).count() == 0

    # In a narrow range every value gets its own key, so a cluster of distinct values splits.
    narrow = spark.range(0, 2000).select((F.col("id") % 40).alias("t"), F.col("id").alias("rid"))
    keyed, _, _ = ordered_buckets(narrow, ["t", "rid"], buckets=16, task_rows=100)
    # limit = max(100, 2000 / 16) = 125; ranges of three values (150 rows) are cut per value.
    assert keyed.groupBy(*ORDER_KEYS).count().agg(F.max("count")).first()[0] <= 125


def test_sequential_split_with_hot_instant_matches_plain_order(spark):
    df = skewed_instants(spark).where("t is not null")
    out = sequential_split(df, ["t", "rid"], k=10, task_rows=50, rank_col="r").collect()
    by_pos = sorted(out, key=lambda r: (r["t"], r["rid"]))
    assert [r["r"] for r in by_pos] == list(range(3600))
    assert Counter(r["split"] for r in out) == {"train": 2880, "val": 360, "test": 360}


def test_ordered_rank_single_column_hot_ties(spark):
    df = spark.range(0, 600).select(F.when(F.col("id") < 400, 7).otherwise(F.col("id")).cast("long").alias("v"),
                                    F.col("id").alias("payload"))
    ranked = ordered_rank(df, ["v"], buckets=8, task_rows=40).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(600))
    assert {r["rank"] for r in ranked if r["v"] == 7} == set(range(400))


@pytest.mark.parametrize("n,sizes", [(109, (87, 10, 12)), (100, (80, 10, 10)), (5, (4, 0, 1)), (0, (0, 0, 0))])
def test_sequential_split_sizes(spark, n, sizes):
    df = spark.range(0, n).withColumnRenamed("id", "pos")
    out = sequential_split(df, ["pos"], k=10).collect()
    got = Counter(r["split"] for r in out)
    assert (got["train"], got["val"], got["test"]) == sizes
    train = sorted(r["pos"] for r in out if r["split"] == "train")
    assert train == list(range(sizes[0]))


def test_sequential_folds_put_remainder_last(spark):
    df = spark.range(0, 109).withColumnRenamed("id", "pos")
    out = sequential_split(df, ["pos"], k=10).where("split = 'train'").collect()
    folds = Counter(r["fold"] for r in out)
    assert [folds[f] for f in range(1, 11)] == [8] * 9 + [15]
    by_pos = sorted(out, key=lambda r: r["pos"])
    assert [r["fold"] for r in by_pos] == sorted(r["fold"] for r in by_pos)


def test_tiny_sequential_input_goes_to_last_fold(spark):
    df = spark.range(0, 12).withColumnRenamed("id", "pos")
    out = sequential_split(df, ["pos"], k=10).where("split = 'train'").collect()
    assert {r["fold"] for r in out} == {10}


def test_rotation_schedule_matches_worked_example(spark):
    sched = {(r["num_clients"], r["client_id"], r["local_fold"]): r["fold"]
             for r in rotation_schedule(spark, (2, 3, 4, 5), 10).collect()}
    assert [sched[(2, c, 1)] for c in (1, 2)] == [1, 6]
    assert [sched[(4, c, 1)] for c in (1, 2, 3, 4)] == [1, 3, 5, 7]
    assert [sched[(3, c, 1)] for c in (1, 2, 3)] == [1, 4, 7]
    for n in (2, 3, 4, 5):
        for c in range(1, n + 1):
            assert sorted(sched[(n, c, lf)] for lf in range(1, 11)) == list(range(1, 11))


def test_client_sweep_gives_every_client_every_row(spark):
    df = make_rows(spark, {"a": 30, "b": 20})
    assigned = stratified_split(df, "label", ["id"])
    sweep = client_sweep(assigned).collect()
    assert len(sweep) == 14 * 50
    per_client = Counter((r["num_clients"], r["client_id"]) for r in sweep)
    assert set(per_client.values()) == {50}
    assert all((r["local_fold"] is None) == (r["split"] != "train") for r in sweep)


def test_cv_iterations_cover_each_train_row_once_as_validate(spark):
    df = make_rows(spark, {"a": 30, "b": 20})
    client = client_sweep(stratified_split(df, "label", ["id"])).where("num_clients = 3 and client_id = 2")
    out = cv_all_iterations(client).collect()
    validate = Counter(r["id"] for r in out if r["role"] == "validate")
    train = Counter(r["id"] for r in out if r["role"] == "train")
    assert set(validate.values()) == {1}
    assert set(train.values()) == {9}


def test_holdout_and_kfold(spark):
    df = make_rows(spark, {"a": 7, "b": 33, None: 2})
    hold = Counter((r["label"], r["side"]) for r in stratified_holdout(df, "label", ["id"]).collect())
    assert hold[("a", "train")] + hold[("b", "train")] == 40 - 8
    assert hold[("a", "held")] + hold[("a", "train")] == 7
    folds = stratified_kfold(df, "label", ["id"]).collect()
    assert len(folds) == 40
    sizes = Counter(r["fold"] for r in folds)
    assert max(sizes.values()) - min(sizes.values()) <= 1


def test_rows_to_rank_are_never_broadcast(spark, capsys):
    df = spark.range(0, 1000, 1, 4).select("id", (F.col("id") % 3).alias("g"))
    seeded_rank(df, ["id"], by=["g"]).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "BroadcastHashJoin" not in plan


def test_digests_do_not_move_with_the_rows(spark):
    rows = spark.range(100).select("id", F.lit("a").alias("label"))
    plan = stratified_split(rows, "label", ["id"])._jdf.queryExecution().optimizedPlan().toString()
    ranked = plan[: plan.index("Join")]
    assert "md5" in ranked and "_rank_digest" not in plan
