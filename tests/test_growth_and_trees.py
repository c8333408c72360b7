"""Splits that grow, splits by patient, forward cross-validation, and exports held as text files."""

from __future__ import annotations

import json
import tempfile
from collections import Counter, defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from splitwright.operators.clients import forward_iterations, union_folds
from splitwright.operators.splits import grow_stratified_split, stratified_split
from splitwright.plans import jobs, pipeline
from splitwright.sources import export as X
from splitwright.sources.tables import read_table


def test_growing_a_split_moves_no_row_and_keeps_the_shares(spark):
    # class b has too few rows until the second delivery, class c always
    rows = [(i, "a") for i in range(500)] + [(1000 + i, "b") for i in range(13)] + [(2000 + i, "c") for i in range(9)] + [(3000, None)]
    df = spark.createDataFrame(rows, "id long, label string")
    first = stratified_split(df.where("id % 3 > 0"), "label", ["id"])
    rows_of = lambda found: {r["id"]: (r["id"], r["label"], r["split"], r["fold"]) for r in found.collect()}
    before = rows_of(first)
    assert {r[1] for r in before.values()} == {"a"}
    after = rows_of(grow_stratified_split(first, df, "label", ["id"]))
    assert len(after) == 513 and all(after[i] == r for i, r in before.items())
    for label, n in (("a", 500), ("b", 13)):
        splits = Counter(r[2] for r in after.values() if r[1] == label)
        assert all(abs(splits[s] - share * n) <= 3 for s, share in (("train", 0.8), ("val", 0.1), ("test", 0.1)))
        folds = Counter(r[3] for r in after.values() if r[1] == label and r[2] == "train")
        assert max(folds.values()) - min(folds[i] for i in range(1, 11)) <= 1


def test_forward_iterations_train_on_earlier_folds_only(spark):
    rows = spark.createDataFrame([(i, i % 4 + 1) for i in range(12)], "id int, fold int")
    got = Counter((r["iteration"], r["fold"], r["role"]) for r in forward_iterations(rows, 4).collect())
    want = {(i, f, "train"): 3 for i in range(1, 4) for f in range(1, i + 1)} | {(i, i + 1, "validate"): 3 for i in range(1, 4)}
    assert got == want


def test_readings_validate_once_and_never_before_their_training_rows(spark, data_dir):
    rows = jobs.power_forward_cv(spark, f"{data_dir}/sf0.001")
    ends = rows.groupBy("iteration").agg(F.max(F.when(F.col("role") == "train", F.col("reading_at"))).alias("trained"),
                                         F.min(F.when(F.col("role") == "validate", F.col("reading_at"))).alias("validated")).collect()
    assert len(ends) == 9 and all(r["trained"] <= r["validated"] for r in ends)
    assert rows.where("role = 'validate'").groupBy("reading_id").count().where("count > 1").count() == 0


def test_stacked_folds_keep_repeated_rows(spark):
    rows = spark.createDataFrame([("train", 1, "x"), ("train", 1, "x"), ("train", 2, "y"), ("train", 3, "z"), ("val", None, "v")], "split string, local_fold int, x string")
    assert sorted(r["x"] for r in union_folds(rows, [1, 3]).collect()) == ["x", "x", "z"]


def test_patients_stay_in_one_part(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    got = pipeline.ed_patient_client_export(spark, tables).where("num_clients = 3 and client_id = 1").collect()
    places = defaultdict(set)
    for r in got:
        places[r["subject_id"]].add((r["split"], r["local_fold"]))
    assert all(len(p) == 1 for p in places.values()) and len(got) == jobs.ed_stay_features_all(spark, tables).count()
    sizes = Counter(next(iter(p)) for p in places.values())
    folds = [sizes["train", i] for i in range(1, 11)]
    assert max(folds) - min(folds) <= 1 and sum(folds) == len(places) - -(-len(places) // 5)


def test_the_patient_export_leaves_other_exports_alone(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    root = pipeline.ensure_exports(spark, tables)
    before = json.dumps([i.version for i in X.discover(spark, root)])
    pipeline.ed_patient_client_export(spark, tables)
    assert json.dumps([i.version for i in X.discover(spark, root)]) == before
