"""Superseded exports go, datasets export side by side, and chosen folds stack, on the smallest tables."""

from __future__ import annotations

import tempfile
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from splitwright.operators.prepare import cap_rows
from splitwright.plans import pipeline
from splitwright.plans.specs import DATASETS, ed_visits
from splitwright.sources import export as X
from splitwright.sources import storage


def test_only_old_superseded_exports_are_removed(spark, data_dir):
    tables, root, now = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="expiry-"), datetime.now(timezone.utc)
    spec = DATASETS["glyphs"]
    for days in (30, 20, 2, 1):
        info = pipeline.export_dataset(spark, tables, spec, root, written_at=now - timedelta(days=days))
    alone = pipeline.export_dataset(spark, tables, replace(spec, name="other"), root, written_at=now - timedelta(days=400))
    reader = X.read_export(spark, root, info)
    found = {(r["dataset"], r["export_number"]): tuple(r)[2:] for r in pipeline.clean_up_exports(spark, root, now=now).collect()}
    rows = 14 * info.total_rows
    assert found == {("glyphs", 1): (False, True, 0), ("glyphs", 2): (False, True, 0), ("glyphs", 3): (False, False, rows), ("glyphs", 4): (True, False, rows),
                     ("other", 1): (True, False, 14 * alone.total_rows)}
    assert reader.count() == rows and X.remove_superseded(spark, root, now=now) == []
    summary = pipeline.run_datasets(spark, tables, root, [spec], resume=True).collect()
    assert summary[0]["status"] == "ok" and X.committed(spark, root, "glyphs").version == info.version


def test_exports_of_other_processes_stay(spark, data_dir, monkeypatch):
    tables, root = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="foreign-")
    for _ in range(2):
        pipeline.export_dataset(spark, tables, DATASETS["glyphs"], root, written_at=datetime(2020, 1, 1, tzinfo=timezone.utc))
    monkeypatch.setattr(X, "_written", set())
    assert X.remove_superseded(spark, root) == []
    assert [r["removed"] for r in pipeline.clean_up_exports(spark, root).collect()] == [False, False]


def test_stacked_folds_are_the_latest_training_readings(spark, data_dir):
    tables, root = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="stacked-")
    split = pipeline.DATASETS["household_power"].assign(DATASETS["household_power"].prepare(spark, tables)).where("fold >= 8")
    found = pipeline.power_stacked_folds(spark, tables, root=root)
    assert {(r["reading_id"], r["local_fold"] + 5) for r in found.collect()} == {(r["reading_id"], r["fold"]) for r in split.collect()}
    assert pipeline.power_stacked_folds(spark, tables, folds=[1], root=root).columns == found.columns


@pytest.mark.parametrize("n", [0, 1, 4, 5, 6, 9, 40])
def test_a_small_cap_keeps_the_first_rows(spark, n):
    rows = [(i // 2 if i < 12 else 5, i, "x") for i in range(20)] + [(None, 99, "x")]
    df = spark.createDataFrame(rows, "stay long, row long, value string").repartition(3)
    want = sorted(r for r in rows if r[0] is not None)[:n]
    assert sorted(tuple(r) for r in cap_rows(df, n, ["stay", "row"]).collect()) == want
    assert sorted(r["stay"] for r in cap_rows(df, n, ["stay"]).collect()) == [r[0] for r in want]


def test_a_cap_holds_for_features_splits_and_counts(spark, data_dir):
    tables, spec = f"{data_dir}/odd", ed_visits(cap=25)
    everyone = sorted(r["stay_id"] for r in ed_visits().prepare(spark, tables).select("stay_id").collect())
    kept = spec.prepare(spark, tables)
    assert sorted(r["stay_id"] for r in kept.select("stay_id").collect()) == everyone[:25]
    assert spec.counts(spark, tables).agg({"n": "sum"}).first()[0] == spec.assign(kept).count()


def test_an_export_leaves_nothing_but_its_files_in_the_shared_folder(spark, tmp_path):
    rows = spark.range(50).select("id", F.lit("a").alias("label"), F.lit("train").alias("split"), (F.col("id") % 10 + 1).cast("int").alias("fold"))
    before = storage.list_files(spark, storage.shared_dir(spark))
    info = X.write_export(rows, str(tmp_path / "export"), "plain", "classification", "label", ["id"], [], rows_per_file=3)
    assert storage.list_files(spark, storage.shared_dir(spark)) == before
    stored = X.read_export(spark, str(tmp_path / "export"), info)
    assert stored.count() == 14 * 50 and X.files_complete(spark, str(tmp_path / "export"), info)


def test_equal_rows_are_spread_over_files_of_the_size_asked_for(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 4).select(F.lit("a").alias("label"), F.lit("train").alias("split"), F.lit(1).alias("fold"))
    info = X.write_export(rows, str(tmp_path), "plain", "classification", "label", [], [], rows_per_file=1000)
    folder = f"{X.version_dir(str(tmp_path), 'plain', info.version)}/num_clients=2/client_id=1/split=train/local_fold=1"
    assert len(storage.list_files(spark, folder, ".parquet")) == 4 and X.files_complete(spark, str(tmp_path), info)


def test_every_row_is_written_once_for_each_client_and_never_besides(spark, tmp_path, monkeypatch):
    seen, remove = [], storage.remove_dir
    for module in (X, storage):
        monkeypatch.setattr(module, "remove_dir", lambda s, path: (seen.append(path), remove(s, path)))
    rows = spark.range(60).select("id", F.lit("a").alias("label"), F.when(F.col("id") < 50, "train").otherwise("val").alias("split"),
                                  F.when(F.col("id") < 50, F.col("id") % 10 + 1).cast("int").alias("fold"))
    info = X.write_export(rows, str(tmp_path), "plain", "classification", "label", ["id"], [], client_counts=(3, 2))
    assert seen == []  # no copy was stored only to be removed
    want = {(n, c, "train" if i < 50 else "val", (i % 10 - (c - 1) * (10 // n)) % 10 + 1 if i < 50 else None, i)
            for n in (3, 2) for c in range(1, n + 1) for i in range(60)}
    found = [(r["num_clients"], r["client_id"], r["split"], r["local_fold"], r["id"]) for r in X.read_export(spark, str(tmp_path), info).collect()]
    assert len(found) == len(want) and set(found) == want and X.files_complete(spark, str(tmp_path), info)
