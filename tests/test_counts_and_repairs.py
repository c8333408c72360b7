"""Counted reports against whole assignments, and exports or inputs that are damaged on purpose."""

from __future__ import annotations

import json
import shutil
import tempfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from splitwright.operators.prepare import exact_medians
from splitwright.plans import jobs, pipeline
from splitwright.plans.specs import DATASETS, assigned
from splitwright.sources import export as X


@pytest.fixture(scope="module")
def tiny(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", list(DATASETS))
def test_counts_equal_those_of_the_assigned_rows(spark, tiny, name):
    spec = DATASETS[name]
    label = F.col(spec.label).cast("string") if spec.stratified else F.lit(None).cast("string")
    want = Counter(tuple(r) for r in assigned(spark, tiny, spec).select(label, "split", "fold").collect())
    got = {(r["label"], r["split"], r["fold"]): r["n"] for r in spec.counts(spark, tiny).collect()}
    assert got == dict(want)
    assert spec.columns(spark, tiny).names == spec.prepare(spark, tiny).columns


def test_exact_median_gathers_nothing_when_most_values_tie(spark):
    values = [3.0] * 900 + [float(i) for i in range(100)]
    df = spark.createDataFrame([(v, float(i)) for i, v in enumerate(values)], "tied double, spread double")
    assert exact_medians(df, ["tied", "spread"]).first() == (3.0, 499.5)
    halves = spark.createDataFrame([(0.0,)] * 500 + [(1.0,)] * 500, "x double")
    assert exact_medians(halves, ["x"]).first()[0] == 0.5


def test_readings_without_an_instant_come_last_in_time_order(spark, tmp_path):
    # readings made up for the test; the first has no valid date
    names = ["global_active_power", "global_reactive_power", "voltage", "global_intensity", "sub_metering_1", "sub_metering_2", "sub_metering_3"]
    rows = [(i, "hh-1", "31/2/2007" if i == 0 else f"{20 - i}/1/2007", "10:00:00", *["1.0"] * 7) for i in range(20)]
    spark.createDataFrame(rows, ["reading_id", "meter_id", "date", "time", *names]).write.parquet(f"{tmp_path}/power_readings.parquet")
    got = {r["reading_id"]: r["split"] for r in jobs.power_time_ordered_split(spark, str(tmp_path)).collect()}
    assert len(got) == 20 and got[0] == "test" and got[1] == "test" and got[19] == "train"
    moves = {r["split"]: (r["rows"], r["late_rows"], r["moved_rows"]) for r in jobs.power_late_split_moves(spark, str(tmp_path)).collect()}
    assert moves == {"train": (16, 14, 0), "val": (2, 2, 2), "test": (2, 2, 2)}


def test_missing_folders_are_left_out_of_reports_and_restored_by_a_restart(spark, tiny):
    root = tempfile.mkdtemp(prefix="export-")
    spec = DATASETS["net_flows"]
    info = pipeline.export_dataset(spark, tiny, spec, root)
    base = Path(X.version_dir(root, info.dataset, info.version))
    shutil.move(base / "num_clients=2" / "client_id=1", tempfile.mkdtemp())
    shutil.move(base / "num_clients=2" / "client_id=2" / "split=train" / "local_fold=4", tempfile.mkdtemp())
    rows = {(r["num_clients"], r["client_id"]): r for r in pipeline.client_report(spark, root, info).collect()}
    assert (2, 1) not in rows and len(rows) == 13
    assert len(rows[2, 2]["fold_sizes"]) == 9 and len(rows[3, 1]["fold_sizes"]) == 10
    assert not X.files_complete(spark, root, info)
    pipeline.run_datasets(spark, tiny, root, specs=[spec], resume=True).collect()
    again = X.committed(spark, root, spec.name)
    assert again.version != info.version and X.files_complete(spark, root, again)


def test_report_document_is_the_one_written(spark, tiny):
    report = pipeline.export_report_json(spark, tiny).collect()
    assert len({json.loads(r["report_json"])["generated_at"] for r in report}) == 1
