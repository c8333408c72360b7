"""Whole jobs on the smallest tables: export, read-back reports, audit, refresh and restart."""

from __future__ import annotations

import tempfile
from collections import Counter
from pathlib import Path

import pytest
from splitwright.plans import pipeline
from splitwright.plans.specs import DATASETS
from splitwright.sources import export as X


@pytest.fixture(scope="module")
def tiny(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def root(spark, tiny) -> str:
    r = tempfile.mkdtemp(prefix="export-")
    pipeline.ensure_exports(spark, tiny, r)
    return r


def test_all_datasets_exported_and_discovered(spark, root):
    found = {i.dataset for i in X.discover(spark, root)}
    assert found == set(DATASETS)


def test_audit_of_correct_export_is_clean(spark, tiny, root):
    rows = pipeline.split_audit(spark, tiny, root).collect()
    assert len(rows) == 24
    assert all(r["violations"] == 0 for r in rows), [r for r in rows if r["violations"]]


def test_client_report_and_config_report(spark, tiny, root):
    clients = pipeline.export_client_report(spark, tiny, root)
    rows = clients.collect()
    assert len(rows) == 4 * 14
    for r in rows:
        assert len(r["fold_sizes"]) == 10
        assert r["train_total"] == sum(r["fold_sizes"])
    power = [r for r in rows if r["dataset"] == "household_power"]
    assert all(r["class_distribution"] == {} for r in power)
    assert {r["features"] for r in rows} == {23, 16, 9, 28}
    configs = pipeline.config_report(clients).collect()
    assert len(configs) == 16
    for c in configs:
        assert c["total_rows"] == c["train_rows"] + c["val_rows"] + c["test_rows"]
        assert c["avg_fold_size"] == c["train_rows"] // c["num_folds"]


def test_every_client_shares_holdouts(spark, tiny, root):
    rows = pipeline.shared_holdout_sizes(spark, tiny, root).collect()
    by_dataset = {}
    for r in rows:
        by_dataset.setdefault(r["dataset"], set()).add((r["train_rows"], r["val_rows"], r["test_rows"]))
    assert all(len(v) == 1 for v in by_dataset.values())
    discovery = {(r["dataset"], r["num_clients"]): r["n_clients"] for r in pipeline.export_discovery(spark, tiny, root).collect()}
    assert len(discovery) == 16 and all(v == k for (_, k), v in discovery.items())


def test_refresh_replaces_only_the_chosen_dataset(spark, tiny):
    r = tempfile.mkdtemp(prefix="refresh-")
    pipeline.ensure_exports(spark, tiny, r)
    before = {i.dataset: i.version for i in X.discover(spark, r)}
    counts = pipeline.export_dataset_refresh(spark, tiny, "glyphs", r).collect()
    after = {i.dataset: i.version for i in X.discover(spark, r)}
    assert after["glyphs"] != before["glyphs"]
    assert {k: v for k, v in after.items() if k != "glyphs"} == {k: v for k, v in before.items() if k != "glyphs"}
    glyph_rows = {r["rows"] for r in counts if r["dataset"] == "glyphs"}
    assert len(glyph_rows) == 1


def test_restart_finishes_only_what_is_missing(spark, tiny):
    r = tempfile.mkdtemp(prefix="restart-")
    specs = list(DATASETS.values())
    kept = [pipeline.export_dataset(spark, tiny, s, r) for s in specs[:2]]
    pipeline.export_dataset(spark, tiny, specs[2], r, commit=False)
    summary = pipeline.run_datasets(spark, tiny, r, resume=True).collect()
    assert [s["status"] for s in summary] == ["ok"] * 4
    now = {i.dataset: i.version for i in X.discover(spark, r)}
    assert [now[k.dataset] for k in kept] == [k.version for k in kept]
    assert set(now) == set(DATASETS)
    fresh = {s["dataset"]: (s["train_rows"], s["val_rows"], s["test_rows"])
             for s in pipeline.run_datasets(spark, tiny, tempfile.mkdtemp(prefix="fresh-")).collect()}
    assert {s["dataset"]: (s["train_rows"], s["val_rows"], s["test_rows"]) for s in summary} == fresh


def test_failing_dataset_does_not_stop_others(spark, tiny):
    from dataclasses import replace

    def broken(spark, tables):
        raise ValueError("made-up failure for the test")

    specs = [DATASETS["glyphs"], replace(DATASETS["net_flows"], prepare=broken)]
    out = {r["dataset"]: r for r in pipeline.run_datasets(spark, tiny, tempfile.mkdtemp(prefix="fail-"), specs).collect()}
    assert out["glyphs"]["status"] == "ok"
    assert out["net_flows"]["status"] == "failed" and "made-up failure" in out["net_flows"]["error"]


def test_cv_iteration_validates_the_rotated_source_fold(spark, tiny, root):
    rows = pipeline.flow_cv_iteration(spark, tiny, 3, 2, 4, root).collect()
    assigned = {r["flow_id"]: r["fold"] for r in
                DATASETS["net_flows"].assign(DATASETS["net_flows"].prepare(spark, tiny)).where("split='train'").collect()}
    start = ((2 - 1) * (10 // 3)) % 10
    src = (start + 4 - 1) % 10 + 1
    assert {r["flow_id"] for r in rows} == set(assigned)
    assert {r["flow_id"] for r in rows if r["role"] == "validate"} == {f for f, fold in assigned.items() if fold == src}


def test_fold_file_tree_has_every_file(spark, tiny, root):
    listing = pipeline.power_reference_layout_export(spark, tiny, root).collect()
    assert len(listing) == 168
    assert {r["columns"] for r in listing} == {10}
    per_client = Counter()
    for r in listing:
        per_client[r["file_path"].split("/")[1] + r["file_path"].split("/")[2]] += r["rows"]
    info = X.committed(spark, root, "household_power")
    assert set(per_client.values()) == {info.total_rows}


def test_nested_report_and_json(spark, tiny, root):
    import json

    report = pipeline.split_report(spark, tiny, root, generated_at="2024-01-02 03:04:05")
    rows = {r["dataset"]: r for r in report.collect()}
    assert set(rows) == set(DATASETS)
    flows = rows["net_flows"]
    assert [c["num_clients"] for c in flows["configurations"]] == [2, 3, 4, 5]
    assert [len(c["clients"]) for c in flows["configurations"]] == [2, 3, 4, 5]
    assert flows["generated_at"] == "2024-01-02T03:04:05"
    assert rows["ed_visits"]["info"]["full_name"] is None and rows["ed_visits"]["info"]["domain"] == {}
    assert rows["glyphs"]["info"]["domain"]
    docs = pipeline.export_report_json(spark, tiny, root).collect()
    parsed = {d["dataset"]: json.loads(d["report_json"]) for d in docs}
    assert parsed["net_flows"]["configurations"][0]["summary"]["total_rows"] == \
        flows["configurations"][0]["summary"]["total_rows"]


def test_export_file_sizes_match_the_files_on_disk(spark, tiny, root):
    got = {(r["dataset"], r["num_clients"], r["client_id"]): (r["files"], r["bytes"], r["rows"])
           for r in pipeline.export_file_sizes(spark, tiny, root).collect()}
    want = {}
    for info in X.discover(spark, root):
        base = Path(X.version_dir(root, info.dataset, info.version).removeprefix("file:"))
        for f in base.rglob("*.parquet"):
            parts = dict(p.split("=", 1) for p in f.relative_to(base).parts[:-1])
            key = (info.dataset, int(parts["num_clients"]), int(parts["client_id"]))
            n, b = want.get(key, (0, 0))
            want[key] = (n + 1, b + f.stat().st_size)
    assert {k: v[:2] for k, v in got.items()} == want
    counts = {(r["dataset"], r["num_clients"], r["client_id"]): r["rows"]
              for r in pipeline.client_row_counts(spark, root).collect()}
    assert {k: v[2] for k, v in got.items()} == counts
