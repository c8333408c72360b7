"""Clients with data of their own, and the erasure of patients from stored exports."""

from __future__ import annotations

import random
import tempfile
from collections import Counter, defaultdict

import pytest

from splitwright.operators.dealing import deal_groups
from splitwright.plans import jobs, pipeline
from splitwright.plans.specs import ED_VISITS
from splitwright.sources import export as X
from splitwright.sources.storage import list_dirs
from splitwright.sources.tables import read_table


def check_fair(owner: dict, sizes: Counter, clients: int, tolerance: float) -> None:
    loads, least = Counter({c: 0 for c in range(1, clients + 1)}), defaultdict(lambda: 10**9)
    for group, client in owner.items():
        loads[client] += sizes[group]
        least[client] = min(least[client], sizes[group])
    assert all(loads[c] - least[c] <= min(loads.values()) + tolerance * sum(sizes.values()) for c in loads if loads[c])


@pytest.mark.parametrize("bundles, tolerance", [(4096, 0), (20, 0.15)])
def test_groups_are_dealt_whole_and_fairly(spark, bundles, tolerance):
    rng = random.Random(1)
    rows = [(rng.choice(["big", None, f"g{rng.randrange(200)}"]), i) for i in range(3000)]  # made-up groups
    found = deal_groups(spark.createDataFrame(rows, "name string, id long"), "name", bundles=bundles).collect()
    assert Counter((r["num_clients"], r["id"]) for r in found) == Counter((k, i) for k in (2, 3, 4, 5) for _, i in rows)
    for k in (2, 3, 4, 5):
        pairs = {(r["name"], r["client_id"]) for r in found if r["num_clients"] == k}
        assert len(pairs) == len(dict(pairs)) and {c for _, c in pairs} == set(range(1, k + 1))
        check_fair(dict(pairs), Counter(name for name, _ in rows), k, tolerance)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_device_trains_one_client(spark, data_dir, folder):
    tables, root = f"{data_dir}/{folder}", tempfile.mkdtemp(prefix="devices-")
    rows = pipeline.flow_device_client_export(spark, tables, root).select(*X.PARTITIONS, "flow_id", "orig_host", "attack_type").toPandas()
    split = {r["flow_id"]: r["split"] for r in jobs.flow_split_assignment(spark, tables).collect()}
    parts = Counter(split.values())
    assert (rows["flow_id"].map(split) == rows["split"]).all()
    train = rows[rows["split"] == "train"]
    assert rows[rows["split"] != "train"]["local_fold"].isna().all()
    for k, own in train.groupby("num_clients"):
        assert len(own) == own["flow_id"].nunique() == parts["train"]
        owners = own.groupby("orig_host")["client_id"].agg(["nunique", "first"])
        assert (owners["nunique"] == 1).all()
        check_fair(owners["first"].to_dict(), Counter(own["orig_host"]), k, 0.01)
        for _, client in own.groupby("client_id"):
            for _, part in [("", client), *client.groupby("attack_type")]:
                sizes = part["local_fold"].value_counts().reindex(range(1, 11), fill_value=0)
                assert sizes.max() - sizes.min() <= 1
    shared = rows[rows["split"] != "train"].groupby(["num_clients", "client_id"])["flow_id"].nunique()
    assert len(shared) == 14 and (shared == parts["val"] + parts["test"]).all()
    info = X.committed(spark, root, "net_flows")
    folders = X.read_manifest(spark, root, info)
    assert folders.count() == 14 * 12 and folders.agg({"rows": "sum"}).first()[0] == len(rows)
    assert (info.train_rows, info.val_rows, info.test_rows) == (parts["train"], parts["val"], parts["test"])


def versions(spark, root: str) -> list[str]:
    return [d for d in list_dirs(spark, X.dataset_dir(root, ED_VISITS.name)) if d.startswith("version=")]


def test_erased_patients_leave_every_export(spark, data_dir, monkeypatch):
    tables, root = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="erasure-")
    by_patient = f"{root}/by_patient"
    for done in (True, True, False):  # superseded, current, and stopped before its commit
        pipeline.export_dataset(spark, tables, ED_VISITS, root, commit=done)
    before = pipeline.ed_patient_client_export(spark, tables, by_patient).toPandas()
    visits = X.read_export(spark, root, X.committed(spark, root, ED_VISITS.name)).toPandas()
    stays = read_table(spark, tables, "ed_stays")
    patients = stays.where("subject_id % 10 = 0").select("subject_id")
    gone = {r[0] for r in patients.collect()}
    gone_stays = {r["stay_id"] for r in stays.collect() if r["subject_id"] in gone}

    assert pipeline.erase_patients(spark, tables, patients, root, by_patient) == []
    rows = lambda frame: Counter(map(tuple, frame.astype(object).where(frame.notna(), None).values.tolist()))
    for place, old, column, erased in ((by_patient, before, "subject_id", gone), (root, visits, "stay_id", gone_stays)):
        now = X.read_export(spark, place, X.committed(spark, place, ED_VISITS.name)).toPandas()
        assert 0 < len(now) < len(old) and rows(now) == rows(old[~old[column].isin(erased)])
        assert len(versions(spark, place)) == 1
        info = X.committed(spark, place, ED_VISITS.name)
        assert X.files_complete(spark, place, info) and X.read_manifest(spark, place, info).count() == 14 * 12

    kept = versions(spark, root)
    assert pipeline.erase_patients(spark, tables, patients, root, by_patient) == [] and versions(spark, root) == kept

    monkeypatch.setattr(X, "_written", set())  # as if another process had written the exports
    left = pipeline.erase_patients(spark, tables, stays, root, by_patient)
    assert len(left) == 2 and all(v.startswith(root) for v in left)
    info = X.committed(spark, root, ED_VISITS.name)
    assert X.read_export(spark, root, info).count() == 0 == info.total_rows
