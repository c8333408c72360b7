"""Values of the counting reports against plain counts, and the whole per-stay table against a plain version."""

from __future__ import annotations

import math
import re
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from splitwright.plans import jobs

LABELS = {"net_flows": (jobs.flow_split_assignment, "attack_type"), "glyphs": (jobs.glyph_split_assignment, "letter"), "ed_visits": (jobs.ed_split_assignment, "disposition")}


@pytest.fixture(scope="module")
def tables(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def assigned(spark, tables) -> dict[str, list[tuple]]:
    """Label, split and fold of every row that a split keeps."""
    return {name: [(str(r[label]), r["split"], r["fold"]) for r in job(spark, tables).select(label, "split", "fold").collect()] for name, (job, label) in LABELS.items()}


@pytest.fixture(scope="module")
def labels(spark, tables) -> dict[str, list]:
    """Label of every prepared row."""
    frames = {"net_flows": jobs.flow_records_prepared(spark, tables).select("attack_type"), "glyphs": jobs.glyph_samples_prepared(spark, tables).select("letter"),
              "ed_visits": jobs.ed_stay_features(spark, tables).select("disposition")}
    return {name: [None if r[0] is None else str(r[0]) for r in df.collect()] for name, df in frames.items()}


def values(df) -> set[tuple]:
    return {tuple(round(x, 12) if isinstance(x, float) else x for x in r) for r in df.collect()}


def test_class_reports(spark, tables, labels):
    summary, top = set(), set()
    for name, found in labels.items():
        n = Counter(x for x in found if x is not None)
        kept = [v for v in n.values() if v >= 10]
        summary.add((name, len(n), min(n.values()), sum(kept), len(kept), found.count(None)))
        top |= {(name, i, x, v) for i, (x, v) in enumerate(sorted(n.items(), key=lambda p: (-p[1], p[0]))[:5], 1)}
    assert values(jobs.dataset_class_summary(spark, tables)) == summary
    assert values(jobs.top_classes(spark, tables)) == top


def test_profiles(spark, tables, labels):
    features = {"net_flows": 23, "glyphs": 16, "ed_visits": 28}
    want = {(name, len(found), features[name] + 1, features[name], len({*found} - {None})) for name, found in labels.items()}
    want.add(("household_power", jobs.power_readings_prepared(spark, tables).count(), 10, 9, None))
    assert values(jobs.dataset_profiles(spark, tables)) == want


def test_shares_of_splits_and_folds(spark, tables, assigned):
    shares, top, folds = set(), set(), set()
    for name, rows in assigned.items():
        for split in ("train", "val", "test"):
            n = Counter(label for label, s, _ in rows if s == split)
            shares |= {(name, split, x, v, round(v / n.total(), 12)) for x, v in n.items()}
            top |= {(name, split, i, x, v, round(v / n.total(), 12)) for i, (x, v) in enumerate(sorted(n.items(), key=lambda p: (-p[1], p[0]))[:3], 1)}
        trained = {label for label, s, _ in rows if s == "train"}
        for fold in range(1, 11):
            n = Counter(label for label, _, f in rows if f == fold)
            folds |= {(name, fold, x, n[x]) for x in trained}
    assert values(jobs.split_class_shares(spark, tables)) == shares
    assert values(jobs.top_classes_per_split(spark, tables)) == top
    found = jobs.fold_class_counts(spark, tables).collect()
    by_size = lambda rows: {k: sorted(v) for k, v in rows.items()}
    got, want, totals = defaultdict(list), defaultdict(list), Counter()
    for r in found:
        got[r["dataset"], r["label"]].append(r["n"])
        totals[r["dataset"], r["fold"]] += r["n"]
    for name, _, label, n in folds:
        want[name, label].append(n)
    assert by_size(got) == by_size(want)  # which fold gets the larger count is open
    assert all(math.isclose(r["share"], r["n"] / totals[r["dataset"], r["fold"]]) for r in found)


def test_sizes_and_balance(spark, tables, assigned):
    power = Counter(r["split"] for r in jobs.power_split_assignment(spark, tables).select("split").collect())
    sizes = {name: Counter(s for _, s, _ in rows) for name, rows in assigned.items()} | {"household_power": power}
    percent = lambda part, total: (20000 * part + total) // (2 * total) / 100
    assert values(jobs.split_sizes(spark, tables)) == {(name, s, n[s], percent(n[s], n.total())) for name, n in sizes.items() for s in ("train", "val", "test")}
    visits = Counter((s, label) for label, s, _ in assigned["ed_visits"])
    assert values(jobs.ed_split_label_balance(spark, tables)) == {(s, visits[s, "1"], visits[s, "0"]) for s in ("train", "val", "test")}


def test_the_whole_table_of_stays(spark, tables):
    read = lambda name: pq.read_table(f"{tables}/{name}.parquet").to_pylist()
    number = lambda t: float(t) if t is not None and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", t) else None
    measures = {"heartrate": "mean std min max count", "resprate": "mean std min max", "o2sat": "mean std min max", "sbp": "mean std min max",
                "dbp": "mean std min max", "temperature": "mean std", "pain": "mean max"}
    stats = {"mean": lambda v: statistics.fmean(v) if v else None, "std": lambda v: statistics.stdev(v) if len(v) > 1 else None,
             "min": lambda v: min(v, default=None), "max": lambda v: max(v, default=None), "count": len}
    vitals, triage, rows = defaultdict(list), defaultdict(list), []
    for r in read("ed_vitals"):
        vitals[r["stay_id"]].append(r)
    for r in read("ed_triage"):
        triage[r["stay_id"]].append(r["acuity"])
    for stay in read("ed_stays"):
        own = vitals.get(stay["stay_id"])
        if own and stay["disposition"] in ("HOME", "ADMITTED"):
            found = [stats[s]([x for r in own if (x := number(r[m])) is not None]) for m, names in measures.items() for s in names.split()]
            for acuity in triage.get(stay["stay_id"], [None]):
                rows.append([stay["stay_id"], *found, acuity, int(stay["gender"] == "M"), int(stay["arrival_transport"] == "AMBULANCE"), int(stay["disposition"] == "ADMITTED")])
    for c in range(1, 27):
        known = [r[c] for r in rows if r[c] is not None]
        for r in rows:
            r[c] = r[c] if r[c] is not None or not known else statistics.median(known)
    key = lambda r: tuple(round(x, 6) if x is not None else -1 for x in r)
    got = sorted((list(r) for r in jobs.ed_stay_features(spark, tables).collect()), key=key)
    assert len(got) == len(rows) > 100
    for a, b in zip(got, sorted(rows, key=key)):
        assert a == pytest.approx(b, rel=1e-9, abs=1e-9)
