"""Data-quality reports checked against brute-force pandas versions on whole test tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from splitwright.operators.ordering import late_rows
from splitwright.plans import datasets as ds
from splitwright.plans import jobs
from splitwright.sources.tables import read_table


def _late_by_brute_force(prepared: pd.DataFrame) -> pd.DataFrame:
    at = pd.to_datetime(prepared["date"] + " " + prepared["time"], format="%d/%m/%Y %H:%M:%S", errors="coerce")
    df = prepared.assign(_s=(at - pd.Timestamp("1970-01-01")).dt.total_seconds()).sort_values("reading_id")
    df["_prior"] = df.groupby("meter_id")["_s"].transform(lambda s: s.cummax().shift(1))
    df["_lag"] = np.where(df["_s"] < df["_prior"], df["_prior"] - df["_s"], np.nan)
    df["_late"] = df["_lag"].notna()
    df["_late_id"] = df["reading_id"].where(df["_late"])
    return df.groupby("meter_id").agg(readings=("reading_id", "size"), unparsed_times=("_s", lambda s: s.isna().sum()),
                                      late_readings=("_late", "sum"), max_lag_seconds=("_lag", "max"),
                                      first_late_reading_id=("_late_id", "min"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_power_late_readings_equal_a_sequential_scan(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    prepared = ds.power_readings_prepared(spark, tables).select("meter_id", "reading_id", "date", "time").toPandas()
    want = _late_by_brute_force(prepared)
    got = jobs.power_late_readings(spark, tables).toPandas().set_index("meter_id").sort_index()
    assert len(got) == len(want)
    for c in want.columns:
        pd.testing.assert_series_equal(got[c].astype("float64"), want[c].astype("float64"), check_names=False)


def test_late_rows_carry_the_maximum_across_buckets(spark):
    # made-up readings: group "a" goes back in time across bucket borders, "b" has a null value
    rows = [("a", 1, 10), ("a", 2, 50), ("a", 3, 20), ("a", 7, 60), ("a", 8, 40), ("a", 12, 55),
            ("b", 4, 5), ("b", 5, None), ("b", 6, 3), ("b", 9, 7)]
    df = spark.createDataFrame(rows, "g string, pos long, v long")
    got = {(r["g"], r["pos"]): (r["prior_max"], r["lag"], r["late"])
           for r in late_rows(df, "g", "pos", "v", buckets=4).collect()}
    assert got == {
        ("a", 1): (None, None, False), ("a", 2): (10, None, False), ("a", 3): (50, 30, True),
        ("a", 7): (50, None, False), ("a", 8): (60, 20, True), ("a", 12): (60, 5, True),
        ("b", 4): (None, None, False), ("b", 5): (5, None, False), ("b", 6): (5, 2, True),
        ("b", 9): (5, None, False),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_triage_equals_grouping_in_pandas(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    triage = read_table(spark, tables, "ed_triage").where("stay_id is not null").toPandas()
    compared = [c for c in triage.columns if c != "stay_id"]
    want = {}
    for stay, g in triage.groupby("stay_id"):
        if len(g) < 2:
            continue
        # a missing value (None or NaN) counts as one value of its own, and NaN equals NaN
        differing = [c for c in compared
                     if g[c].map(lambda v: "<missing>" if v is None or (isinstance(v, float) and np.isnan(v)) else v)
                     .nunique() > 1]
        want[stay] = (len(g), differing)
    got = {r["stay_id"]: (r["triage_rows"], list(r["differing_columns"]))
           for r in jobs.ed_duplicate_triage(spark, tables).collect()}
    assert got == want


def test_duplicate_triage_counts_nan_and_null_as_one_missing_value(spark, tmp_path):
    # made-up triage rows: stay 1 has NaN and null temperatures only, stay 2 has NaN and a reading
    rows = [(1, 1, float("nan"), "a"), (1, 1, None, "a"), (2, 2, float("nan"), "b"), (2, 2, 98.6, "b"),
            (3, 3, 97.0, "c")]
    spark.createDataFrame(rows, "subject_id long, stay_id long, temperature double, chiefcomplaint string") \
        .write.parquet(str(tmp_path / "ed_triage.parquet"))
    got = {r["stay_id"]: list(r["differing_columns"]) for r in jobs.ed_duplicate_triage(spark, str(tmp_path)).collect()}
    assert got == {1: [], 2: ["temperature"]}
