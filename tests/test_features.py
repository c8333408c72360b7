"""Histories, model features and forecasts against plain versions; rows made up for the test are marked as such."""

from __future__ import annotations

import json
import random
from pathlib import Path
from statistics import median

import pytest
from pyspark.sql import functions as F

from splitwright.operators.encoding import number_features
from splitwright.sources.storage import shared_dir


def plain_histories(rows, steps, step):
    """``rows`` are (series, id, seconds, value)."""
    first = {}
    for series, i, at, value in sorted(rows, key=lambda r: r[1]):
        if at is not None and value is not None:
            first.setdefault((series, at), value)
    found = {}
    for series, i, at, _ in rows:
        history = [first.get((series, at - step * k)) for k in range(steps, 0, -1)] if at is not None else [None]
        if None not in history:
            found[i] = history
    return found


def test_columns_without_training_values_become_zero(spark):
    rows = [(True, None, 5.0, "a"), (True, None, 5.0, None), (False, 3, 9.0, "b"), (False, None, None, None)]  # made up
    df = spark.createDataFrame(rows, "fit boolean, empty int, same double, name string")
    got = number_features(df, df.where("fit"), ["empty", "name", "same"]).orderBy(F.desc("fit"), "name").collect()
    assert sorted(map(tuple, (r["features"] for r in got))) == [(0.0, 0.0, 0.0)] * 3 + [(0.0, 0.5, 0.0)]
    assert df.columns + ["features"] == number_features(df, df.where("fit"), ["empty", "name", "same"]).columns
