"""Jobs compared row for row with their independent DuckDB statements, on two table folders."""

from __future__ import annotations

import math

import pytest

from conftest import duck, rows_of
from splitwright.plans import jobs
from splitwright.plans.reference_sql import REFERENCE_SQL

TABLES = ["power_readings", "flow_records", "glyph_samples", "ed_stays", "ed_vitals", "ed_triage"]


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["odd", "small"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    got = _norm(rows_of(getattr(jobs, name)(spark, tables)))
    want = _norm(duck(tables, TABLES).execute(REFERENCE_SQL[name]).fetchall())
    assert got == want
