"""Text round trips, streaming versus batch results, and per-stay statistics versus DuckDB."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F

from conftest import duck, rows_of
from splitwright.plans import jobs
from splitwright.plans.reference_sql import STAY_VITAL_STATS_SQL
from splitwright.sources.tables import read_table
from splitwright.streaming import jobs as streams


def _same(a, b):
    return sorted(map(repr, a)) == sorted(map(repr, b))


def _blank_to_null(df):
    return df.select(*[F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if f.dataType.typeName() == "string"
                       else F.col(f.name) for f in df.schema.fields])


def test_streams_equal_batch_and_resume_without_repeats(spark, odd):
    base = tempfile.mkdtemp(prefix="streams-")
    for run, batch in [
        (streams.run_power_stream, jobs.power_readings_prepared),
        (streams.run_vitals_stream, jobs.stay_vital_stats),
    ]:
        sink, ckpt = f"{base}/{run.__name__}/sink", f"{base}/{run.__name__}/ckpt"
        first = run(spark, odd, sink, ckpt).collect()
        again = run(spark, odd, sink, ckpt).collect()
        want = batch(spark, odd).collect()
        assert _same(first, want) and _same(again, want)
    counts = streams.run_flow_class_stream(spark, odd, f"{base}/f/sink", f"{base}/f/ckpt")
    batch_counts = jobs.flow_records_prepared(spark, odd).where("attack_type is not null").groupBy("attack_type").count()
    assert rows_of(counts) == rows_of(batch_counts)


def test_stay_vital_stats_match_sql(spark, odd, small):
    for tables in (odd, small):
        got = rows_of(jobs.stay_vital_stats(spark, tables))
        want = sorted(duck(tables, ["ed_vitals"]).execute(STAY_VITAL_STATS_SQL).fetchall(), key=repr)
        assert len(got) == len(want)
        got_by = {r[0]: r for r in got}
        for w in want:
            g = got_by[w[0]]
            for a, b in zip(g, w):
                assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (g, w)


def test_stay_feature_medians_match_sql_and_approx_meets_rank_bound(spark, odd, small):
    from splitwright.plans.reference_sql import STAY_FEATURE_MEDIANS_SQL, STAY_FEATURE_ROWS_SQL

    for tables in (odd, small):
        got = {r["feature"]: (r["median"], r["n_missing"]) for r in jobs.stay_feature_medians(spark, tables).collect()}
        con = duck(tables, ["ed_vitals", "ed_stays", "ed_triage"])
        want = {f: (m, n) for f, m, n in con.execute(STAY_FEATURE_MEDIANS_SQL).fetchall()}
        assert set(got) == set(want)
        for f, (m, n) in want.items():
            assert got[f][1] == n, f
            assert (m is None and got[f][0] is None) or math.isclose(got[f][0], m, rel_tol=1e-9), (f, got[f], m)
        approx = {r["feature"]: r["median"] for r in jobs.stay_feature_medians_approx(spark, tables).collect()}
        for f, (m, _) in want.items():
            if m is None:
                assert approx[f] is None
                continue
            values = sorted(v for (v,) in con.execute(
                f"WITH rows AS ({STAY_FEATURE_ROWS_SQL}) SELECT CAST({f} AS DOUBLE) FROM rows WHERE {f} IS NOT NULL"
            ).fetchall())
            n = len(values)
            mid = (n + 1) / 2
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, approx[f], rel_tol=1e-12, abs_tol=1e-12)]
            assert ranks, f
            slack = 0.001 * n
            assert min(ranks) <= math.ceil(mid + slack) and max(ranks) >= math.floor(mid - slack), f
