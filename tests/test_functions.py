"""Column helpers: lenient number parsing, NaN handling and exact percentages."""

from __future__ import annotations

from pyspark.sql import functions as F

from splitwright.functions.parsing import is_decimal_text, nan_to_null, parse_decimal
from splitwright.functions.percent import percent


def test_parse_decimal_accepts_only_dot_decimals(spark):
    cases = [
        (" 5 ", 5.0), ("98.6", 98.6), ("-1.5e2", -150.0), (".5", 0.5), ("7.", 7.0), ("+3", 3.0),
        ("?", None), ("", None), ("NaN", None), ("n/a", None), ("0,418", None), ("98,6", None),
        ("7-8", None), ("10/10", None), ("unable", None), ("RA", None), ("Infinity", None), ("5d", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "raw string, want double")
    got = df.select("raw", "want", parse_decimal("raw").alias("got"), is_decimal_text("raw").alias("ok")).collect()
    for r in got:
        assert r["got"] == r["want"], r
        assert r["ok"] == (r["want"] is not None), r


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,), (None,)], "x double")
    assert [r[0] for r in df.select(nan_to_null("x")).collect()] == [None, 1.0, None]


def test_percent_rounds_half_up_without_floats(spark):
    df = spark.createDataFrame([(75, 94), (1, 3), (2, 3), (0, 0), (1, 8), (5, 5)], "n long, t long")
    got = [r[0] for r in df.select(percent("n", "t")).collect()]
    assert got == [79.79, 33.33, 66.67, 0.0, 12.5, 100.0]


def test_percent_tie_rounds_up(spark):
    # 1/800 = 0.125 % exactly: half up gives 0.13
    df = spark.createDataFrame([(1, 800)], "n long, t long")
    assert df.select(percent(F.col("n"), F.col("t"))).first()[0] == 0.13


def test_exact_medians_match_brute_force(spark):
    import random
    import statistics

    from splitwright.operators.prepare import exact_medians, median_table

    rng = random.Random(3)
    cols = {
        "even": [1.0, 2.0, 3.0, 10.0],
        "odd": [5.0, None, 1.0, 3.0],
        "empty": [None, None, None, None],
        "ties": [2.0, 2.0, 2.0, 7.0],
    }
    df = spark.createDataFrame(list(zip(*cols.values())), ", ".join(f"{c} double" for c in cols))
    got = exact_medians(df, list(cols)).first().asDict()
    assert got == {"even": 2.5, "odd": 3.0, "empty": None, "ties": 2.0}
    values = [rng.randint(0, 50) for _ in range(5001)] + [None] * 7
    big = spark.createDataFrame([(v,) for v in values], "x int")
    want = statistics.median([v for v in values if v is not None])
    assert exact_medians(big, ["x"], gather=100).first()["x"] == want
    table = {r["feature"]: (r["median"], r["n_missing"]) for r in median_table(big, ["x"]).collect()}
    assert table == {"x": (want, 7)}
