"""Removal of repeated strings against a plain comparison of all windows, on text made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from splitwright.llm import suffixes
from splitwright.llm.queries import share_package


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdefgh ijklmnop\n é", k=n))
    base, passage, short = text(3000), text(420), text(399)
    found = [text(rng.randint(0, 900)) for _ in range(20)] + [base] * 4 + [base[:k] + "#" + base[k + 1 :] for k in (5, 700, 1500, 2990)]
    found += [text(100 + k) + passage + text(77 * k) for k in range(6)] + [text(k) + short + text(300) for k in range(5)]
    found += [passage[:401] + text(20) + passage[3:], "x" * 2500, "x" * 400, "ab" * 400, text(500) + "x" * 399, None, "", " ", "é" * 700]
    return found + [passage[a:] + text(30) for a in range(15, 24)]


@pytest.mark.parametrize("ranges", [1, 60])
def test_repeated_strings_are_those_of_all_windows(spark, ranges):
    share_package(spark)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i % 50, t, "clash", None) for i, t in enumerate(texts)], "doc_id int, text string, kept string, n_bytes int").repartition(4)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        got = sorted(tuple(r) for r in suffixes.remove_repeated_strings(docs, ["doc_id", "kept"]).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    data = [(t or "").encode() for t in texts]
    seen = Counter(x[i : i + 400] for x in data for i in range(len(x) - 399))
    want = []
    for k, x in enumerate(data):
        gone = np.zeros(len(x) + 1, bool)
        for i in range(len(x) - 399):
            gone[i : i + 400] |= seen[x[i : i + 400]] > 1
        kept = bytes(b for b, g in zip(x, gone) if not g)
        want.append((k % 50, len(x), len(x) - len(kept), int((gone[:-1] & ~np.concatenate(([False], gone[:-2]))[: len(x)]).sum()) if len(x) else 0, hashlib.sha256(kept).hexdigest()))
    assert got == sorted(want)


def test_an_empty_table_gives_an_empty_result(spark):
    assert suffixes.remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).collect() == []


def test_strings_repeated_only_inside_a_short_circle_are_removed(spark):
    share_package(spark)
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcdefgh ijklmnop", k=n))
    circles = {1: text(1) * 450, 8: "circular" * 60, 90: text(90) * 6, 200: text(200) * 3}
    docs = [(k, f"{text(300)}#{x}#{text(200)}") for k, x in circles.items()] + [(0, f"{text(300)}#{text(90) * 5}")]
    table = spark.createDataFrame([*docs, (5, "once" * 100)], "doc_id int, text string")
    got = {r["doc_id"]: (r["n_removed"], r["kept"].decode()) for r in suffixes.remove_repeated_strings(table, ["doc_id"]).collect()}
    want = {k: (len(circles[k]), x.replace(circles[k], "")) for k, x in docs if k}
    assert got == want | {0: (0, docs[-1][1]), 5: (0, "once" * 100)}
