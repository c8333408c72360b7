"""The manifest of a table against a plain tree, on rows made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from splitwright.llm import merkle

FIELDS = ["doc_id", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, text string, lang string, n_chars long, tree string, hash string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(hashes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree, and for each leaf its siblings from the bottom up."""
    siblings, at, level = [[] for _ in hashes], list(range(len(hashes))), hashes
    while len(level) > 1:
        for i, k in enumerate(at):
            if k ^ 1 < len(level):
                siblings[i].append(level[k ^ 1])
        level = [digest("".join(level[k : k + 2])) for k in range(0, len(level), 2)]
        at = [k // 2 for k in at]
    return level[0], siblings


@pytest.mark.parametrize("bits", [1, 2, merkle.BITS])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, bits):
    monkeypatch.setattr(merkle, "BITS", bits)
    monkeypatch.setattr(merkle, "WIDTH", 1 << bits)
    sizes = {"en": 37, "de": 8, None: 5, "é": 1, "": 2, "zz": 3}
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(11 * i % 101 - 20, None if i % 7 == 0 else f"text {i} ü" * (i % 5), lang, None if i % 5 == 0 else i, "clash", None) for i, lang in enumerate(langs)]
    found = merkle.prove_rows(spark.createDataFrame(rows, SCHEMA).repartition(3), FIELDS, {"n_chars": F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))})
    trees = defaultdict(list)
    for d, text, lang, n, _, _ in sorted(rows):
        trees[lang].append((d, leaf(d, lang, n, text), n))
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    tops = [plain_tree([h for _, h, _ in trees[x]]) for x in names]
    root, above = plain_tree([top for top, _ in tops])
    want = {}
    for name, (top, siblings), upper in zip(names, tops, above):
        for (d, h, n), own in zip(trees[name], siblings):
            want[d] = (h, top, root, "".join(own + upper), n is None or d % 3 != 0)
    got = {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["siblings"].hex(), r["verified"]) for r in found.collect()}
    assert got == want
    assert all((r["folded_root"] == root) == r["verified"] for r in found.collect())


def test_repeated_rows_missing_identifiers_and_empty_tables(spark):
    rows = [(1, "a", "en", 1, None, None)] * 3 + [(None, None, None, None, None, None)] * 2
    found = merkle.prove_rows(spark.createDataFrame(rows, SCHEMA), FIELDS).collect()
    assert len(found) == 5 and all(r["verified"] for r in found) and len({r["root"] for r in found}) == 1
    assert merkle.prove_rows(spark.createDataFrame([], SCHEMA), FIELDS).collect() == []
