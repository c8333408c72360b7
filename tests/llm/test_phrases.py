"""Phrase counts and scores against plain counting, on text made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from splitwright.llm import phrases
from splitwright.llm.queries import share_package

LOWER = {i: i + 32 for i in range(65, 91)}


def plain_collocations(rows, least, most):
    counts, n = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {x: a for x, a in counts.items() if a >= least and len(x[1]) > 1}
    around = defaultdict(int)
    for (lang, p), a in found.items():
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                around[lang, p[i : i + k]] = max(around[lang, p[i : i + k]], a)
    ranked = defaultdict(list)
    for (lang, p), a in found.items():
        if around[lang, p] < a:
            cuts = [(1000 * a * n[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked[lang].append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return {(lang, i, p.decode(), -a, left, right, n[lang], -s) for lang, x in ranked.items() for i, (s, a, p, left, right) in enumerate(sorted(x)[:most], 1)}


@pytest.mark.parametrize("naming_tasks", [phrases.NAMING_TASKS, 1])
def test_phrases_equal_those_of_plain_counting(spark, monkeypatch, naming_tasks):
    monkeypatch.setattr(phrases, "NAMING_TASKS", naming_tasks)
    share_package(spark)
    rng = random.Random(4)
    vocabulary = ["on", "the", "Other", "hand", "ÄÖ", "é", "x" * 70, "a b", "1", "of"]
    text = lambda: "".join(rng.choices(vocabulary, [9, 9, 5, 5, 2, 2, 1, 1, 1, 9])[0] + rng.choice([" ", " ", "  ", " \t", ". ", "\n", ","] if i % 7 == 0 else [" "]) for i in range(rng.randint(0, 60)))
    rows = [(rng.choice(["en", "en", "de", None]), text()) for _ in range(150)] + [("en", None), ("fr", ""), (None, "\n"), ("en", "of of of of of of of " * 40)]
    rows += [("en", "a rare phrase that many repeat")] * 30
    docs = spark.createDataFrame([(lang, t, "clash", 1) for lang, t in rows], "lang string, text string, phrase string, count int").repartition(4)
    got = {tuple(r) for r in phrases.collocations(docs, least=15, most=40).collect()}
    assert got == plain_collocations(rows, 15, 40)
    assert phrases.collocations(docs.where("lang = 'fr'")).collect() == []


def test_phrases_that_share_slots_are_counted_whole(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SLOT_BITS", 15)
    share_package(spark)
    rows = [("en", " ".join([f"word{i}"] * 7)) for i in range(500)]
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, 1)
    try:
        got = {tuple(r) for r in phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), least=3).collect()}
    finally:
        spark.conf.set(batch, before)
    assert got == plain_collocations(rows, 3, 2000)
