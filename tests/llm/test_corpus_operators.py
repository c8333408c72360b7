"""Corpus operators against brute force, libraries and round trips, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from splitwright.llm import exact_dedup, language, licences, near_dedup, packing, pieces, quality, sharding, substring_dedup, top_products
from splitwright.llm.components import components
from splitwright.llm.queries import share_package

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, lang_pred int, n_words int, n_removed int, kept_sha256 string, id string"
LOWER = {i: i + 32 for i in range(65, 91)}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts() -> list[str | None]:
    """Random words with exact and near copies, shared passages, and odd, empty and very long texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, base = text(30), text(200)
    near = [" ".join(w if i != k else "changed" for i, w in enumerate(base.split())) for k in range(5, 180, 9)]
    found = [text(rng.randint(1, 120)) for _ in range(60)] + [f"{text(20)}\n{passage}  {text(9)}" for _ in range(12)] + near
    found += [None, "", "", " ", "\n\t", "One", "one", "ONE two", "É é É", "日本語 テスト", "a\x00b", "!!! ???", text(30_000), "x" * 50_000]
    return found + [found[0].upper()] * 40 + [base] * 3


@pytest.fixture(scope="module", autouse=True)
def package(spark):
    """Python workers of the local session import the package from here."""
    share_package(spark)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * i % 1009, t, None if i % 9 == 0 else "en", f"s{i % 3}", None, "own", f"own {i}", i, i + 1, i + 2, f"sum {i}", f"id {i}") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_equal_texts_form_groups(docs, texts, keep, best):
    groups = defaultdict(list)
    for d, t in texts.items():
        groups[(t or "").translate(LOWER)].append(d)
    want = {d: (best(g), len(g), d == best(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.duplicate_groups(docs, keep=keep).collect()} == want


def test_repeated_rows_and_missing_identifiers_leave_one_copy(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "A"), (1, "b"), (None, "c"), (None, "c"), (None, None), (4, "")], "doc_id long, text string")
    kept = exact_dedup.drop_exact_copies(rows).collect()
    assert sorted((r["text"] or "").lower() for r in kept) == ["", "a", "b", "c"]


def test_shards_are_even_and_numbered(docs, texts):
    rows = sharding.assign_shards(docs, 5).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert r["text_crc32"] == zlib.crc32(data) and r["size"] == len(data) + 16
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) <= sum(sizes.values()) / 5 + max(len((t or "").encode()) for t in texts.values())


def test_groups_that_fit_a_shard_stay_whole(spark):
    sizes = {"a": 700, "b": 600, "c": 300, "d": 200, "e": 2500}  # copies; only e is more than a shard holds
    rows = [(t, i) for t, n in sizes.items() for i in range(n)] + [(f"{i:04}"[:1 + i % 4] + "z" * (i % 9), i) for i in range(3000)]
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(rows)], "doc_id long, text string").repartition(4)
    found, shards, slots, bytes_in = sharding.assign_shards(docs, 6).collect(), defaultdict(set), defaultdict(list), defaultdict(int)
    for r in found:
        shards[r["text"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
        bytes_in[r["shard"]] += r["size"]
    assert len(found) == len(rows) and {t for t, s in shards.items() if len(s) > 1} <= {"e"}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(6))
    assert max(bytes_in.values()) - min(bytes_in.values()) <= 2 * sharding.LARGE_GROUP * sum(bytes_in.values()) / 6


def test_repeated_passages_go_from_later_documents(docs, texts):
    first = {}
    for d, t in sorted(texts.items()):
        w = words(t)
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i : i + 13]), d)
    for r in substring_dedup.remove_repeated_passages(docs).collect():
        w = words(texts[r["doc_id"]])
        gone = {k for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < r["doc_id"] for k in range(i, i + 13)}
        kept = [x for k, x in enumerate(w) if k not in gone]
        assert (r["n_words"], r["n_removed"]) == (len(w), len(gone)) and words(r["text"]) == kept
        assert r["kept_sha256"] == hashlib.sha256(" ".join(kept).encode()).hexdigest()
        assert gone or r["text"] == texts[r["doc_id"]]


def test_near_copies_are_those_of_a_full_comparison(docs, texts):
    sets = {}
    for d, t in texts.items():
        w = words((t or "").translate(LOWER))
        sets[d] = {tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) >= 3 else {tuple(w)} - {()}
    parent = {d: d for d in sets}
    for _ in sets:
        before = dict(parent)
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
        if parent == before:
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dedup.near_duplicates(docs, 3, 85).collect()}
    assert got == {d: (len(sets[d]), parent[d], parent[d] == d) for d in sets}


@pytest.mark.parametrize("part", [near_dedup.PART, 4000])
def test_edited_copies_meet_in_their_original(spark, monkeypatch, part):
    monkeypatch.setattr(near_dedup, "PART", part)
    rng = random.Random(11)
    original = [f"w{k}" for k in range(200)]
    rows = [(500, " ".join(original))]
    for i in range(150):  # each shares 183 of 213 sequences with the original, but too few with the other copies
        changed = set(rng.sample(range(2, 198, 3), 5))
        rows.append((i, " ".join(f"x{i}_{k}" if k in changed else w for k, w in enumerate(original))))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: 0 for i, _ in rows}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 140)}


def test_pieces_equal_the_library(docs, texts):
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for r in pieces.encode_and_decode(docs, model, ["doc_id"]).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["decoded"] == library.decode(ids)


def test_packed_ids_of_any_characters_equal_the_library(spark):
    rules, rng = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(), random.Random(2)
    letters = [*"abcXYZ İıßΣσςéÅ.,!?|½²Ⅷ①-'_9", "\u0307", "\u0301", "\n", "ǅ", "字", "🙂", "\u00a0"]
    rows = [(0, "İ! İx. Aİ, ΑΣ. ΑΣ!")] + [(i, "".join(rng.choices(letters, k=rng.randint(1, 40)))) for i in range(1, 1500)]
    library = Tokenizer.from_str(rules)
    want = {i: zlib.crc32(np.array(library.encode(t, add_special_tokens=False).ids + [2], "<u4").tobytes()) for i, t in rows}
    assert {r["doc_id"]: r["ids_crc32"] for r in packing.cut_into_pieces(spark.createDataFrame(rows, "doc_id long, text string"), rules, 2, 4096).collect()} == want


def test_words_with_mirrored_patterns_stay_apart(spark):
    a, b = "a", "b"
    for _ in range(10):
        a, b = a + b, b + a
    words = " ".join(f"w{k}" for k in range(12))  # two texts that differ in one word of 1024 letters, made up
    docs = spark.createDataFrame([(1, f"{a} {words}"), (2, f"{b} {words}")], "doc_id long, text string")
    assert [r["n_removed"] for r in substring_dedup.remove_repeated_passages(docs).collect()] == [0, 0]
    assert len({r["component_id"] for r in near_dedup.near_duplicates(docs, 12, 90).collect()}) == 2


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, "½ ²", "en"), (2, "Ⅷ ①", "en"), (3, "12 !?", "en"), (4, "字", "en"), (5, "9 é", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.predict_language(docs, language.fit_languages(docs), ["doc_id"])
    assert {r["doc_id"]: r["lang_pred"] for r in found.collect()} == {1: "und", 2: "und", 3: "und", 4: "en", 5: "en"}


def test_packed_pieces_hold_every_id_once(docs, texts):
    rules = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    library, sequences, seen = Tokenizer.from_str(rules), defaultdict(list), defaultdict(int)
    ids = {d: np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for d, t in texts.items()}
    for r in packing.pack_documents(docs, rules, 2, length=512).collect():
        piece = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(piece.tobytes()) and r["doc_tokens"] == len(ids[r["doc_id"]])
        seen[r["doc_id"]] += len(piece)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert seen == {d: len(x) for d, x in ids.items()}
    for found in sequences.values():
        found.sort()
        assert found[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(found, found[1:])) and sum(found[-1]) <= 512


def test_packing_plan_holds_all_pieces_in_few_sequences():
    counts = {random.Random(i).randint(1, 256): 50 + i for i in range(90)}
    plan, used = packing.plan_patterns(counts), defaultdict(int)
    for pattern, times in plan:
        assert sum(s * n for s, n in pattern.items()) <= 256
        for s, n in pattern.items():
            used[s] += n * times
    assert used == counts
    assert sum(t for _, t in plan) <= 1.02 * sum(s * n for s, n in counts.items()) / 256 + 3


def test_largest_products_are_exact(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=6) * rng.choice([0.1, 1, 5])).tolist()) for i in range(3000)] + [(3000 + i, [0.5] * 6) for i in range(500)]
    odd = [(5000, None), (5050, [None] * 6), (5100, [float("nan")] * 6), (5150, [float("inf")] * 6), (5200, []), (5250, [1.0, 2.0]), (5251, [3.0, 1.0])]
    found = top_products.top_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    ids, v = np.array([i for i, _ in rows]), np.floor(256 * np.array([x for _, x in rows])).astype(np.int64)
    want = {(5250, 1, 5251, 256 * 768 + 512 * 256)}
    for q in range(0, 3500, 50):
        score = v @ v[q]
        best = [k for k in np.lexsort((ids, -score)) if k != q][:5]
        want |= {(q, n + 1, int(ids[k]), int(score[k])) for n, k in enumerate(best)}
    assert {tuple(r) for r in found} == want


def test_short_vectors_are_not_compared_with_queries_they_cannot_serve(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BUCKET", 50)
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=4) * 2.0 ** rng.integers(-6, 3)).tolist()) for i in range(1000)] + [(1000, [0.0] * 4), (1001, [-9.0] * 4)]
    found = top_products.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    v = np.floor(256 * np.array([x for _, x in rows])).astype(np.int64)
    want = {(q, n + 1, int(k), int((v @ v[q])[k])) for q in range(0, 1002, 20)
            for n, k in enumerate([k for k in np.lexsort((np.arange(len(v)), -(v @ v[q]))) if k != q][:5])}
    assert {tuple(r) for r in found} == want


def test_licence_notices_are_found_with_their_place(spark):
    body = "plain words that are no notice at all and go on for a while " * 30
    rows = [(i, body[: 17 * i] + "\n— " + notice + ".\n" + body) for i, notice in enumerate(n for ns in licences.NOTICES.values() for n in ns)]
    found = licences.find_licences(spark.createDataFrame(rows + [(90, None), (91, ""), (92, body)], "doc_id long, text string")).collect()
    spans = {(r["doc_id"], dict(rows)[r["doc_id"]][r["start"] : r["end"]]) for r in found}
    assert {(i, n) for i, n in enumerate(n for ns in licences.NOTICES.values() for n in ns)} <= spans and not {r["doc_id"] for r in found} & {90, 91, 92}


def test_each_notice_tells_its_own_licence(spark):
    rows = [(name, f"Some words before. {notice}. Some words after.") for name, notices in licences.NOTICES.items() for notice in notices]
    found = licences.find_licences(spark.createDataFrame([*rows, ("LicenseRef-All-Rights-Reserved", "(c) 2020 A. ALL RIGHTS RESERVED")], "doc_id string, text string")).collect()
    assert len(found) == len(rows) + 1 and all(r["doc_id"] == r["licence"] for r in found)
    assert {"GPL-2.0", "LGPL-3.0", "CC-BY-SA-4.0", "CC0-1.0", "LicenseRef-All-Rights-Reserved"} <= {r["licence"] for r in found}
    with pytest.raises(ValueError, match="no word"):
        licences.find_licences(spark.createDataFrame(rows, "doc_id string, text string"), notices={"none": ["--"]})


def test_whole_licences_that_begin_alike_are_told_apart(spark):
    rng, body = random.Random(4), "some other words that stand around it " * 20
    whole = {name: max(texts, key=len) for name, texts in licences.NOTICES.items() if name in ("MIT", "NCSA", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause")}
    rows = []
    for name, text in whole.items():
        for changes in (0, 0, 1, 2, 3):  # a few words differ, as holders' names do
            w = text.split()
            for k in rng.sample(range(len(w)), changes):
                w[k] = f"changed{k}"
            rows.append((len(rows), name, body[: 38 * rng.randint(0, 20)] + " ".join(w) + "\n" + body))
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, name string, text string")).collect()
    assert sorted((r["doc_id"], r["licence"]) for r in found) == [(i, name) for i, name, _ in rows]


def test_notices_are_those_of_a_plain_scan(spark):
    rng, notices = random.Random(8), {f"L{i}": [" ".join(f"w{i}x{k}" for k in range(n))] for i, n in enumerate((3, 6, 9, 20, 45, 130, 300))}
    rows = []
    for i in range(300):
        name = rng.choice(list(notices))
        w = notices[name][0].split()
        for k in rng.sample(range(len(w)), rng.randint(0, max(1, len(w) // 18))):
            w[k] = "changed"
        rows.append((i, " ".join(["before"] * rng.randint(0, 700) + w + ["after"] * rng.randint(0, 700))))
    want = set()
    for i, text in rows:
        for name, (notice,) in notices.items():
            size = min(5, len(notice.split()))
            cut = lambda t: {tuple(t[k : k + size]) for k in range(len(t) - size + 1)}
            if len(cut(notice.split()) & cut(text.split())) >= 0.8 * len(cut(notice.split())):
                want.add((i, name))
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), notices=notices).collect()
    assert {(r["doc_id"], r["licence"]) for r in found} == want and 100 < len(want) < 300


def test_copies_of_a_notice_in_a_row_are_told_apart(spark):
    rows = [(100 * i + lead, "word " * lead + " ".join([n] * 3)) for i, n in enumerate(n for ns in licences.NOTICES.values() for n in ns) for lead in range(0, 20, 3)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = {(d, 5 * (d % 100) + k * ((len(t) - 5 * (d % 100) - 2) // 3 + 1), (len(t) - 5 * (d % 100) - 2) // 3) for d, t in rows for k in range(3)}
    assert {(r["doc_id"], r["start"], r["end"] - r["start"]) for r in found} == want and len(found) == len(want)


def test_languages_and_quality_are_learned(spark):
    rng = random.Random(5)
    kinds = {"aa": "the of and with ing tion er".split(), "bb": "der und ein schaft ung keit zu".split()}
    text = lambda k: " ".join("".join(rng.choices(kinds[k], k=rng.randint(1, 3))) for _ in range(60))
    rows = [(i, text(k := ("aa", "bb")[i % 2]), k) for i in range(200)] + [(900, None, "aa"), (901, "123 !!", None), (902, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(df.where("doc_id < 100"))
    got = {r["doc_id"]: r["lang_pred"] for r in language.predict_language(df, model, ["doc_id"]).collect()}
    assert all(got[i] == k for i, _, k in rows[:200]) and {got[900], got[901], got[902]} == {"und"}
    junk = [(i, (t if i % 4 else " ".join(["### $$$"] * rng.randint(5, 60)))) for i, t, _ in rows]
    measured = quality.document_statistics(spark.createDataFrame(junk, "doc_id long, text string"), ["doc_id"]).withColumn("quality", F.when(F.col("doc_id") < 100, (F.col("doc_id") % 4 > 0).cast("int")))
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(measured, quality.fit_quality(measured)).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and all((scores[i] > 0.3) == (i % 4 > 0) for i in range(100, 200))


def test_empty_tables_give_empty_results(spark, nothing):
    rules = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for found in (exact_dedup.duplicate_groups(nothing), sharding.assign_shards(nothing), substring_dedup.remove_repeated_passages(nothing), near_dedup.near_duplicates(nothing),
                  packing.pack_documents(nothing, rules, 2), licences.find_licences(nothing), top_products.top_products(vectors, F.lit(True)),
                  language.predict_language(nothing, language.fit_languages(nothing), ["doc_id"]), quality.document_statistics(nothing, ["doc_id"]),
                  pieces.encode_and_decode(nothing, Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes(), ["doc_id"])):
        assert found.collect() == []


def test_documents_without_any_language_label_stay(spark):
    rows = spark.createDataFrame([(1, "plain words", None), (2, "été", None), (3, "12 !?", None), (4, None, None)], "doc_id long, text string, lang string")
    assert sorted(tuple(r) for r in corpus_pipeline.identify_language(spark, rows, "").collect()) == [(1, "plain words", None), (2, "été", None)]


def test_pipeline_stages_keep_the_columns(spark, docs, texts, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    stage, own = spark.read.parquet(f"{tmp_path}/documents.parquet"), ["source", *docs.columns[5:]]
    for name, f in corpus_pipeline.STAGES[:-1]:
        f(spark, stage, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        before, stage = stage, spark.read.parquet(f"{tmp_path}/{name}")
        assert stage.columns == before.columns and 0 < stage.count() <= before.count()
        assert stage.select("doc_id", *own).subtract(docs.select("doc_id", *own)).isEmpty()
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == stage.count()
