"""Corpus jobs over a folder of tables: each reads its whole table and returns every row."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitwright.llm import exact_dedup, language, licences, merkle, near_dedup, packing, phrases, pieces, quality, sharding, substring_dedup, suffixes, top_products
from splitwright.sources.storage import ensure_checkpoint_dir
from splitwright.sources.tables import read_table


def share_package(spark: SparkSession) -> None:
    """Let Python workers find this package where it lies on the driver, if it isn't installed."""
    home, env = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment
    if home not in env.get("PYTHONPATH", "").split(":"):
        env["PYTHONPATH"] = ":".join(filter(None, [home, env.get("PYTHONPATH")]))


def load(spark: SparkSession, tables: str, name: str) -> DataFrame:
    share_package(spark)
    return read_table(spark, tables, name)


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of equal documents; the one with the largest identifier stays."""
    return exact_dedup.duplicate_groups(load(spark, tables, "documents"), keep="largest")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Forty shards of nearly equal size."""
    found = sharding.assign_shards(load(spark, tables, "documents").select("doc_id", "text"), 40)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document covered by passages that an earlier document has."""
    docs = load(spark, tables, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")


def held_out() -> Column:
    """A fifth of the documents, by a checksum of the identifier; no model learns from their labels."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that aren't held out."""
    ensure_checkpoint_dir(spark)
    measured = quality.document_statistics(load(spark, tables, "documents"), ["doc_id"]).checkpoint()
    labels = load(spark, tables, "labels").where(F.col("quality").isNotNull() & ~held_out()).select("doc_id", "quality")
    model = quality.fit_quality(measured.join(labels, "doc_id"))
    scored = quality.score_quality(measured, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that aren't held out."""
    docs = load(spark, tables, "documents")
    model = language.fit_languages(docs.where(~held_out()))
    return language.predict_language(docs, model, ["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file from the folder that ``TOKENIZER_DIR`` names; executors get it with the task."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as hashes."""
    found = pieces.encode_and_decode(load(spark, tables, "documents"), tokenizer_file("piece_bpe_32k.model"), ["doc_id"])
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as word-level ids in sequences of 4096, each ended by id 2."""
    return packing.pack_documents(load(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json").decode(), end_id=2)


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85% of their sequences of three words."""
    return near_dedup.near_duplicates(load(spark, tables, "documents"), shingle=3, percent=85)


def licence_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Every usual licence notice in the documents, with its place."""
    return licences.find_licences(load(spark, tables, "documents"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    return top_products.top_products(load(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Proof that each document belongs to the table; every seventh is claimed with one character more."""
    docs = load(spark, tables, "documents")
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    found = merkle.prove_rows(docs, ["doc_id", "source", "lang", "n_chars", "text"], {"n_chars": altered})
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(F.lower(F.hex("siblings")), 256).alias("proof_sha256"), "folded_root", "verified")


def tied_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 most closely tied phrases of each language."""
    return phrases.collocations(load(spark, tables, "documents"))


def repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes of each document covered by strings of 400 bytes that occur elsewhere too."""
    return suffixes.remove_repeated_strings(load(spark, tables, "documents"), ["doc_id"]).drop("kept")
