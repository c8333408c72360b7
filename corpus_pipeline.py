"""A training corpus from raw documents: identify languages, deduplicate, pack.

Each stage takes ``(spark, docs, tables)`` and returns a table that is written as Parquet and
read again for the next one, so that a lost executor never sends work back past a stage.
All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitwright.llm import exact_dedup, language, near_dedup, packing, substring_dedup
from splitwright.llm.queries import load, share_package, tokenizer_file
from splitwright.sources.storage import run_dir


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents without any letter, and fills in missing languages if labelled documents tell them."""
    share_package(spark)
    whole = F.struct("*").alias("document")  # its columns stay apart from those that are added
    found = language.predict_language(docs.where(language.has_letter("text")), language.fit_languages(docs), [whole])
    lang = F.coalesce("document.lang", F.nullif("lang_pred", F.lit(language.UNDETERMINED)))
    return found.select(F.col("document").withField("lang", lang).alias("document")).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares 80% of its sequences of five words."""
    share_package(spark)
    return near_dedup.drop_near_copies(docs).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Without the passages that an earlier document has; a document may end up empty."""
    share_package(spark)
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document")
    found = substring_dedup.remove_repeated_passages(docs.select("doc_id", "text", rest))
    size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("document.n_chars")).cast(docs.schema["n_chars"].dataType)
    cut = F.col("document").withField("n_chars", size).withField("text", F.col("text")).alias("document")
    return found.select(cut).select(*[F.col(f"document.`{c}`") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Training sequences of 4096 ids: where each piece of each document lies."""
    share_package(spark)
    # Executors still hold memory of the stages before, so workers remember fewer words here.
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode(), end_id=2, remembered=200_000)


STAGES = [
    ("identify_language", identify_language),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("cut_repeated_passages", cut_repeated_passages),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables; what they write stays in the shared folder."""
    docs, out = load(spark, tables, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
