"""Prepare a corpus for training: a chain of stages from raw texts to token ids.

Every stage takes the documents that the one before it kept. Its result is
written below ``spark.checkpoint.dir`` and read back, so a lost executor never
sends the run back to the start. All but the last return the input's columns.

Stages point at documents by ``doc_id``. Rows without one are dropped only as
repeated rows, or for want of a letter where no language could be learned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import bpe, language_id, line_dedup, near_duplicates
from tarmac.llm.benchmark_passages import find_benchmark_passages
from tarmac.llm.storage import stored

NEAR_PERCENT = 80


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any identifiable language.

    The model learns from the stage's own labelled documents. Its doubt between
    two languages is no reason to drop a text; only ``und`` is. Without labels to
    learn from, only texts that are null or have no letter are dropped.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(language_id.LETTER))
    found = language_id.identify_languages(docs, model)
    rejected = found.where(F.col("lang_pred") == language_id.UNKNOWN).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def unshared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents left blank by it."""
    kept = line_dedup.drop_shared_lines(docs)
    kept = kept.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of those
    that repeat both ``doc_id`` and text. A null ``doc_id`` counts as equal to another."""
    found = near_duplicates.find_near_duplicates(docs, NEAR_PERCENT)
    copies = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    return kept.dropDuplicates(["doc_id", "text"])


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = find_benchmark_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return bpe.token_ids(docs).select("doc_id", "ids", F.expr("octet_length(ids) div 4").alias("n_tokens"))


STAGES = [
    ("language", known_language),
    ("shared lines", unshared_lines),
    ("near duplicates", one_of_each),
    ("benchmark passages", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
