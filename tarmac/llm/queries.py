"""The operators of this package applied to whole tables.

Each function takes the session and the folder that holds the tables, and
returns the operator's decisions in a compact form: counts and digests instead
of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_folder
from . import benchmark_passages as decontamination
from . import bpe, language_id, lexical_search, line_dedup, near_duplicates, personal_data, quality
from . import source_mix, token_files, url_rules, vector_search

# Kinds that every consumer of personal-data spans relies on.
BASE_KINDS = ("email", "ip", "card", "phone")
END_ID = 2
# Longest fitting entry decides; a path counts as a prefix.
URL_ENTRIES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts of the base kinds, a digest of their
    spans, and all spans as ``kind:start:end``."""
    found = personal_data.find_personal_data(table(spark, root, "documents"))
    is_base = lambda s: s["kind"].isin(*BASE_KINDS)
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in BASE_KINDS],
        F.sha2(listed(F.filter("spans", is_base)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = table(spark, root, "embeddings")
    return vector_search.top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    encoded = bpe.encode_documents(table(spark, root, "documents"))
    return encoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and the list entry that decided."""
    entries = spark.createDataFrame(URL_ENTRIES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, root, "pages"), entries)


def drop_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines before and dropped per document, and a digest of the kept text."""
    kept = line_dedup.drop_shared_lines(table(spark, root, "documents"))
    return kept.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def token_files_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to files and read them back: position,
    count and checksum of each document's ids."""
    folder = run_folder(spark, "token-files")
    token_files.write_token_files(table(spark, root, "documents"), folder, bpe.read_definition(), END_ID)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document; the
    smallest id of a component is the one to keep."""
    found = near_duplicates.find_near_duplicates(table(spark, root, "documents"))
    return found.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def held_out() -> Column:
    """A fixed third of all documents from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    documents = table(spark, root, "documents")
    model = language_id.train(documents.where(~held_out()))
    found = language_id.identify_languages(documents, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from labels not held out."""
    documents = table(spark, root, "documents")
    model = quality.train(documents, table(spark, root, "labels").where(~held_out()))
    found = quality.score_quality(documents, model)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item."""
    return decontamination.find_benchmark_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))


def source_mix_words(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes.

    Sources weigh 1, 2 and 3 in turn, in order of their names.
    """
    documents = table(spark, root, "documents")
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row per source
    weights = documents.select("source").distinct().select("source", ((order - 1) % 3 + 1).alias("weight"))
    mix = source_mix.mix_sources(documents, weights)
    place = ["number", "start"]
    taken = mix.pieces.groupBy(place).agg(F.sum("n_words").alias("taken"))
    # An empty document starts where the next one does.
    words = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long")
    return mix.documents.join(taken, place, "left").select("doc_id", "size", "source_size", "target", words.alias("taken"))


def documents_for_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with the words of each benchmark item."""
    return lexical_search.rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark"), k=10)
