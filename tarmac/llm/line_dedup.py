"""Drop lines that several documents share, except in the first document.

Lines are compared by a normalised key: white space stripped at both ends,
A-Z lower-cased. A key that at least ``min_documents`` documents hold loses
all its lines outside the document with the smallest id. Keys shorter than
``MIN_KEY_CHARS`` stay everywhere.

Null and empty texts are one empty line. ``doc_id`` names a document: rows that
repeat it count as one document.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

MIN_KEY_CHARS = 10
MIN_DOCUMENTS = 2
COMMON_KEYS = 10_000
HASHES = ["hash_a", "hash_b"]
WHITE_SPACE = " \t\n\x0b\f\r"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; plain ASCII text takes the faster built-in."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(documents: DataFrame, min_key_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """One row per line that can repeat: document, position and key hashes."""
    lines = documents.select(F.col("doc_id").alias("doc"), F.posexplode(text_lines(F.col("text"))).alias("at", "line"))
    keys = lines.select("doc", "at", ascii_lower(F.btrim("line", F.lit(WHITE_SPACE))).alias("key"))
    # Two seeded 64-bit hashes stand for the key.
    return keys.where(F.char_length("key") >= min_key_chars).select(
        "doc", "at", F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b")
    )


def shared_keys(keys: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Keys that enough documents hold: smallest document and number of lines."""
    # Added up in every task first, so a line that most documents hold stays one row a task.
    found = keys.groupBy(HASHES).agg(F.min("doc").alias("keeper"), F.max("doc").alias("last"), F.count("*").alias("held"))
    found = found.where((F.col("held") >= min_documents) & (F.col("keeper") != F.col("last"))).drop("last")
    if min_documents <= 2:  # a smallest and a largest id that differ are two documents
        return found
    documents = keys.join(found, HASHES, "semi").select(*HASHES, "doc").distinct().groupBy(HASHES).agg(F.count("doc").alias("n"))
    return found.join(documents.where(F.col("n") >= min_documents).drop("n"), HASHES)


def _with_keepers(keys: DataFrame, min_documents: int) -> DataFrame:
    """Lines with a shared key, each beside the document that keeps it.

    Fewer than ``COMMON_KEYS`` keys can hold more than that fraction of all lines.
    Those go to every task, so that no task gets all lines of a common key.
    """
    shared = stored(shared_keys(keys, min_documents), "shared-keys")
    is_common = F.col("held") > keys.count() / COMMON_KEYS
    common = F.broadcast(shared.where(is_common).drop("held"))
    others = keys.join(common, HASHES, "anti").join(shared.where(~is_common).drop("held"), HASHES)
    return keys.join(common, HASHES).unionByName(others)


def drop_shared_lines(
    documents: DataFrame, min_key_chars: int = MIN_KEY_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """The documents with the lines removed that at least ``min_documents`` share.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; input columns of these
    names are replaced. The other columns stay as they are.
    """
    keys = stored(line_keys(documents, min_key_chars), "line-keys")
    repeated = _with_keepers(keys, min_documents).where(F.col("doc") != F.col("keeper"))
    dropped = repeated.groupBy("doc").agg(F.collect_set("at").alias("dropped_at"))

    others = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    joined = documents.select(F.struct(*others).alias("row")).join(dropped, F.col("row.doc_id") == F.col("doc"), "left")
    lines = text_lines(F.col("row.text"))
    at = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped_at")
    kept = F.array_join(F.transform(at, lambda i: F.get(lines, i)), "\n")
    text = F.when(F.col("dropped_at").isNull(), F.col("row.text")).otherwise(kept)
    return joined.select(
        *[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in others],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped_at"), F.lit(0)).cast("long").alias("n_dropped"),
    )
