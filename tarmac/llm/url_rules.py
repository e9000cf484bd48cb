"""Judge URLs by a list of canonical URL prefixes.

A list entry is a host and a path. It fits its host and all subdomains, and
every path that starts with its own; the longest fitting entry decides. URLs
that no entry fits are allowed.

Every host suffix and path prefix that an entry could have is looked up in a
blocked Bloom filter of the list. It has a fixed greatest size, so it is safe to
broadcast; a longer list only lets more false candidates through. An exact join
with the list removes those.

URLs without ``://`` have an empty host and path, fit no entry and are allowed.
Every row gives one result row, also when it repeats another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .line_dedup import ascii_lower

ENTRIES_PER_BLOCK = 16
MAX_BLOCKS = 1 << 18
WORDS = 4
ALLOW, BLOCK = "allow", "block"


def url_host(url: Column) -> Column:
    """After ``://`` up to the path, query or fragment, A-Z lower-cased."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """From the first slash after the host up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _bits(key: Column) -> list[Column]:
    """One bit for each of a block's 64-bit words, from six hash bits each."""
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(key, 6 * w).bitwiseAND(63).cast("int")) for w in range(WORDS)]


def _key(host: str, path: str) -> Column:
    return F.xxhash64(host, path)


def bloom_blocks(entries: DataFrame, count: int) -> DataFrame:
    """The filter as rows: block number and its words."""
    blocks = min(MAX_BLOCKS, count // ENTRIES_PER_BLOCK + 1)
    keyed = entries.select(_key("entry_host", "entry_path").alias("key"))
    words = [F.bit_or(bit).alias(f"word_{w}") for w, bit in enumerate(_bits(F.col("key")))]
    return keyed.groupBy(F.pmod(F.shiftright("key", 24), F.lit(blocks)).alias("block")).agg(*words)


def judge_urls(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``entries`` holds ``host``, ``path`` and ``verdict`` (allow or block).
    """
    entries = entries.select(F.col("host").alias("entry_host"), F.col("path").alias("entry_path"), "verdict")
    facts = entries.agg(F.count("*"), F.array_sort(F.collect_set(F.char_length("entry_path")))).first()
    count, sizes = facts[0], facts[1] or [0]
    blocks = min(MAX_BLOCKS, count // ENTRIES_PER_BLOCK + 1)

    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.", -1)
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    lengths = F.filter(F.array(*map(F.lit, sizes)), lambda n: n <= F.char_length("path"))
    prefixes = F.transform(lengths, lambda n: F.substring(F.col("path"), F.lit(1), n))
    candidates = urls.select("*", F.explode(suffixes).alias("entry_host")).select(
        "*", F.explode_outer(prefixes).alias("entry_path")
    )
    keyed = candidates.withColumn("key", _key("entry_host", "entry_path"))
    keyed = keyed.withColumn("block", F.pmod(F.shiftright("key", 24), F.lit(blocks)))
    tested = keyed.join(F.broadcast(bloom_blocks(entries, count)), "block")
    present = [F.col(f"word_{w}").bitwiseAND(bit) != 0 for w, bit in enumerate(_bits(F.col("key")))]
    hits = tested.where(present[0] & present[1] & present[2] & present[3]).join(entries, ["entry_host", "entry_path"])
    rule = F.concat("entry_host", "entry_path")
    hits = hits.select("page_id", "host", "path", F.struct(F.char_length(rule).alias("size"), rule.alias("rule"), "verdict").alias("hit"))
    # Every page once more without a hit, so that pages no entry fits stay and
    # repeated rows are counted.
    pages_and_hits = hits.unionByName(urls.withColumn("row", F.lit(1)), allowMissingColumns=True)
    judged = pages_and_hits.groupBy("page_id", "host", "path").agg(F.max("hit").alias("best"), F.sum("row").cast("int").alias("rows"))
    return judged.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(ALLOW)).alias("verdict"),
    )
