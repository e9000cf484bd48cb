"""Mix the documents of several sources in given proportions.

Every source gets a target in words. The mix is a sequence of slots, each filled
with a block of one source. Slot ``i`` takes the ``i``-th point of the golden-ratio
sequence, which covers the range from 0 to 1 evenly at every length, and the
source whose share of the targets holds that point. So any stretch of the mix has
nearly the wanted proportions.

A source's documents are shuffled by a seeded hash, laid end to end and, where the
target asks for it, repeated up to ``REPEATS`` times. This stream is cut into as
many blocks of equal length as the source has slots, which gives exactly the
target's words, and the n-th slot takes the n-th block.

A source may hold any share of the documents: running totals go through
partial sums, so no task ever orders a whole source.

Null texts have no words, null is a source of its own, and rows that repeat an
id are separate documents. Sources without a positive weight are left out of the
mix. Other columns of the documents are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

WORD = r"[^\x20\x09-\x0D]+"
REPEATS = 3
BLOCK_WORDS = 1024
POINTS = 1 << 31
GOLDEN = 1327217885  # POINTS divided by the golden ratio
CELL = 1 << 19  # points that share a key when slots look for their source
PART = 1 << 12  # slots, and hash buckets, whose totals are added up together


class Mix(NamedTuple):
    """``documents``: ``doc_id``, ``source``, ``size``, the source's ``number``,
    ``source_size`` and ``target``, and the document's ``start`` in its source.

    ``pieces``: for each stretch of a document in the mix its ``slot``, ``doc_id``,
    ``number`` and ``start`` as above, ``first_word`` and ``n_words``.
    """

    documents: DataFrame
    pieces: DataFrame


def targets(sources: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Add ``target`` to ``source_size`` and ``weight``, one row per source.

    All sizes together are shared out by weight. No target exceeds ``repeats``
    times its source; the rest goes to the others by weight. That makes every
    target the smaller of its limit and ``weight * level`` for one level, which
    is the highest that any number of sources at their limit leaves the others.
    """
    room, weighs = F.col("source_size") * repeats, F.col("weight") > 0
    every = Window.partitionBy()
    fullest = Window.partitionBy(weighs).orderBy(F.when(weighs, room / F.col("weight")), "number")
    left = F.sum("source_size").over(every) - (F.sum(room).over(fullest) - room)
    shared = F.sum("weight").over(Window.partitionBy(weighs)) - (F.sum("weight").over(fullest) - F.col("weight"))
    levels = sources.withColumn("level", F.when(weighs, left / shared))
    target = F.least(room.cast("double"), F.col("weight") * F.max("level").over(every))
    return levels.withColumn("target", F.when(weighs, target).otherwise(0.0)).drop("level")


def with_start(rows: DataFrame, part: Column, order: list[str], amount: str) -> DataFrame:
    """Add ``start``, the ``amount`` of all earlier rows of the same ``number``.

    Rows are ordered by ``part`` and then by ``order``. Parts are added up in two
    levels, so that no window holds more than a small share of a source.
    """
    key, fine = ["number", "coarse", "fine"], F.sum(amount).alias("total")
    rows = rows.withColumn("fine", part).withColumn("coarse", F.expr("fine div 64"))
    parts = rows.groupBy(key).agg(fine)
    groups = parts.groupBy(key[:2]).agg(F.sum("total").alias("total"))
    before = lambda total, by, order: F.sum(total).over(Window.partitionBy(by).orderBy(*order)) - F.col(total)
    groups = groups.select(*key[:2], before("total", key[:1], ["coarse"]).alias("in_groups"))
    parts = parts.select(*key, before("total", key[:2], ["fine"]).alias("in_parts")).join(groups, key[:2])
    inside = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum(amount).over(inside), F.lit(0))).join(parts, key)
    start = F.col("in_groups") + F.col("in_parts") + F.col("inside")
    return placed.withColumn("start", start).select(*[c for c in rows.columns if c not in key[1:]], "start")


def schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The ``slot`` numbers of the mix with the ``number`` of their source and the
    slot's ``start``, its place among the slots of that source.

    ``sources`` has ``number`` and ``words``. One too small for a slot of its own
    gets one behind the others.
    """
    spark = sources.sparkSession
    total = sources.agg(F.sum("words")).first()[0] or 0
    end = F.sum("words").over(Window.orderBy("number"))
    scaled = lambda words: F.floor(words / F.lit(float(max(total, 1))) * POINTS).cast("long")
    shares = sources.where("words > 0").select("number", scaled(end - F.col("words")).alias("low"), scaled(end).alias("high"))
    cells = F.sequence(F.expr(f"low div {CELL}"), F.expr(f"(high - 1) div {CELL}"))
    shares = shares.where("low < high").withColumn("cell", F.explode(cells))
    count = -(-total // block_words)
    slots = spark.range(count).withColumnRenamed("id", "slot")
    slots = slots.withColumn("point", F.col("slot") % POINTS * GOLDEN % POINTS).withColumn("cell", F.expr(f"point div {CELL}"))
    slots = slots.join(shares, "cell").where("low <= point AND point < high").select("slot", "number", F.lit(1).alias("one"))
    ranked = stored(with_start(slots, F.expr(f"slot div {PART}"), ["slot"], "one").drop("one"), "slots")
    missing = sources.where("words > 0").join(ranked, "number", "left_anti")
    extra = missing.select((F.col("number") + count).alias("slot"), "number", F.lit(0).cast("long"))
    return ranked.union(extra)


def mix_sources(
    documents: DataFrame, weights: DataFrame, repeats: int = REPEATS, block_words: int = BLOCK_WORDS, seed: int = 0
) -> Mix:
    """Mix ``documents`` (``doc_id``, ``text``, ``source``) by ``weights``, one row
    with ``source`` and ``weight`` for each source."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    docs = stored(documents.select("doc_id", "source", size.alias("size"), draw.alias("draw")), "document-sizes")

    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = weights.select(F.col("source").alias("of"), "weight")
    known = sizes.join(weight, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row per source
    numbered = known.withColumn("number", number.cast("long")).withColumn("weight", F.coalesce("weight", F.lit(0)))
    sources = stored(targets(numbered, repeats).withColumn("words", F.round("target").cast("long")), "sources")

    slots = schedule(sources, block_words)
    blocks = slots.groupBy("number").agg(F.count(F.lit(1)).alias("blocks"))
    sources = stored(sources.join(blocks, "number", "left"), "sources").withColumnRenamed("source", "of")
    docs = docs.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    placed = stored(with_start(docs, F.pmod("draw", F.lit(PART)), ["draw", "doc_id", "size"], "size"), "placed")
    pieces = _pieces(placed, repeats).join(slots.withColumnRenamed("start", "block"), ["number", "block"])
    return Mix(
        placed.select("doc_id", "source", "size", "number", "source_size", "target", "start"),
        pieces.select("slot", "doc_id", "number", "start", "first_word", "n_words"),
    )


def _pieces(placed: DataFrame, repeats: int) -> DataFrame:
    """Cut every document, in each repetition of its source, at the blocks' ends.

    The first ``longer`` blocks of a source have one word more than the rest.
    """
    short, longer = F.expr("words div blocks"), F.expr("words % blocks")
    used = placed.where("size > 0 AND words > 0").withColumn("short", short).withColumn("longer", longer)
    again = used.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    again = again.withColumn("low", F.expr("pass * source_size + start"))
    again = again.withColumn("high", F.expr("least(low + size, words)")).where("low < high")

    def block_of(word: str) -> str:
        rest = f"longer + ({word} - longer * (short + 1)) div greatest(short, 1)"
        return f"if({word} < longer * (short + 1), ({word}) div (short + 1), {rest})"

    cut = again.withColumn("block", F.explode(F.expr(f"sequence({block_of('low')}, {block_of('(high - 1)')})")))
    first = F.expr("greatest(low, block * short + least(block, longer))")
    end = F.expr("least(high, (block + 1) * short + least(block + 1, longer))")
    return cut.select(
        "number", "block", "doc_id", "start", (first - F.col("low")).alias("first_word"), (end - first).alias("n_words")
    )
