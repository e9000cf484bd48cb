"""Find passages of benchmark items in documents.

Words are runs of characters other than ASCII white space, A-Z lower-cased;
passages are compared by their ``SHINGLE_WORDS``-word shingles. The steps:

1. Windows of an item's size are laid over a document at every word, also over its
   ends. Those whose shared shingles, in whatever order, hold too few of the item's
   characters to reach the threshold are left out; everything else goes on. Equal
   windows are kept once.
2. Windows and items get 64-bit SimHash fingerprints of their words.
3. Fingerprints are cut into ``RADIUS + 1`` blocks. Two within ``RADIUS`` bits of
   each other agree in at least one block, so an equi-join on blocks finds all.
4. The exact similarity decides: characters in common shingles over characters in
   all shingles of window and item, at least ``MIN_SIMILARITY``.

Items with fewer than five words count as one shingle. Null and blank items and
texts match nothing. Repeated items are reported under each id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .line_dedup import ascii_lower
from .storage import stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 15
BLOCK_BITS = 64 // (RADIUS + 1)
# Up to so many item shingles (32 bytes each) are sent to every executor.
BROADCAST_SHINGLES = 500_000


def text_words(text: Column) -> Column:
    return F.filter(F.split(ascii_lower(text), r"[ \t-\r]+"), lambda w: w != "")


def _positions(words: Column, size: int) -> Column:
    """Hashes of all shingles of ``size`` words, in order."""
    last = F.size(words) - size
    hashed = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
    return F.when(last >= 0, hashed)


def shingles(words: Column) -> Column:
    """Distinct shingles as text; a shorter sequence is one shingle."""
    last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
    return F.array_distinct(
        F.transform(F.sequence(F.lit(0), last), lambda i: F.array_join(F.slice(words, i + 1, SHINGLE_WORDS), " "))
    )


def fingerprint(words: Column) -> Column:
    """SimHash: each bit is the majority of that bit over the words' hashes."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    votes = lambda b: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int") * 2 - 1)
    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda b: F.when(votes(b) > 0, "1").otherwise("0"))
    halves = [F.conv(F.array_join(F.slice(bits, at, 32), ""), 2, 10).cast("long") for at in (1, 33)]
    return F.shiftleft(halves[0], 32).bitwiseOR(halves[1])


def _blocks(print_: str) -> Column:
    values = [F.shiftrightunsigned(print_, b * BLOCK_BITS).bitwiseAND((1 << BLOCK_BITS) - 1) for b in range(RADIUS + 1)]
    return F.posexplode(F.array(*values)).alias("block", "value")


def _characters(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0), lambda n, s: n + F.char_length(s))


def windows(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``n_words`` of every window worth comparing."""
    spark = documents.sparkSession
    sizes = [r[0] for r in items.select(F.least("n_words", F.lit(SHINGLE_WORDS))).distinct().collect()]
    texts = documents.select("doc_id", text_words(F.col("text")).alias("words"))
    found = spark.createDataFrame([], "doc_id long, start int, n_words int")
    item = ["item_id", "n_words", "characters"]
    for size in sorted(sizes):  # one to five
        of_size = items.where(F.least("n_words", F.lit(SHINGLE_WORDS)) == size)
        known = of_size.select(*item, F.explode(shingles(F.col("words"))).alias("shingle"))
        hash_ = F.get(_positions(F.split("shingle", " "), size), F.lit(0))
        known = known.select(*item, F.char_length("shingle").alias("weight"), hash_.alias("hash"))
        if known.limit(BROADCAST_SHINGLES + 1).count() <= BROADCAST_SHINGLES:
            known = F.broadcast(known)
        hashes = texts.select("doc_id", F.posexplode(_positions(F.col("words"), size)).alias("at", "hash"))
        hits = hashes.join(known, "hash").groupBy("doc_id", *item)
        hits = hits.agg(F.sum("weight").alias("total"), F.collect_list(F.struct("at", "hash", "weight")).alias("hits"))
        hits = hits.where(F.col("total") / F.col("characters") >= MIN_SIMILARITY).select("doc_id", *item, F.inline("hits"))

        # A shingle counts for the windows that hold it, but not for those that
        # hold its previous occurrence too.
        previous = F.lag("at").over(Window.partitionBy("doc_id", *item, "hash").orderBy("at"))
        first = F.greatest(F.col("at") - (F.col("n_words") - size + 1), previous) + 1
        hits = hits.withColumn("first", first)
        gain = F.struct(F.col("first").alias("start"), F.col("weight").alias("change"))
        loss = F.struct((F.col("at") + 1).alias("start"), (-F.col("weight")).alias("change"))
        changes = hits.select("doc_id", *item, F.inline(F.array(gain, loss)))
        in_order = Window.partitionBy("doc_id", *item).orderBy("start")
        shared = changes.select(
            "*", F.sum("change").over(in_order).alias("shared"), F.lead("start").over(in_order).alias("next")
        )
        # The union of both sides holds at least the item's own characters.
        enough = shared.where((F.col("shared") / F.col("characters") >= MIN_SIMILARITY) & (F.col("next") > F.col("start")))
        starts = F.explode(F.sequence("start", F.col("next") - 1)).alias("start")
        found = found.union(enough.select("doc_id", starts, "n_words"))
    return found.distinct()


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and the best ``similarity`` of every document that
    holds a passage of a benchmark item; other documents are not listed."""
    items = benchmark.select("item_id", text_words(F.col("text")).alias("words")).withColumn("n_words", F.size("words"))
    items = items.where(F.col("n_words") > 0).withColumn("characters", _characters(shingles(F.col("words"))))
    items = stored(items, "items")

    placed = windows(documents, items).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n_words")).alias("places"))
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    with_words = texts.join(placed, F.col("id") == F.col("doc_id")).select("doc_id", "places", text_words(F.col("text")).alias("words"))
    cut = F.transform(
        "places",
        lambda p: F.struct(
            p["n_words"].alias("n_words"),
            F.slice("words", F.greatest(p["start"], F.lit(0)) + 1, p["n_words"] + F.least(p["start"], F.lit(0))).alias("words"),
        ),
    )
    laid = with_words.select("doc_id", F.inline(cut))
    text = F.array_join("words", " ")
    laid = stored(laid.withColumn("window", F.sha2(text, 256)), "windows")

    different = laid.groupBy("window", "n_words").agg(F.first("words").alias("words"))
    prints = different.select("window", "n_words", "words", fingerprint(F.col("words")).alias("print"))
    of_items = items.select("item_id", "n_words", F.col("words").alias("item_words"), fingerprint(F.col("words")).alias("item_print"))
    near = prints.select("*", _blocks("print")).join(of_items.select("*", _blocks("item_print")), ["n_words", "block", "value"])
    near = near.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    pairs = near.dropDuplicates(["window", "n_words", "item_id"]).select(
        "window", "n_words", "item_id", shingles(F.col("words")).alias("a"), shingles(F.col("item_words")).alias("b")
    )
    similarity = _characters(F.array_intersect("a", "b")) / _characters(F.array_union("a", "b"))
    alike = pairs.select("window", "n_words", "item_id", similarity.alias("similarity"))
    alike = alike.where(F.col("similarity") >= MIN_SIMILARITY)
    found = laid.select("doc_id", "window", "n_words").join(alike, ["window", "n_words"])
    return found.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))
