from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tarmac.llm.queries import source_mix_words
from tarmac.llm.source_mix import mix_sources
from tests.llm.plain import words


def shared_out(sizes: dict, weights: dict) -> dict:
    """Targets by repeated resharing of what is above three times a source's size."""
    total, fixed, free = sum(sizes.values()), {}, dict(sizes)
    while free:
        left, weight = total - sum(fixed.values()), sum(weights[s] for s in free)
        above = {s: 3.0 * n for s, n in free.items() if left * weights[s] / weight > 3 * n}
        if not above:
            return fixed | {s: left * weights[s] / weight for s in free}
        fixed |= above
        free = {s: n for s, n in free.items() if s not in above}
    return fixed


def check_mix(rows: list, texts: dict) -> None:
    sizes = defaultdict(int)
    for source, text in texts.values():
        sizes[source] += len(words(text))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = shared_out(sizes, {s: 1 + n % 3 for n, s in enumerate(order)})
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    taken = defaultdict(int)
    for r in rows:
        source, text = texts[r.doc_id]
        assert (r.size, r.source_size) == (len(words(text)), sizes[source])
        assert r.target == pytest.approx(want[source])
        assert 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)


def test_mix_of_whole_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").collect()
    rows = source_mix_words(spark, tables).collect()
    check_mix(rows, {d.doc_id: (d.source, d.text) for d in docs})
    assert sorted(rows) == sorted(source_mix_words(spark, tables).collect())


def test_odd_documents_and_tiny_sources(spark, tmp_root):
    texts = {1: ("a", "x " * 9000), 2: (None, "one two"), 3: ("b", None), 4: ("c", " \n"), 5: ("", "w"), 6: ("a", "x " * 9000)}
    rows = [(i, t, s, 1, 2, 3) for i, (s, t) in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, number int, target int")
    docs.write.parquet(f"{tmp_root}/documents.parquet")
    check_mix(source_mix_words(spark, tmp_root).collect(), texts)
    docs.limit(0).write.parquet(f"{tmp_root}/none/documents.parquet")
    assert source_mix_words(spark, f"{tmp_root}/none").count() == 0


def test_every_stretch_of_the_mix_keeps_the_proportions(spark):
    docs = spark.range(600).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("word "), 50).alias("text"),
        F.when(F.col("id") < 400, "big").otherwise("small").alias("source"),
    )
    weights = spark.createDataFrame([("big", 1), ("small", 3), ("absent", 9)], "source string, weight int")
    mix = mix_sources(docs, weights, block_words=20)
    pieces = mix.pieces.collect()
    slots = {p.slot: p.number for p in pieces}
    assert sorted(slots) == list(range(1500))
    for at in range(0, 1500, 100):
        assert abs(sum(slots[n] == 2 for n in range(at, at + 100)) - 75) <= 3
    # Pieces stay inside their documents, and each repetition takes every word at most once.
    assert all(0 <= p.first_word and p.first_word + p.n_words <= 50 for p in pieces)
    assert sum(p.n_words for p in pieces if p.number == 2) == 22_500


def test_sources_without_a_weight_are_left_out(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, "d e f", "y"), (2, "d e f", "y")], "doc_id long, text string, source string")
    mix = mix_sources(docs, spark.createDataFrame([("y", 2)], "source string, weight int"))
    assert {(d.doc_id, d.target) for d in mix.documents.collect()} == {(1, 0.0), (2, 9.0)}
    assert mix.pieces.agg(F.sum("n_words"), F.max("doc_id"), F.min("doc_id")).first()[:] == (9, 2, 2)
