"""Language and quality models, benchmark passages and the corpus pipeline."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import language_id, quality, queries
from tarmac.llm.benchmark_passages import find_benchmark_passages
from tests.conftest import data_dir


def test_languages_of_held_out_documents(spark):
    root = data_dir("sf0.01")
    found = queries.document_languages(spark, root).join(queries.table(spark, root, "documents"), "doc_id")
    held = found.where("held_out").select((F.col("lang") == F.col("lang_pred")).cast("int").alias("right"))
    assert held.agg(F.avg("right")).first()[0] > 0.97


def test_texts_without_letters_have_no_language(documents):
    texts = {1: None, 2: "", 3: "12 ... !?", 4: "the cat and the dog", 5: "é" * 300_000}
    texts |= {6: "½", 7: "12 ² 3", 8: "Ⅳ"}
    model = language_id.train(documents(texts))
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(documents(texts), model).collect()}
    assert found == {i: "en" if i in (4, 5) else "und" for i in texts}
    nothing = language_id.train(documents(texts).where("false"))
    assert language_id.identify("the cat", nothing) == ("und", 0.0)


def test_quality_of_held_out_documents(spark):
    root = data_dir("sf0.01")
    found = queries.document_quality(spark, root).join(queries.table(spark, root, "labels"), "doc_id")
    held = found.where("held_out").groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")))
    assert all(right > 0.8 for _, right in held.collect())


def test_quality_without_labels_or_text(spark, documents):
    model = quality.train(documents({1: None, 2: ""}), spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality.score_quality(documents({1: None, 2: "a b"}), model).collect()] == [0.5, 0.5]


@pytest.fixture()
def benchmark(spark):
    draw = random.Random(6)
    items = [" ".join("".join(draw.choices("abcdefg", k=5)) for _ in range(n)) for n in (12, 50, 3)]
    return items, spark.createDataFrame([*enumerate(items), (8, None), (9, " ")], "item_id long, text string")


def test_passages_are_found_and_clean_documents_left_alone(documents, benchmark):
    items, table = benchmark
    edited = items[1].split(" ")
    edited[20] = "other"
    texts = {
        1: "before it " + items[0].upper().replace(" ", "\n\t") + " after it",
        2: " ".join(edited),
        3: items[2],
        4: "x " * 50_000 + items[1],
        5: " ".join(items[1].split(" ")[:25]),
        6: "nothing of the kind",
        7: None,
        8: "",
    }
    found = {(r.doc_id, r.item_id) for r in find_benchmark_passages(documents(texts), table).collect()}
    assert found == {(1, 0), (2, 1), (3, 2), (4, 1)}
    assert find_benchmark_passages(documents(texts), table.where("false")).count() == 0


def test_passages_with_reordered_parts_are_found(documents, benchmark):
    items, table = benchmark
    words = items[1].split(" ")
    swapped = " ".join(words[25:] + words[:25])
    texts = {1: swapped, 2: "before it " + swapped + " after it", 3: " ".join(words[25:] + ["x"] * 25 + words[:25])}
    found = {(r.doc_id, r.item_id): r.similarity for r in find_benchmark_passages(documents(texts), table).collect()}
    assert set(found) == {(1, 1), (2, 1)}
    assert found[1, 1] == found[2, 1]


def test_pipeline_stages_keep_columns_and_clean_documents(spark, tmp_path, documents, benchmark):
    items, table = benchmark
    draw = random.Random(9)
    text = lambda: " ".join("".join(draw.choices("hijklmn", k=6)) for _ in range(60))
    clean = {i: text() for i in range(10, 16)}
    near = clean[10].rsplit(" ", 1)[0] + " changed"
    texts = clean | {20: clean[11], 21: near, 22: text() + " " + items[0], 23: "123", 24: None}
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    table.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(clean)


def test_unlabelled_documents_stay_if_they_have_letters(spark, documents):
    docs = documents({1: "the cat", 2: "été", 3: "12 ... !?", 4: "", 5: None, 6: "1\n日本"})
    docs = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 6}


def test_repeated_rows_stay_once(spark, documents):
    docs = documents({1: "one two three four five six", 2: "quite another text than the first"})
    without_id = docs.where("doc_id = 2").withColumn("doc_id", F.lit(None).cast("long")).withColumn("text", F.lit("no id at all here"))
    docs = docs.union(docs.where("doc_id = 1")).union(without_id).union(without_id)
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2]
