"""Near-duplicate components against all pairs."""

from __future__ import annotations

import random

from tarmac.llm import components, near_duplicates, queries
from tarmac.llm.storage import stored

from . import plain


def test_components_equal_all_pairs(documents):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    texts: dict[int, str | None] = {}
    for _ in range(12):  # families of edited copies around the threshold
        base = [word() for _ in range(draw.choice([6, 12, 40, 150, 600]))]
        for _ in range(draw.randint(2, 14)):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = word()
            texts[draw.randrange(10**6)] = " ".join(copy)
    texts |= {1: None, 2: "", 3: " \n", 4: "two words", 5: "Two\tWORDS", 6: "two  words more", 7: "x " * 70_000, 8: "y" * 200_000}
    found = near_duplicates.find_near_duplicates(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain.near_duplicates(texts)


def test_large_families_are_compared_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 400)
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 4)
    draw = random.Random(8)
    base = [f"w{n}" for n in range(100)]
    texts = {}
    for i in range(60):
        copy = list(base)
        for _ in range(draw.randint(0, 3)):
            copy[draw.randrange(100)] = f"edit{draw.randrange(10**6)}"
        texts[i * 7 % 61] = " ".join(copy)
    found = near_duplicates.find_near_duplicates(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain.near_duplicates(texts)


def test_query_on_whole_tables(spark, tables):
    texts = dict(queries.table(spark, tables, "documents").select("doc_id", "text").collect())
    found = queries.near_duplicate_components(spark, tables).collect()
    expected = {i: (n, c, i == c) for i, (n, c) in plain.near_duplicates(texts).items()}
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected


def test_empty_table(documents):
    assert near_duplicates.find_near_duplicates(documents({1: "x"}).where("false")).count() == 0


def test_components_of_long_chains_take_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(components, "stored", lambda frame, label: rounds.append(label) or stored(frame, label))
    chain = [(n, n + 1) for n in range(100, 400)]
    others = [(7, 7), (20, 5), (9, 20), (5, 20)] + [(1000, n) for n in range(50, 60)]
    found = components.connected_components(spark.createDataFrame(chain + others, "a long, b long"))
    expected = {n: 100 for n in range(100, 401)} | {n: 5 for n in (5, 9, 20)} | {n: 50 for n in (*range(50, 60), 1000)}
    assert sorted(map(tuple, found.collect())) == sorted(expected.items())
    assert rounds.count("merged") <= 16
