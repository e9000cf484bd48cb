import math
import re
from collections import Counter

import numpy as np
import pytest

from tarmac.llm import lexical_search
from tarmac.llm.queries import documents_for_benchmark_items
from tests.llm.plain import ascii_lower

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(documents: list, items: list, k: int = 10) -> list:
    """The best documents of each item from all pairs."""
    find = lambda text: WORD.findall(ascii_lower(text or ""))
    found = [(i, Counter(find(t))) for i, t in documents]
    sizes = [sum(c.values()) for _, c in found]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    holding = Counter(w for _, c in found for w in c)
    out = []
    for item, text in items:
        scores = []
        for (doc_id, counts), size in zip(found, sizes):
            score = 0
            for word in find(text):
                if counts[word]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[word] + 1)))
                    length = 100 - 75 + (75 * size * n) // total
                    score += weight * (1_000_000_000 * counts[word] // (1000 * counts[word] + 8 * length))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_ranks_of_whole_tables(spark, tables):
    read = lambda name, key: [(r[key], r.text) for r in spark.read.parquet(f"{tables}/{name}.parquet").collect()]
    want = ranked(read("documents", "doc_id"), read("benchmark", "item_id"))
    assert want and sorted(map(tuple, documents_for_benchmark_items(spark, tables).collect())) == want


def test_odd_texts_ties_and_several_passes(spark):
    texts = ["red fox", "red fox", "RED-fox fox", None, "", "...", "é É ÀB àb", "fox " * 50_000, "fox퟿red", "un fox"]
    documents = [(i, t) for i, t in enumerate(texts)] + [(None, "red fox"), (1, "red fox")]
    items = [(1, "fox"), (2, "red red FOX?"), (3, None), (4, "É àB"), (5, "absent"), (6, "fox")]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in documents], "doc_id long, text string, score int, rank int")
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id int")
    want = ranked(documents, items, 3)
    for chars in (lexical_search.ITEM_CHARS, 10):
        assert sorted(map(tuple, lexical_search.rank_documents(docs, asked, 3, chars).collect())) == want
    assert lexical_search.rank_documents(docs.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(docs, asked.limit(0)).count() == 0


def test_bounds_hold_and_exclude_documents():
    draw = np.random.default_rng(5)
    topics = [draw.choice(3000, 60, replace=False) for _ in range(8)]
    rows = [np.unique(draw.choice(topics[n % 8], 40)) for n in range(256)]
    lengths, words = np.array([len(r) for r in rows]), np.concatenate(rows)
    values = draw.integers(1, 900_000, len(words))
    weights = draw.integers(0, 9000, 3000)
    tree = lexical_search.BallTree(np.arange(256), lengths, words, values, weights)
    asked = [topics[0][:20], topics[5][10:30], np.array([2999])]
    items = lexical_search.Items([1, 2, 3], asked, [weights[w] for w in asked])
    bounds = tree.bounds(items)
    scored = 0
    for item, wanted in enumerate(asked):
        exact = np.zeros(256, dtype=np.int64)
        for n, doc in enumerate(tree.doc_ids):
            at = slice(lengths[:doc].sum(), lengths[: doc + 1].sum())
            exact[n] = sum(int(v * weights[w]) for w, v in zip(words[at], values[at]) if w in wanted)
        for level in bounds:
            assert (level[:, item] >= exact.reshape(len(level), -1).max(axis=1)).all()
        scored += np.count_nonzero(bounds[0][:, item] >= np.sort(exact)[-10])
    assert scored < 0.5 * 3 * len(bounds[0])


@pytest.mark.parametrize("text", ["a1 B2\x00c{d", "x y", "Ünï 漢字。"])
def test_words_are_runs_of_letters_digits_and_further_characters(text):
    assert [w.decode() for w in lexical_search.words_of(text)] == WORD.findall(ascii_lower(text))
