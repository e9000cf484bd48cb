"""URL lists and exact vector search."""

from __future__ import annotations

import math

import pytest

from tarmac.llm import queries, url_rules, vector_search


def judge(url: str | None) -> tuple[str, str, str | None, str]:
    """Host, path, longest fitting entry and verdict of one URL."""
    rest = (url or "").partition("://")[2]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].partition("#")[0].partition("?")[0]
    fits = [
        (len(h + p), h + p, verdict)
        for h, p, verdict in queries.URL_ENTRIES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


URLS = [
    "https://A.Example.org/es/1?x#y",
    "http://example.org/en/12",
    "http://notexample.org/es/",
    "http://x.com/fr/",
    "http://x.com/fr",
    "x.com/de/",
    "http://com/de/a://b/",
    "://?q",
    "http://org?/",
    "http://a..org/",
    "http://x.net/" + "a/" * 5_000,
    "",
    None,
]


def test_urls_follow_the_longest_entry(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    entries = spark.createDataFrame(queries.URL_ENTRIES, "host string, path string, verdict string")
    found = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, entries).collect()}
    assert found == {i: judge(u) for i, u in enumerate(URLS)}
    assert url_rules.judge_urls(pages, entries.where("false")).where("verdict = 'block'").count() == 0


def test_repeated_pages_are_all_judged(spark):
    urls = ["http://a.example.org/es/1?x", "http://a.example.org/es/1#y", "http://x.net/", "http://x.net/", None, None]
    pages = spark.createDataFrame([(7, u) for u in urls], "page_id long, url string")
    entries = spark.createDataFrame(queries.URL_ENTRIES, "host string, path string, verdict string")
    found = [tuple(r)[1:] for r in url_rules.judge_urls(pages, entries).collect()]
    assert sorted(found, key=str) == sorted(map(judge, urls), key=str)


def test_page_query_on_whole_tables(spark, tables):
    urls = dict(queries.table(spark, tables, "pages").select("page_id", "url").collect())
    found = {r.page_id: tuple(r)[1:] for r in queries.judge_pages(spark, tables).collect()}
    assert found == {i: judge(u) for i, u in urls.items()}


def best(vectors: dict[int, list[float] | None], ids: list[int], k: int) -> list[tuple[int, int, int, int]]:
    good = {
        i: [math.floor(256 * x) for x in v]
        for i, v in vectors.items()
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for q in ids:
        scores = [(-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if q in good and i != q]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search_handles_ties_and_unusable_vectors(spark):
    vectors = {
        0: [1.0, 0.5],
        1: [1.0, 0.5],
        2: [1.0, 0.5],
        3: [float("nan"), 1.0],
        4: None,
        5: [None, 1.0],
        6: [-1.0, 2.0],
        7: [float("inf"), 1.0],
        8: [1e9, -1e9],
    }
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = vector_search.top_matches(frame, frame.where("vec_id in (0, 4, 6)"), k=3).collect()
    assert sorted(map(tuple, found)) == best(vectors, [0, 6], 3)
    assert vector_search.top_matches(frame.where("false"), frame, k=3).count() == 0


def test_search_query_equals_brute_force(spark, tables):
    vectors = dict(queries.table(spark, tables, "embeddings").select("vec_id", "embedding").collect())
    found = sorted(map(tuple, queries.nearest_vectors(spark, tables).collect()))
    assert found == best(vectors, [i for i in vectors if i % 50 == 0], 5)


def test_copies_of_queries_are_not_broadcast(spark):
    frame = spark.range(100).selectExpr("id AS vec_id", "array(double(id), 1.0D) AS embedding")
    found = vector_search.top_matches(frame, frame)
    assert found.count() == 500
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rows", [1, 255, 256, 700])
def test_pruning_keeps_every_best_match(rows):
    import numpy as np

    draw = np.random.default_rng(rows)
    vectors = draw.integers(-300, 300, (rows, 16)).astype(float)
    queries_ = draw.integers(-300, 300, (9, 16)).astype(float)
    found = vector_search.Best(np.arange(-9, 0), 5)
    vector_search.score_blocks(found, queries_, np.arange(rows), vectors)
    expected = -np.sort(-(queries_ @ vectors.T), axis=1)[:, :5]
    assert (found.scores[:, : expected.shape[1]] == expected).all()
