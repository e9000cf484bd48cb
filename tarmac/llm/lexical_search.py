"""Rank documents for short texts by their common words, exactly.

A document scores the sum, over the words of an item, of the word's weight (rarer
words weigh more) times its saturated frequency in the document, which counts less
in long documents. All of it is integer arithmetic; see ``weight_of`` and
``frequencies``. So a score is the inner product of two sparse vectors.

Documents are indexed in runs of at most ``RUN`` documents. Each run is a ball
tree: similar documents stand together, four of them in a leaf, four nodes in each
parent. A node keeps its documents' centroid and their largest distance from it,
the latter apart for each of ``SUBSPACES`` groups of words, because one distance
over thousands of words excludes hardly any document. By the Cauchy-Schwarz
inequality, these bound the score of every document below the node. An item visits
nodes by descending bound until none can reach its k-th best score, and scores the
leaves exactly. Bounds are rounded up by more than single precision can lose.

Null texts and items have no words. Documents without an id count in the
statistics but are never returned; repeated rows are documents of their own. Equal
scores rank by ascending id, and only scores above 0 count.
"""

from __future__ import annotations

import functools
import heapq
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

RUN = 256
FANOUT = 4
RUN_WORDS = 1 << 16  # distinct words of documents after which a run ends
SUBSPACES = 1024
ITEMS_AT_ONCE = 512  # items that share one table of bounds
ITEM_CHARS = 1 << 24  # characters of items that one pass over the documents serves
ROUNDING = np.float32(1.01)
SATURATION, LENGTH_SHARE = 1_000_000_000, 75

INDEX = pa.schema([(name, pa.binary()) for name in ("doc_ids", "sizes", "lengths", "words", "counts")])
INDEX_DDL = "doc_ids binary, sizes binary, lengths binary, words binary, counts binary"
FOUND = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])
NO_ID = np.iinfo(np.int64).min


@functools.cache
def _lowered() -> bytes:
    """Each ASCII byte's lower-case letter or digit, a space for any other; the
    bytes of all further characters stay."""
    kept = lambda b: b if b > 127 or chr(b).isalnum() else 32
    return bytes(kept(b) for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, A to Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_lowered()).split()


def weight_of(documents: int, holding: int) -> int:
    """A word's weight from the number of documents and of those that hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def frequencies(counts: np.ndarray, sizes: np.ndarray, documents: int, words: int) -> np.ndarray:
    """Saturated frequencies of words that occur ``counts`` times in documents of
    ``sizes`` words, among ``documents`` with ``words`` words in all."""
    length = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * documents // max(words, 1)
    return SATURATION * counts // (1000 * counts + 8 * length)


def index_documents(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Runs of documents: size, and the known words with their counts."""
    run, held = [], 0

    def packed() -> pa.RecordBatch:
        ids, sizes, words, counts = zip(*run)
        columns = [np.array(ids), np.array(sizes), np.array([len(w) for w in words]), np.concatenate(words), np.concatenate(counts)]
        types = ["<i8", "<i8", "<i4", "<i4", "<i8"]
        values = [pa.array([c.astype(t).tobytes()], pa.binary()) for c, t in zip(columns, types)]
        return pa.RecordBatch.from_arrays(values, schema=INDEX)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = words_of(text.as_py())
            known = np.fromiter((vocabulary.get(w, -1) for w in found), dtype=np.int64, count=len(found))
            words, counts = np.unique(known[known >= 0], return_counts=True)
            run.append((NO_ID if doc_id is None else doc_id, len(found), words, counts))
            held += len(words)
            if len(run) == RUN or held >= RUN_WORDS:
                yield packed()
                run, held = [], 0
    if run:
        yield packed()


def _unpack(row: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(v, dtype=t).astype(np.int64) for v, t in zip(row, ["<i8", "<i8", "<i4", "<i4", "<i8"])]


STATISTICS = pa.schema([("word", pa.int64()), ("total", pa.int64())])
DOCUMENTS, WORDS = -1, -2  # stand for a word in the statistics


def count_documents(batches: Iterator[pa.RecordBatch], vocabulary: int) -> Iterator[pa.RecordBatch]:
    """Documents that hold each word, documents with any word, and all their words."""
    holding, documents, total = np.zeros(vocabulary, dtype=np.int64), 0, 0
    for batch in batches:
        for row in range(batch.num_rows):
            _, sizes, _, words, _ = _unpack([c[row].as_py() for c in batch.columns])
            holding += np.bincount(words, minlength=vocabulary)
            documents, total = documents + np.count_nonzero(sizes), total + int(sizes.sum())
    used = np.flatnonzero(holding)
    keys, values = np.append(used, [DOCUMENTS, WORDS]), np.append(holding[used], [documents, total])
    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values)], schema=STATISTICS)


class Items(NamedTuple):
    """A group of items: their ids, and for each the words and their weights,
    repeats included."""

    ids: list[int]
    words: list[np.ndarray]
    weights: list[np.ndarray]


def similar_together(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``rows`` in an order that keeps near vectors in the same half, quarter and so on."""
    if len(rows) <= FANOUT:
        return rows
    distance = lambda point: np.square(vectors[rows] - point).sum(axis=1)
    one = vectors[rows[distance(vectors[rows].mean(axis=0)).argmax()]]
    from_one = distance(one)
    other = vectors[rows[from_one.argmax()]]
    rows = rows[np.argsort(from_one - distance(other), kind="stable")]
    half = len(rows) // 2
    return np.concatenate([similar_together(vectors, rows[:half]), similar_together(vectors, rows[half:])])


class BallTree:
    """A run of documents with the bounds of all its nodes.

    ``doc_ids`` and ``vectors`` (frequencies of the run's own words) are in the
    tree's order, filled up with empty documents to a power of ``FANOUT``.
    """

    def __init__(self, doc_ids: np.ndarray, lengths: np.ndarray, words: np.ndarray, values: np.ndarray, weights: np.ndarray):
        size = FANOUT
        while size < len(doc_ids):
            size *= FANOUT
        self.words, columns = np.unique(words, return_inverse=True)
        vectors = np.zeros((size, len(self.words)), dtype=np.int64)
        vectors[np.repeat(np.arange(len(lengths)), lengths), columns] = values
        # Scaling documents up and items down leaves products as they are and lets
        # frequent words, which weigh little, add little to distances.
        self.scale = np.sqrt(np.maximum(weights[self.words], 1)).astype(np.float32)
        scaled = vectors.astype(np.float32) * self.scale
        order = similar_together(scaled, np.arange(size))
        self.doc_ids = np.append(doc_ids, np.full(size - len(doc_ids), NO_ID))[order]
        self.vectors, scaled = vectors[order], scaled[order]
        # Words of a subspace stand side by side, so their squares add up in one call.
        groups = self.words % SUBSPACES
        self.by_group = np.argsort(groups, kind="stable")
        self.groups, self.starts = np.unique(groups[self.by_group], return_index=True)
        self.levels = []
        while size >= FANOUT:
            self.levels.append(self._balls(scaled.reshape(size // FANOUT, -1, len(self.words))))
            size //= FANOUT

    def _norms(self, vectors: np.ndarray) -> np.ndarray:
        """Length of each vector in every subspace."""
        return np.sqrt(np.add.reduceat(np.square(vectors[..., self.by_group]), self.starts, axis=-1))

    def _balls(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centroids = nodes.mean(axis=1)
        radii = np.stack([self._norms(node - centroid).max(axis=0) for node, centroid in zip(nodes, centroids)])
        return centroids, radii

    def bounds(self, items: Items) -> list[np.ndarray]:
        """For every level from the leaves up, the bound of each node for each item."""
        asked = np.zeros((len(items.ids), len(self.words)), dtype=np.float32)
        for row, (words, weights) in enumerate(zip(items.words, items.weights)):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            here = self.words[at] == words
            np.add.at(asked[row], at[here], weights[here])
        asked /= self.scale
        lengths = self._norms(asked)
        return [(c @ asked.T + r @ lengths.T) * ROUNDING for c, r in self.levels]

    def scores(self, leaf: int, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return self.vectors[leaf * FANOUT : (leaf + 1) * FANOUT, words] @ weights


def visit(tree: BallTree, bounds: list[np.ndarray], item: int, words: np.ndarray, weights: np.ndarray, best: list, k: int) -> None:
    """Bring an item's ``best`` (score, -id) up to date with the documents of a tree.

    Whoever has a bound equal to the k-th best score may still hold a smaller id.
    """
    at = np.minimum(np.searchsorted(tree.words, words), len(tree.words) - 1)
    here = tree.words[at] == words
    at, weights = at[here], weights[here]
    top = len(bounds) - 1
    ahead = [(-float(bounds[top][0, item]), top, 0)]
    while ahead:
        bound, level, node = heapq.heappop(ahead)
        if len(best) == k and -bound < best[0][0]:
            break
        if level:
            for child in range(node * FANOUT, (node + 1) * FANOUT):
                heapq.heappush(ahead, (-float(bounds[level - 1][child, item]), level - 1, child))
            continue
        for score, doc_id in zip(tree.scores(node, at, weights).tolist(), tree.doc_ids[node * FANOUT :].tolist()):
            if score > 0 and doc_id != NO_ID:
                (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (score, -doc_id))


def search_index(
    batches: Iterator[pa.RecordBatch], groups: list[Items], weights: np.ndarray, documents: int, total: int, k: int
) -> Iterator[pa.RecordBatch]:
    """The k best documents of this partition for every item."""
    best = [[[] for _ in items.ids] for items in groups]
    for batch in batches:
        for row in range(batch.num_rows):
            doc_ids, sizes, lengths, words, counts = _unpack([c[row].as_py() for c in batch.columns])
            if not len(words):
                continue
            values = frequencies(counts, np.repeat(sizes, lengths), documents, total)
            tree = BallTree(doc_ids, lengths, words, values, weights)
            for items, found in zip(groups, best):
                bounds = tree.bounds(items)
                for item in range(len(items.ids)):
                    visit(tree, bounds, item, items.words[item], items.weights[item], found[item], k)
    rows = [(i, -d, s) for items, found in zip(groups, best) for i, b in zip(items.ids, found) for s, d in b]
    columns = zip(*rows) if rows else ([], [], [])
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FOUND)], schema=FOUND)


def _search(documents: DataFrame, items: list, k: int) -> DataFrame:
    """The ``k`` best documents of every partition for a bounded list of items."""
    texts = {row.item_id: words_of(row.text) for row in items}
    vocabulary = {w: n for n, w in enumerate(dict.fromkeys(w for words in texts.values() for w in words))}
    run = functools.partial(index_documents, vocabulary=vocabulary)
    index = stored(documents.select("doc_id", "text").mapInArrow(run, INDEX_DDL), "word-index")

    # One row per word of the items.
    parts = index.mapInArrow(functools.partial(count_documents, vocabulary=len(vocabulary)), "word long, total long")
    totals = Counter(dict(map(tuple, parts.groupBy("word").agg(F.sum("total")).collect())))
    weights = np.array([weight_of(totals[DOCUMENTS], totals[n]) for n in range(len(vocabulary))], dtype=np.int64)
    groups, ids = [], list(texts)
    for at in range(0, len(ids), ITEMS_AT_ONCE):
        some = ids[at : at + ITEMS_AT_ONCE]
        words = [np.array([vocabulary[w] for w in texts[i]], dtype=np.int64) for i in some]
        groups.append(Items(some, words, [weights[w] for w in words]))
    search = functools.partial(
        search_index, groups=groups, weights=weights, documents=totals[DOCUMENTS], total=totals[WORDS], k=k
    )
    return index.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10, item_chars: int = ITEM_CHARS) -> DataFrame:
    """The ``k`` best of ``documents`` (``doc_id``, ``text``) for each of ``items``
    (``item_id``, ``text``): ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Items go to all tasks, at most about ``item_chars`` characters at a time. Each
    further such part takes another pass over the documents. Items without an id are
    left out; of those that repeat an id, one counts.
    """
    asked = items.where("item_id IS NOT NULL").groupBy("item_id").agg(F.max("text").alias("text"))
    chars = asked.agg(F.sum(F.char_length("text"))).first()[0] or 0
    passes = 1 + chars // item_chars
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = [_search(documents, asked.where(part == number).collect(), k) for number in range(passes)]
    together = functools.reduce(DataFrame.union, found)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return together.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
