"""Score text quality from random-indexing word vectors and a small network.

Words are runs of letters, digits or symbols, hashed to ``BUCKETS``. Every bucket
has a fixed sparse index vector of a few +1 and -1. A word's vector sums the index
vectors of its neighbours over all documents, so words used alike get similar
vectors. A document is the mean and spread of its words' vectors, with the share of
words that repeat the one before. A two-layer network, fitted on at most ``TRAIN_ROWS`` labelled documents, turns that into the
probability of label 1; rows held back from it set the temperature.

Null and blank texts are scored like a document without words. With no labels at
all, every score is 0.5. Repeated rows get equal scores.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import map_rows
from .language_id import fit_temperature
from .word_hashes import run_hashes

BUCKET_BITS = 13
BUCKETS = 1 << BUCKET_BITS
SIZE = 32
NONZERO = 4
POOLED = 2 * SIZE + 1
TRAIN_ROWS = 20_000
HIDDEN = 32
EPOCHS = 60

_draw = np.random.default_rng(17)
PLACES = np.argsort(_draw.random((BUCKETS, SIZE)), axis=1)[:, :NONZERO]
SIGNS = _draw.choice([-1, 1], (BUCKETS, NONZERO))


def words(text: str | None) -> np.ndarray:
    return (run_hashes(text) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed index vectors of the neighbours of each word, one row per word."""
    sums = np.zeros(BUCKETS * SIZE)
    for batch in batches:
        for text in batch.column(0):
            found = words(text.as_py())
            for word, neighbour in ((found[1:], found[:-1]), (found[:-1], found[1:])):
                at = (word[:, None] * SIZE + PLACES[neighbour]).ravel()
                np.add.at(sums, at, SIGNS[neighbour].ravel().astype(float))
    table = sums.reshape(BUCKETS, SIZE).astype(np.int64)
    used = np.flatnonzero(table.any(axis=1))
    names = ["word", *(f"sum_{n}" for n in range(SIZE))]
    yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in table[used].T)], names=names)


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Vectors of length 1 for all buckets, from every document."""
    names = [f"sum_{n}" for n in range(SIZE)]
    ddl = ", ".join(["word long", *(f"{c} long" for c in names)])
    sums = documents.select("text").mapInArrow(context_sums, ddl).groupBy("word").agg(*[F.sum(c) for c in names])
    vectors = np.zeros((BUCKETS, SIZE), dtype=np.float32)
    for word, *values in sums.collect():  # at most one row per bucket
        vectors[word] = values
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def pool(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the vectors of all words, and the share
    of words that repeat the one before."""
    found = words(text)
    counts, again = np.bincount(found, minlength=BUCKETS), (found[1:] == found[:-1]).sum()
    used = np.flatnonzero(counts)
    share = counts[used] / max(counts.sum(), 1)
    mean = share @ vectors[used]
    spread = np.sqrt(np.maximum(share @ vectors[used] ** 2 - mean**2, 0))
    return np.concatenate([mean, spread, [again / max(len(found), 1)]])


class Network(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def logits(self, rows: np.ndarray) -> np.ndarray:
        first, shift, second, offset = self.layers
        return np.tanh((rows - self.centre) / self.scale @ first + shift) @ second + offset


def fit_network(rows: np.ndarray, labels: np.ndarray) -> Network:
    """Two layers fitted with Adam on four fifths; the rest sets the temperature."""
    if not len(rows):
        blank = [np.zeros((POOLED, 1)), np.zeros(1), np.zeros(1), np.zeros(())]
        return Network(np.zeros(POOLED), np.ones(POOLED), blank, 1.0)
    draw, held = np.random.default_rng(5), np.arange(len(rows)) % 5 == 4
    centre, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-6
    layers = [draw.normal(0, 0.1, (rows.shape[1], HIDDEN)), np.zeros(HIDDEN), draw.normal(0, 0.1, HIDDEN), np.zeros(())]
    x, y = ((rows - centre) / scale)[~held], labels[~held]
    moments, step = [[np.zeros_like(p), np.zeros_like(p)] for p in layers], 0
    for _ in range(EPOCHS):
        order = draw.permutation(len(x))
        for at in range(0, len(x), 64):
            part = order[at : at + 64]
            hidden = np.tanh(x[part] @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-(hidden @ layers[2] + layers[3]))) - y[part]) / len(part)
            back = error[:, None] * layers[2] * (1 - hidden**2)
            gradients = [x[part].T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error, error.sum()]
            step += 1
            for i, (gradient, (first, second)) in enumerate(zip(gradients, moments)):
                moments[i] = [0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2]
                first, second = moments[i][0] / (1 - 0.9**step), moments[i][1] / (1 - 0.999**step)
                layers[i] = layers[i] - 0.003 * first / (np.sqrt(second) + 1e-8)
    network = Network(centre, scale, layers, 1.0)
    scores = network.logits(rows[held])
    both = np.stack([np.zeros_like(scores), scores], axis=1)
    return network._replace(temperature=fit_temperature(both, labels[held].astype(int)))


class Model(NamedTuple):
    vectors: np.ndarray
    network: Network


def _pooled(text: str | None, vectors: np.ndarray) -> tuple[bytes]:
    return (pool(text, vectors).astype("<f8").tobytes(),)


def train(documents: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> Model:
    """Fit a model: word vectors from all ``documents``, the network from
    ``labels`` (``doc_id`` and ``quality``, 0 or 1; null labels are left out)."""
    vectors = word_vectors(documents)
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("long"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    schema = pa.schema([("doc_id", pa.int64()), ("quality", pa.int64()), ("pooled", pa.binary())])
    run = map_rows(functools.partial(_pooled, vectors=vectors), schema, copied=2)
    found = sorted(
        texts.select("doc_id", "quality", "text").mapInArrow(run, "doc_id long, quality long, pooled binary").collect()
    )
    rows = np.array([np.frombuffer(r.pooled, "<f8") for r in found]).reshape(-1, POOLED)
    return Model(vectors, fit_network(rows, np.array([r.quality for r in found], dtype=float)))


def score(text: str | None, model: Model) -> tuple[float]:
    logit = float(model.network.logits(pool(text, model.vectors))) / model.network.temperature
    return (1 / (1 + np.exp(-np.clip(logit, -500, 500))),)


def score_quality(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every row."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])
    run = map_rows(functools.partial(score, model=model), schema, copied=1)
    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
