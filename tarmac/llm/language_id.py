"""Identify the language of texts with sparse multinomial logistic regression.

Features are TF-IDF weights of character n-grams (one to three characters, lower
case), hashed to ``BUCKETS``. Document frequencies come from all training
documents. Weights are fitted with follow-the-regularised-leader and elastic-net
penalties on at most ``ROWS_PER_LANGUAGE`` documents of each language; a part held
back from them sets the temperature of the probabilities.

Texts that are null or have no letter are ``und`` with score 0. So is everything
when there is nothing to learn from. Repeated rows get equal results.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .batches import map_rows

BUCKETS = 1 << 15
SEGMENT_CHARS = 1 << 18
ROWS_PER_LANGUAGE = 1_000
EPOCHS = 3
STEP, SMOOTHING, L1, L2 = 0.5, 1.0, 1e-3, 1e-4
UNKNOWN = "und"

LETTER = r"\p{L}"  # number signs such as a superscript two are none
PARTS = 32  # of each language, that are ranked apart before their best rows meet
_FACTORS = np.random.default_rng(3).integers(1, 2**63, 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket's n-grams occur in the whole text."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, len(text), SEGMENT_CHARS):
        part = text[at : at + SEGMENT_CHARS].lower().encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(part, dtype="<u4").astype(np.uint64)
        total = np.zeros(len(codes), dtype=np.uint64)
        for n in range(min(3, len(codes))):
            total = total[: len(codes) - n] + codes[n:] * _FACTORS[n]
            buckets = (total * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(49)
            counts += np.bincount(buckets.astype(np.int64), minlength=BUCKETS)
    return counts


def features(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Used buckets and their TF-IDF weights, scaled to length 1."""
    counts = ngram_counts(text)
    used = np.flatnonzero(counts)
    values = np.log1p(counts[used]) * idf[used]
    return used, values / max(np.linalg.norm(values), 1e-12)


class Model(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # one row per bucket, then the intercepts
    temperature: float


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the smallest log loss on held-back rows."""
    if not len(labels):
        return 1.0
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.3, 10, 60), key=loss))


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int) -> np.ndarray:
    """Follow-the-regularised-leader: a weight stays 0 until its gradients exceed L1."""
    z, n = np.zeros((2, BUCKETS + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(n[at])) / STEP + L2)

    draw = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for row in draw.permutation(len(rows)):
            used, values = np.append(rows[row][0], BUCKETS), np.append(rows[row][1], 1.0)
            now = weights(used)
            error = softmax(values @ now)
            error[labels[row]] -= 1
            gradient = values[:, None] * error
            grown = n[used] + gradient**2
            z[used] += gradient - (np.sqrt(grown) - np.sqrt(n[used])) / STEP * now
            n[used] = grown
    return weights(slice(None))


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(BUCKETS + 1, dtype=np.int64)
    for batch in batches:
        for text in batch.column(0):
            found[:-1] += ngram_counts(text.as_py()) > 0
            found[-1] += 1
    used = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["bucket", "documents"])


def _packed_features(text: str, idf: np.ndarray) -> tuple[bytes, bytes]:
    used, values = features(text, idf)
    return used.astype("<i4").tobytes(), values.astype("<f4").tobytes()


def train(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> Model:
    """Fit a model on ``doc_id``, ``text`` and ``lang``; rows with nulls or
    without letters are left out."""
    good = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER)).select("doc_id", "text", "lang")
    counted = good.select("text").mapInArrow(_document_frequencies, "bucket long, documents long")
    totals = dict(counted.groupBy("bucket").agg(F.sum("documents")).collect())  # one row per bucket
    documents = np.array([totals.get(b, 0) for b in range(BUCKETS)])
    idf = np.log((1 + totals.get(BUCKETS, 0)) / (1 + documents)) + 1

    chosen = good.select("doc_id", "lang", F.pmod(F.hash("doc_id"), F.lit(PARTS)).alias("part"))
    for group in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(group).orderBy(F.xxhash64("doc_id"), "doc_id"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= rows_per_language)
    sample = good.join(F.broadcast(chosen.select("doc_id")), "doc_id", "semi").select("lang", "text")
    schema = pa.schema([("lang", pa.string()), ("used", pa.binary()), ("weights", pa.binary())])
    packed = sample.mapInArrow(
        map_rows(functools.partial(_packed_features, idf=idf), schema, copied=1), "lang string, used binary, weights binary"
    )
    found = sorted(packed.collect())
    languages = sorted({r.lang for r in found})
    if not languages:
        return Model([], idf, np.zeros((BUCKETS + 1, 0)), 1.0)
    rows = [(np.frombuffer(r.used, "<i4"), np.frombuffer(r.weights, "<f4").astype(float)) for r in found]
    labels = np.array([languages.index(r.lang) for r in found])
    held = np.arange(len(rows)) % 5 == 4
    weights = fit_weights([r for r, h in zip(rows, held) if not h], labels[~held], len(languages))
    scores = np.array([v @ weights[u] + weights[-1] for (u, v), h in zip(rows, held) if h]).reshape(-1, len(languages))
    return Model(languages, idf, weights, fit_temperature(scores, labels[held]))


def identify(text: str | None, model: Model) -> tuple[str, float]:
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    used, values = features(text, model.idf)
    chances = softmax((values @ model.weights[used] + model.weights[-1]) / model.temperature)
    return model.languages[int(chances.argmax())], float(chances.max())


def identify_languages(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its probability ``score`` for every row."""
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])
    run = map_rows(functools.partial(identify, model=model), schema, copied=1)
    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
