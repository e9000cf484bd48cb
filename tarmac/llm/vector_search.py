"""Exact top-k search by integer inner product with block-at-a-time pruning.

Vectors are quantised to ``floor(256 * x)`` per component. They are stored in
forward indexes: runs of ``STORED_ROWS`` vectors in ascending id order, each
with the highest and lowest value of every component per block of
``BLOCK_ROWS``. For a query, the sum over components of the larger of
``q * highest`` and ``q * lowest`` bounds every score in the block. Blocks are
scored in descending order of that bound until it falls below the query's
k-th best score, so the result is exact.

Ties go to the smaller ``vec_id``. Null vectors and vectors with null or
non-finite components take no part; missing trailing components count as 0.
Components must stay below 2**54 in size. Fewer than k other vectors give fewer
rows. Repeated rows are separate candidates, but a query never finds its own id.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STORED_ROWS = 2048
BLOCK_ROWS = 256
QUERY_ROWS = 512
# Every query is copied to every slice, so more slices mean more shuffled bytes.
MOST_SLICES = 64
SCALE = 256
EXACT_DOUBLE = float(1 << 53)
NO_SCORE = -np.iinfo(np.int64).max

STORED = pa.schema([("ids", pa.binary()), ("values", pa.binary()), ("width", pa.int32())])
STORED_DDL = "ids binary, values binary, width int"
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def quantise(rows: pa.ListArray) -> np.ndarray:
    """An integer matrix of vectors, shorter ones padded with zeros."""
    lengths = np.diff(rows.offsets.to_numpy())
    flat = np.floor(rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).astype(np.int64)
    out = np.zeros((len(rows), int(lengths.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    return out


def pack_vectors(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Runs of vectors as one binary row each."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            values = quantise(pa.concat_arrays([part.column(1)]))
            size = np.abs(values).max(initial=0)
            # The narrowest width that holds every value.
            width = next(w for w in (2, 4, 8) if size < 1 << (8 * w - 1))
            ids = part.column(0).to_numpy().astype("<i8").tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids]), pa.array([values.astype(f"<i{width}").tobytes()]), pa.array([width], pa.int32())],
                schema=STORED,
            )


def _unpack(ids: bytes, values: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, dtype="<i8")
    return ids, np.frombuffer(values, dtype=f"<i{width}").reshape(len(ids), -1).astype(np.float64)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; doubles serve while every sum fits them."""
    if vectors.shape[1] * np.abs(queries).max(initial=1) * np.abs(vectors).max(initial=1) < EXACT_DOUBLE:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


class Best:
    """The k best scores so far of a set of queries."""

    def __init__(self, ids: np.ndarray, k: int):
        self.query_ids = ids
        self.scores = np.full((len(ids), k), NO_SCORE)
        self.ids = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.where(ids == self.query_ids[rows, None], NO_SCORE, scores)
        better = (scores >= self.scores[rows, -1:]).any(axis=1)
        rows, scores = rows[better], scores[better]
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
        self.ids[rows] = np.take_along_axis(ids, order, axis=1)


def score_blocks(best: Best, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
    """Score a forward index for all queries, best blocks first, while they can help."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, vectors))
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    highest, lowest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    for place in range(len(starts)):
        block = order[:, place]
        # A little slack covers rounding of bounds beyond 2**53.
        bound = bounds[np.arange(len(queries)), block]
        active = np.flatnonzero(bound + np.abs(bound) * 1e-9 >= best.scores[:, -1])
        if not len(active):
            break
        for b in np.unique(block[active]):
            rows = active[block[active] == b]
            part = slice(starts[b], starts[b] + BLOCK_ROWS)
            best.add(rows, _products(queries[rows], vectors[part]), ids[part])


def search_partition(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The k best of this partition's vectors for each of its queries."""
    found: dict[bytes, Best] = {}
    for batch in batches:
        for row in range(batch.num_rows):
            values = [c[row].as_py() for c in batch.columns]
            (query_ids, queries), (ids, vectors) = _unpack(*values[:3]), _unpack(*values[3:])
            best = found.setdefault(values[0], Best(query_ids, k))
            score_blocks(best, queries, ids, vectors)
    for best in found.values():
        full = best.scores > NO_SCORE
        columns = [np.repeat(best.query_ids, full.sum(axis=1)), best.ids[full], best.scores[full]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=FOUND)


def usable(vector: Column) -> Column:
    """Neither null nor holding a null, NaN or infinite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for every row of ``queries``.

    Both hold ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``.

    Vectors are dealt into as many slices as the session has shuffle
    partitions, up to ``MOST_SLICES``, and every query goes to every slice, in
    packed rows. A slice sends on at most k rows per query. The copies of the
    queries far exceed the size Spark estimates for them, so the join is told to
    shuffle them rather than to broadcast them through the driver.
    """
    slices = min(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), MOST_SLICES)

    def packed(frame: DataFrame, rows: int) -> DataFrame:
        good = frame.select("vec_id", "embedding").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        ordered = good.repartitionByRange("vec_id").sortWithinPartitions("vec_id")
        return ordered.mapInArrow(functools.partial(pack_vectors, rows=rows), STORED_DDL)

    stored = packed(vectors, STORED_ROWS).withColumn("slice", F.pmod(F.xxhash64("ids"), F.lit(slices)))
    asked = packed(queries, QUERY_ROWS).select(
        *[F.col(c).alias(f"query_{c}") for c in STORED.names], F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice")
    )
    pairs = asked.hint("merge").join(stored, "slice").select(*[f"query_{c}" for c in STORED.names], *STORED.names)
    found = pairs.mapInArrow(functools.partial(search_partition, k=k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
