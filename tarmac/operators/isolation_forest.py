"""A repeatable isolation forest fitted per group, one feature per row.

Spark groups the rows (one shuffle on the group keys); each group's rows
reach one Python worker as an Arrow batch, where NumPy grows and applies
the forest for all trees at once. A group is one airport's days (at most
366 per year, or one airport's whole history), so its size is bounded by
the calendar, never by flight volume.

The method follows Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008):
``trees`` random trees, each grown on a sample of ``min(sample, n)`` rows
without replacement, splitting a node at a uniform point between the
smallest and largest sampled value until the node holds one distinct
value or the depth reaches ``ceil(log2(sample size))``. A row's path
length is its leaf depth plus ``c(leaf size)``; its raw score is
``-2 ** (-mean path length / c(sample size))``; the cut-off is the group's
linearly interpolated ``contamination`` quantile of raw scores, and
``score = raw - cut-off`` (negative means unusual).

Random draws come from universal hashing (Carter and Wegman, 1979) of
strings built from the seed, the group label, the tree number and the row
key, so a group's result depends only on the seed and its own rows: not
on row order, partitioning or other groups.
"""

from __future__ import annotations

import hashlib
import math
import sys
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRIME = 2**31 - 1
EULER_GAMMA = 0.5772156649015329
MAX_NODES = 2 ** 10


def _h(text: str) -> int:
    """A 31-bit hash of a string: first 8 hex digits of its MD5, mod PRIME."""
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16) % PRIME


_NODE_HASH = np.array([_h(f"n|{i}") for i in range(MAX_NODES)], dtype=np.int64)


def average_path_length(m):
    """c(m): expected path length of an unsuccessful search in a BST of m keys."""
    m = np.asarray(m, dtype=np.float64)
    out = np.zeros_like(m)
    two = m == 2
    big = m > 2
    out[two] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


def _tree_draws(seed: int, group: str, trees: int) -> tuple[np.ndarray, np.ndarray]:
    a = np.array([1 + _h(f"a|{seed}|{group}|{t}") % (PRIME - 1) for t in range(trees)], dtype=np.int64)
    b = np.array([_h(f"b|{seed}|{group}|{t}") for t in range(trees)], dtype=np.int64)
    return a, b


class Forest(NamedTuple):
    """Trees as rows of arrays; node ``i`` has the children ``2i`` and ``2i + 1``."""

    sampled: int
    is_leaf: np.ndarray
    threshold: np.ndarray
    leaf_size: np.ndarray


def grow_forest(x: np.ndarray, keys: list[str], group: str, seed: int, trees: int, sample: int) -> Forest:
    """Grow the trees on at least two finite values ``x``.

    ``keys`` are the rows' unique keys (e.g. ISO dates), used to draw the
    per-tree samples.
    """
    psi = min(sample, len(x))
    a, b = _tree_draws(seed, group, trees)
    row_hash = np.array([_h(f"r|{k}") for k in keys], dtype=np.int64)
    draws = (a[:, None] * row_hash[None, :] + b[:, None]) % PRIME
    key_rank = np.argsort(np.argsort(np.array(keys, dtype=object), kind="stable"), kind="stable")
    order = np.lexsort((np.broadcast_to(key_rank, draws.shape), draws), axis=1)
    xs = np.sort(x[order[:, :psi]], axis=1)

    # Work on integer ranks of the distinct values so that splitting the
    # sorted samples is exact.
    uniq = np.unique(x)
    u_count = len(uniq)
    ranks = np.searchsorted(uniq, xs)
    tree_ix = np.arange(trees)[:, None]
    flat = (ranks + tree_ix * (u_count + 1)).ravel()

    max_depth = int(math.ceil(math.log2(psi)))
    size = 2 ** (max_depth + 1)
    start = np.zeros((trees, size), dtype=np.int64)
    stop = np.zeros((trees, size), dtype=np.int64)
    stop[:, 1] = psi
    is_leaf = np.ones((trees, size), dtype=bool)
    threshold = np.zeros((trees, size), dtype=np.float64)
    leaf_size = np.zeros((trees, size), dtype=np.int64)

    for depth in range(max_depth + 1):
        nodes = np.arange(2**depth, 2 ** (depth + 1))
        lo_i, hi_i = start[:, nodes], stop[:, nodes]
        count = hi_i - lo_i
        lo_v = xs[tree_ix, np.clip(lo_i, 0, psi - 1)]
        hi_v = xs[tree_ix, np.clip(hi_i - 1, 0, psi - 1)]
        split = (count >= 2) & (hi_v > lo_v) & (2**depth < psi)
        u = ((a[:, None] * _NODE_HASH[nodes][None, :] + b[:, None]) % PRIME) / PRIME
        cut = lo_v + u * (hi_v - lo_v)
        below = np.searchsorted(uniq, cut, side="right")
        q = (below - 1) + tree_ix * (u_count + 1)
        mid = np.searchsorted(flat, q.ravel(), side="right").reshape(q.shape) - tree_ix * psi
        is_leaf[:, nodes] = ~split
        threshold[:, nodes] = cut
        leaf_size[:, nodes] = count
        if not split.any():
            break
        if depth < max_depth:
            left, right = 2 * nodes, 2 * nodes + 1
            start[:, left] = np.where(split, lo_i, 0)
            stop[:, left] = np.where(split, mid, 0)
            start[:, right] = np.where(split, mid, 0)
            stop[:, right] = np.where(split, hi_i, 0)

    return Forest(psi, is_leaf, threshold, leaf_size)


def raw_scores(x: np.ndarray, keys: list[str], group: str, seed: int, trees: int, sample: int) -> np.ndarray:
    """Raw anomaly scores ``-2 ** (-E[h(x)] / c(psi))`` of finite values ``x``.

    Returns NaN for every row when fewer than two rows.
    """
    if min(sample, len(x)) < 2:
        return np.full(len(x), np.nan)
    psi, is_leaf, threshold, leaf_size = grow_forest(x, keys, group, seed, trees, sample)
    uniq, tree_ix = np.unique(x), np.arange(trees)[:, None]

    # Route each distinct value down every tree.
    node = np.ones((trees, len(uniq)), dtype=np.int64)
    path_depth = np.zeros((trees, len(uniq)), dtype=np.float64)
    while True:
        leaf = is_leaf[tree_ix, node]
        if leaf.all():
            break
        go_right = uniq[None, :] > threshold[tree_ix, node]
        node = np.where(leaf, node, 2 * node + go_right)
        path_depth += ~leaf
    path = path_depth + average_path_length(leaf_size[tree_ix, node])
    mean_path = path.mean(axis=0)
    raw_unique = -np.power(2.0, -mean_path / average_path_length(psi))
    return raw_unique[np.searchsorted(uniq, x)]


def score_values(
    values: np.ndarray,
    keys: list[str],
    group: str,
    seed: int = 42,
    trees: int = 100,
    sample: int = 256,
    contamination: float = 0.05,
) -> np.ndarray:
    """Scores of one group: raw score minus the contamination quantile.

    Non-finite values are left out of the fit and score NaN (stored as
    null); so does every row of a group with fewer than two finite rows.
    """
    values = np.asarray(values, dtype=np.float64)
    finite = np.isfinite(values)
    out = np.full(len(values), np.nan)
    if finite.sum() < 2:
        return out
    fkeys = [k for k, ok in zip(keys, finite) if ok]
    raw = raw_scores(values[finite], fkeys, group, seed, trees, sample)
    offset = np.percentile(raw, 100.0 * contamination, method="linear")
    out[finite] = np.round(raw - offset, 12) + 0.0
    return out


def score_groups(
    df: DataFrame,
    group_cols: list[str],
    feature: str,
    row_key: str,
    seed: int = 42,
    trees: int = 100,
    sample: int = 256,
    contamination: float = 0.05,
) -> DataFrame:
    """Add ``score`` (double, null when unscored) and ``outlier`` ('yes'/'no').

    One forest per distinct ``group_cols`` value, fitted on ``feature`` of
    that group's finite rows and applied to them. ``row_key`` must be
    unique within a group; it drives the sampling.
    """
    out_schema = T.StructType([*df.schema.fields, T.StructField("score", T.DoubleType())])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pdf.assign(score=pd.Series(dtype="float64"))
        label = "|".join(str(pdf[c].iloc[0]) for c in group_cols)
        keys = [str(k) for k in pdf[row_key]]
        scores = score_values(pdf[feature].to_numpy(dtype=np.float64, na_value=np.nan), keys, label,
                              seed, trees, sample, contamination)
        return pdf.assign(score=scores)

    # An explicit partition count keeps adaptive execution from merging the
    # (small in bytes, heavy in CPU) groups into a few tasks; hash
    # partitioning on the group keys already satisfies the grouping, so no
    # second exchange is planned.
    tasks = max(8, 2 * df.sparkSession.sparkContext.defaultParallelism)
    spread = df.repartition(tasks, *group_cols)
    scored = spread.groupBy(*group_cols).applyInPandas(fit, schema=out_schema)
    score = F.when(~F.isnan("score"), F.col("score"))
    return scored.withColumn("score", score).withColumn(
        "outlier", F.when(F.col("score") < F.lit(0.0), F.lit("yes")).otherwise(F.lit("no"))
    )


# Python workers receive this module's functions by value, so executors
# need only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
