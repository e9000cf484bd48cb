"""Isolation forests that are fitted once, stored as a table and applied later.

A forest over a single feature is a step function: the mean path length changes
only where one of its trees cuts. So a stored model is the sorted cuts, the raw
score between them, the range of the values it was fitted on, and its cut-off, the
``contamination`` quantile of their raw scores. Scoring a value is one search in
the cuts; nothing is fitted again. See ``isolation_forest`` for the forest itself.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.isolation_forest import average_path_length, grow_forest

MODEL_FIELDS = [
    T.StructField("lowest", T.DoubleType()),
    T.StructField("highest", T.DoubleType()),
    T.StructField("cut_off", T.DoubleType()),
    T.StructField("cuts", T.ArrayType(T.DoubleType())),
    T.StructField("raw_scores", T.ArrayType(T.DoubleType())),
]


def forest_steps(
    x: np.ndarray, keys: list[str], group: str, seed: int, trees: int, sample: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cuts in ascending order, and the raw score up to each of them and beyond the last.

    Sorted by place, the nodes of a tree alternate: a leaf, the cut to its right,
    the next leaf, and so on.
    """
    forest = grow_forest(x, keys, group, seed, trees, sample)
    nodes = np.arange(1, forest.is_leaf.shape[1])
    depth = np.floor(np.log2(nodes))
    order = np.argsort((nodes + 0.5) / 2**depth, kind="stable")
    nodes, depth = nodes[order], depth[order]
    is_leaf = forest.is_leaf[:, nodes]
    exists = (nodes == 1) | ~forest.is_leaf[:, nodes // 2]
    lengths = depth + average_path_length(forest.leaf_size[:, nodes])
    first, cuts, steps = 0.0, [], []
    for tree in range(trees):
        leaves = lengths[tree, exists[tree] & is_leaf[tree]]
        first += leaves[0]
        steps.append(np.diff(leaves))
        cuts.append(forest.threshold[tree, nodes[exists[tree] & ~is_leaf[tree]]])
    cuts, steps = np.concatenate(cuts), np.concatenate(steps)
    order = np.argsort(cuts, kind="stable")
    paths = (first + np.concatenate([[0.0], np.cumsum(steps[order])])) / trees
    return cuts[order], -np.power(2.0, -paths / average_path_length(forest.sampled))


def fit_models(
    rows: DataFrame,
    group_cols: list[str],
    feature: str,
    row_key: str,
    seed: int = 42,
    trees: int = 100,
    sample: int = 256,
    contamination: float = 0.05,
) -> DataFrame:
    """One stored model per group with at least two finite values of ``feature``.

    ``row_key`` must be unique within a group.
    """
    finite = F.col(feature).isNotNull() & ~F.isnan(feature) & (F.abs(feature) < float("inf"))
    narrow = rows.where(finite).select(*group_cols, row_key, feature)
    schema = T.StructType([narrow.schema[c] for c in group_cols] + MODEL_FIELDS)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < 2:
            return pd.DataFrame(columns=schema.names)
        group = [pdf[c].iloc[0] for c in group_cols]
        x, keys = pdf[feature].to_numpy(), [str(k) for k in pdf[row_key]]
        cuts, raw = forest_steps(x, keys, "|".join(map(str, group)), seed, trees, sample)
        cut_off = np.percentile(raw[np.searchsorted(cuts, x)], 100.0 * contamination)
        return pd.DataFrame([[*group, x.min(), x.max(), cut_off, cuts, raw]], columns=schema.names)

    # As many tasks as the forest stage of ``isolation_forest``, for the same reason.
    tasks = max(8, 2 * rows.sparkSession.sparkContext.defaultParallelism)
    return narrow.repartition(tasks, *group_cols).groupBy(*group_cols).applyInPandas(fit, schema)


def apply_models(rows: DataFrame, models: DataFrame, keys: list[str], feature: str) -> DataFrame:
    """Add ``score`` and ``outlier`` ('yes'/'no') to ``rows`` from the model with equal ``keys``.

    Values beyond the range a model was fitted on score like its nearest value.
    Without a model or a finite value, the score is null and the label 'no'.
    """
    schema = T.StructType([*rows.schema.fields, T.StructField("score", T.DoubleType())])

    def score(pdf: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        scores = np.full(len(pdf), np.nan)
        if len(pdf) and len(model):
            one = model.iloc[0]
            x = pdf[feature].to_numpy(dtype=np.float64, na_value=np.nan)
            finite = np.isfinite(x)
            inside = np.clip(x[finite], one["lowest"], one["highest"])
            scores[finite] = np.round(one["raw_scores"][np.searchsorted(one["cuts"], inside)] - one["cut_off"], 12) + 0.0
        return pdf.assign(score=scores)

    scored = rows.groupBy(*keys).cogroup(models.groupBy(*keys)).applyInPandas(score, schema)
    score_or_null = F.when(~F.isnan("score"), F.col("score"))
    outlier = F.when(F.col("score") < 0, F.lit("yes")).otherwise(F.lit("no"))
    return scored.withColumn("score", score_or_null).withColumn("outlier", outlier)


# As in ``isolation_forest``: executors need only NumPy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
