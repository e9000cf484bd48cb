"""Isolation forests over several features, for groups of any size.

A forest only ever looks at small samples, so it is fitted on a pool of at most
``POOL`` rows of each group: those with the smallest row hashes. Parts of a group
choose their own candidates first, so no task sorts a whole group. The trees then
draw their samples from the pool as in ``isolation_forest``, whose forest this is when
there is one feature; a node of several picks one that still differs.

Scoring is one pass over the rows. Large groups are cut into parts that each meet a
copy of their group's forest. The cut-off is the exact quantile of all raw scores,
found from counts. So results depend on the seed and the group's rows alone.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.isolation_forest import _NODE_HASH, MAX_NODES, PRIME, _h, _tree_draws, average_path_length
from tarmac.operators.joins import row_fingerprint
from tarmac.session import checkpoint_root

POOL = 4096
PARTS = 64  # of a group, that choose candidates for its pool
PART_ROWS = 50_000  # rows of a group that are scored together
BUCKETS = 4096

_FEATURE_HASH = np.array([_h(f"f|{node}") for node in range(MAX_NODES)], dtype=np.int64)


def grow_tree(values: np.ndarray, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature (-1 for a leaf), cut and path length of every node of one tree.

    ``values`` holds one sampled row per line; node ``i`` has the children ``2i`` and
    ``2i + 1``, and values above the cut go right.
    """
    sampled = len(values)
    size = 2 ** (int(np.ceil(np.log2(sampled))) + 1)
    feature, cut, length = np.full(size, -1, dtype=np.int8), np.zeros(size), np.zeros(size)
    waiting = [(1, 0, values)]
    while waiting:
        node, depth, rows = waiting.pop()
        if len(rows) >= 2 and 2**depth < sampled:
            low, high = rows.min(axis=0), rows.max(axis=0)
            differing = np.flatnonzero(high > low)
            if len(differing):
                f = differing[(a * _FEATURE_HASH[node] + b) % PRIME % len(differing)]
                at = low[f] + (a * _NODE_HASH[node] + b) % PRIME / PRIME * (high[f] - low[f])
                feature[node], cut[node], right = f, at, rows[:, f] > at
                waiting += [(2 * node, depth + 1, rows[~right]), (2 * node + 1, depth + 1, rows[right])]
                continue
        length[node] = depth + average_path_length(len(rows))
    return feature, cut, length


def grow_trees(
    values: np.ndarray, keys: list[str], group: str, seed: int, trees: int, sample: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of all trees, each grown on its own draw of the given rows."""
    draws_a, draws_b = _tree_draws(seed, group, trees)
    order = np.argsort(np.array(keys, dtype=object), kind="stable")
    values, hashes = values[order], np.array([_h(f"r|{keys[i]}") for i in order], dtype=np.int64)
    grown = []
    for a, b in zip(draws_a, draws_b):
        chosen = np.argsort((a * hashes + b) % PRIME, kind="stable")[:sample]
        grown.append(grow_tree(values[chosen], a, b))
    return tuple(np.stack(part) for part in zip(*grown))


def raw_scores(values: np.ndarray, feature: np.ndarray, cut: np.ndarray, length: np.ndarray, sampled: int) -> np.ndarray:
    """Raw anomaly scores of rows; equal rows are scored once."""
    distinct, back = np.unique(values, axis=0, return_inverse=True)
    total, row = np.zeros(len(distinct)), np.arange(len(distinct))
    for f, c, n in zip(feature, cut, length):
        node = np.ones(len(distinct), dtype=np.int64)
        while (inner := f[node] >= 0).any():
            node = np.where(inner, 2 * node + (distinct[row, f[node]] > c[node]), node)
        total += n[node]
    return -np.power(2.0, -total / len(feature) / average_path_length(sampled))[back.ravel()]


FOREST = "sampled int, feature binary, cut binary, length binary"


def _pool(rows: DataFrame, group: str) -> DataFrame:
    """The rows with the smallest hashes of every group."""
    part = F.pmod(F.hash("hash_b"), F.lit(PARTS))
    chosen = rows.withColumn("part", part)
    for keys in ([group, "part"], [group]):
        place = F.row_number().over(Window.partitionBy(keys).orderBy("hash_a", "hash_b"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= POOL)
    return chosen


def group_quantile(rows: DataFrame, group: str, value: str, share: float) -> DataFrame:
    """The linearly interpolated quantile of ``value`` (from -1 to 0) per group.

    Equal values are counted, then ranked inside narrow ranges of values, so a large
    group never meets in one task.
    """
    bucket = F.floor(F.col(value) * BUCKETS).alias("bucket")
    counts = rows.groupBy(group, bucket, value).agg(F.count(F.lit(1)).alias("n"))
    buckets = counts.groupBy(group, "bucket").agg(F.sum("n").alias("in_bucket"))
    in_order = Window.partitionBy(group).orderBy("bucket")
    buckets = buckets.withColumn("before", F.sum("in_bucket").over(in_order) - F.col("in_bucket"))
    buckets = buckets.withColumn("rank", (F.sum("in_bucket").over(Window.partitionBy(group)) - 1) * F.lit(share))
    # The two neighbouring ranks lie in at most two buckets.
    near = (F.col("before") <= F.ceil("rank")) & (F.floor("rank") < F.col("before") + F.col("in_bucket"))
    inside = Window.partitionBy(group, "bucket").orderBy(value)
    ranked = counts.join(buckets.where(near), [group, "bucket"])
    ranked = ranked.withColumn("end", F.col("before") + F.sum("n").over(inside)).withColumn("start", F.col("end") - F.col("n"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("start") <= rank) & (rank < F.col("end")), F.col(value)))

    found = ranked.groupBy(group).agg(at(F.floor("rank")).alias("low"), at(F.ceil("rank")).alias("high"), F.max("rank").alias("rank"))
    return found.select(group, (F.col("low") + (F.col("rank") - F.floor("rank")) * (F.col("high") - F.col("low"))).alias("cut_off"))


def score_large_groups(
    df: DataFrame,
    group: str,
    features: list[str],
    seed: int = 42,
    trees: int = 100,
    sample: int = 256,
    contamination: float = 0.05,
) -> DataFrame:
    """Add ``score`` (null when unscored) and ``outlier`` ('yes'/'no') to every row.

    Rows with a null, NaN or infinite feature, and groups with a single other row, are
    not scored. Rows of a group with equal features score equally.
    """
    checkpoint_root(df.sparkSession)
    usable = F.lit(True)
    for name in features:
        usable = usable & F.coalesce(~F.isnan(name) & (F.abs(name) < float("inf")), F.lit(False))
    hash_a, hash_b = row_fingerprint(df.columns)
    finite = df.where(usable).withColumn("hash_a", hash_a).withColumn("hash_b", hash_b)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        label = pdf[group].iloc[0]
        if len(pdf) < 2:
            return pd.DataFrame(columns=[group, *[c.split()[0] for c in FOREST.split(", ")]])
        keys = [f"{a} {b}" for a, b in zip(pdf["hash_a"], pdf["hash_b"])]
        nodes = grow_trees(pdf[features].to_numpy(np.float64), keys, str(label), seed, trees, sample)
        packed = [part.tobytes() for part in nodes]
        return pd.DataFrame([[label, min(sample, len(pdf)), *packed]], columns=[group, *[c.split()[0] for c in FOREST.split(", ")]])

    pool = _pool(finite.select(group, *features, "hash_a", "hash_b"), group)
    forests = pool.groupBy(group).applyInPandas(fit, f"`{group}` {df.schema[group].dataType.simpleString()}, {FOREST}")

    parts = finite.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts"))
    spread = finite.join(parts, group).withColumn("part", F.pmod("hash_b", "parts"))
    copies = forests.join(parts, group).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    schema = T.StructType([*df.schema.fields, T.StructField("raw", T.DoubleType())])

    def score(pdf: pd.DataFrame, forest: pd.DataFrame) -> pd.DataFrame:
        if not len(pdf) or not len(forest):
            return pdf[df_columns].assign(raw=np.nan)
        one = forest.iloc[0]
        nodes = [np.frombuffer(one[c], t).reshape(trees, -1) for c, t in (("feature", np.int8), ("cut", float), ("length", float))]
        return pdf[df_columns].assign(raw=raw_scores(pdf[features].to_numpy(np.float64), *nodes, one["sampled"]))

    df_columns, keys = df.columns, [group, "part"]
    spread = spread.select(*df_columns, F.col("part").cast("long"))
    copies = copies.withColumn("part", F.col("part").cast("long"))
    scored = spread.groupBy(keys).cogroup(copies.groupBy(keys)).applyInPandas(score, schema).checkpoint(eager=True)
    cut_offs = group_quantile(scored.where(~F.isnan("raw")), group, "raw", contamination)
    result = scored.join(cut_offs, group, "left").withColumn("score", F.round(F.col("raw") - F.col("cut_off"), 12) + F.lit(0.0))
    rest = df.where(~usable).withColumn("score", F.lit(None).cast("double"))
    outlier = F.when(F.col("score") < 0, F.lit("yes")).otherwise(F.lit("no"))
    return result.select(*df_columns, "score").union(rest).withColumn("outlier", outlier)


# As in ``isolation_forest``: executors need only NumPy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
