"""Connected components of large, skewed graphs."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it.

    ``edges`` holds pairs ``a`` and ``b``. Every round merges each node into the
    first of itself and its neighbours, in an order drawn anew by hashing. That
    leaves at most three quarters of the nodes on average, for long chains too;
    a fixed order could take a round for every link of a chain. Only the first is
    gathered per node, so a node may have any number of edges.
    """
    apart = edges.where(F.col("a") != F.col("b"))
    edges = stored(apart.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    for turn in itertools.count():
        if edges.isEmpty():
            break
        place = lambda node: F.xxhash64(F.lit(turn), node)
        both = edges.union(edges.select("b", "a")).groupBy("a").agg(F.min_by("b", place("b")).alias("first"))
        into = F.when(place("first") < place("a"), F.col("first")).otherwise(F.col("a"))
        merged = stored(both.select(F.col("a").alias("from"), into.alias("into")), "merged")
        joined = labels.join(merged, F.col("component") == F.col("from"), "left")
        labels = stored(joined.select("node", F.coalesce("into", "component").alias("component")), "labels")
        a, b = merged.toDF("a", "new_a"), merged.toDF("b", "new_b")
        moved = edges.join(a, "a").join(b, "b").where(F.col("new_a") != F.col("new_b"))
        moved = moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        edges = stored(moved.distinct(), "edges")
    smallest = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return labels.join(smallest, "component").select("node", F.col("smallest").alias("component"))
