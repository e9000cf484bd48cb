"""Key checks and key-wise replacement for the warehouse table.

The warehouse has no primary key, so every load checks its batch first:
a null or repeated key rejects the batch whole. A load then replaces all
rows of each batch key and keeps every other row as it is, repeats
included. All of it is set-based: checks are grouped counts, replacement
is an anti-join plus a union, and a sequence of batches folds into one
pass by taking, per key, the rows of the last loadable batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.schemas import WAREHOUSE_COLUMNS, WAREHOUSE_KEY


class KeyCheckError(ValueError):
    """A batch holds a null or repeated key and must not be loaded."""


def _any_null(keys: list[str]) -> F.Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def batch_key_report(batch: DataFrame, group: list[str], keys: list[str] = WAREHOUSE_KEY) -> DataFrame:
    """Per batch: rows, rows with a null key, rows whose key repeats, loadable.

    Rows are first counted per ``group + keys`` (combined map-side), so a
    key repeated many times costs one shuffled row per task.
    """
    per_key = batch.groupBy(*group, *keys).agg(F.count(F.lit(1)).alias("c"))
    null_key = _any_null(keys)
    c = F.col("c")
    report = per_key.groupBy(*group).agg(
        F.sum(c).cast("bigint").alias("rows"),
        F.sum(F.when(null_key, c).otherwise(F.lit(0))).cast("bigint").alias("null_keys"),
        F.sum(F.when(~null_key & (c > 1), c).otherwise(F.lit(0))).cast("bigint").alias("repeated_key_rows"),
    )
    return report.withColumn("loadable", (F.col("null_keys") == 0) & (F.col("repeated_key_rows") == 0))


def check_batch(batch: DataFrame, keys: list[str] = WAREHOUSE_KEY) -> None:
    """Raise ``KeyCheckError`` when the batch has a null or repeated key."""
    row = batch_key_report(batch.withColumn("__one", F.lit(1)), ["__one"], keys).first()
    if row is not None and not row["loadable"]:
        raise KeyCheckError(
            f"batch rejected: {row['null_keys']} rows with a null key, "
            f"{row['repeated_key_rows']} rows with a repeated key"
        )


def replace_by_key(target: DataFrame, batch: DataFrame, keys: list[str] = WAREHOUSE_KEY) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row."""
    kept = target.join(batch.select(*keys).distinct(), keys, "left_anti")
    return kept.select(*target.columns).unionByName(batch.select(*target.columns))


def last_loadable_rows(
    updates: DataFrame, order: str = "batch_id", keys: list[str] = WAREHOUSE_KEY
) -> tuple[DataFrame, DataFrame]:
    """Fold a sequence of batches into one key-wise replacement.

    Applying loadable batches one by one in ascending ``order`` leaves, for
    every key any of them holds, exactly the row of the last such batch
    (a loadable batch holds each key once). Returns those rows (with the
    ``order`` column) and the rejected batches with their reason.
    """
    report = batch_key_report(updates, [order], keys)
    rejected = report.where(~F.col("loadable")).select(
        order,
        F.when(F.col("null_keys") > 0, F.lit("null_key")).otherwise(F.lit("repeated_key")).alias("reason"),
        "null_keys",
        "repeated_key_rows",
    )
    good = updates.join(report.where(F.col("loadable")).select(order), order, "left_semi")
    return newest_per_key(good, order, keys), rejected


def newest_per_key(rows: DataFrame, order: str, keys: list[str] = WAREHOUSE_KEY) -> DataFrame:
    """For each key, the row with the highest ``order`` value.

    A ``max`` over a struct led by ``order`` is an aggregate with a map-side
    partial step, so a key that recurs in many batches is reduced before the
    shuffle instead of gathering in one task. Spark runs it as a sort
    aggregate (a struct buffer is not a fixed-width hash buffer); the sorts
    are per partition and spill to disk, and each key keeps one row.
    """
    rest = [c for c in rows.columns if c not in keys and c != order]
    best = rows.groupBy(*keys).agg(F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("__best"))
    return best.select(*keys, "__best.*").select(*rows.columns)


def latest_per_key(table: DataFrame, keys: list[str] = WAREHOUSE_KEY) -> DataFrame:
    """One row per key: latest ``date_time_dag_run``, then largest mean, then score.

    Uses ``max`` over a struct that orders by those columns (nulls lowest):
    an aggregate with a map-side partial step, not a window over each key's
    rows. Spark runs it as a sort aggregate, since a struct buffer is not a
    fixed-width hash buffer; the per-partition sorts spill to disk.
    """
    order = ["date_time_dag_run", "avg_dep_delay_time", "score"]
    rest = [c for c in WAREHOUSE_COLUMNS if c not in order and c not in keys]
    best = table.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("__best"))
    return best.select(*keys, "__best.*").select(*WAREHOUSE_COLUMNS)
