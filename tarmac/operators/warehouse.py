"""The warehouse table of scored airport-days, stored as partitioned Parquet.

Rows are partitioned by the calendar year of ``flight_date`` (column
``key_year``), a function of the key, so every row of a key lives in one
partition: replacing a key rewrites only the partitions the batch
touches, and a stored ``flight_year`` that disagrees with the date can
never hide an old copy of a key in another partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.partitions import finish_replacement, path_exists, replace_partitions, write_partitions
from tarmac.operators.upsert import check_batch, last_loadable_rows, replace_by_key
from tarmac.schemas import WAREHOUSE_COLUMNS, WAREHOUSE_KEY, WAREHOUSE_SCHEMA
from tarmac.session import checkpoint_root

PARTITION = "key_year"
STORED_SCHEMA = T.StructType([*WAREHOUSE_SCHEMA.fields, T.StructField(PARTITION, T.IntegerType())])


def _with_partition(df: DataFrame) -> DataFrame:
    return df.select(*WAREHOUSE_COLUMNS).withColumn(PARTITION, F.year("flight_date").cast("int"))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The table's rows with their partition column."""
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def ensure_table(spark: SparkSession, path: str, seed: DataFrame | None = None) -> None:
    """Create the table at ``path`` if missing, from ``seed`` rows or empty.

    A folder without Spark's success marker is what an interrupted creation
    left behind; it is written again.
    """
    if path_exists(spark, f"{path}/_SUCCESS"):
        return
    rows = seed if seed is not None else spark.createDataFrame([], WAREHOUSE_SCHEMA)
    write_partitions(_with_partition(rows), path, [PARTITION], dynamic=False)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's rows in table order."""
    return read_stored(spark, path).select(*WAREHOUSE_COLUMNS)


def rewrite_touched(spark: SparkSession, path: str, replacement: DataFrame) -> None:
    """Replace the rows of every key in ``replacement`` and keep the rest.

    Only partitions that hold a replacement key are read and rewritten. A
    replacement that was interrupted is completed first, so no row is lost.
    """
    finish_replacement(spark, path, [PARTITION])
    batch = _with_partition(replacement)
    # A few years, as plain values: the scan then skips all other partitions.
    touched = [row[0] for row in batch.select(PARTITION).distinct().collect()]
    current = read_stored(spark, path).where(F.col(PARTITION).isin(touched))
    replace_partitions(replace_by_key(current, batch, WAREHOUSE_KEY), path, [PARTITION])


def load_batch(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Upsert one batch by ``(flight_date, origin_airport)``.

    The key check runs before anything is written; a failed check raises
    ``KeyCheckError`` and leaves the table unchanged.
    """
    batch = batch.select(*WAREHOUSE_COLUMNS)
    check_batch(batch, WAREHOUSE_KEY)
    rewrite_touched(spark, path, batch)


def apply_batches(spark: SparkSession, path: str, updates: DataFrame, order: str = "batch_id") -> DataFrame:
    """Apply many batches as if loaded one by one in ascending ``order``.

    Rejected batches (null or repeated keys) are skipped whole. Returns the
    rejected batch ids with their reason, checkpointed so the caller can
    record them without recomputing.
    """
    checkpoint_root(spark)
    latest, rejected = last_loadable_rows(updates, order, WAREHOUSE_KEY)
    rejected = rejected.checkpoint(eager=True)
    rewrite_touched(spark, path, latest.drop(order))
    return rejected
