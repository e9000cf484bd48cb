"""Stream incoming batches of scored airport-days into the warehouse table.

Update files land in a folder; a Structured Streaming query picks them
up and each micro-batch is applied with ``foreachBatch``:

* every received row is kept, so a batch is judged whole even when its
  files arrive in several micro-batches;
* a batch with a null or repeated key in any part is skipped whole and
  recorded with its reason. If earlier parts were already loaded, the keys
  they replaced get their former rows back;
* the loadable batches fold into one key-wise replacement (for each key,
  the row of the highest ``batch_id`` that holds it), which equals
  applying them one by one in ascending ``batch_id``.

The years that a micro-batch touches are computed anew from the table as it
was before the stream and the rows received since, never from the partitions
being replaced. So neither micro-batch boundaries nor an interrupted write
change the result. The stream is the table's only writer while it is in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators import warehouse
from tarmac.operators.partitions import clear_partition, path_exists, write_partitions
from tarmac.operators.upsert import batch_key_report, newest_per_key, replace_by_key
from tarmac.schemas import WAREHOUSE_COLUMNS, WAREHOUSE_KEY, WAREHOUSE_SCHEMA
from tarmac.session import run_folder
from tarmac.sources.tables import UPDATES, anomalies, read_table
from tarmac.streaming.files import KEEP_FILES_FOR

BATCH = "epoch"
SKIPPED = "batch_id bigint, reason string, null_keys bigint, repeated_key_rows bigint, epoch bigint"


def _received(spark: SparkSession, state: str) -> DataFrame:
    """All update rows received so far, by micro-batch and calendar year."""
    layout = T.StructType(
        [
            T.StructField("batch_id", T.LongType()),
            *WAREHOUSE_SCHEMA.fields,
            T.StructField(BATCH, T.LongType()),
            T.StructField(warehouse.PARTITION, T.IntegerType()),
        ]
    )
    return spark.read.schema(layout).parquet(f"{state}/received")


def _judge(spark: SparkSession, received: DataFrame, arrived: DataFrame, epoch: int, state: str) -> None:
    """Record which batches of this micro-batch must be skipped, by all their rows.

    More rows never make a bad batch loadable, so a record stays valid.
    """
    report = batch_key_report(received.join(arrived, "batch_id", "left_semi"), ["batch_id"], WAREHOUSE_KEY)
    rejected = report.where(~F.col("loadable")).select(
        "batch_id",
        F.when(F.col("null_keys") > 0, F.lit("null_key")).otherwise(F.lit("repeated_key")).alias("reason"),
        "null_keys",
        "repeated_key_rows",
        F.lit(epoch).cast("bigint").alias(BATCH),
    )
    write_partitions(rejected, f"{state}/skipped_batches", [BATCH], dynamic=True)


def apply_micro_batch(spark: SparkSession, batch: DataFrame, epoch: int, target: str, state: str) -> None:
    """Apply one micro-batch of update rows to the warehouse at ``target``."""
    warehouse.ensure_table(spark, target)
    warehouse.ensure_table(spark, f"{state}/before", seed=warehouse.read_table(spark, target))
    tagged = batch.select(
        "batch_id",
        *WAREHOUSE_COLUMNS,
        F.lit(epoch).cast("bigint").alias(BATCH),
        F.year("flight_date").cast("int").alias(warehouse.PARTITION),
    )
    write_partitions(tagged, f"{state}/received", [BATCH, warehouse.PARTITION], dynamic=True)

    received = _received(spark, state)
    now = received.where(F.col(BATCH) == epoch)
    first, last = now.agg(F.min("batch_id"), F.max("batch_id")).first()
    if first is None:
        return
    # Batch ids rise with time, so the range lets the scan skip older files.
    same = received.where(F.col("batch_id").between(first, last))
    arrived = now.select("batch_id").distinct()
    _judge(spark, same, arrived, epoch, state)

    # A few years, as plain values: the scans then skip all other partitions.
    touched = same.join(arrived, "batch_id", "left_semi").select(warehouse.PARTITION).distinct()
    years = [row[0] for row in touched.collect() if row[0] is not None]
    in_years = F.col(warehouse.PARTITION).isin(years)
    bad = skipped_batches(spark, state).select("batch_id")
    good = received.where(in_years).join(bad, "batch_id", "left_anti").drop(BATCH)
    newest = newest_per_key(good, "batch_id", WAREHOUSE_KEY).drop("batch_id")
    before = warehouse.read_stored(spark, f"{state}/before").where(in_years)
    merged = replace_by_key(before, newest, WAREHOUSE_KEY)
    write_partitions(merged, target, [warehouse.PARTITION], dynamic=True)
    # A year that held nothing but a batch found bad since is empty again.
    filled = before.select(warehouse.PARTITION).union(good.select(warehouse.PARTITION)).distinct()
    for year in set(years) - {row[0] for row in filled.collect()}:
        clear_partition(merged, target, warehouse.PARTITION, year)


def run_update_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    target: str,
    state: str,
    files_per_trigger: int | None = None,
) -> None:
    """Process every update file available under ``source`` and stop.

    ``source`` is a folder or glob of Parquet update files. Progress lives
    in ``state``/checkpoint, so calling again later processes only files
    that arrived since.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", KEEP_FILES_FOR)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, epoch: apply_micro_batch(spark, df, epoch, target, state))
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def skipped_batches(spark: SparkSession, state: str) -> DataFrame:
    """Batches the stream skipped, one row each, with the reason and the latest counts."""
    path = f"{state}/skipped_batches"
    if not path_exists(spark, path):
        return spark.createDataFrame([], SKIPPED)
    found = spark.read.schema(SKIPPED).parquet(path)
    return newest_per_key(found, BATCH, ["batch_id"])


def apply_update_stream(
    spark: SparkSession, root: str, target: str | None = None, state: str | None = None
) -> DataFrame:
    """Stream the update feed into a warehouse table seeded from the current one.

    The feed is the ``anomaly_updates*.parquet`` files of ``root``. Returns
    the warehouse table after the last batch.
    """
    base = run_folder(spark, "update-stream")
    target = target or f"{base}/warehouse"
    state = state or f"{base}/state"
    warehouse.ensure_table(spark, target, seed=anomalies(spark, root))
    schema = read_table(spark, root, UPDATES).schema
    run_update_stream(spark, f"{root.rstrip('/')}/{UPDATES}*.parquet", schema, target, state)
    return warehouse.read_table(spark, target)
