"""Ingest raw CSV files as they land, appending typed rows to the stage table.

Two feeds are supported: files of text lines (file name, line number,
line, folder year, arrival time) and the CSV files themselves landing
under ``year=YYYY/`` folders, whose lines are numbered on the way in. A
Structured Streaming query picks up new files; each micro-batch is parsed
with the batch parser (header binding, quote-aware split, typing) inside
``foreachBatch``.

Stage rows are stored partitioned by ``year`` and then by the micro-batch
that loaded them (``ingest_batch``). A replayed micro-batch overwrites
exactly its own ``ingest_batch`` folders, so a restart never loses or
doubles rows, and a late file simply adds a folder under its year.
Rejected lines go to a quarantine table with file and line number; every
loaded file is logged; and a year with a file that arrived after the last
yearly runs is marked for a rerun of its daily means, however files are
grouped. A raw file is assumed to sit whole in one landed line file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.partitions import path_exists, write_partitions
from tarmac.plans.raw import DEFAULT_LAST_RUN
from tarmac.schemas import STAGE_SCHEMA
from tarmac.session import checkpoint_root, run_folder
from tarmac.sources import raw_csv
from tarmac.sources.raw_files import number_lines, text_columns
from tarmac.sources.tables import CSV_LINES, read_table
from tarmac.streaming.files import KEEP_FILES_FOR

LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lines", T.LongType()),
        T.StructField("ingest_batch", T.LongType()),
    ]
)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def ingest_micro_batch(
    spark: SparkSession, lines: DataFrame, epoch: int, base: str, last_run: dt.datetime = DEFAULT_LAST_RUN
) -> None:
    """Parse one micro-batch of raw lines and append it to stage and quarantine.

    ``last_run`` is when the yearly jobs last ran; later files make them due again.
    """
    checkpoint_root(spark)
    lines = lines.checkpoint(eager=True)
    tag = F.lit(epoch).cast("bigint").alias("ingest_batch")
    parsed = raw_csv.with_headers(lines)
    stage = raw_csv.stage_rows(parsed).select("*", tag)
    write_partitions(stage, f"{base}/stage", ["year", "ingest_batch"], dynamic=True)
    rejected = raw_csv.rejected_lines(parsed).select("*", tag)
    write_partitions(rejected, f"{base}/quarantine", ["year", "ingest_batch"], dynamic=True)

    files = lines.groupBy("file_name").agg(
        F.min("year").cast("int").alias("year"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
    ).select("*", tag)
    late = files.where(F.col("received_at") > F.lit(last_run)).select(
        "year", "file_name", "received_at", "ingest_batch"
    )
    write_partitions(files, f"{base}/file_log", ["ingest_batch"], dynamic=True)
    write_partitions(late, f"{base}/years_to_rerun", ["ingest_batch"], dynamic=True)


def run_ingest_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    base: str,
    files_per_trigger: int | None = None,
    last_run: dt.datetime = DEFAULT_LAST_RUN,
) -> None:
    """Process every line file available under ``source`` and stop."""
    reader = spark.readStream.schema(schema).option("maxFileAge", KEEP_FILES_FOR)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, epoch: ingest_micro_batch(spark, df, epoch, base, last_run))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_csv_ingest_stream(
    spark: SparkSession,
    raw_root: str,
    base: str,
    files_per_trigger: int | None = None,
    last_run: dt.datetime = DEFAULT_LAST_RUN,
) -> None:
    """Ingest CSV files landing under ``raw_root/year=YYYY/`` and stop when caught up.

    Each micro-batch holds whole files; their lines are numbered exactly
    (see ``sources.raw_files``) and then parsed like the line table.
    """
    reader = (
        spark.readStream.schema("value string, year int")
        .option("pathGlobFilter", "*.csv")
        .option("maxFileAge", KEEP_FILES_FOR)
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (
        reader.text(raw_root.rstrip("/"))
        .select(*text_columns())
        .writeStream.foreachBatch(lambda df, epoch: ingest_micro_batch(spark, number_lines(df), epoch, base, last_run))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stage_table(spark: SparkSession, base: str) -> DataFrame:
    """The stage rows ingested so far, in stage column order."""
    schema = T.StructType([*STAGE_SCHEMA.fields, T.StructField("ingest_batch", T.LongType())])
    return _read_or_empty(spark, f"{base}/stage", schema).select(*STAGE_SCHEMA.names)


def marked_years(spark: SparkSession, base: str) -> DataFrame:
    """Years due for a rerun, with the late files that made them so."""
    schema = "year int, file_name string, received_at timestamp, ingest_batch bigint"
    path = f"{base}/years_to_rerun"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def ingest_raw_files_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Stream the raw line files of ``root`` into a stage table and return it."""
    base = base or run_folder(spark, "ingest-stream")
    schema = read_table(spark, root, CSV_LINES).schema
    run_ingest_stream(spark, f"{root.rstrip('/')}/{CSV_LINES}*.parquet", schema, base)
    return stage_table(spark, base)
