"""Partitioned Parquet writes and reads for the lake zones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.session import run_folder

# Files a task may write at once. Within this number of partitions it need not
# sort its rows, which would hold all of them in memory.
OPEN_FILES = 32
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


@contextmanager
def written_once(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` from a new folder on shared storage, for several uses of one costly result.

    The folder is removed at the end of the block.
    """
    spark = df.sparkSession
    folder = run_folder(spark, label)
    df.write.parquet(folder)
    try:
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        fs, jpath = _fs_and_path(spark, folder)
        fs.delete(jpath, True)


@contextmanager
def _several_open_files(spark: SparkSession) -> Iterator[None]:
    """Let tasks write up to ``OPEN_FILES`` partitions side by side, unless the session sets a number."""
    if spark.conf.get(OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(OPEN_FILES_SETTING, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES_SETTING)


def write_partitions(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    one_file_per_partition: bool = False,
    dynamic: bool = True,
    fmt: str = "parquet",
    max_records_per_file: int | None = None,
) -> None:
    """Write ``df`` partitioned by ``partition_cols``.

    With ``dynamic`` only the partitions present in ``df`` are replaced;
    every other partition stays, so a year can be rerun alone. An empty
    ``df`` changes nothing. ``one_file_per_partition`` hash-partitions the
    rows by the partition columns first, so each folder is written by one
    task; use it only where a partition is small (a day of airport means),
    never for a whole year of flights. The writer count is a multiple of
    the cluster's cores so many small folders are written in parallel.
    Otherwise a task streams its rows into the files of several partitions.
    """
    if one_file_per_partition:
        writers = max(8, 8 * df.sparkSession.sparkContext.defaultParallelism)
        out = df.repartition(writers, *partition_cols)
    else:
        out = df
    writer = out.write.mode("overwrite").partitionBy(*partition_cols).format(fmt)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    with nullcontext() if one_file_per_partition else _several_open_files(df.sparkSession):
        writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace the partitions that ``df`` holds, also when ``df`` reads from them.

    The new contents are first written whole to a folder beside the table.
    Spark removes an old partition before it moves the new one in; a job that
    stops in between is completed by ``finish_replacement``, which every next
    replacement calls first.
    """
    df.write.mode("overwrite").parquet(_pending(path))
    finish_replacement(df.sparkSession, path, partition_cols)


def finish_replacement(spark: SparkSession, path: str, partition_cols: list[str]) -> None:
    """Move in the partitions of a replacement that was written but not completed."""
    pending = _pending(path)
    if not path_exists(spark, f"{pending}/_SUCCESS"):
        return
    rows = spark.read.parquet(pending)
    if not rows.isEmpty():
        write_partitions(rows, path, partition_cols)
        # An empty table in its place: nothing is left to do.
        spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(pending)


def replace_whole(df: DataFrame, path: str, column: str, values: list) -> None:
    """Replace the top-level partitions ``values`` of a table; those that ``df`` has
    no row for end up empty."""
    write_partitions(df, path, [column])
    filled = {row[0] for row in df.select(column).distinct().collect()}
    for value in set(values) - filled:
        clear_partition(df, path, column, value)


def clear_partition(table: DataFrame, path: str, column: str, value: object) -> None:
    """Leave one top-level partition of the table at ``path`` without rows."""
    folder = f"{path.rstrip('/')}/{column}={value}"
    if path_exists(table.sparkSession, folder):
        table.limit(0).drop(column).write.mode("overwrite").parquet(folder)


def _pending(path: str) -> str:
    return f"{path.rstrip('/')}-pending"


def read_partition(
    spark: SparkSession,
    root: str,
    spec: dict[str, object],
    schema: T.StructType,
) -> DataFrame:
    """Read one partition folder and restore its partition columns, typed.

    ``spec`` names the leading partition values, e.g. ``{"flight_year": 2012}``.
    The declared ``schema`` types the partition columns taken from the
    paths. A missing folder yields no rows instead of an error.
    """
    sub = "/".join(f"{k}={v}" for k, v in spec.items())
    folder = f"{root.rstrip('/')}/{sub}"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", root).parquet(folder)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _versions(spark: SparkSession, base: str) -> list[int]:
    fs, pattern = _fs_and_path(spark, f"{base.rstrip('/')}-v*")
    numbers = [status.getPath().getName().rsplit("-v", 1)[1] for status in fs.globStatus(pattern) or []]
    return [int(n) for n in numbers if n.isdigit()]


def new_version_path(spark: SparkSession, base: str) -> str:
    """The next free folder beside ``base`` for a rewritten copy of a table."""
    return f"{base.rstrip('/')}-v{max(_versions(spark, base), default=0) + 1}"


def current_version(spark: SparkSession, base: str) -> str:
    """The newest finished rewrite of the table at ``base``, else ``base``.

    Spark marks a folder as finished in the last step of a write, so a rewrite
    counts either whole or not at all.
    """
    for number in sorted(_versions(spark, base), reverse=True):
        if path_exists(spark, f"{base.rstrip('/')}-v{number}/_SUCCESS"):
            return f"{base.rstrip('/')}-v{number}"
    return base
