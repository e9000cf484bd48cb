"""Read raw CSV files from ``year=YYYY/`` folders as a table of text lines.

The raw zone delivers CSV files under folders named by year. The parser in
``raw_csv`` works on lines (file name, line number, text, folder year,
arrival time), so this source turns the files into exactly that table.

Files are read with the text source, split by byte ranges like any large
file, so no file is ever held whole in one row or task. Line numbers are
exact: rows of one file split arrive in file order with consecutive ids,
so a line's number is its position within its split plus the lines of the
file's earlier splits. That offset comes from a per-split count, a table
with one row per split, which is checkpointed and broadcast (after a size
check) back to the lines: two reads of the files and no shuffle of lines.
Row ids are deterministic for an unchanged file listing and split layout,
which both reads share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import broadcast_if_bounded
from tarmac.session import checkpoint_root


def text_columns() -> list[F.Column]:
    """Columns to select from a text read of raw files before numbering."""
    return [
        F.col("value").alias("line"),
        F.col("year").cast("int").alias("year"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    ]


def number_lines(text: DataFrame) -> DataFrame:
    """Give each text row its file name and exact line number.

    ``text`` holds the columns of ``text_columns`` for a set of whole files
    (a batch read or one streaming micro-batch).
    """
    spark = text.sparkSession
    checkpoint_root(spark)
    # Numbers need two passes. Both take the same stored lines, as a second read
    # of the files may split them at other places.
    text = text.withColumn("row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    splits = text.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("lines")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("offset", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).checkpoint(eager=True)
    numbered = text.join(broadcast_if_bounded(offsets.drop("lines")), ["file_path", "block_start"])
    prefix = F.regexp_replace(F.col("file_path"), r"^.*?/(year=[^/]+/)", "$1")
    return numbered.select(
        prefix.alias("file_name"),
        (F.col("offset") + F.col("row_id") - F.col("first_id") + F.lit(1)).cast("bigint").alias("line_number"),
        "line",
        "year",
        "received_at",
    )


def raw_text(spark: SparkSession, raw_root: str, years: list[int] | None = None) -> DataFrame:
    """Text rows of the CSV files below ``raw_root``, of some years or all."""
    text = spark.read.option("pathGlobFilter", "*.csv").text(raw_root.rstrip("/")).select(*text_columns())
    return text if years is None else text.where(F.col("year").isin(list(years)))


def read_raw_lines(spark: SparkSession, raw_root: str, years: list[int] | None = None) -> DataFrame:
    """Lines of every CSV file below ``raw_root`` (``year=YYYY/*.csv``).

    Returns ``file_name`` (path below ``raw_root``), ``line_number`` (from
    1), ``line``, ``year`` (from the folder) and ``received_at`` (the file's
    modification time, when it landed). The text reader drops a UTF-8
    byte-order mark at the start of a file; the header parser ignores one
    either way. With ``years``, only those year folders are listed and read
    (a partition filter on the scan, applied before lines are numbered).
    """
    return number_lines(raw_text(spark, raw_root, years))


def list_raw_files(spark: SparkSession, raw_root: str) -> DataFrame:
    """One row per CSV file below ``raw_root``: name, folder year, arrival, size.

    A distributed listing: the binary-file source returns each file's path,
    modification time and length without reading its content when the
    content column is not selected.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(raw_root.rstrip("/"))
    prefix = F.regexp_replace(F.col("path"), r"^.*?/(year=[^/]+/)", "$1")
    return files.select(
        prefix.alias("file_name"),
        F.col("year").cast("int").alias("year"),
        F.col("modificationTime").alias("received_at"),
        F.col("length").alias("bytes"),
    )
