"""Daily mean delays that follow single raw files.

For every raw file, the lake keeps what it adds to each airport's day: a number of
flights and the sum of their delays. A corrected file replaces only its own share,
so no other file is read again, and files may come in any order or more than once.

The shares of all given files are replaced together or not at all: they are first
written whole, and an interrupted replacement is completed by the next call. The
means, a small table, are then summed up anew and switched to in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.flights import date_month, date_year
from tarmac.operators.aggregates import valid_flights
from tarmac.operators.partitions import current_version, finish_replacement, new_version_path, replace_partitions
from tarmac.sources import raw_csv

SHARES = "flight_date date, origin_airport string, n_flights bigint, delay_sum double, file_name string"
MEANS = (
    "flight_year int, flight_month int, flight_date date, origin_airport string, n_flights bigint, avg_dep_delay_time double"
)
KEY = ["flight_date", "origin_airport"]


def file_shares(lines: DataFrame) -> DataFrame:
    """What each file adds to each airport-day.

    A row without a date stands for the file itself, so that one whose flights are
    all gone still replaces its earlier share.
    """
    typed = raw_csv.typed_rows(raw_csv.with_headers(lines), ["file_name"])
    shares = valid_flights(typed).groupBy("file_name", "fl_date", "origin").agg(
        F.count(F.lit(1)).alias("n_flights"), F.sum("dep_delay").alias("delay_sum")
    )
    files = lines.select("file_name").distinct().selectExpr("NULL", "NULL", "0L", "0D", "file_name")
    return shares.select("fl_date", "origin", "n_flights", "delay_sum", "file_name").union(files).toDF(
        *[column.split()[0] for column in SHARES.split(", ")]
    )


def apply_files(spark: SparkSession, lines: DataFrame, folder: str) -> None:
    """Add the files of ``lines`` to the means in ``folder``, or replace them."""
    shares = f"{folder}/shares"
    finish_replacement(spark, shares, ["file_name"])
    replace_partitions(file_shares(lines), shares, ["file_name"])
    stored = spark.read.schema(SHARES).parquet(shares).where("flight_date IS NOT NULL")
    means = stored.groupBy(*KEY).agg(F.sum("n_flights").alias("n_flights"), F.sum("delay_sum").alias("delay_sum"))
    means.select(
        date_year("flight_date").alias("flight_year"),
        date_month("flight_date").alias("flight_month"),
        *KEY,
        "n_flights",
        (F.col("delay_sum") / F.col("n_flights")).alias("avg_dep_delay_time"),
    ).write.parquet(new_version_path(spark, f"{folder}/means"))


def read_means(spark: SparkSession, folder: str) -> DataFrame:
    """The means as they now stand. The result stays the same when files come later."""
    newest = current_version(spark, f"{folder}/means")
    if newest == f"{folder}/means":
        return spark.createDataFrame([], MEANS)
    return spark.read.schema(MEANS).parquet(newest)


def with_previous(means: DataFrame, before: DataFrame) -> DataFrame:
    """Add ``previous_mean``, each airport-day's mean in ``before``."""
    return means.join(before.select(*KEY, F.col("avg_dep_delay_time").alias("previous_mean")), KEY, "left").select(
        *means.columns, "previous_mean"
    )
