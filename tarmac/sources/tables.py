"""Readers for the tables of the flight-delay lake.

Each reader takes the folder that holds the tables as ``<name>.parquet``
and returns a lazy DataFrame, so filters and column choices made later
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLIGHTS = "flights"
CSV_LINES = "flight_csv_lines"
ANOMALIES = "departure_anomalies"
UPDATES = "anomaly_updates"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def flights(spark: SparkSession, root: str) -> DataFrame:
    """Stage flight records: one row per raw CSV line, typed, with ``year``."""
    return read_table(spark, root, FLIGHTS)


def csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw zone: the lines of every raw CSV file with file name and arrival."""
    return read_table(spark, root, CSV_LINES)


def anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse table of scored airport-days."""
    return read_table(spark, root, ANOMALIES)


def updates(spark: SparkSession, root: str) -> DataFrame:
    """Batches of scored airport-days waiting to be loaded."""
    return read_table(spark, root, UPDATES)
