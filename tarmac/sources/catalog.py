"""Catalog registration of lake folders and the warehouse table.

A folder written by a job becomes a catalog table so SQL users can query
it by name and readers prune partitions through the catalog instead of
listing every folder. Tables are declared with their schema and partition
columns, and each job adds exactly the partitions it wrote, so no call
ever lists the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tarmac.operators.partitions import path_exists


def _q(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def _location(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {_q(name)}").collect():
        if row[0] == "Location":
            return row[1]
    return None


def _plain(path: str) -> str:
    return path.replace("file://", "").replace("file:", "").rstrip("/")


def _same_path(a: str | None, b: str) -> bool:
    return a is not None and _plain(a) == _plain(b)


def ensure_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    partition_cols: list[str] | None = None,
    source: str = "parquet",
) -> bool:
    """Declare an external table over ``path`` unless it already points there.

    A new table lists every partition its folder holds. Returns whether it is new.
    """
    if _same_path(_location(spark, name), path):
        return False
    spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_cols)})" if partition_cols else ""
    spark.sql(f"CREATE TABLE {_q(name)} ({cols}) USING {source}{parts} LOCATION '{path}'")
    if partition_cols and path_exists(spark, path):
        spark.catalog.recoverPartitions(name)
    return True


def _literal(v) -> str:
    if isinstance(v, (dt.date, dt.datetime)):
        return f"'{v.isoformat()}'"
    if isinstance(v, str):
        return "'" + v.replace("'", "\\'") + "'"
    return str(v)


def add_partitions(spark: SparkSession, name: str, written: DataFrame, partition_cols: list[str], chunk: int = 500) -> int:
    """Register the partitions present in ``written`` (its distinct values).

    The distinct partition values are one row per written folder (a day or
    a year), bounded by the calendar, and go to the catalog in batches.
    """
    specs = [tuple(r) for r in written.select(*partition_cols).distinct().collect()]
    for i in range(0, len(specs), chunk):
        clauses = " ".join(
            "PARTITION (" + ", ".join(f"`{c}` = {_literal(v)}" for c, v in zip(partition_cols, spec)) + ")"
            for spec in specs[i : i + chunk]
            if all(v is not None for v in spec)
        )
        if clauses:
            spark.sql(f"ALTER TABLE {_q(name)} ADD IF NOT EXISTS {clauses}")
    return len(specs)


def register_table(spark: SparkSession, name: str, path: str, source: str = "parquet") -> None:
    """(Re)create an unpartitioned external table whose schema comes from its files."""
    if _same_path(_location(spark, name), path):
        spark.catalog.refreshTable(name)
        return
    spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
    spark.catalog.createTable(name, path=path, source=source)


def register_csv_table(spark: SparkSession, name: str, path: str) -> None:
    """Register a folder of CSV files with headers as a table, types inferred.

    Partition folders such as ``year=2012`` become a partition column. The
    table is recreated on every call so a later file that widens a column's
    type (``900`` then ``900.0``) is seen; its files stay in place.
    """
    spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
    spark.catalog.createTable(name, path=path, source="csv", header="true", inferSchema="true", enforceSchema="false")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)


def expose_schema(spark: SparkSession, schema: str, tables: dict[str, str], location: str | None = None) -> None:
    """Make tables readable under another schema name without copying them.

    ``tables`` maps the new table name to the existing qualified name.
    """
    ensure_database(spark, schema, location)
    for new_name, source in tables.items():
        spark.sql(f"CREATE OR REPLACE VIEW {_q(schema + '.' + new_name)} AS SELECT * FROM {_q(source)}")


def partitions(spark: SparkSession, name: str) -> DataFrame:
    """The partition specs the catalog holds for a table, e.g. ``year=2012``."""
    return spark.sql(f"SHOW PARTITIONS {_q(name)}")
