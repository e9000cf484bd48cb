"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import run_folder


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that outlive any executor, and nothing
    before them is computed twice.
    """
    spark = frame.sparkSession
    folder = run_folder(spark, label)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
