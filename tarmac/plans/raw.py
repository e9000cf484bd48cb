"""Checks over the raw CSV zone: rejected lines, file inventory, late files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources import raw_csv
from tarmac.sources.raw_files import list_raw_files, read_raw_lines
from tarmac.sources.tables import csv_lines

# When every year was last processed, if no time is given: after the
# regular January delivery of each year's files.
DEFAULT_LAST_RUN = dt.datetime(2015, 1, 31, tzinfo=dt.timezone.utc)


def quarantine_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines that cannot be loaded as they are, with the reason."""
    return raw_csv.rejected_lines(raw_csv.with_headers(csv_lines(spark, root)))


def raw_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw file: arrival, header shape, line counts, date span.

    Line counts and the date span come from one parse of the lines; the
    header rows (line 1) are read separately, which Parquet row-group
    statistics make cheap.
    """
    lines = csv_lines(spark, root)
    headers = lines.where(F.col("line_number") == 1).select(
        "file_name",
        (F.regexp_replace("line", f"^{raw_csv.BOM}", "") == F.lit(raw_csv.STANDARD_HEADER)).alias(
            "header_standard"
        ),
        (
            F.sort_array(raw_csv.header_names(F.col("line")))
            == F.sort_array(F.array(*[F.lit(n) for n in raw_csv.STANDARD_NAMES]))
        ).alias("header_names_ok"),
    )
    parsed = raw_csv.with_headers(lines)
    typed = raw_csv.typed_rows(parsed, ["file_name", "is_empty", "field_count_ok"], loadable_only=False)
    filled = ~F.col("is_empty")
    loaded = filled & F.col("field_count_ok")
    counts = typed.groupBy("file_name").agg(
        F.sum(F.when(filled, 1).otherwise(0)).cast("bigint").alias("data_lines"),
        F.sum(F.when(F.col("is_empty"), 1).otherwise(0)).cast("bigint").alias("empty_lines"),
        F.sum(F.when(filled & ~F.col("field_count_ok"), 1).otherwise(0)).cast("bigint").alias("rejected_lines"),
        F.min(F.when(loaded, F.col("fl_date"))).alias("first_date"),
        F.max(F.when(loaded, F.col("fl_date"))).alias("last_date"),
    )
    files = lines.groupBy("file_name").agg(F.min("year").alias("year"), F.min("received_at").alias("received_at"))
    return (
        files.join(headers, "file_name", "left")
        .join(counts, "file_name", "left")
        .select(
            "file_name",
            "year",
            "received_at",
            F.coalesce("header_standard", F.lit(False)).alias("header_standard"),
            F.coalesce("header_names_ok", F.lit(False)).alias("header_names_ok"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("data_lines", "empty_lines", "rejected_lines")],
            "first_date",
            "last_date",
        )
    )


def years_to_rerun_of(lines: DataFrame, last_run: dt.datetime) -> DataFrame:
    late = lines.where(F.col("received_at") > F.lit(last_run))
    return late.groupBy("year").agg(
        F.count_distinct("file_name").alias("late_files"),
        F.sum(F.when((F.col("line_number") > 1) & (F.col("line") != F.lit("")), 1).otherwise(0))
        .cast("bigint")
        .alias("late_lines"),
        F.max("received_at").alias("last_received_at"),
    )


YEARS_TO_RERUN_SQL = f"""
SELECT year, count(DISTINCT file_name) AS late_files,
       CAST(count(*) FILTER (WHERE line_number > 1 AND line <> '') AS BIGINT) AS late_lines,
       max(received_at) AS last_received_at
FROM flight_csv_lines WHERE received_at > TIMESTAMPTZ '{DEFAULT_LAST_RUN.isoformat()}'
GROUP BY year
"""


def years_to_rerun(spark: SparkSession, root: str, last_run: dt.datetime = DEFAULT_LAST_RUN) -> DataFrame:
    """Years with raw files that arrived after ``last_run``, which must be rerun."""
    return years_to_rerun_of(csv_lines(spark, root), last_run)


def late_years_in_files(spark: SparkSession, raw_root: str, last_run: dt.datetime) -> list[int]:
    """Years of CSV files under ``raw_root`` modified after ``last_run``.

    Uses the file listing only (no content is read); the result is a list
    of years, a handful of values.
    """
    late = list_raw_files(spark, raw_root).where(F.col("received_at") > F.lit(last_run))
    return sorted(r[0] for r in late.select("year").distinct().collect())


def years_to_rerun_files(spark: SparkSession, raw_root: str, last_run: dt.datetime = DEFAULT_LAST_RUN) -> DataFrame:
    """``years_to_rerun`` over CSV files landing under ``raw_root/year=YYYY/``.

    Late years are found from the file listing; only their folders are read
    to count the late files' lines.
    """
    years = late_years_in_files(spark, raw_root, last_run)
    if not years:
        return years_to_rerun_of(_no_lines(spark), last_run)
    return years_to_rerun_of(read_raw_lines(spark, raw_root, years=years), last_run)


def _no_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "file_name string, line_number bigint, line string, year int, received_at timestamp"
    )
