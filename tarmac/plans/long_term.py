"""One chart per airport over its whole scored history.

Thousands of days are thinned to a readable number of points with
largest-triangle-three-buckets (Steinarsson, 2013), which keeps peaks and the shape of
the curve. Every outlier stays. An airport has one row per day, so its history is
bounded by the calendar and fits into one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.labels import colour_of
from tarmac.operators import reports
from tarmac.operators.upsert import latest_per_key
from tarmac.session import run_folder
from tarmac.sources.tables import anomalies

MOST_POINTS = 120


def curve_points(x: np.ndarray, y: np.ndarray, most: int) -> np.ndarray:
    """Positions of at most ``most`` (three or more) points that keep the shape of a curve.

    Between the first and the last point, the curve is cut into ``most - 2`` runs. Each
    gives the point that spans the largest triangle with the point chosen before it
    and the middle of the next run, the earliest of equal ones.
    """
    n = len(x)
    if n <= most:
        return np.arange(n)
    run = np.arange(n - 2) * (most - 2) // (n - 2)
    starts = np.append(np.searchsorted(run, np.arange(most - 2)) + 1, n - 1)
    chosen = [0]
    for number, (start, end) in enumerate(zip(starts, starts[1:])):
        following = slice(end, starts[number + 2]) if number < most - 3 else slice(n - 1, n)
        before, after = (x[chosen[-1]], y[chosen[-1]]), (x[following].mean(), y[following].mean())
        wide, high = after[0] - before[0], after[1] - before[1]
        area = np.abs((x[start:end] - before[0]) * high - (y[start:end] - before[1]) * wide)
        chosen.append(start + int(area.argmax()))
    return np.array([*chosen, n - 1])


def charted_days(days: DataFrame, most: int = MOST_POINTS) -> DataFrame:
    """Add ``charted``: the day is an outlier or one of its airport's curve points."""
    schema = T.StructType([*days.schema.fields, T.StructField("charted", T.BooleanType())])

    def mark(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("flight_date").reset_index(drop=True)
        number = pd.to_datetime(rows["flight_date"]).to_numpy("datetime64[D]").astype(np.int64).astype(float)
        charted = (rows["outlier"] == "yes").to_numpy(bool)
        charted[curve_points(number, rows["avg_dep_delay_time"].to_numpy(), most)] = True
        return rows.assign(charted=charted)

    return days.groupBy("origin_airport").applyInPandas(mark, schema)


def long_term_documents(table: DataFrame, most: int = MOST_POINTS) -> DataFrame:
    """One report per airport over the latest row of each of its days."""
    delay = F.col("avg_dep_delay_time")
    finite = delay.isNotNull() & ~F.isnan(delay) & (F.abs(delay) < float("inf"))
    days = latest_per_key(table).where(finite).select("origin_airport", "flight_date", "avg_dep_delay_time", "outlier")
    point = F.struct("flight_date", "avg_dep_delay_time", "outlier", colour_of("outlier").alias("colour"))
    found = charted_days(days, most).groupBy("origin_airport").agg(
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("outlier") == "yes").alias("n_outliers"),
        F.sort_array(F.collect_list(F.when(F.col("charted"), point))).alias("points"),
    )
    title = F.concat(F.lit("departure delays at airport "), "origin_airport")
    drawn = reports.documents(found, title, F.col("origin_airport"))
    points = F.transform("points", lambda p: F.struct(p["flight_date"], p["avg_dep_delay_time"], p["outlier"]))
    return drawn.select(*found.columns[:-1], points.alias("points"), "document")


def read_long_term_report(spark: SparkSession, folder: str, airport: str) -> DataFrame:
    """The stored report of one airport. Files are sorted by it, so few are read."""
    return spark.read.parquet(folder).where(F.col("origin_airport") == airport)


def long_term_reports(
    spark: SparkSession, root: str, most: int = MOST_POINTS, folder: str | None = None
) -> DataFrame:
    """Chart each airport's whole scored history and store the reports by airport."""
    folder = folder or run_folder(spark, "long-term-reports")
    found = long_term_documents(anomalies(spark, root), most)
    found.repartitionByRange("origin_airport").sortWithinPartitions("origin_airport").write.parquet(folder)
    return spark.read.parquet(folder)
