"""Grouped aggregates over flights that several jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.flights import date_month, date_year, is_valid_flight


def valid_flights(flights: DataFrame) -> DataFrame:
    """Flights that count towards delay means (see ``is_valid_flight``)."""
    return flights.where(is_valid_flight())


def daily_mean(flights: DataFrame, with_count: bool = False) -> DataFrame:
    """Mean departure delay per departure airport and day.

    One row per ``(fl_date, origin)`` of valid flights, whatever the year
    folder. Codes compare exactly. A NaN delay makes the day's mean NaN.
    The aggregate is partial on the map side, so a busy airport costs one
    row per day and task in the shuffle, not one row per flight.
    """
    aggs = [F.avg("dep_delay").alias("avg_dep_delay_time")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_flights"))
    daily = valid_flights(flights).groupBy("fl_date", "origin").agg(*aggs)
    cols = [
        date_year("fl_date").alias("flight_year"),
        date_month("fl_date").alias("flight_month"),
        F.col("fl_date").alias("flight_date"),
        F.col("origin").alias("origin_airport"),
    ]
    if with_count:
        cols.append(F.col("n_flights"))
    cols.append(F.col("avg_dep_delay_time"))
    return daily.select(*cols)


def year_daily_mean(flights: DataFrame, year: int) -> DataFrame:
    """Daily means of one year folder, leaving out rows dated in another year.

    The ``year`` filter is on the partition column, so only that folder is
    scanned; rows filed under the wrong year are dropped so a run never
    touches another year's days.
    """
    one_year = flights.where(F.col("year") == F.lit(year)).where(F.year("fl_date") == F.lit(year))
    return daily_mean(one_year)
