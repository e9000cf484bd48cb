"""Queries over the stage flights table.

Every function takes the session and the folder holding the tables, and
returns a lazy DataFrame. The SQL constants beside them state the same
result in portable SQL over tables registered under their own names; the
test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.flights import (
    date_month,
    date_year,
    departure_hour,
    is_misfiled,
    is_valid_flight,
)
from tarmac.operators.aggregates import daily_mean, valid_flights
from tarmac.operators.joins import row_fingerprint
from tarmac.sources.tables import flights

VALID_SQL = "cancelled = 0 AND fl_date IS NOT NULL AND origin IS NOT NULL AND dep_delay IS NOT NULL"


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def _not_nan(c: str) -> F.Column:
    return ~F.isnan(F.col(c))


# --- the core aggregate -----------------------------------------------------

AVG_DELAY_BY_DAY_SQL = f"""
SELECT CAST(year(fl_date) AS INTEGER) AS flight_year,
       CAST(month(fl_date) AS INTEGER) AS flight_month,
       fl_date AS flight_date, origin AS origin_airport,
       avg(dep_delay) AS avg_dep_delay_time
FROM flights WHERE {VALID_SQL}
GROUP BY fl_date, origin
"""


def avg_delay_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Mean departure delay per airport and day over all stage flights."""
    return daily_mean(flights(spark, root))


NATIONAL_DAILY_DELAY_SQL = f"""
SELECT fl_date, count(*) AS valid_flights, count(DISTINCT origin) AS airports,
       avg(dep_delay) AS mean_delay
FROM flights WHERE {VALID_SQL}
GROUP BY fl_date
"""


def national_daily_delay_of(fl: DataFrame) -> DataFrame:
    """Nationwide mean delay per day, each flight weighing the same.

    Aggregates per airport and day first (map-side combined), then per day,
    so the distinct-airport count needs no separate distinct shuffle.
    """
    per_airport = (
        valid_flights(fl)
        .groupBy("fl_date", "origin")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("dep_delay").alias("s"))
    )
    return per_airport.groupBy("fl_date").agg(
        F.sum("n").cast("bigint").alias("valid_flights"),
        F.count(F.lit(1)).cast("bigint").alias("airports"),
        (F.sum("s") / F.sum("n")).alias("mean_delay"),
    )


def national_daily_delay(spark: SparkSession, root: str) -> DataFrame:
    """Nationwide mean departure delay per day over all valid flights."""
    return national_daily_delay_of(flights(spark, root))


# --- per route, carrier, hour -------------------------------------------------

ROUTE_DELAY_STATS_SQL = f"""
SELECT CAST(year(fl_date) AS INTEGER) AS flight_year, origin, dest,
       count(*) AS flights, avg(dep_delay) AS mean_dep_delay,
       avg(arr_delay) AS mean_arr_delay,
       CAST(count(*) FILTER (WHERE dep_delay >= 15 AND NOT isnan(dep_delay)) AS DOUBLE) / count(*) AS late_share
FROM flights WHERE {VALID_SQL} AND dest IS NOT NULL
GROUP BY 1, 2, 3
"""


def route_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per route and year: flights, mean departure and arrival delay, late share."""
    fl = valid_flights(flights(spark, root)).where(F.col("dest").isNotNull())
    late = (F.col("dep_delay") >= F.lit(15.0)) & _not_nan("dep_delay")
    return fl.groupBy(date_year().alias("flight_year"), "origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("dep_delay").alias("mean_dep_delay"),
        F.avg("arr_delay").alias("mean_arr_delay"),
        (_count_if(late) / F.count(F.lit(1))).alias("late_share"),
    )


CARRIER_ON_TIME_RATE_SQL = f"""
SELECT CAST(year(fl_date) AS INTEGER) AS flight_year, op_carrier,
       count(*) AS flights,
       count(*) FILTER (WHERE dep_delay < 15) AS on_time,
       CAST(count(*) FILTER (WHERE dep_delay < 15) AS DOUBLE) / count(*) AS on_time_rate
FROM flights WHERE {VALID_SQL} AND op_carrier IS NOT NULL
GROUP BY 1, 2
"""


def carrier_on_time_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per airline and year, the share of valid departures under 15 minutes late."""
    fl = valid_flights(flights(spark, root)).where(F.col("op_carrier").isNotNull())
    on_time = F.col("dep_delay") < F.lit(15.0)
    return (
        fl.groupBy(date_year().alias("flight_year"), "op_carrier")
        .agg(F.count(F.lit(1)).alias("flights"), _count_if(on_time).alias("on_time"))
        .withColumn("on_time_rate", F.col("on_time") / F.col("flights"))
    )


CANCELLATION_REASONS_BY_AIRPORT_MONTH_SQL = """
SELECT CAST(year(fl_date) AS INTEGER) AS flight_year, CAST(month(fl_date) AS INTEGER) AS flight_month,
       origin, cancellation_code, count(*) AS cancelled_flights
FROM flights WHERE cancelled = 1 AND fl_date IS NOT NULL AND origin IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def cancellation_reasons_by_airport_month(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled flights by reason code per departure airport and month."""
    fl = flights(spark, root).where(
        (F.col("cancelled") == F.lit(1.0)) & F.col("fl_date").isNotNull() & F.col("origin").isNotNull()
    )
    return fl.groupBy(
        date_year().alias("flight_year"), date_month().alias("flight_month"), "origin", "cancellation_code"
    ).agg(F.count(F.lit(1)).alias("cancelled_flights"))


CANCELLATION_RATE_BY_AIRPORT_DAY_SQL = """
SELECT fl_date, origin, count(*) AS flights,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled_flights,
       count(*) FILTER (WHERE cancelled IS NULL) AS unknown_status,
       CAST(count(*) FILTER (WHERE cancelled = 1) AS DOUBLE) / count(*) AS cancel_rate
FROM flights WHERE fl_date IS NOT NULL AND origin IS NOT NULL
GROUP BY 1, 2
"""


def cancellation_rate_by_airport_day(spark: SparkSession, root: str) -> DataFrame:
    """Per airport and day: planned, cancelled and unknown-status departures."""
    fl = flights(spark, root).where(F.col("fl_date").isNotNull() & F.col("origin").isNotNull())
    return (
        fl.groupBy("fl_date", "origin")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            _count_if(F.col("cancelled") == F.lit(1.0)).alias("cancelled_flights"),
            _count_if(F.col("cancelled").isNull()).alias("unknown_status"),
        )
        .withColumn("cancel_rate", F.col("cancelled_flights") / F.col("flights"))
    )


DELAY_BY_DEPARTURE_HOUR_SQL = f"""
SELECT CAST(year(fl_date) AS INTEGER) AS flight_year, origin,
       CAST((floor(crs_dep_time / 100) % 24 + 24) % 24 AS INTEGER) AS hour,
       count(*) AS flights, avg(dep_delay) AS mean_delay
FROM flights WHERE {VALID_SQL} AND crs_dep_time IS NOT NULL
GROUP BY 1, 2, 3
"""


def delay_by_departure_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean departure delay by planned departure hour per airport and year."""
    fl = valid_flights(flights(spark, root)).where(F.col("crs_dep_time").isNotNull())
    return fl.groupBy(date_year().alias("flight_year"), "origin", departure_hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg("dep_delay").alias("mean_delay")
    )


CAUSE_COLUMNS = [
    ("carrier_delay", "carrier_minutes"),
    ("weather_delay", "weather_minutes"),
    ("nas_delay", "nas_minutes"),
    ("security_delay", "security_minutes"),
    ("late_aircraft_delay", "late_aircraft_minutes"),
]

DELAY_CAUSE_BREAKDOWN_SQL = """
SELECT CAST(year(fl_date) AS INTEGER) AS flight_year, op_carrier, count(*) AS late_arrivals,
       coalesce(sum(carrier_delay), 0) AS carrier_minutes,
       coalesce(sum(weather_delay), 0) AS weather_minutes,
       coalesce(sum(nas_delay), 0) AS nas_minutes,
       coalesce(sum(security_delay), 0) AS security_minutes,
       coalesce(sum(late_aircraft_delay), 0) AS late_aircraft_minutes
FROM flights
WHERE fl_date IS NOT NULL AND op_carrier IS NOT NULL AND arr_delay >= 15
  AND cancelled IS DISTINCT FROM 1
GROUP BY 1, 2
"""


def delay_cause_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per airline and year, arrival-delay minutes by cause for late arrivals."""
    fl = flights(spark, root).where(
        F.col("fl_date").isNotNull()
        & F.col("op_carrier").isNotNull()
        & (F.col("arr_delay") >= F.lit(15.0))
        & ~F.col("cancelled").eqNullSafe(F.lit(1.0))
    )
    return fl.groupBy(date_year().alias("flight_year"), "op_carrier").agg(
        F.count(F.lit(1)).alias("late_arrivals"),
        *[F.coalesce(F.sum(src), F.lit(0.0)).alias(dst) for src, dst in CAUSE_COLUMNS],
    )


# --- load checks --------------------------------------------------------------

MISFILED_ROWS_SQL = """
SELECT fl_date, op_carrier, op_carrier_fl_num, origin, dest, crs_dep_time, dep_delay, cancelled, year,
       CAST(year(fl_date) AS INTEGER) AS date_year
FROM flights WHERE fl_date IS NOT NULL AND year(fl_date) <> year
"""


def misfiled_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stage rows stored under a year folder other than their date's year."""
    return (
        flights(spark, root)
        .where(is_misfiled())
        .select(
            "fl_date",
            "op_carrier",
            "op_carrier_fl_num",
            "origin",
            "dest",
            "crs_dep_time",
            "dep_delay",
            "cancelled",
            "year",
            date_year().alias("date_year"),
        )
    )


SHOWN_DUPLICATE_COLUMNS = ["year", "fl_date", "op_carrier", "op_carrier_fl_num", "origin", "dest", "crs_dep_time"]


def full_row_counts(fl: DataFrame, shown: list[str]) -> DataFrame:
    """Distinct full rows (by fingerprint) with how often each occurs.

    Rows are grouped by the ``shown`` columns plus a 128-bit fingerprint of
    the whole row, so the shuffle carries the shown columns and 16 bytes
    instead of every column. Null equals null and NaN equals NaN, as in
    grouping. Copies collapse in the map-side partial aggregate, so even a
    row repeated millions of times moves through the shuffle once per task.
    """
    h1, h2 = row_fingerprint(fl.columns)
    return fl.groupBy(*shown, h1.alias("__h1"), h2.alias("__h2")).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_flight_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stage rows that occur more than once, identical in every column."""
    counted = full_row_counts(flights(spark, root), SHOWN_DUPLICATE_COLUMNS)
    return counted.where(F.col("copies") > 1).select(*SHOWN_DUPLICATE_COLUMNS, "copies")


STAGE_QUALITY_BY_YEAR_SQL = f"""
WITH g AS (
  SELECT year, fl_date, origin, dep_delay, cancelled, count(*) AS c
  FROM flights GROUP BY ALL
), d AS (
  SELECT year, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM flights) GROUP BY year
)
SELECT g.year,
       CAST(sum(c) AS BIGINT) AS rows,
       CAST(coalesce(sum(c) FILTER (WHERE {VALID_SQL}), 0) AS BIGINT) AS valid_rows,
       CAST(coalesce(sum(c) FILTER (WHERE fl_date IS NULL), 0) AS BIGINT) AS null_fl_date,
       CAST(coalesce(sum(c) FILTER (WHERE origin IS NULL), 0) AS BIGINT) AS null_origin,
       CAST(coalesce(sum(c) FILTER (WHERE dep_delay IS NULL), 0) AS BIGINT) AS null_dep_delay,
       CAST(coalesce(sum(c) FILTER (WHERE cancelled IS NULL), 0) AS BIGINT) AS null_cancelled,
       CAST(coalesce(sum(c) FILTER (WHERE cancelled = 1), 0) AS BIGINT) AS cancelled_rows,
       CAST(coalesce(sum(c) FILTER (WHERE isnan(dep_delay)), 0) AS BIGINT) AS nan_dep_delay,
       CAST(coalesce(sum(c) FILTER (WHERE fl_date IS NOT NULL AND year(fl_date) <> g.year), 0) AS BIGINT) AS misfiled,
       CAST(sum(c) - any_value(d.distinct_rows) AS BIGINT) AS extra_copies
FROM g JOIN d ON g.year = d.year
GROUP BY g.year
"""


def stage_quality_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per year folder: rows kept or dropped by the delay job, and why."""
    counted = full_row_counts(flights(spark, root), ["year", "fl_date", "origin", "dep_delay", "cancelled"])
    c = F.col("copies")

    def weighted(cond) -> F.Column:
        return F.sum(F.when(cond, c).otherwise(F.lit(0))).cast("bigint")

    return counted.groupBy("year").agg(
        F.sum(c).cast("bigint").alias("rows"),
        weighted(is_valid_flight()).alias("valid_rows"),
        weighted(F.col("fl_date").isNull()).alias("null_fl_date"),
        weighted(F.col("origin").isNull()).alias("null_origin"),
        weighted(F.col("dep_delay").isNull()).alias("null_dep_delay"),
        weighted(F.col("cancelled").isNull()).alias("null_cancelled"),
        weighted(F.col("cancelled") == F.lit(1.0)).alias("cancelled_rows"),
        weighted(F.isnan("dep_delay")).alias("nan_dep_delay"),
        weighted(is_misfiled()).alias("misfiled"),
        (F.sum(c) - F.count(F.lit(1))).cast("bigint").alias("extra_copies"),
    )


# --- calendar views -------------------------------------------------------------

YEAR_OVER_YEAR_DELAY_CHANGE_SQL = f"""
WITH m AS (
  SELECT CAST(year(fl_date) AS INTEGER) AS flight_year, CAST(month(fl_date) AS INTEGER) AS flight_month,
         origin, avg(dep_delay) AS mean_delay
  FROM flights WHERE {VALID_SQL} GROUP BY 1, 2, 3
)
SELECT m.flight_year, m.flight_month, m.origin, m.mean_delay, p.mean_delay AS prev_mean_delay,
       m.mean_delay - p.mean_delay AS change
FROM m LEFT JOIN m AS p
  ON p.flight_year = m.flight_year - 1 AND p.flight_month = m.flight_month AND p.origin = m.origin
"""


def year_over_year_delay_change(spark: SparkSession, root: str) -> DataFrame:
    """Per airport and month, mean delay against the same month a year earlier."""
    monthly = (
        valid_flights(flights(spark, root))
        .groupBy(date_year().alias("flight_year"), date_month().alias("flight_month"), "origin")
        .agg(F.avg("dep_delay").alias("mean_delay"))
    )
    prev = monthly.select(
        (F.col("flight_year") + F.lit(1)).alias("flight_year"),
        "flight_month",
        "origin",
        F.col("mean_delay").alias("prev_mean_delay"),
    )
    return monthly.join(prev, ["flight_year", "flight_month", "origin"], "left").select(
        "flight_year",
        "flight_month",
        "origin",
        "mean_delay",
        "prev_mean_delay",
        (F.col("mean_delay") - F.col("prev_mean_delay")).alias("change"),
    )


ROLLING_WEEK_DELAY_SQL = f"""
WITH d AS ({AVG_DELAY_BY_DAY_SQL})
SELECT a.flight_date, a.origin_airport, a.avg_dep_delay_time,
       CAST(count(*) AS INTEGER) AS days_in_window, avg(b.avg_dep_delay_time) AS week_mean_delay
FROM d AS a JOIN d AS b
  ON b.origin_airport = a.origin_airport
 AND b.flight_date BETWEEN a.flight_date - INTERVAL 6 DAY AND a.flight_date
GROUP BY a.flight_date, a.origin_airport, a.avg_dep_delay_time
"""


def rolling_week_delay(spark: SparkSession, root: str) -> DataFrame:
    """Mean of an airport's daily means over the seven days ending each day.

    A range window over the day number: missing days are simply absent. The
    window partitions by airport, so one task holds one airport's days, a
    number bounded by the calendar rather than by flight volume.
    """
    daily = avg_delay_by_day(spark, root)
    w = Window.partitionBy("origin_airport").orderBy(F.unix_date("flight_date")).rangeBetween(-6, 0)
    return daily.select(
        "flight_date",
        "origin_airport",
        "avg_dep_delay_time",
        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
        F.avg("avg_dep_delay_time").over(w).alias("week_mean_delay"),
    )


MISSING_DATA_DAYS_SQL = f"""
WITH span AS (SELECT min(fl_date) AS lo, max(fl_date) AS hi FROM flights),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
valid AS (SELECT DISTINCT fl_date FROM flights WHERE {VALID_SQL}),
anyr AS (SELECT fl_date, count(*) AS n FROM flights WHERE fl_date IS NOT NULL GROUP BY 1)
SELECT days.d AS missing_date, CAST(year(days.d) AS INTEGER) AS flight_year,
       CAST(month(days.d) AS INTEGER) AS flight_month, coalesce(anyr.n, 0) AS any_rows
FROM days LEFT JOIN anyr ON anyr.fl_date = days.d
WHERE days.d NOT IN (SELECT fl_date FROM valid)
"""


def missing_data_days(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days in the covered span with no valid flight.

    Per-day counts are aggregated first (one row per day); the calendar is
    generated from the table's own date span, so the work is bounded by the
    number of days, not flights.
    """
    per_day = (
        flights(spark, root)
        .where(F.col("fl_date").isNotNull())
        .groupBy("fl_date")
        .agg(
            F.count(F.lit(1)).alias("any_rows"),
            F.max(F.when(is_valid_flight(), F.lit(1)).otherwise(F.lit(0))).alias("has_valid"),
        )
    )
    calendar = per_day.agg(F.min("fl_date").alias("lo"), F.max("fl_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("missing_date")
    )
    return (
        calendar.join(per_day, calendar.missing_date == per_day.fl_date, "left")
        .where(F.coalesce(F.col("has_valid"), F.lit(0)) == 0)
        .select(
            "missing_date",
            date_year("missing_date").alias("flight_year"),
            date_month("missing_date").alias("flight_month"),
            F.coalesce(F.col("any_rows"), F.lit(0)).cast("bigint").alias("any_rows"),
        )
    )


# --- rankings -----------------------------------------------------------------------

TOP_DELAYED_AIRPORT_DAYS_SQL = f"""
WITH d AS ({AVG_DELAY_BY_DAY_SQL}),
r AS (
  SELECT flight_year, flight_date, origin_airport, avg_dep_delay_time,
         row_number() OVER (PARTITION BY flight_year
                            ORDER BY avg_dep_delay_time DESC, origin_airport, flight_date) AS rn
  FROM d WHERE NOT isnan(avg_dep_delay_time)
)
SELECT flight_year, CAST(rn AS INTEGER) AS rank, flight_date, origin_airport, avg_dep_delay_time
FROM r WHERE rn <= 10
"""


def top_delayed_airport_days(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per year, the k airport-days with the highest mean departure delay.

    Spark plans the ``row_number() <= k`` filter as a group limit that runs
    before the shuffle, so each task sends at most k rows per year.
    """
    daily = avg_delay_by_day(spark, root).where(_not_nan("avg_dep_delay_time"))
    w = Window.partitionBy("flight_year").orderBy(
        F.col("avg_dep_delay_time").desc(), F.col("origin_airport").asc(), F.col("flight_date").asc()
    )
    return (
        daily.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("flight_year", "rank", "flight_date", "origin_airport", "avg_dep_delay_time")
    )


TOP_CANCELLING_CARRIERS_SQL = """
WITH c AS (
  SELECT CAST(year(fl_date) AS INTEGER) AS flight_year, op_carrier, count(*) AS cancelled_flights
  FROM flights WHERE cancelled = 1 AND fl_date IS NOT NULL AND op_carrier IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY flight_year ORDER BY cancelled_flights DESC, op_carrier) AS rn FROM c
)
SELECT flight_year, CAST(rn AS INTEGER) AS rank, op_carrier, cancelled_flights FROM r WHERE rn <= 3
"""


def top_cancelling_carriers(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per year, the k airlines with the most cancelled flights."""
    fl = flights(spark, root).where(
        (F.col("cancelled") == F.lit(1.0)) & F.col("fl_date").isNotNull() & F.col("op_carrier").isNotNull()
    )
    counts = fl.groupBy(date_year().alias("flight_year"), "op_carrier").agg(
        F.count(F.lit(1)).alias("cancelled_flights")
    )
    w = Window.partitionBy("flight_year").orderBy(F.col("cancelled_flights").desc(), F.col("op_carrier").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("flight_year", "rank", "op_carrier", "cancelled_flights")
    )


AIRPORT_DELAY_RANKING_SQL = f"""
WITH d AS ({AVG_DELAY_BY_DAY_SQL}),
y AS (
  SELECT flight_year, origin_airport, count(*) AS days, avg(avg_dep_delay_time) AS year_mean
  FROM d WHERE NOT isnan(avg_dep_delay_time) GROUP BY 1, 2
)
SELECT flight_year, origin_airport, days, year_mean,
       CAST(dense_rank() OVER (PARTITION BY flight_year ORDER BY year_mean DESC) AS INTEGER) AS delay_rank
FROM y
"""


def airport_delay_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Airports ranked within each year by the mean of their daily means."""
    daily = avg_delay_by_day(spark, root).where(_not_nan("avg_dep_delay_time"))
    per_year = daily.groupBy("flight_year", "origin_airport").agg(
        F.count(F.lit(1)).alias("days"), F.avg("avg_dep_delay_time").alias("year_mean")
    )
    w = Window.partitionBy("flight_year").orderBy(F.col("year_mean").desc())
    return per_year.withColumn("delay_rank", F.dense_rank().over(w).cast("int"))


DISTINCT_AIRPORTS_BY_YEAR_SQL = f"""
WITH d AS ({AVG_DELAY_BY_DAY_SQL})
SELECT flight_year, origin_airport, count(*) AS days FROM d GROUP BY 1, 2
"""


def distinct_airports_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Airports present in each year's daily means, with their day counts."""
    return (
        avg_delay_by_day(spark, root)
        .groupBy("flight_year", "origin_airport")
        .agg(F.count(F.lit(1)).alias("days"))
    )


# --- profile ---------------------------------------------------------------------------


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each stage column's position, SQL type and non-null count, in one scan."""
    fl = flights(spark, root)
    counts = fl.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fl.schema.fields)],
    )
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").cast("bigint").alias("non_null"),
            F.col("__rows").cast("bigint").alias("rows"),
        )
        for i, f in enumerate(fl.schema.fields)
    ]
    return counts.select(F.inline(F.array(*entries)))


# --- approximate statistics -----------------------------------------------------------------


def delay_percentiles_by_airport_year(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delay per airport and year.

    ``percentile_approx`` keeps a mergeable quantile sketch per group and
    task, so the busiest airport is summarised before the shuffle. Its rank
    error is at most n / accuracy.
    """
    fl = valid_flights(flights(spark, root)).where(_not_nan("dep_delay"))
    q = F.percentile_approx("dep_delay", [0.5, 0.9, 0.99], accuracy)
    return (
        fl.groupBy(date_year().alias("flight_year"), "origin")
        .agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
        .select(
            "flight_year",
            "origin",
            "flights",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_daily_delay_median(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median departure delay per airport and day."""
    fl = valid_flights(flights(spark, root)).where(_not_nan("dep_delay"))
    return fl.groupBy("fl_date", "origin").agg(
        F.count(F.lit(1)).alias("flights"),
        F.percentile_approx("dep_delay", 0.5, accuracy).alias("median_delay"),
    )


def distinct_routes_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct (origin, dest) routes per airline and year.

    HyperLogLog++ with a 1% relative standard deviation; its registers merge
    across tasks, so no route list is ever shuffled.
    """
    fl = flights(spark, root).where(
        F.col("fl_date").isNotNull()
        & F.col("op_carrier").isNotNull()
        & F.col("origin").isNotNull()
        & F.col("dest").isNotNull()
    )
    route = F.struct(F.col("origin"), F.col("dest"))
    return fl.groupBy(date_year().alias("flight_year"), "op_carrier").agg(
        F.approx_count_distinct(route, rsd).cast("bigint").alias("routes")
    )


FREQUENT_LATE_ROUTES_SQL = f"""
WITH late AS (
  SELECT CAST(year(fl_date) AS INTEGER) AS flight_year, origin, dest, count(*) AS late_departures
  FROM flights WHERE {VALID_SQL} AND dest IS NOT NULL AND dep_delay >= 60 AND NOT isnan(dep_delay)
  GROUP BY 1, 2, 3
)
SELECT flight_year, origin, dest, late_departures FROM (
  SELECT *, sum(late_departures) OVER (PARTITION BY flight_year) AS total FROM late
) WHERE late_departures >= 0.01 * total
"""


def frequent_late_routes(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Per year, routes holding at least ``share`` of departures an hour late.

    Counts are exact: a grouped count per route (combined map-side), then a
    per-year total over the small route table.
    """
    fl = valid_flights(flights(spark, root)).where(
        F.col("dest").isNotNull() & (F.col("dep_delay") >= F.lit(60.0)) & _not_nan("dep_delay")
    )
    counts = fl.groupBy(date_year().alias("flight_year"), "origin", "dest").agg(
        F.count(F.lit(1)).alias("late_departures")
    )
    totals = counts.groupBy("flight_year").agg(F.sum("late_departures").alias("total"))
    return (
        counts.join(totals, "flight_year")
        .where(F.col("late_departures") >= F.lit(share) * F.col("total"))
        .select("flight_year", "origin", "dest", "late_departures")
    )


# --- runs of delayed days ------------------------------------------------------------------------

DELAY_STREAKS_SQL = f"""
WITH d AS ({AVG_DELAY_BY_DAY_SQL}),
late AS (
  SELECT origin_airport, flight_date, avg_dep_delay_time,
         flight_date - CAST(row_number() OVER (PARTITION BY origin_airport ORDER BY flight_date) AS INTEGER) AS island
  FROM d WHERE avg_dep_delay_time >= 15 AND NOT isnan(avg_dep_delay_time)
)
SELECT origin_airport, min(flight_date) AS streak_start, max(flight_date) AS streak_end,
       count(*) AS days, avg(avg_dep_delay_time) AS mean_delay
FROM late GROUP BY origin_airport, island HAVING count(*) >= 3
"""


def delay_streaks(spark: SparkSession, root: str, threshold: float = 15.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with a mean delay of ``threshold`` or more.

    Classic gaps and islands: within an airport, consecutive late days share
    ``day number - row number``. The window holds one airport's late days,
    a count bounded by the calendar.
    """
    daily = avg_delay_by_day(spark, root)
    late = daily.where((F.col("avg_dep_delay_time") >= F.lit(threshold)) & _not_nan("avg_dep_delay_time"))
    w = Window.partitionBy("origin_airport").orderBy("flight_date")
    islands = late.withColumn("island", F.unix_date("flight_date") - F.row_number().over(w))
    return (
        islands.groupBy("origin_airport", "island")
        .agg(
            F.min("flight_date").alias("streak_start"),
            F.max("flight_date").alias("streak_end"),
            F.count(F.lit(1)).alias("days"),
            F.avg("avg_dep_delay_time").alias("mean_delay"),
        )
        .where(F.col("days") >= min_days)
        .drop("island")
    )


DUPLICATE_FLIGHT_ROWS_SQL = """
SELECT year, fl_date, op_carrier, op_carrier_fl_num, origin, dest, crs_dep_time, copies
FROM (SELECT *, count(*) AS copies FROM flights GROUP BY ALL)
WHERE copies > 1
"""
