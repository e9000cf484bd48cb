"""Flight-level dashboard rows: scored airport-days joined back to flights."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.flights import is_cancelled
from tarmac.operators.joins import broadcast_if_bounded
from tarmac.operators.partitions import path_exists, write_partitions
from tarmac.operators.upsert import latest_per_key
from tarmac.plans.jobs import (
    DEFAULT_RUN_TIME,
    LAST_YEAR,
    STAGE_TABLE,
    WAREHOUSE_TABLE,
    LakePaths,
    default_paths,
    run_year,
    stage_folder,
)
from tarmac.plans.warehouse import DEFAULT_YEAR
from tarmac.schemas import DASHBOARD_COLUMNS, STAGE_SCHEMA
from tarmac.session import checkpoint_root
from tarmac.sources import catalog
from tarmac.sources.tables import anomalies, flights, table_path

DASHBOARD_VIEW = "dw.dashboard_dataset"
FLIGHT_COLUMNS = [
    "origin",
    "fl_date",
    "op_carrier",
    "op_carrier_fl_num",
    "dest",
    "crs_dep_time",
    "dep_time",
    "dep_delay",
    "cancelled",
    "cancellation_code",
]

DASHBOARD_SELECT_SQL = ",\n       ".join(f"{src} AS {name}" for name, src in DASHBOARD_COLUMNS)

DASHBOARD_DATASET_SQL = f"""
SELECT {DASHBOARD_SELECT_SQL}
FROM departure_anomalies a
LEFT JOIN flights f ON a.origin_airport = f.origin AND a.flight_date = f.fl_date
"""


def _project(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(src).alias(name) for name, src in DASHBOARD_COLUMNS])


def dashboard_rows(scored: DataFrame, fl: DataFrame) -> DataFrame:
    """Left outer join of scored days to their departing flights.

    Written as an inner join plus the scored days with no flight, which is
    the same rows as a left outer join. The scored side (airport-days,
    bounded by the calendar) is broadcast after a row-count check, so the
    flights stream through without a shuffle. Beyond the bound the inner
    join lets adaptive execution split a hot (airport, day) on both sides,
    which a left outer join cannot do for its flight side. The unmatched
    part only needs the distinct flight keys, which collapse before the
    shuffle.
    """
    a = scored.alias("a")
    f = fl.select(*FLIGHT_COLUMNS).alias("f")
    cond = (F.col("a.origin_airport") == F.col("f.origin")) & (F.col("a.flight_date") == F.col("f.fl_date"))
    matched = _project(broadcast_if_bounded(scored).alias("a").join(f, cond, "inner"))
    keys = fl.select("origin", "fl_date").distinct().alias("f")
    unmatched_a = a.join(keys, cond, "left_anti").alias("a")
    nulls = unmatched_a.select(
        "a.*", *[F.lit(None).cast(fl.schema[c].dataType).alias(f"__f_{c}") for c in FLIGHT_COLUMNS]
    )
    unmatched = nulls.select(
        *[
            (F.col(f"__f_{src[2:]}") if src.startswith("f.") else F.col(src[2:])).alias(name)
            for name, src in DASHBOARD_COLUMNS
        ]
    )
    return matched.unionByName(unmatched)


def publish_dashboard_view(spark: SparkSession) -> str:
    """Publish the dashboard as a view over the stage and warehouse tables.

    The stage flights are exposed under a second schema without copying. Like
    ``dashboard_rows``, the view joins inner and adds the days without flights,
    so a busy airport-day can be split. In both parts, tasks hold only scored
    days in memory and stream the flights past them. Returns the view's
    qualified name.
    """
    base = checkpoint_root(spark)
    database, flown = "stage_external", "us_flights_airline_delay_cancellation"
    catalog.expose_schema(spark, database, {flown: STAGE_TABLE}, f"{base}/catalog/{database}.db")
    without = ", ".join(f"{'NULL' if src.startswith('f.') else src} AS {name}" for name, src in DASHBOARD_COLUMNS)
    same_day = "f ON a.origin_airport = f.origin AND a.flight_date = f.fl_date"
    spark.sql(
        f"""CREATE OR REPLACE VIEW {DASHBOARD_VIEW} AS
        SELECT /*+ SHUFFLE_HASH(a) */ {DASHBOARD_SELECT_SQL}
        FROM {WAREHOUSE_TABLE} a JOIN {database}.{flown} {same_day}
        UNION ALL SELECT {without} FROM {WAREHOUSE_TABLE} a
        LEFT ANTI JOIN (
          SELECT /*+ SHUFFLE_HASH(a) */ DISTINCT f.origin, f.fl_date
          FROM {database}.{flown} f LEFT SEMI JOIN {WAREHOUSE_TABLE} a
          ON a.origin_airport = f.origin AND a.flight_date = f.fl_date
        ) {same_day}"""
    )
    return DASHBOARD_VIEW


def load_year_into_dashboard(
    spark: SparkSession,
    root: str,
    year: int = LAST_YEAR,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    paths: LakePaths | None = None,
) -> DataFrame:
    """Take one year from raw lines to the dashboard and return all its rows.

    The run replaces the year's stage rows and upserts its scored days; the
    view reads those same tables. A lake without a stage table starts with the
    other years of ``flights``.
    """
    paths = paths or default_paths(spark, "dashboard")
    if not path_exists(spark, f"{stage_folder(spark, paths)}/_SUCCESS"):
        others = flights(spark, root).where(F.col("year") != year).select(*STAGE_SCHEMA.names)
        write_partitions(others, paths.stage, ["year"], dynamic=False)
    run_year(spark, root, year, run_time, paths)
    return spark.table(publish_dashboard_view(spark))


def dashboard_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Every scored airport-day with all its departing flights (or one null row).

    Also publishes the same rows as the catalog view ``dw.dashboard_dataset``.
    """
    for name, table in ((STAGE_TABLE, "flights"), (WAREHOUSE_TABLE, "departure_anomalies")):
        database = name.split(".")[0]
        catalog.ensure_database(spark, database, f"{checkpoint_root(spark)}/catalog/{database}.db")
        catalog.register_table(spark, name, table_path(root, table))
    publish_dashboard_view(spark)
    return dashboard_rows(anomalies(spark, root), flights(spark, root))


ANOMALY_DAYS_DASHBOARD_SQL = DASHBOARD_DATASET_SQL + "WHERE a.outlier = 'yes'\n"


def anomaly_days_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard rows of outlier airport-days only; the filter runs before the join."""
    scored = anomalies(spark, root).where(F.col("outlier") == F.lit("yes"))
    return dashboard_rows(scored, flights(spark, root))


def busiest_airport(scored: DataFrame) -> str | None:
    """The airport with most scored rows (ties by code)."""
    counts = scored.groupBy("origin_airport").count()
    first = counts.orderBy(F.col("count").desc(), "origin_airport").first()
    return first and first["origin_airport"]


AIRPORT_DASHBOARD_SLICE_SQL = (
    DASHBOARD_DATASET_SQL
    + f"""WHERE a.flight_year = {DEFAULT_YEAR} AND a.origin_airport = (
  SELECT origin_airport FROM departure_anomalies WHERE flight_year = {DEFAULT_YEAR}
  GROUP BY 1 ORDER BY count(*) DESC, origin_airport LIMIT 1)
"""
)


def airport_dashboard_slice(
    spark: SparkSession, root: str, airport: str | None = None, year: int = DEFAULT_YEAR
) -> DataFrame:
    """One airport's dashboard rows for one year.

    The airport and its first and last scored day are looked up first, so the
    flights scan reads only that airport and time. Without ``airport``, the
    airport with the most scored days that year is used.
    """
    scored = anomalies(spark, root).where(F.col("flight_year") == F.lit(year))
    scored = scored.where(F.col("origin_airport") == F.lit(busiest_airport(scored) if airport is None else airport))
    first, last = scored.agg(F.min("flight_date"), F.max("flight_date")).first()
    flown = flights(spark, root)
    if first:
        flown = flown.where(F.col("fl_date").between(F.lit(first), F.lit(last)))
    return dashboard_rows(scored, flown)


ANOMALY_FLIGHT_COUNTS_SQL = """
WITH k AS (SELECT DISTINCT flight_date, origin_airport FROM departure_anomalies WHERE outlier = 'yes')
SELECT k.flight_date, k.origin_airport, count(f.origin) AS flights,
       count(*) FILTER (WHERE f.cancelled = 1) AS cancelled_flights,
       count(*) FILTER (WHERE f.dep_delay >= 60 AND NOT isnan(f.dep_delay)) AS over_hour
FROM k LEFT JOIN flights f ON f.fl_date = k.flight_date AND f.origin = k.origin_airport
GROUP BY 1, 2
"""


def anomaly_flight_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per outlier airport-day: departures, cancellations, departures an hour late.

    Flights are first reduced to the outlier days by a semi-join (a small
    key set), then counted per day before meeting the keys again.
    """
    keys = (
        anomalies(spark, root)
        .where(F.col("outlier") == F.lit("yes"))
        .select("flight_date", "origin_airport")
        .distinct()
    )
    fl = flights(spark, root).select("fl_date", "origin", "cancelled", "dep_delay")
    small = broadcast_if_bounded(keys)
    on_keys = fl.join(
        small, (fl.fl_date == small.flight_date) & (fl.origin == small.origin_airport), "left_semi"
    )
    late = (F.col("dep_delay") >= F.lit(60.0)) & ~F.isnan("dep_delay")
    counts = on_keys.groupBy(
        F.col("fl_date").alias("flight_date"), F.col("origin").alias("origin_airport")
    ).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(F.when(is_cancelled(), 1).otherwise(0)).cast("bigint").alias("cancelled_flights"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("over_hour"),
    )
    return keys.join(counts, ["flight_date", "origin_airport"], "left").select(
        "flight_date",
        "origin_airport",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("flights", "cancelled_flights", "over_hour")],
    )


CARRIER_DELAY_ON_ANOMALY_DAYS_SQL = f"""
WITH d AS ({DASHBOARD_DATASET_SQL})
SELECT airline_identifier, is_anomaly, count(*) AS flights,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled_flights,
       avg(total_delay_on_departure) AS mean_delay
FROM d WHERE airline_identifier IS NOT NULL GROUP BY 1, 2
"""


def carrier_delay_on_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    """Each airline's flights and delays on unusual versus normal scored days.

    Only matched dashboard rows carry an airline, so the inner join alone
    feeds the aggregate.
    """
    a = broadcast_if_bounded(anomalies(spark, root).select("origin_airport", "flight_date", "outlier")).alias("a")
    f = flights(spark, root).where(F.col("op_carrier").isNotNull()).alias("f")
    cond = (F.col("a.origin_airport") == F.col("f.origin")) & (F.col("a.flight_date") == F.col("f.fl_date"))
    j = a.join(f, cond, "inner")
    return j.groupBy(F.col("f.op_carrier").alias("airline_identifier"), F.col("a.outlier").alias("is_anomaly")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(F.when(is_cancelled("f.cancelled"), 1).otherwise(0)).cast("bigint").alias("cancelled_flights"),
        F.avg("f.dep_delay").alias("mean_delay"),
    )


CARRIER_SHARE_ON_OUTLIER_DAYS_SQL = """
WITH d AS (
  SELECT origin_airport, flight_date, outlier FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_date, origin_airport
        ORDER BY date_time_dag_run DESC NULLS LAST, avg_dep_delay_time DESC NULLS LAST,
                 score DESC NULLS LAST, flight_year DESC NULLS LAST, flight_month DESC NULLS LAST,
                 outlier DESC NULLS LAST) AS rn
    FROM departure_anomalies
  ) WHERE rn = 1 AND outlier IN ('yes', 'no')
), c AS (
  SELECT f.origin AS origin_airport, f.op_carrier AS airline_identifier,
         count(*) FILTER (WHERE d.outlier = 'yes') AS outlier_day_flights,
         count(*) FILTER (WHERE d.outlier = 'no') AS normal_day_flights
  FROM flights f JOIN d ON f.origin = d.origin_airport AND f.fl_date = d.flight_date
  GROUP BY 1, 2
), s AS (
  SELECT *,
         outlier_day_flights / nullif(sum(outlier_day_flights) OVER (PARTITION BY origin_airport), 0)
           AS outlier_day_share,
         normal_day_flights / nullif(sum(normal_day_flights) OVER (PARTITION BY origin_airport), 0)
           AS normal_day_share
  FROM c
)
SELECT origin_airport, airline_identifier, outlier_day_flights, outlier_day_share,
       normal_day_flights, normal_day_share, outlier_day_share - normal_day_share AS share_change
FROM s WHERE airline_identifier IS NOT NULL
"""


def carrier_share_on_outlier_days(spark: SparkSession, root: str) -> DataFrame:
    """Each airline's share of an airport's departures on outlier days and on normal days.

    A day's label is that of its latest warehouse row, so a repeated key
    counts its flights once. Shares are of all the airport's departures on
    that kind of day, flights without an airline code included; an airline
    whose outlier-day share exceeds its normal-day share (``share_change``
    above zero) is over-represented on bad days. A share is null when the
    airport has no departures on that kind of day.

    The labelled days (bounded by the calendar) are broadcast after a row
    check; the flights are counted per (airport, airline) with a map-side
    partial step, so a hot airport is reduced before the shuffle, and the
    airport totals are a window over those few counted rows.
    """
    days = (
        latest_per_key(anomalies(spark, root))
        .where(F.col("outlier").isin("yes", "no"))
        .select("origin_airport", "flight_date", "outlier")
    )
    a = broadcast_if_bounded(days).alias("a")
    f = flights(spark, root).select("origin", "fl_date", "op_carrier").alias("f")
    cond = (F.col("a.origin_airport") == F.col("f.origin")) & (F.col("a.flight_date") == F.col("f.fl_date"))
    on_days = a.join(f, cond, "inner")
    counts = on_days.groupBy(
        F.col("f.origin").alias("origin_airport"), F.col("f.op_carrier").alias("airline_identifier")
    ).agg(
        F.sum(F.when(F.col("a.outlier") == F.lit("yes"), 1).otherwise(0)).cast("bigint").alias("outlier_day_flights"),
        F.sum(F.when(F.col("a.outlier") == F.lit("no"), 1).otherwise(0)).cast("bigint").alias("normal_day_flights"),
    )
    airport = Window.partitionBy("origin_airport")

    def share(c: str) -> F.Column:
        total = F.sum(c).over(airport)
        return F.when(total > 0, F.col(c) / total)

    shares = counts.select(
        "origin_airport",
        "airline_identifier",
        "outlier_day_flights",
        share("outlier_day_flights").alias("outlier_day_share"),
        "normal_day_flights",
        share("normal_day_flights").alias("normal_day_share"),
    )
    return shares.where(F.col("airline_identifier").isNotNull()).withColumn(
        "share_change", F.col("outlier_day_share") - F.col("normal_day_share")
    )
