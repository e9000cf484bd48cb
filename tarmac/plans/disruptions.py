"""What delays did to passengers: missed connections and causes of unusual days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.joins import broadcast_if_bounded
from tarmac.operators.upsert import latest_per_key
from tarmac.plans.warehouse import WAREHOUSE_LATEST_PER_KEY_SQL
from tarmac.sources.tables import anomalies, flights

# Planned minutes between two flights for a connection, and the least that is needed.
SHORTEST_GAP, LONGEST_GAP, NEEDED = 30, 180, 30
# In order of precedence when two causes weigh the same.
CAUSES = ["carrier", "weather", "nas", "security", "late_aircraft"]

MISSED_CONNECTIONS_SQL = f"""
WITH f AS (
  SELECT fl_date, op_carrier, origin, dest, crs_dep_time, crs_arr_time, dep_delay, arr_delay,
         crs_dep_time // 100 * 60 + crs_dep_time % 100 AS departs,
         crs_arr_time // 100 * 60 + crs_arr_time % 100 AS arrives
  FROM flights
  WHERE cancelled = 0 AND fl_date IS NOT NULL AND op_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
), pairs AS (
  SELECT a.fl_date, a.dest AS airport, a.op_carrier,
         d.departs - a.arrives + d.dep_delay - a.arr_delay < {NEEDED} AS missed
  FROM f a JOIN f d ON a.dest = d.origin AND a.fl_date = d.fl_date AND a.op_carrier = d.op_carrier
   AND d.dest <> a.origin AND d.departs - a.arrives BETWEEN {SHORTEST_GAP} AND {LONGEST_GAP}
  WHERE a.crs_arr_time >= a.crs_dep_time AND NOT isnan(a.arr_delay) AND NOT isnan(d.dep_delay)
)
SELECT CAST(year(fl_date) AS INTEGER) AS flight_year, airport, op_carrier, count(*) AS connections,
       count(*) FILTER (WHERE missed) AS missed_connections,
       count(*) FILTER (WHERE missed) / count(*) AS missed_share
FROM pairs GROUP BY 1, 2, 3
"""


def _minutes(hhmm: str) -> Column:
    return F.expr(f"{hhmm} div 100 * 60 + {hhmm} % 100")


def missed_connections(spark: SparkSession, root: str) -> DataFrame:
    """Per year, airport and airline: possible connections and those missed.

    A connection is an arrival and a later departure of the same airline, day
    and airport, planned 30 to 180 minutes apart, that does not lead back. It
    is missed when less than 30 minutes were left in fact.

    Repeated flights are counted before the join. Each arrival meets only the
    departures of the hours it can reach, not the whole day's.
    """
    known = ["fl_date", "op_carrier", "origin", "dest"]
    flown = flights(spark, root).where(F.col("cancelled") == 0).dropna(subset=known)
    place = ["fl_date", "op_carrier", "airport"]
    arrivals = (
        flown.where((F.col("crs_arr_time") >= F.col("crs_dep_time")) & ~F.isnan("arr_delay"))
        .select("fl_date", "op_carrier", F.col("dest").alias("airport"), F.col("origin").alias("came_from"),
                _minutes("crs_arr_time").alias("arrives"), "arr_delay")
        .dropna()
        .groupBy(*place, "came_from", "arrives", "arr_delay")
        .agg(F.count(F.lit(1)).alias("arrived"))
        .withColumn("hour", F.explode(F.expr(
            f"sequence((arrives + {SHORTEST_GAP}) div 60, (arrives + {LONGEST_GAP}) div 60)")))
    )
    departures = (
        flown.where(~F.isnan("dep_delay"))
        .select("fl_date", "op_carrier", F.col("origin").alias("airport"), F.col("dest").alias("goes_to"),
                _minutes("crs_dep_time").alias("departs"), "dep_delay")
        .dropna()
        .groupBy(*place, "goes_to", "departs", "dep_delay")
        .agg(F.count(F.lit(1)).alias("departed"))
        .withColumn("hour", F.expr("departs div 60"))
    )
    gap, both = F.col("departs") - F.col("arrives"), F.col("arrived") * F.col("departed")
    missed = gap + F.col("dep_delay") - F.col("arr_delay") < NEEDED
    counted = (
        arrivals.join(departures, [*place, "hour"])
        .where(gap.between(SHORTEST_GAP, LONGEST_GAP) & (F.col("goes_to") != F.col("came_from")))
        .groupBy(F.year("fl_date").alias("flight_year"), "airport", "op_carrier")
        .agg(F.sum(both).alias("connections"), F.sum(F.when(missed, both).otherwise(0)).alias("missed_connections"))
    )
    return counted.withColumn("missed_share", F.col("missed_connections") / F.col("connections"))


EXPLAIN_OUTLIER_DAYS_SQL = f"""
WITH latest AS ({WAREHOUSE_LATEST_PER_KEY_SQL}), usual AS (
  SELECT origin_airport, year(flight_date) AS y, avg(avg_dep_delay_time) AS usual_delay
  FROM latest WHERE outlier = 'no' AND NOT isnan(avg_dep_delay_time) GROUP BY 1, 2
), minutes AS (
  SELECT origin, fl_date, {", ".join(f"sum({c}_delay) FILTER (WHERE NOT isnan({c}_delay)) AS {c}" for c in CAUSES)}
  FROM flights GROUP BY 1, 2
), joined AS (
  SELECT l.flight_date, l.origin_airport, l.avg_dep_delay_time, u.usual_delay,
         {", ".join(f"coalesce(m.{c}, 0) AS {c}_minutes" for c in CAUSES)}
  FROM latest l LEFT JOIN usual u ON u.origin_airport = l.origin_airport AND u.y = year(l.flight_date)
  LEFT JOIN minutes m ON m.origin = l.origin_airport AND m.fl_date = l.flight_date
  WHERE l.outlier = 'yes'
)
SELECT *, CASE WHEN greatest({", ".join(f"{c}_minutes" for c in CAUSES)}) <= 0 THEN NULL
  {" ".join(f"WHEN {c}_minutes = greatest({', '.join(f'{d}_minutes' for d in CAUSES)}) THEN '{c}'" for c in CAUSES)}
  END AS main_cause
FROM joined
"""


def explain_outlier_days(spark: SparkSession, root: str) -> DataFrame:
    """Each outlier day with the airport's usual delay that year and the
    minutes of delay by cause of all its departures.

    Only flights of outlier days are summed. Days without flights have 0
    minutes and no main cause.
    """
    latest = latest_per_key(anomalies(spark, root)).withColumn("in_year", F.year("flight_date"))
    normal = latest.where((F.col("outlier") == "no") & ~F.isnan("avg_dep_delay_time"))
    usual = normal.groupBy("origin_airport", "in_year").agg(F.avg("avg_dep_delay_time").alias("usual_delay"))
    days = latest.where(F.col("outlier") == "yes").select("flight_date", "origin_airport", "in_year", "avg_dep_delay_time")

    keys = broadcast_if_bounded(days.select("flight_date", "origin_airport"))
    flown = flights(spark, root).withColumnsRenamed({"fl_date": "flight_date", "origin": "origin_airport"})
    sums = [F.sum(F.when(~F.isnan(f"{c}_delay"), F.col(f"{c}_delay"))).alias(f"{c}_minutes") for c in CAUSES]
    minutes = flown.join(keys, ["flight_date", "origin_airport"]).groupBy("flight_date", "origin_airport").agg(*sums)

    names = [f"{c}_minutes" for c in CAUSES]
    largest = F.greatest(*names)
    main = F.coalesce(*[F.when((F.col(n) == largest) & (largest > 0), F.lit(c)) for n, c in zip(names, CAUSES)])
    return (
        days.join(usual, ["origin_airport", "in_year"], "left")
        .join(minutes, ["flight_date", "origin_airport"], "left")
        .fillna(0.0, subset=names)
        .select("flight_date", "origin_airport", "avg_dep_delay_time", "usual_delay", *names, main.alias("main_cause"))
    )
