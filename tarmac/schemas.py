"""Declared column layouts of the lake zones and the warehouse table."""

from __future__ import annotations

from pyspark.sql import types as T

# Data columns of the stage flights table, in the order the raw CSV files
# deliver them (the public airline delay and cancellation data set), with
# the Spark type each is stored as.
STAGE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("fl_date", T.DateType()),
    ("op_carrier", T.StringType()),
    ("op_carrier_fl_num", T.LongType()),
    ("origin", T.StringType()),
    ("dest", T.StringType()),
    ("crs_dep_time", T.LongType()),
    ("dep_time", T.DoubleType()),
    ("dep_delay", T.DoubleType()),
    ("taxi_out", T.DoubleType()),
    ("wheels_off", T.DoubleType()),
    ("wheels_on", T.DoubleType()),
    ("taxi_in", T.DoubleType()),
    ("crs_arr_time", T.LongType()),
    ("arr_time", T.DoubleType()),
    ("arr_delay", T.DoubleType()),
    ("cancelled", T.DoubleType()),
    ("cancellation_code", T.StringType()),
    ("diverted", T.DoubleType()),
    ("crs_elapsed_time", T.DoubleType()),
    ("actual_elapsed_time", T.DoubleType()),
    ("air_time", T.DoubleType()),
    ("distance", T.DoubleType()),
    ("carrier_delay", T.DoubleType()),
    ("weather_delay", T.DoubleType()),
    ("nas_delay", T.DoubleType()),
    ("security_delay", T.DoubleType()),
    ("late_aircraft_delay", T.DoubleType()),
]

STAGE_TYPES: dict[str, T.DataType] = dict(STAGE_COLUMNS)

# The empty trailing column that CSV exports of the data set carry.
JUNK_COLUMN = "unnamed: 27"

# Header line of a raw file in the standard layout: the 27 data columns in
# upper case, then the junk column.
STANDARD_HEADER = ",".join([name.upper() for name, _ in STAGE_COLUMNS] + ["Unnamed: 27"])

STAGE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in STAGE_COLUMNS]
    + [T.StructField("year", T.IntegerType(), True)]
)

# Daily-delay table (analytics zone): one row per airport and day.
DAILY_COLUMNS = ["flight_year", "flight_month", "flight_date", "origin_airport", "avg_dep_delay_time"]
DAILY_PARTITIONS = ["flight_year", "flight_month", "flight_date"]
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("flight_year", T.IntegerType()),
        T.StructField("flight_month", T.IntegerType()),
        T.StructField("flight_date", T.DateType()),
        T.StructField("origin_airport", T.StringType()),
        T.StructField("avg_dep_delay_time", T.DoubleType()),
    ]
)

# Warehouse table of scored airport-days, in table order.
WAREHOUSE_COLUMNS = [
    "origin_airport",
    "avg_dep_delay_time",
    "flight_year",
    "flight_month",
    "flight_date",
    "score",
    "outlier",
    "date_time_dag_run",
]
WAREHOUSE_KEY = ["flight_date", "origin_airport"]
WAREHOUSE_SCHEMA = T.StructType(
    [
        T.StructField("origin_airport", T.StringType()),
        T.StructField("avg_dep_delay_time", T.DoubleType()),
        T.StructField("flight_year", T.IntegerType()),
        T.StructField("flight_month", T.IntegerType()),
        T.StructField("flight_date", T.DateType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("outlier", T.StringType()),
        T.StructField("date_time_dag_run", T.TimestampType()),
    ]
)
WAREHOUSE_DDL = (
    "origin_airport STRING, avg_dep_delay_time DOUBLE, flight_year INT, flight_month INT, "
    "flight_date DATE, score DOUBLE, outlier STRING, date_time_dag_run TIMESTAMP"
)

# Flight-level dashboard dataset: output name, then the source column.
DASHBOARD_COLUMNS: list[tuple[str, str]] = [
    ("flight_year", "a.flight_year"),
    ("flight_month", "a.flight_month"),
    ("flight_date", "a.flight_date"),
    ("avg_dep_delay_time", "a.avg_dep_delay_time"),
    ("anomaly_score", "a.score"),
    ("is_anomaly", "a.outlier"),
    ("airline_identifier", "f.op_carrier"),
    ("flight_number", "f.op_carrier_fl_num"),
    ("origin_airport_code", "a.origin_airport"),
    ("destination_airport_code", "f.dest"),
    ("planned_departure_time", "f.crs_dep_time"),
    ("actual_departure_time", "f.dep_time"),
    ("total_delay_on_departure", "f.dep_delay"),
    ("cancelled", "f.cancelled"),
    ("cancellation_code", "f.cancellation_code"),
]
