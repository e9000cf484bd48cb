"""Keep per-airport daily mean delays current as stage flight rows arrive.

A streaming aggregation keeps, per (date, airport), the count and sum of
valid departure delays in Spark's state store; no watermark is set, so a
late row for an old day is never dropped and updates its day. Each
micro-batch emits the days it changed (update mode) and ``foreachBatch``
replaces those day rows in a stored table partitioned by year, rewriting
only the touched years. An interrupted rewrite is completed by the next
micro-batch. Replaying a micro-batch writes the same values,
and the checkpoint resumes after the last processed input.

State holds one entry per airport-day, bounded by the calendar and the
number of airports, never by flight volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.flights import date_month, date_year, is_valid_flight
from tarmac.operators.partitions import finish_replacement, path_exists, replace_partitions
from tarmac.operators.upsert import replace_by_key
from tarmac.session import checkpoint_root, run_folder
from tarmac.sources.tables import FLIGHTS, read_table
from tarmac.streaming.files import KEEP_FILES_FOR

KEY = ["flight_date", "origin_airport"]
COLUMNS = ["flight_year", "flight_month", "flight_date", "origin_airport", "n_flights", "avg_dep_delay_time"]
TABLE_SCHEMA = T.StructType(
    [
        T.StructField("flight_year", T.IntegerType()),
        T.StructField("flight_month", T.IntegerType()),
        T.StructField("flight_date", T.DateType()),
        T.StructField("origin_airport", T.StringType()),
        T.StructField("n_flights", T.LongType()),
        T.StructField("avg_dep_delay_time", T.DoubleType()),
    ]
)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], TABLE_SCHEMA)
    return spark.read.schema(TABLE_SCHEMA).parquet(path).select(*COLUMNS)


def upsert_days(spark: SparkSession, changed: DataFrame, path: str) -> None:
    """Replace the stored rows of every changed day; other days stay."""
    checkpoint_root(spark)
    finish_replacement(spark, path, ["flight_year"])
    changed = changed.select(*COLUMNS).checkpoint(eager=True)
    # A few years, as plain values: the scan then skips all other partitions.
    touched = [row[0] for row in changed.select("flight_year").distinct().collect()]
    current = _stored(spark, path).where(F.col("flight_year").isin(touched))
    replace_partitions(replace_by_key(current, changed, KEY), path, ["flight_year"])


def daily_aggregate(stream: DataFrame) -> DataFrame:
    """Streaming count and mean delay per (fl_date, origin) of valid flights."""
    valid = stream.where(is_valid_flight())
    return valid.groupBy("fl_date", "origin").agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg("dep_delay").alias("avg_dep_delay_time")
    ).select(
        date_year("fl_date").alias("flight_year"),
        date_month("fl_date").alias("flight_month"),
        F.col("fl_date").alias("flight_date"),
        F.col("origin").alias("origin_airport"),
        "n_flights",
        "avg_dep_delay_time",
    )


def run_daily_stream(
    spark: SparkSession, source: str, schema: T.StructType, base: str, files_per_trigger: int | None = None
) -> None:
    """Process every stage file available under ``source`` and stop."""
    reader = spark.readStream.schema(schema).option("maxFileAge", KEEP_FILES_FOR)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (
        daily_aggregate(reader.parquet(source))
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, epoch: upsert_days(spark, df, f"{base}/daily"))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def daily_table(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, f"{base}/daily")


def daily_delay_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Stream the stage flight files of ``root`` into per-day means and return them."""
    base = base or run_folder(spark, "daily-stream")
    schema = read_table(spark, root, FLIGHTS).schema
    run_daily_stream(spark, f"{root.rstrip('/')}/{FLIGHTS}*.parquet", schema, base)
    return daily_table(spark, base)
