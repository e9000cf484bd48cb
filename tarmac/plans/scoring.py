"""Anomaly scoring of daily mean delays with per-group isolation forests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.flights import date_year
from tarmac.operators.aggregates import daily_mean, valid_flights
from tarmac.operators.isolation_forest import score_groups
from tarmac.operators.large_forests import score_large_groups
from tarmac.operators.partitions import write_partitions
from tarmac.operators.saved_forests import MODEL_FIELDS, apply_models, fit_models
from tarmac.plans.lake import national_daily_delay_of
from tarmac.schemas import DAILY_COLUMNS
from tarmac.session import run_folder
from tarmac.sources.tables import flights

DEFAULT_SEED = 42


def score_daily(
    daily: DataFrame,
    group_cols: list[str],
    seed: int = DEFAULT_SEED,
    trees: int = 100,
    sample: int = 256,
    contamination: float = 0.05,
) -> DataFrame:
    """Score daily means per group; rows keep their five daily-mean columns."""
    narrow = daily.select(*DAILY_COLUMNS)
    return score_groups(
        narrow,
        group_cols,
        feature="avg_dep_delay_time",
        row_key="flight_date",
        seed=seed,
        trees=trees,
        sample=sample,
        contamination=contamination,
    ).select(*DAILY_COLUMNS, "score", "outlier")


def score_airport_years(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Score every airport-year's daily means with its own forest, without writing."""
    return score_daily(daily_mean(flights(spark, root)), ["flight_year", "origin_airport"], seed)


def multi_year_airport_anomalies(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Flag unusual days against each airport's whole history: one forest per airport."""
    return score_daily(daily_mean(flights(spark, root)), ["origin_airport"], seed)


def national_delay_anomalies(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Flag unusual days for the whole network: one forest per year over national means."""
    national = national_daily_delay_of(flights(spark, root)).select(
        date_year("fl_date").alias("flight_year"), "fl_date", "mean_delay"
    )
    scored = score_groups(national, ["flight_year"], feature="mean_delay", row_key="fl_date", seed=seed)
    return scored.select("flight_year", "fl_date", "mean_delay", "score", "outlier")


MODEL_SCHEMA = T.StructType(
    [T.StructField("model_year", T.IntegerType()), T.StructField("origin_airport", T.StringType()), *MODEL_FIELDS]
)


def save_airport_models(daily: DataFrame, folder: str, seed: int = DEFAULT_SEED) -> None:
    """Fit a forest on every airport-year of ``daily`` and store it below ``folder``.

    Only the years present are replaced, so each year's models are added once
    its days are complete. They equal the forests of ``score_airport_years``.
    """
    models = fit_models(daily, ["flight_year", "origin_airport"], "avg_dep_delay_time", "flight_date", seed)
    write_partitions(models.withColumnRenamed("flight_year", "model_year"), folder, ["model_year"])


def read_airport_models(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(folder)


def score_by_year_before(daily: DataFrame, models: DataFrame) -> DataFrame:
    """Score daily means with the same airport's stored model of the year before.

    ``model_year`` is null where there is no such model.
    """
    keys = ["model_year", "origin_airport"]
    rows = daily.withColumn("model_year", F.col("flight_year") - 1)
    scored = apply_models(rows, models, keys, "avg_dep_delay_time")
    known = models.select(*keys).withColumn("known", F.lit(True))
    model_year = F.when(F.col("known"), F.col("model_year")).alias("model_year")
    return scored.join(known, keys, "left").select(*daily.columns, model_year, "score", "outlier")


def score_with_last_years_model(
    spark: SparkSession, root: str, seed: int = DEFAULT_SEED, folder: str | None = None
) -> DataFrame:
    """Score every airport-day with the airport's saved model of the year before.

    A new day is judged at once, not after its year has ended.
    """
    folder = folder or run_folder(spark, "airport-models")
    daily = daily_mean(flights(spark, root))
    save_airport_models(daily, folder, seed)
    return score_by_year_before(daily, read_airport_models(spark, folder))


FLIGHT_FEATURES = ["dep_delay", "taxi_out", "arr_delay"]


def flag_unusual_flights(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Flag single flights that are unusual for their airport in departure delay,
    taxi time and arrival delay together."""
    flown = valid_flights(flights(spark, root)).where("taxi_out IS NOT NULL AND arr_delay IS NOT NULL")
    columns = ["fl_date", "op_carrier", "op_carrier_fl_num", "origin", "dest", *FLIGHT_FEATURES]
    return score_large_groups(flown.select(columns), "origin", FLIGHT_FEATURES, seed)
