"""What the stage columns hold, for any span of years, without reading flights again.

Every folder year is summarised once: counts, extremes and two sketches per numeric
column. Summaries of several years merge into one, so a new year reads only its own
flights, and a span of ten years costs ten rows per column.

Quantiles come from KLL sketches and keep within 0.02 of the wanted share of values;
numbers of distinct values come from HyperLogLog sketches and keep within 10 %.
Nulls and NaN are left out of both and of the extremes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.partitions import replace_whole
from tarmac.session import run_folder
from tarmac.sources.tables import flights

FIRST_YEAR, LAST_YEAR = 2009, 2018
SPANS = [*[(year, year) for year in range(FIRST_YEAR, LAST_YEAR + 1)], (FIRST_YEAR, LAST_YEAR)]
QUANTILE_SIZE = 800  # values that a quantile sketch keeps per level; error about 0.004
DISTINCT_BITS = 12
SUMMARY = (
    "column_name string, rows bigint, non_null bigint, min_value double, max_value double, "
    "distinct_sketch binary, quantile_sketch binary, year int"
)


def numeric_columns(table: DataFrame) -> list[str]:
    return [name for name, kind in table.dtypes if kind in ("bigint", "double")]


def year_summaries(stage: DataFrame) -> DataFrame:
    """One row per folder year and numeric column, all from one pass."""

    def summary(name: str) -> Column:
        value = F.col(name).cast("double")
        value = F.when(~F.isnan(value), value + F.lit(0.0))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count(name).alias("non_null"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            # Sketches take no doubles here, but their text tells them apart as well.
            F.hll_sketch_agg(value.cast("string"), DISTINCT_BITS).alias("distinct_sketch"),
            F.kll_sketch_agg_double(value, F.lit(QUANTILE_SIZE)).alias("quantile_sketch"),
        )

    found = stage.groupBy("year").agg(F.array(*map(summary, numeric_columns(stage))).alias("columns"))
    return found.select(F.inline("columns"), F.col("year").cast("int"))


def save_summaries(stage: DataFrame, folder: str, years: list[int]) -> None:
    """Summarise the given folder years; other years are neither read nor changed."""
    replace_whole(year_summaries(stage.where(F.col("year").isin(years))), folder, "year", years)


def profile_spans(summaries: DataFrame, columns: list[str], spans: list[tuple[int, int]]) -> DataFrame:
    """Describe ``columns`` over each span of years from stored summaries."""
    spark = summaries.sparkSession
    asked = spark.createDataFrame([(*span, name) for span in spans for name in columns], "first_year int, last_year int, column_name string")
    years = asked.withColumn("year", F.explode(F.sequence("first_year", "last_year")))
    merged = years.join(summaries, ["year", "column_name"], "left").groupBy(*asked.columns).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("non_null"), F.lit(0)).alias("non_null"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.hll_union_agg("distinct_sketch").alias("distinct"),
        F.kll_merge_agg_double("quantile_sketch").alias("quantiles"),
    )
    filled = F.col("min_value").isNotNull()
    quantile = lambda share: F.when(filled, F.kll_sketch_get_quantile_double("quantiles", F.lit(share)))
    return merged.select(
        *asked.columns,
        "rows",
        "non_null",
        "min_value",
        "max_value",
        F.when(filled, F.hll_sketch_estimate("distinct")).otherwise(0).cast("bigint").alias("distinct_values"),
        quantile(0.25).alias("q25"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q75"),
    )


def profile_stage_years(
    spark: SparkSession, root: str, spans: list[tuple[int, int]] | None = None, folder: str | None = None
) -> DataFrame:
    """Describe every numeric stage column for each year and for all of them together."""
    folder, spans, stage = folder or run_folder(spark, "profiles"), spans or SPANS, flights(spark, root)
    save_summaries(stage, folder, sorted({y for first, last in spans for y in range(first, last + 1)}))
    return profile_spans(spark.read.schema(SUMMARY).parquet(folder), numeric_columns(stage), spans)
