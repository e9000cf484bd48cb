"""Score airports' days as soon as raw files land.

Raw lines arrive as a stream. Each micro-batch keeps its lines, so a file whose parts
come apart is always read whole, replaces the share of its files in the daily means
and scores the days that changed with the saved models of the year before. Nothing
is fitted here and no file is too late.

What has changed is found by comparing the means with the stored scores. So a
micro-batch that stopped at any point and runs again, or one cut differently, ends
in the same table. Readers see each new version of the scores whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.aggregates import daily_mean
from tarmac.operators.partitions import current_version, new_version_path, write_partitions
from tarmac.plans.file_means import KEY, MEANS, apply_files, read_means
from tarmac.plans.scoring import read_airport_models, save_airport_models, score_by_year_before
from tarmac.session import run_folder
from tarmac.sources.tables import CSV_LINES, flights
from tarmac.streaming.files import KEEP_FILES_FOR

SCORES = f"{MEANS}, model_year int, score double, outlier string"
RECEIVED = "file_name string, line_number bigint, line string, received_at timestamp, year int, epoch bigint"


def read_scores(spark: SparkSession, base: str) -> DataFrame:
    """All days scored so far."""
    newest = current_version(spark, f"{base}/scores")
    if newest == f"{base}/scores":
        return spark.createDataFrame([], SCORES)
    return spark.read.schema(SCORES).parquet(newest)


def score_micro_batch(spark: SparkSession, lines: DataFrame, epoch: int, models: str, base: str) -> None:
    """Bring means and scores up to date with one micro-batch of raw lines."""
    tagged = lines.withColumn("year", F.col("year").cast("int")).withColumn("epoch", F.lit(epoch).cast("bigint"))
    names = [column.split()[0] for column in RECEIVED.split(", ")]
    write_partitions(tagged.select(names), f"{base}/received", ["year", "epoch"])
    # A few years, as plain values: the scan then skips all others.
    years = [row[0] for row in tagged.select("year").distinct().collect()]
    received = spark.read.schema(RECEIVED).parquet(f"{base}/received").where(F.col("year").isin(years))
    files = received.where(F.col("epoch") == epoch).select("file_name").distinct()
    apply_files(spark, received.join(files, "file_name", "left_semi").drop("epoch"), base)

    means, scores = read_means(spark, base), read_scores(spark, base)
    same = [*KEY, "n_flights", "avg_dep_delay_time"]
    changed = means.join(scores, same, "left_anti").select(means.columns)
    scored = score_by_year_before(changed, read_airport_models(spark, models))
    kept = scores.join(means, same, "left_semi").select(scored.columns)
    kept.union(scored).write.parquet(new_version_path(spark, f"{base}/scores"))


def run_score_stream(
    spark: SparkSession, source: str, models: str, base: str, files_per_trigger: int | None = None
) -> None:
    """Process every file of raw lines available under ``source`` and stop.

    ``models`` is the folder of saved models. Progress lives in ``base``, so a later
    call goes on after the last finished micro-batch.
    """
    schema = RECEIVED.rsplit(", ", 1)[0]
    reader = spark.readStream.schema(schema).option("maxFileAge", KEEP_FILES_FOR)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, epoch: score_micro_batch(spark, df, epoch, models, base))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def score_files_on_arrival(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Stream the raw line files of ``root`` into scored days and return them.

    The models are those of all airport-years in ``flights``.
    """
    base = base or run_folder(spark, "score-stream")
    save_airport_models(daily_mean(flights(spark, root)), f"{base}/models")
    run_score_stream(spark, f"{root.rstrip('/')}/{CSV_LINES}*.parquet", f"{base}/models", base)
    return read_scores(spark, base)
