"""Yearly jobs that run again after their input has shrunk or was repaired."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.operators import warehouse
from tarmac.plans import jobs
from tests.compare import assert_same_rows, spark_rows

RUN = dt.datetime(2021, 6, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def lake(spark, sf0001, tmp_root):
    """Writes a table set with the given flights, and returns its folder."""
    count = iter(range(100))

    def write(flights):
        root = f"{tmp_root}/tables-{next(count)}"
        flights.write.partitionBy().parquet(f"{root}/flights.parquet")
        jobs.anomalies(spark, sf0001).write.parquet(f"{root}/departure_anomalies.parquet")
        return root

    return write


def test_a_year_without_flights_changes_no_stored_day(spark, sf0001, lake, tmp_root):
    paths = jobs.LakePaths.under(tmp_root)
    flights = jobs.flights(spark, sf0001)
    first = spark_rows(jobs.stage_to_analytics(spark, lake(flights), 2012, paths))
    assert first and jobs.stage_to_analytics(spark, lake(flights.limit(0)), 2012, paths).count() == 0
    assert_same_rows(spark_rows(jobs.read_daily_year(spark, paths, 2012)), first)


def test_backfill_scores_only_days_that_still_exist(spark, sf0001, lake, tmp_root):
    flights = jobs.flights(spark, sf0001)
    gone = jobs.stage_to_analytics(spark, sf0001, 2012).agg(F.min("flight_date")).first()[0]
    before, after = lake(flights), lake(flights.where(F.col("fl_date") != gone))
    one, yearly = jobs.LakePaths.under(f"{tmp_root}/one"), jobs.LakePaths.under(f"{tmp_root}/yearly")
    for root, stamp in ((before, RUN), (after, RUN + dt.timedelta(days=1))):
        together = spark_rows(jobs.backfill_years(spark, root, 2012, 2012, stamp, one))
        jobs.detect_anomalies(spark, root, 2012, stamp, yearly)
        assert_same_rows(together, spark_rows(warehouse.read_table(spark, yearly.warehouse)))


def test_a_delivery_without_loadable_lines_empties_the_year(spark, sf0001, tmp_root):
    paths = jobs.LakePaths.under(tmp_root)
    assert jobs.raw_to_stage(spark, sf0001, 2012, paths).count()
    kept = jobs.raw_to_stage(spark, sf0001, 2013, paths).count()
    # A corrected delivery, made up for the test, whose only data line is cut short.
    lines = spark.createDataFrame(
        [("year=2012/a.csv", 1, "FL_DATE,ORIGIN", 2012, RUN), ("year=2012/a.csv", 2, "2012-01-01", 2012, RUN)],
        "file_name string, line_number long, line string, year int, received_at timestamp",
    )
    lines.write.parquet(f"{tmp_root}/bad/flight_csv_lines.parquet")
    assert jobs.raw_to_stage(spark, f"{tmp_root}/bad", 2012, paths).count() == 0
    assert spark.read.parquet(paths.quarantine).where("year = 2012").count() == 1
    lines.limit(0).write.parquet(f"{tmp_root}/none/flight_csv_lines.parquet")
    assert jobs.raw_to_stage(spark, f"{tmp_root}/none", 2012, paths).count() == 0
    assert spark.read.parquet(paths.quarantine).where("year = 2012").count() == 0
    assert jobs.read_stage(spark, paths).count() == kept == spark.table(jobs.STAGE_TABLE).count()


def test_yearly_jobs_read_the_repaired_table(spark, sf0001, lake, tmp_root):
    paths = jobs.LakePaths.under(tmp_root)
    flights = jobs.flights(spark, sf0001)
    root = lake(flights.union(flights.where("year = 2012").withColumn("year", F.lit(2013))))
    repaired = jobs.repair_stage_table(spark, root, paths)
    want = spark_rows(jobs.daily_mean(repaired.where("year(fl_date) = 2012")))
    assert_same_rows(spark_rows(jobs.stage_to_analytics(spark, root, 2012, paths)), want)
    assert spark.table(jobs.STAGE_TABLE).count() == repaired.count()
    again = jobs.repair_stage_table(spark, root, paths)
    assert_same_rows(spark_rows(again), spark_rows(repaired))
