import datetime as dt
import glob
from functools import reduce
import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators import warehouse
from tarmac.operators.aggregates import year_daily_mean
from tarmac.plans import jobs
from tarmac.schemas import DAILY_SCHEMA, WAREHOUSE_COLUMNS
from tests.compare import assert_same, assert_same_rows, duck_rows, spark_rows

RUN = dt.datetime(2021, 6, 1, 12, 0, tzinfo=dt.timezone.utc)


def _data_files(folder):
    return [p for p in glob.glob(f"{folder}/*") if not os.path.basename(p).startswith((".", "_"))]


def test_stage_to_analytics_writes_one_file_per_day(spark, sf001, tmp_root):
    paths = jobs.LakePaths.under(tmp_root)
    out = jobs.stage_to_analytics(spark, sf001, jobs.DEFAULT_YEAR, paths)
    assert_same(out, jobs.STAGE_TO_ANALYTICS_SQL, sf001)
    days = glob.glob(f"{paths.analytics}/flight_year=*/flight_month=*/flight_date=*")
    assert len(days) == out.select("flight_date").distinct().count()
    assert all(len(_data_files(d)) == 1 for d in days)
    assert {p.split("=")[1] for p in glob.glob(f"{paths.analytics}/flight_year=*")} == {str(jobs.DEFAULT_YEAR)}
    registered = spark.table(jobs.ANALYTICS_TABLE).where(F.col("flight_year") == jobs.DEFAULT_YEAR)
    assert registered.count() == out.count()


def test_read_and_discover_and_compact(spark, sf001):
    assert_same(jobs.read_analytics_year(spark, sf001), jobs.READ_ANALYTICS_YEAR_SQL, sf001)
    assert_same(jobs.discover_partitions(spark, sf001), jobs.DISCOVER_PARTITIONS_SQL, sf001)
    compacted = jobs.compact_analytics_partitions(spark, sf001)
    assert_same(compacted, jobs.COMPACT_ANALYTICS_PARTITIONS_SQL, sf001)
    folder = compacted.inputFiles()[0].split("/flight_year=")[0].replace("file://", "").replace("file:", "")
    days = glob.glob(f"{folder}/flight_year=*/flight_month=*/flight_date=*")
    assert days and all(len(_data_files(d)) == 1 for d in days)


def test_missing_year_folder_reads_empty(spark, tmp_root):
    paths = jobs.LakePaths.under(tmp_root)
    assert jobs.read_daily_year(spark, paths, 1999).count() == 0


def test_resume_after_partial_write_equals_clean_run(spark, sf001, tmp_root):
    paths = jobs.LakePaths.under(tmp_root)
    jobs.analytics_backfill(spark, sf001, 2012, 2013, paths)
    # An attempt at 2014 that stopped after writing only January.
    part = year_daily_mean(jobs.flights(spark, sf001), 2014).where(F.col("flight_month") == 1)
    jobs.write_daily(spark, part, paths, register=False)
    resumed = jobs.resume_analytics_backfill(spark, sf001, 2012, 2015, paths)
    sql = jobs.RESUME_ANALYTICS_BACKFILL_SQL.replace(
        f"BETWEEN {jobs.FIRST_YEAR} AND {jobs.LAST_YEAR}", "BETWEEN 2012 AND 2015"
    )
    assert_same(resumed, sql, sf001)
    again = jobs.resume_analytics_backfill(spark, sf001, 2012, 2015, paths)
    assert again.count() == resumed.count()


def _upserted(table, scored):
    kept = table.join(scored, ["flight_date", "origin_airport"], "left_anti")
    return kept.select(*WAREHOUSE_COLUMNS).union(scored.select(*WAREHOUSE_COLUMNS))


def test_detect_anomalies_upserts_and_reports(spark, sf001, tmp_root):
    paths = jobs.LakePaths.under(tmp_root)
    year = 2013
    scored = jobs.detect_anomalies(spark, sf001, year, RUN, paths)
    daily = duck_rows(jobs.STAGE_TO_ANALYTICS_SQL.replace(str(jobs.DEFAULT_YEAR), str(year)), sf001)
    assert scored.count() == len(daily)
    assert scored.columns == WAREHOUSE_COLUMNS
    rows = scored.collect()
    assert all(r.date_time_dag_run.replace(tzinfo=dt.timezone.utc) == RUN for r in rows)
    table = warehouse.read_table(spark, paths.warehouse)
    want = spark_rows(_upserted(jobs.anomalies(spark, sf001), scored))
    assert_same_rows(spark_rows(table), want)
    airports = {r.origin_airport for r in rows}
    stored = [r.report_key for r in spark.read.parquet(paths.reports).where(F.col("flight_year") == year).collect()]
    assert sorted(k.split("/")[2] for k in stored) == sorted(airports)
    again = jobs.detect_anomalies(spark, sf001, year, RUN, paths)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    assert_same_rows(spark_rows(warehouse.read_table(spark, paths.warehouse)), want)


def test_backfill_equals_yearly_runs(spark, sf001, tmp_root):
    one = jobs.LakePaths.under(f"{tmp_root}/one")
    yearly = jobs.LakePaths.under(f"{tmp_root}/yearly")
    together = jobs.backfill_years(spark, sf001, 2010, 2011, RUN, one)
    for y in (2010, 2011):
        jobs.detect_anomalies(spark, sf001, y, RUN, yearly)
    apart = warehouse.read_table(spark, yearly.warehouse)
    assert_same_rows(spark_rows(together), spark_rows(apart))


def test_run_year_from_raw_lines(spark, sf001, tmp_root):
    paths = jobs.LakePaths.under(tmp_root)
    table = jobs.run_year(spark, sf001, 2016, RUN, paths)
    staged = spark.read.parquet(paths.stage)
    scored = table.where(F.col("date_time_dag_run") == F.lit(RUN))
    daily = year_daily_mean(staged, 2016)
    assert_same_rows(spark_rows(scored.select(*daily.columns)), spark_rows(daily))
    assert_same_rows(spark_rows(table), spark_rows(_upserted(jobs.anomalies(spark, sf001), scored)))


def test_refresh_late_years_rebuilds_only_late_years(spark, sf001, tmp_root):
    paths = jobs.LakePaths.under(tmp_root)
    out = jobs.refresh_late_years(spark, sf001, dt.datetime(2015, 6, 1, tzinfo=dt.timezone.utc), paths)
    late = {r[0] for r in duck_rows(
        "SELECT DISTINCT year FROM flight_csv_lines WHERE received_at > TIMESTAMPTZ '2015-06-01 00:00:00+00'", sf001
    )}
    assert {r[0] for r in out.select("flight_year").distinct().collect()} == late
    years = {int(p.split("=")[1]) for p in glob.glob(f"{paths.stage}/year=*")}
    assert years == late
    expected = []
    for y in late:
        check = jobs.LakePaths.under(f"{tmp_root}/check{y}")
        staged = jobs.raw_to_stage(spark, sf001, y, check)
        expected.append(year_daily_mean(staged.withColumn("year", F.lit(y)), y).select(*out.columns))
    assert_same_rows(spark_rows(out), spark_rows(reduce(DataFrame.union, expected)))
    none = jobs.refresh_late_years(spark, sf001, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc),
                                   jobs.LakePaths.under(f"{tmp_root}/none"))
    assert none.count() == 0


def test_compaction_merges_many_files_per_day(spark, sf001, tmp_root):
    from tarmac.operators.aggregates import daily_mean
    from tarmac.operators.partitions import write_partitions
    from tarmac.schemas import DAILY_PARTITIONS

    folder = f"{tmp_root}/daily"
    rows = daily_mean(jobs.flights(spark, sf001)).where(F.col("flight_year") == 2013)
    # Two passes with a random spread leave several files in most day folders.
    write_partitions(rows.where(F.col("flight_month") <= 6).repartition(6), folder, DAILY_PARTITIONS)
    write_partitions(rows.where(F.col("flight_month") > 6).repartition(6), folder, DAILY_PARTITIONS)
    before = glob.glob(f"{folder}/flight_year=*/flight_month=*/flight_date=*")
    assert any(len(_data_files(d)) > 1 for d in before)
    target = jobs.compact_table(spark, folder)
    after = glob.glob(f"{target}/flight_year=*/flight_month=*/flight_date=*")
    assert len(after) == len(before) and all(len(_data_files(d)) == 1 for d in after)
    assert_same_rows(spark_rows(jobs.read_daily_table(spark, target)), spark_rows(rows))


def test_jobs_after_a_compaction_keep_the_compacted_table(spark, sf001, tmp_root):
    paths = jobs.LakePaths.under(tmp_root)
    first = spark_rows(jobs.stage_to_analytics(spark, sf001, 2013, paths))
    target = jobs.compact_table(spark, paths.analytics)
    # An interrupted compaction leaves a folder that is not marked as finished.
    os.makedirs(f"{paths.analytics}-v2/flight_year=2013")
    second = spark_rows(jobs.stage_to_analytics(spark, sf001, 2014, paths))
    assert os.path.isdir(f"{target}/flight_year=2014")
    assert not os.path.exists(f"{paths.analytics}/flight_year=2014")
    expected = first + second
    assert_same_rows(spark_rows(jobs.read_daily_table(spark, paths.analytics)), expected)
    assert_same_rows(spark_rows(spark.table(jobs.ANALYTICS_TABLE).select(*DAILY_SCHEMA.names)), expected)
