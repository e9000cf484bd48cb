"""Physical plans: pushdown, pruning, exchanges and join strategies."""

import re

from pyspark import TaskContext
from pyspark.sql import functions as F

from tarmac.operators import partitions
from tarmac.operators.aggregates import year_daily_mean
from tarmac.plans import dashboard, jobs, lake, scoring, warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_daily_mean_pushes_filters_and_prunes_columns(spark, sf001):
    text = _formatted(lake.avg_delay_by_day(spark, sf001))
    assert "EqualTo(cancelled,0.0)" in text
    for col in ("fl_date", "origin", "dep_delay"):
        assert f"IsNotNull({col})" in text
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["cancelled", "dep_delay", "fl_date", "origin"]
    assert len(re.findall(r"\(\d+\) Exchange\n", text)) == 1
    assert "hashpartitioning(fl_date" in text
    assert "HashAggregate" in text and "partial_avg" in text


def test_year_filter_prunes_stage_partitions(spark, sf001, tmp_root):
    paths = jobs.LakePaths.under(tmp_root)
    jobs.raw_to_stage(spark, sf001, 2011, paths)
    jobs.raw_to_stage(spark, sf001, 2012, paths)
    text = _formatted(year_daily_mean(jobs.read_stage(spark, paths), 2012))
    assert re.search(r"PartitionFilters: \[[^\]]*year#\d+ = 2012", text)
    catalog_text = _formatted(spark.table(jobs.STAGE_TABLE).where("year = 2011"))
    assert "PartitionFilters" in catalog_text


def test_dashboard_streams_flights_through_a_broadcast(spark, sf001):
    plan = _plan(dashboard.dashboard_rows(jobs.anomalies(spark, sf001), jobs.flights(spark, sf001)))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_dashboard_view_streams_flights_past_the_scored_days(spark, sf001):
    dashboard.dashboard_dataset(spark, sf001)
    plan = _plan(spark.table(dashboard.DASHBOARD_VIEW))
    assert re.search("ShuffledHashJoin .* Inner, BuildLeft", plan)
    assert re.search("ShuffledHashJoin .* LeftSemi, BuildRight", plan)


def test_partitions_are_written_side_by_side(spark, tmp_root):
    setting = lambda _: TaskContext.get().getLocalProperty(partitions.OPEN_FILES_SETTING)
    rows = spark.range(9).select(F.udf(setting)("id").alias("setting"), (F.col("id") % 3).alias("year"))
    partitions.write_partitions(rows, f"{tmp_root}/years", ["year"])
    written = spark.read.parquet(f"{tmp_root}/years")
    assert sorted(map(tuple, written.collect())) == [(str(partitions.OPEN_FILES), y) for y in (0, 0, 0, 1, 1, 1, 2, 2, 2)]
    assert spark.conf.get(partitions.OPEN_FILES_SETTING, None) is None


def test_slice_filter_reaches_the_flights_scan(spark, sf001):
    text = _formatted(dashboard.airport_dashboard_slice(spark, sf001, "ABC", 2012))
    assert "EqualTo(origin,ABC)" in text


def test_default_slice_reads_one_airport_and_its_scored_days(spark, sf001):
    text = _formatted(dashboard.airport_dashboard_slice(spark, sf001))
    scans = [line for line in text.splitlines() if "PushedFilters" in line and "origin," in line]
    assert len(scans) == 2
    for scan in scans:
        assert "EqualTo(origin," in scan
        assert "GreaterThanOrEqual(fl_date,2012-" in scan and "LessThanOrEqual(fl_date,2012-" in scan


def test_forest_stage_keeps_many_tasks(spark, sf001):
    df = scoring.score_airport_years(spark, sf001)
    plan = _plan(df)
    assert "SinglePartition" not in plan
    assert "FlatMapGroupsInPandas" in plan
    assert df.rdd.getNumPartitions() >= 8


def test_top_k_limits_before_the_shuffle(spark, sf001):
    text = _formatted(lake.top_delayed_airport_days(spark, sf001))
    assert "WindowGroupLimit" in text


def test_carrier_shares_count_flights_before_the_shuffle(spark, sf001):
    text = _formatted(dashboard.carrier_share_on_outlier_days(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    flight_scans = [s for s in schemas if "op_carrier" in s]
    assert len(flight_scans) == 1
    assert sorted(f.split(":")[0] for f in flight_scans[0].split(",")) == ["fl_date", "op_carrier", "origin"]
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "partial_sum" in text


def test_run_drift_uses_partial_aggregates_and_no_window(spark, sf001):
    text = _formatted(warehouse.scoring_run_drift(spark, sf001))
    assert "Window" not in text
    assert "partial_max" in text and "partial_count" in text
    assert "IsNotNull(date_time_dag_run)" in text
