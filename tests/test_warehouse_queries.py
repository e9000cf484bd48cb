import pytest

from tarmac.plans import dashboard, warehouse
from tests.compare import assert_same, assert_same_rows, duck_rows, spark_rows

CASES = [
    (warehouse.monthly_anomaly_counts, warehouse.MONTHLY_ANOMALY_COUNTS_SQL),
    (warehouse.airport_year_summary, warehouse.AIRPORT_YEAR_SUMMARY_SQL),
    (warehouse.anomaly_score_histogram, warehouse.ANOMALY_SCORE_HISTOGRAM_SQL),
    (warehouse.scored_row_counts, warehouse.SCORED_ROW_COUNTS_SQL),
    (warehouse.warehouse_quality, warehouse.WAREHOUSE_QUALITY_SQL),
    (warehouse.warehouse_latest_per_key, warehouse.WAREHOUSE_LATEST_PER_KEY_SQL),
    (warehouse.preview_scored_days, warehouse.PREVIEW_SCORED_DAYS_SQL),
    (warehouse.batch_key_checks, warehouse.BATCH_KEY_CHECKS_SQL),
    (warehouse.upsert_scored_days, warehouse.UPSERT_SCORED_DAYS_SQL),
    (warehouse.reconcile_warehouse_with_lake, warehouse.RECONCILE_WAREHOUSE_WITH_LAKE_SQL),
    (warehouse.report_series, warehouse.REPORT_SERIES_SQL),
    (warehouse.outlier_day_streaks, warehouse.OUTLIER_DAY_STREAKS_SQL),
    (warehouse.scoring_run_drift, warehouse.SCORING_RUN_DRIFT_SQL),
    (warehouse.simultaneous_outlier_days, warehouse.SIMULTANEOUS_OUTLIER_DAYS_SQL),
    (dashboard.dashboard_dataset, dashboard.DASHBOARD_DATASET_SQL),
    (dashboard.anomaly_days_dashboard, dashboard.ANOMALY_DAYS_DASHBOARD_SQL),
    (dashboard.airport_dashboard_slice, dashboard.AIRPORT_DASHBOARD_SLICE_SQL),
    (dashboard.anomaly_flight_counts, dashboard.ANOMALY_FLIGHT_COUNTS_SQL),
    (dashboard.carrier_delay_on_anomaly_days, dashboard.CARRIER_DELAY_ON_ANOMALY_DAYS_SQL),
    (dashboard.carrier_share_on_outlier_days, dashboard.CARRIER_SHARE_ON_OUTLIER_DAYS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_upsert_every_batch_matches_sql(spark, root_name):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    ids = [r[0] for r in duck_rows("SELECT DISTINCT batch_id FROM anomaly_updates", root)][:6]
    for b in ids:
        sql = warehouse.UPSERT_SCORED_DAYS_SQL.replace("(SELECT min(batch_id) FROM anomaly_updates)", str(b))
        got = warehouse.upsert_scored_days(spark, root, batch_id=b)
        assert_same_rows(spark_rows(got), duck_rows(sql, root))


def test_annual_reports_counts_and_files(spark, sf001, tmp_root):
    out = warehouse.annual_reports(spark, sf001, reports_dir=tmp_root)
    got = spark_rows(out.drop("document"))
    assert_same_rows(got, duck_rows(warehouse.ANNUAL_REPORTS_SQL, sf001))
    docs = out.select("document", "report_key").collect()
    assert all(d[0].startswith("<svg") and d[0].endswith("</svg>") for d in docs)
    assert all("flight date" in d[0] and "avg departure delay time" in d[0] for d in docs)
    for document, key in docs[:3]:
        assert [r.document for r in warehouse.read_report(spark, tmp_root, key).collect()] == [document]
    # Another year's reports join the stored ones; a rerun doubles none.
    other = warehouse.annual_reports(spark, sf001, 2013, reports_dir=tmp_root).count()
    warehouse.annual_reports(spark, sf001, 2013, reports_dir=tmp_root)
    assert other and spark.read.parquet(tmp_root).count() == len(docs) + other


def test_dashboard_view_matches_dataframe(spark, sf001):
    df = dashboard.dashboard_dataset(spark, sf001)
    view = spark.table("dw.dashboard_dataset")
    assert_same_rows(spark_rows(view), spark_rows(df))
    assert view.columns == df.columns


def test_upsert_laws(spark, sf001, tmp_root):
    from pyspark.sql import functions as F

    from tarmac.operators import warehouse as wh
    from tarmac.operators.upsert import KeyCheckError

    path = f"{tmp_root}/wh"
    start = spark.read.parquet(f"{sf001}/departure_anomalies.parquet")
    wh.ensure_table(spark, path, seed=start)
    upd = spark.read.parquet(f"{sf001}/anomaly_updates.parquet")
    report = {r.batch_id: r.loadable for r in warehouse.batch_key_checks(spark, sf001).collect()}
    good = min(b for b, ok in report.items() if ok)
    batch = upd.where(F.col("batch_id") == good).drop("batch_id")
    wh.load_batch(spark, path, batch)
    once = spark_rows(wh.read_table(spark, path))
    wh.load_batch(spark, path, batch)
    assert spark_rows(wh.read_table(spark, path)) == once
    keys = batch.select("flight_date", "origin_airport")
    other_before = spark_rows(start.join(keys, ["flight_date", "origin_airport"], "left_anti").select(*start.columns))
    after = wh.read_table(spark, path)
    other_after = spark_rows(after.join(keys, ["flight_date", "origin_airport"], "left_anti").select(*after.columns))
    assert other_after == other_before
    bad = [b for b, ok in report.items() if not ok]
    if bad:
        with pytest.raises(KeyCheckError):
            wh.load_batch(spark, path, upd.where(F.col("batch_id") == bad[0]).drop("batch_id"))
        assert spark_rows(wh.read_table(spark, path)) == once
