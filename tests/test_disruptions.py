import os

import pytest

from tarmac.operators import warehouse
from tarmac.plans import dashboard, disruptions, jobs
from tests.compare import assert_same, assert_same_rows, spark_rows

CASES = [
    (disruptions.missed_connections, disruptions.MISSED_CONNECTIONS_SQL),
    (disruptions.explain_outlier_days, disruptions.EXPLAIN_OUTLIER_DAYS_SQL),
    (jobs.repair_stage_table, jobs.REPAIR_STAGE_TABLE_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, query, sql, tables):
    root = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert_same(query(spark, root), sql, root)


def test_the_dashboard_shows_what_a_run_has_loaded(spark, sf0001, tmp_path):
    paths = jobs.LakePaths.under(str(tmp_path))
    shown = spark_rows(dashboard.load_year_into_dashboard(spark, sf0001, 2012, paths=paths))
    loaded = jobs.raw_to_stage(spark, sf0001, 2012)
    stage = jobs.flights(spark, sf0001).where("year <> 2012").select(loaded.columns).union(loaded)
    want = dashboard.dashboard_rows(warehouse.read_table(spark, paths.warehouse), stage)
    assert_same_rows(shown, spark_rows(want))

    # Another year into the same lake: the view defined before shows it, too.
    dashboard.load_year_into_dashboard(spark, sf0001, 2012, paths=paths)
    jobs.run_year(spark, sf0001, 2013, paths=paths)
    want = dashboard.dashboard_rows(warehouse.read_table(spark, paths.warehouse), jobs.read_stage(spark, paths))
    assert_same_rows(spark_rows(spark.table(dashboard.DASHBOARD_VIEW)), spark_rows(want))
