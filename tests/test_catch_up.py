import datetime as dt

import pytest

from tarmac.operators import warehouse
from tarmac.plans import jobs
from tests.compare import spark_rows


def _at(year):
    return dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)


def _tables(spark, paths):
    reports = spark.read.parquet(paths.reports).select("report_key", "document")
    tables = [jobs.read_stage(spark, paths), jobs.read_daily_table(spark, paths.analytics), reports]
    return [spark_rows(t) for t in [*tables, warehouse.read_table(spark, paths.warehouse)]]


def test_a_chain_stopped_after_any_step_ends_like_a_clean_one(spark, sf0001, tmp_root, monkeypatch):
    clean, broken = jobs.LakePaths.under(f"{tmp_root}/clean"), jobs.LakePaths.under(f"{tmp_root}/broken")
    runs = jobs.catch_up_yearly_runs(spark, sf0001, _at(2011), paths=clean)
    want = spark_rows(runs)
    assert [r[0] for r in want] == [dt.date(2009, 1, 1), dt.date(2010, 1, 1)]

    # Each attempt stops after one more step of a run.
    steps = [(jobs, "write_daily_year"), (jobs, "score_and_load"), (warehouse, "load_batch"), (jobs, "annual_reports_of"), (jobs, "read_stage")]
    for place, step in steps:
        real, calls = getattr(place, step), []

        def stopping(*args, **options):
            calls.append(step)
            if step == "read_stage" and len(calls) == 1:
                return real(*args, **options)
            raise RuntimeError("stopped")

        with monkeypatch.context() as stop:
            stop.setattr(place, step, stopping)
            with pytest.raises(RuntimeError):
                jobs.catch_up_yearly_runs(spark, sf0001, _at(2011), paths=broken)
        assert jobs.finished_runs(spark, broken).count() == 0
    assert spark_rows(jobs.catch_up_yearly_runs(spark, sf0001, _at(2011), paths=broken)) == want
    assert _tables(spark, broken) == _tables(spark, clean)

    assert jobs.catch_up_yearly_runs(spark, sf0001, _at(2011), paths=broken).count() == 0
    later = jobs.catch_up_yearly_runs(spark, sf0001, _at(2013), [dt.date(2011, 1, 1)], broken).collect()
    assert [r.flight_year for r in later] == [2012]


def test_a_year_without_raw_lines_leaves_the_warehouse_unchanged(spark, sf0001, tmp_root):
    for name, keep in (("flight_csv_lines", "year <> 2009"), ("departure_anomalies", "true")):
        spark.read.parquet(f"{sf0001}/{name}.parquet").where(keep).write.parquet(f"{tmp_root}/{name}.parquet")
    paths = jobs.LakePaths.under(f"{tmp_root}/lake")
    entry = jobs.catch_up_yearly_runs(spark, tmp_root, _at(2010), paths=paths).first()
    before = jobs.anomalies(spark, sf0001)
    assert entry[1:] == (2009, 0, 0, 0, before.count())
    assert spark_rows(warehouse.read_table(spark, paths.warehouse)) == spark_rows(before)
