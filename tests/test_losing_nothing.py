"""Cases in which an interrupted or repeated load must not lose or keep rows."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql.types import LongType

from tarmac.operators import partitions, warehouse
from tarmac.plans import jobs, raw
from tarmac.plans.warehouse import warehouse_latest_per_key
from tarmac.schemas import DAILY_SCHEMA, STANDARD_HEADER, WAREHOUSE_SCHEMA
from tarmac.sources.raw_files import number_lines, text_columns

LINES = "file_name string, line_number long, line string, year int, received_at timestamp"


def test_lines_are_numbered_alike_under_any_split(spark, tmp_path):
    folder = tmp_path / "year=2012"
    os.makedirs(folder)
    (folder / "a.csv").write_text("".join(f"line {n}\n" for n in range(1, 3_001)))
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "4000")
        text = spark.read.text(str(tmp_path)).select(*text_columns())
        numbered = number_lines(text)
        spark.conf.set(size, "900")
        assert {r.line_number: r.line for r in numbered.collect()} == {n: f"line {n}" for n in range(1, 3_001)}
    finally:
        spark.conf.set(size, before)


def test_a_clean_rerun_clears_old_quarantine_rows(spark, tmp_path):
    paths = jobs.LakePaths.under(str(tmp_path))
    header = ("f", 1, STANDARD_HEADER, 2012, dt.datetime(2013, 1, 1))
    good = ("f", 2, "2012-01-01" + "," * STANDARD_HEADER.count(","), 2012, dt.datetime(2013, 1, 1))
    short = ("f", 3, "2012-01-02,XX", 2012, dt.datetime(2013, 1, 1))
    for rows, rejected in (([header, good, short], 1), ([header, good], 0)):
        jobs.load_raw_lines(spark, spark.createDataFrame(rows, LINES), paths)
        found = spark.read.schema("line string, year int").parquet(paths.quarantine)
        assert found.count() == rejected
        assert jobs.read_stage(spark, paths).count() == 1


def test_an_interrupted_creation_is_done_again(spark, tmp_path):
    path = str(tmp_path / "table")
    os.makedirs(f"{path}/_temporary/0")
    day = dt.date(2012, 3, 4)
    row = ("AAA", 1.5, 2012, 3, day, -0.1, "yes", dt.datetime(2020, 1, 1))
    warehouse.ensure_table(spark, path, spark.createDataFrame([row], WAREHOUSE_SCHEMA))
    assert [tuple(r) for r in warehouse.read_table(spark, path).collect()] == [row]


def test_an_interrupted_upsert_is_completed_by_the_next_one(spark, tmp_path, monkeypatch):
    path, stamp = str(tmp_path / "table"), dt.datetime(2020, 1, 1)
    rows = [(code, 1.0, 2012, 3, dt.date(2012, 3, 4), 0.1, "no", stamp) for code in ("AAA", "BBB", "CCC")]
    frame = lambda *chosen: spark.createDataFrame(list(chosen), WAREHOUSE_SCHEMA)
    warehouse.ensure_table(spark, path, frame(*rows[:2]))

    def stop_after_removal(*_):
        partitions.clear_partition(warehouse.read_stored(spark, path), path, warehouse.PARTITION, 2012)
        raise RuntimeError("stopped half-way")

    with monkeypatch.context() as patch:
        patch.setattr(partitions, "write_partitions", stop_after_removal)
        with pytest.raises(RuntimeError):
            warehouse.load_batch(spark, path, frame(rows[2]))
    assert warehouse.read_table(spark, path).count() == 0
    warehouse.load_batch(spark, path, frame(rows[2]))
    assert sorted(r.origin_airport for r in warehouse.read_table(spark, path).collect()) == ["AAA", "BBB", "CCC"]


def test_a_rerun_removes_days_that_are_gone(spark, tmp_path):
    paths = jobs.LakePaths.under(str(tmp_path))
    days = [(2012, 3, dt.date(2012, 3, d), "AAA", 1.0) for d in (4, 5)] + [(2013, 1, dt.date(2013, 1, 1), "AAA", 1.0)]
    jobs.write_daily(spark, spark.createDataFrame(days, DAILY_SCHEMA), paths, register=False)
    jobs.write_daily(spark, spark.createDataFrame(days[:1], DAILY_SCHEMA), paths, register=False, years=[2012])
    assert sorted(r.flight_date for r in jobs.read_daily_table(spark, paths.analytics).collect()) == [days[0][2], days[2][2]]


def test_a_repair_keeps_the_latest_row_in_the_same_table(spark, tmp_path):
    path, day = str(tmp_path / "table"), dt.date(2012, 3, 4)
    row = lambda mean, run: ("AAA", mean, 2012, 3, day, 0.1, "no", dt.datetime(2020, 1, run))
    warehouse.ensure_table(spark, path, spark.createDataFrame([row(1.0, 1), row(2.0, 2), row(2.0, 2)], WAREHOUSE_SCHEMA))
    for _ in range(2):
        warehouse_latest_per_key(spark, "unused", path)
        assert [tuple(r) for r in warehouse.read_table(spark, path).collect()] == [row(2.0, 2)]
