"""Raw CSV files on disk read back as the same lines, numbered exactly."""

import datetime as dt
import os
from collections import defaultdict

import duckdb

from tarmac.plans import jobs
from tarmac.sources import catalog
from tarmac.sources.raw_files import raw_text, read_raw_lines
from tests.compare import assert_same_rows, spark_rows


def _write_files(root, folder):
    path = os.path.join(root, "flight_csv_lines.parquet")
    rows = duckdb.sql(
        f"SELECT file_name, line_number, line, received_at FROM read_parquet('{path}') ORDER BY 1, 2"
    ).fetchall()
    files = defaultdict(list)
    arrival = {}
    for name, n, line, received in rows:
        files[name].append(line)
        arrival[name] = received
    for name, lines in files.items():
        target = os.path.join(folder, name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        stamp = arrival[name].timestamp()
        os.utime(target, (stamp, stamp))
    return rows


def test_files_read_back_as_the_line_table(spark, sf001, tmp_root):
    raw = os.path.join(tmp_root, "raw")
    rows = _write_files(sf001, raw)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = read_raw_lines(spark, raw)
        assert got.rdd.getNumPartitions() > len({r[0] for r in rows})
        got_rows = spark_rows(got.select("file_name", "line_number", "line"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    # The text reader drops a byte-order mark at the start of a file.
    want = sorted(
        ((r[0], r[1], r[2].lstrip("\ufeff") if r[1] == 1 else r[2]) for r in rows),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )
    assert_same_rows(got_rows, want)
    arrivals = {r.file_name: r.received_at for r in got.select("file_name", "received_at").distinct().collect()}
    for name, n, line, received in rows[:50]:
        assert abs(arrivals[name].replace(tzinfo=None) - received.astimezone(dt.timezone.utc).replace(tzinfo=None)) < dt.timedelta(seconds=1)


def test_raw_to_stage_from_files_equals_from_table(spark, sf001, tmp_root):
    raw = os.path.join(tmp_root, "raw")
    _write_files(sf001, raw)
    from_files = jobs.raw_to_stage(spark, sf001, 2014, jobs.LakePaths.under(f"{tmp_root}/a"), raw_files=raw)
    from_table = jobs.raw_to_stage(spark, sf001, 2014, jobs.LakePaths.under(f"{tmp_root}/b"))
    assert_same_rows(spark_rows(from_files), spark_rows(from_table))


def test_register_csv_table(spark, tmp_root):
    folder = os.path.join(tmp_root, "csv")
    for year, rows in ((2009, ["A,B", "1,x", "2,y"]), (2010, ["A,B", "3.5,z"])):
        os.makedirs(os.path.join(folder, f"year={year}"))
        with open(os.path.join(folder, f"year={year}", "part.csv"), "w") as fh:
            fh.write("\n".join(rows) + "\n")
    catalog.register_csv_table(spark, "default.small_csv", folder)
    table = spark.table("default.small_csv")
    assert sorted(r.year for r in table.collect()) == [2009, 2009, 2010]
    assert dict((f.name, f.dataType.simpleString()) for f in table.schema.fields)["A"] == "double"


def test_year_filter_reads_only_that_folder(spark, sf001, tmp_root):
    raw = os.path.join(tmp_root, "raw")
    _write_files(sf001, raw)
    lines = read_raw_lines(spark, raw, years=[2012])
    assert {r.year for r in lines.select("year").distinct().collect()} == {2012}
    # Lines are stored once to be numbered; the files are read before that.
    plan = raw_text(spark, raw, years=[2012])._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert filters and all("2012" in line for line in filters)


def test_late_years_from_file_listing(spark, sf001, tmp_root):
    from tarmac.plans import raw

    folder = os.path.join(tmp_root, "raw")
    _write_files(sf001, folder)
    when = dt.datetime(2015, 6, 1, tzinfo=dt.timezone.utc)
    from_files = spark_rows(raw.years_to_rerun_files(spark, folder, when))
    from_table = spark_rows(raw.years_to_rerun(spark, sf001, when))
    assert [r[:3] for r in from_files] == [r[:3] for r in from_table]

    refreshed_files = jobs.refresh_late_years(spark, sf001, when, jobs.LakePaths.under(f"{tmp_root}/a"), raw_files=folder)
    refreshed_table = jobs.refresh_late_years(spark, sf001, when, jobs.LakePaths.under(f"{tmp_root}/b"))
    assert_same_rows(spark_rows(refreshed_files), spark_rows(refreshed_table))
    later = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    assert raw.years_to_rerun_files(spark, folder, later).count() == 0
