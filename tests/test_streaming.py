import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.plans import lake, raw
from tarmac.schemas import WAREHOUSE_SCHEMA
from tarmac.sources.tables import CSV_LINES, FLIGHTS, UPDATES, read_table
from tarmac.streaming import daily, ingest, updates
from tarmac.operators import warehouse
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.test_raw import _norm_rows, brute_force


def _land(spark, df, folder, prefix, split_col, order=None):
    """Write one Parquet file per value of ``split_col`` into a landing folder."""
    values = [r[0] for r in df.select(split_col).distinct().orderBy(split_col).collect()]
    if order == "desc":
        values = values[::-1]
    for i, v in enumerate(values):
        tmp = f"{folder}/../_tmp_{prefix}_{i}"
        df.where(F.col(split_col).eqNullSafe(v)).coalesce(1).write.parquet(tmp)
        part = [p for p in os.listdir(tmp) if p.startswith("part-") and p.endswith(".parquet")][0]
        target = os.path.join(folder, f"{prefix}_{i:04d}.parquet")
        os.replace(os.path.join(tmp, part), target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
    return len(values)


def sequential_updates(root):
    """The warehouse after applying every loadable batch in ascending order."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    table = con.execute(f"SELECT * FROM read_parquet('{root}/departure_anomalies.parquet')").fetchall()
    rows = con.execute(f"SELECT * FROM read_parquet('{root}/anomaly_updates.parquet')").fetchall()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r[0], []).append(r[1:])
    for b in sorted(by_batch):
        batch = by_batch[b]
        keys = [(r[4], r[0]) for r in batch]
        if any(k[0] is None or k[1] is None for k in keys) or len(set(keys)) != len(keys):
            continue
        ks = set(keys)
        table = [r for r in table if (r[4], r[0]) not in ks] + batch
    return table


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_update_stream_equals_sequential_loads(spark, name, tmp_root):
    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    got = updates.apply_update_stream(spark, root, f"{tmp_root}/wh", f"{tmp_root}/state")
    from tests.compare import _norm, _sort_key

    want = sorted((tuple(_norm(v) for v in r) for r in sequential_updates(root)), key=_sort_key)
    assert_same_rows(spark_rows(got), want)
    skipped = updates.skipped_batches(spark, f"{tmp_root}/state").count()
    bad = [r for r in duck_rows(
        "SELECT batch_id FROM anomaly_updates GROUP BY 1 HAVING count(*) FILTER (WHERE flight_date IS NULL OR "
        "origin_airport IS NULL) > 0 OR count(*) <> count(DISTINCT (flight_date, origin_airport))", root)]
    assert skipped == len(bad)


def test_update_stream_is_independent_of_micro_batches_and_restarts(spark, sf001, tmp_root):
    land = f"{tmp_root}/landing"
    os.makedirs(land)
    upd = read_table(spark, sf001, UPDATES)
    one_go = updates.apply_update_stream(spark, sf001, f"{tmp_root}/a/wh", f"{tmp_root}/a/state")
    target, state = f"{tmp_root}/b/wh", f"{tmp_root}/b/state"
    warehouse.ensure_table(spark, target, seed=spark.read.parquet(f"{sf001}/departure_anomalies.parquet"))
    first = upd.where(F.col("batch_id") <= 8)
    _land(spark, first, land, "u1", "batch_id")
    updates.run_update_stream(spark, land, upd.schema, target, state, files_per_trigger=1)
    _land(spark, upd.where(F.col("batch_id") > 8), land, "u2", "batch_id")
    updates.run_update_stream(spark, land, upd.schema, target, state, files_per_trigger=3)
    assert_same_rows(spark_rows(warehouse.read_table(spark, target)), spark_rows(one_go))


def test_ingest_stream_equals_batch_parse(spark, sf001, tmp_root):
    got = ingest.ingest_raw_files_stream(spark, sf001, f"{tmp_root}/one")
    want = _norm_rows(brute_force(sf001)[0])
    assert_same_rows(spark_rows(got), want)

    land = f"{tmp_root}/landing"
    os.makedirs(land)
    lines = read_table(spark, sf001, CSV_LINES)
    base = f"{tmp_root}/files"
    # Land one line file per raw file, in order of arrival, in two deliveries.
    ordered = lines.withColumn("arrival", F.dense_rank().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at", "file_name")))
    n_files = ordered.select("arrival").distinct().count()
    _land(spark, ordered.where(F.col("arrival") <= n_files // 2).drop("arrival"), land, "l1", "file_name")
    ingest.run_ingest_stream(spark, land, lines.schema, base, files_per_trigger=2)
    _land(spark, ordered.where(F.col("arrival") > n_files // 2).drop("arrival"), land, "l2", "file_name")
    ingest.run_ingest_stream(spark, land, lines.schema, base, files_per_trigger=3)
    assert_same_rows(spark_rows(ingest.stage_table(spark, base)), want)


def test_daily_stream_equals_batch_means_with_late_rows(spark, sf001, tmp_root):
    sql = lake.AVG_DELAY_BY_DAY_SQL.replace(
        "avg(dep_delay) AS avg_dep_delay_time", "count(*) AS n_flights, avg(dep_delay) AS avg_dep_delay_time"
    )
    want = duck_rows(sql, sf001)
    got = daily.daily_delay_stream(spark, sf001, f"{tmp_root}/one")
    assert_same_rows(spark_rows(got), want)

    land = f"{tmp_root}/landing"
    os.makedirs(land)
    fl = read_table(spark, sf001, FLIGHTS)
    # Newer years land first, so every later file holds rows for older days.
    _land(spark, fl, land, "f", "year", order="desc")
    base = f"{tmp_root}/files"
    daily.run_daily_stream(spark, land, fl.schema, base, files_per_trigger=4)
    assert_same_rows(spark_rows(daily.daily_table(spark, base)), want)


def test_ingest_stream_from_csv_files(spark, sf001, tmp_root):
    from tests.test_raw_files import _write_files

    all_files = f"{tmp_root}/all"
    _write_files(sf001, all_files)
    landing = f"{tmp_root}/landing"
    years = sorted(os.listdir(all_files))
    base = f"{tmp_root}/state"
    # Two deliveries: the first half of the year folders, then the rest.
    os.makedirs(landing)
    for batch in (years[: len(years) // 2], years[len(years) // 2 :]):
        for folder in batch:
            os.replace(os.path.join(all_files, folder), os.path.join(landing, folder))
        ingest.run_csv_ingest_stream(spark, landing, base, files_per_trigger=3)
    want = _norm_rows(brute_force(sf001)[0])
    assert_same_rows(spark_rows(ingest.stage_table(spark, base)), want)


def test_batch_fold_of_all_updates_equals_sequential_loads(spark, sf001, tmp_root):
    from tests.compare import _norm, _sort_key

    path = f"{tmp_root}/wh"
    warehouse.ensure_table(spark, path, seed=spark.read.parquet(f"{sf001}/departure_anomalies.parquet"))
    rejected = warehouse.apply_batches(spark, path, read_table(spark, sf001, UPDATES))
    want = sorted((tuple(_norm(v) for v in r) for r in sequential_updates(sf001)), key=_sort_key)
    assert_same_rows(spark_rows(warehouse.read_table(spark, path)), want)
    assert {r.reason for r in rejected.collect()} <= {"null_key", "repeated_key"}


def test_ingest_marks_years_with_late_files_however_grouped(spark, sf001, tmp_root):
    land = f"{tmp_root}/landing"
    os.makedirs(land)
    lines = read_table(spark, sf001, CSV_LINES)
    late = {r.year for r in raw.years_to_rerun(spark, sf001).collect()}
    ingest.ingest_raw_files_stream(spark, sf001, f"{tmp_root}/one")
    assert late and {r.year for r in ingest.marked_years(spark, f"{tmp_root}/one").collect()} == late
    base = f"{tmp_root}/state"
    first = lines.where(F.col("file_name").endswith("_00.csv"))
    second = lines.where(~F.col("file_name").endswith("_00.csv"))
    _land(spark, first, land, "a", "file_name")
    ingest.run_ingest_stream(spark, land, lines.schema, base)
    _land(spark, second, land, "b", "file_name")
    ingest.run_ingest_stream(spark, land, lines.schema, base)
    assert {r.year for r in ingest.marked_years(spark, base).collect()} == late


def test_a_batch_split_over_micro_batches_is_judged_whole(spark, tmp_root):
    """Rows made up for the test: batch 2 repeats a key, batch 4 holds a null
    key, each in a part that arrives after the first part was loaded."""
    stamp = dt.datetime(2020, 1, 1)

    def row(batch, airport, day, mean):
        return (batch, airport, mean, day and day.year, day and day.month, day, 0.1, "no", stamp)

    a, b, c = dt.date(2012, 1, 1), dt.date(2012, 1, 2), dt.date(2014, 5, 5)
    schema = T.StructType([T.StructField("batch_id", T.LongType()), *WAREHOUSE_SCHEMA.fields])
    seed = [row(0, "AAA", a, 1.0), row(0, "AAA", a, 1.5), row(0, "BBB", b, 2.0)]
    parts = [
        [row(1, "AAA", a, 10.0), row(2, "BBB", b, 20.0), row(4, "CCC", c, 40.0)],
        [row(2, "BBB", b, 21.0), row(3, "DDD", a, 30.0)],
        [row(4, None, c, 41.0), row(1, "EEE", b, 11.0)],
    ]
    results = []
    for name, groups in (("whole", [sum(parts, [])]), ("split", parts), ("turned", parts[::-1])):
        target, state = f"{tmp_root}/{name}/wh", f"{tmp_root}/{name}/state"
        warehouse.ensure_table(spark, target, spark.createDataFrame(seed, schema).drop("batch_id"))
        for epoch, rows in enumerate(groups):
            updates.apply_micro_batch(spark, spark.createDataFrame(rows, schema), epoch, target, state)
        table = sorted((r.origin_airport, r.avg_dep_delay_time) for r in warehouse.read_table(spark, target).collect())
        skipped = {r.batch_id: r.reason for r in updates.skipped_batches(spark, state).collect()}
        results.append((table, skipped))
    want = [("AAA", 10.0), ("BBB", 2.0), ("DDD", 30.0), ("EEE", 11.0)]
    assert results == [(want, {2: "repeated_key", 4: "null_key"})] * 3
