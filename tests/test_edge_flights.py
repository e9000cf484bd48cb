"""A hand-made raw file with the awkward rows a flight feed delivers, end to end."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tarmac.plans import dashboard, jobs, lake, scoring
from tarmac.schemas import WAREHOUSE_COLUMNS

# Invented flights: duplicates, an early departure, a cancelled flight that
# kept a delay, missing delay, missing cancel flag, a cancelled day, a year's
# last day, and rows without origin, without date or with a bad date.
LINES = [
    "FL_DATE,OP_CARRIER,OP_CARRIER_FL_NUM,ORIGIN,DEST,CRS_DEP_TIME,DEP_TIME,DEP_DELAY,CANCELLED,CANCELLATION_CODE,EXTRA,Unnamed: 27",
    "2009-01-01,XA,1,AAA,BBB,900,910.0,10.0,0.0,,late,",
    "2009-01-01,XA,1,AAA,BBB,900,910.0,10.0,0.0,,late,",
    "2009-01-01,XA,2,AAA,BBB,1000.0,955.0,-5.0,0.0,,early,",
    "2009-01-01,XB,3,AAA,CCC,1100,1230.0,90.0,1.0,B,cancelled with a delay,",
    "2009-01-01,XB,4,AAA,CCC,1200,,,0.0,,no delay,",
    "2009-01-01,XB,5,AAA,CCC,1300,1330.0,30.0,,,no flag,",
    "2009-01-02,XA,6,AAA,BBB,900,,,1.0,A,whole day cancelled,",
    "2009-12-31,XA,7,BBB,AAA,900,900.0,0.0,0.0,,on time,",
    "2009-01-01,XA,8,,AAA,900,907.0,7.0,0.0,,no origin,",
    ",XA,9,AAA,BBB,900,907.0,7.0,0.0,,no date,",
    "not-a-date,XA,10,AAA,BBB,900,907.0,7.0,0.0,,bad date,",
]
ARRIVAL = dt.datetime(2010, 1, 5, tzinfo=dt.timezone.utc)


def _write_lines(spark, root):
    rows = [("year=2009/flights.csv", i + 1, line, 2009, ARRIVAL) for i, line in enumerate(LINES)]
    df = spark.createDataFrame(rows, "file_name string, line_number bigint, line string, year int, received_at timestamp")
    df.write.parquet(os.path.join(root, "flight_csv_lines.parquet"))


def test_edge_flights_end_to_end(spark, tmp_root):
    root = os.path.join(tmp_root, "tables")
    _write_lines(spark, root)
    paths = jobs.LakePaths.under(os.path.join(tmp_root, "lake"))

    stage = jobs.raw_to_stage(spark, root, 2009, paths)
    rows = {r.op_carrier_fl_num: r for r in stage.collect()}
    assert stage.count() == 11
    assert rows[2].crs_dep_time == 1000
    assert rows[10].fl_date is None and rows[9].fl_date is None
    assert "extra" not in stage.columns and "unnamed: 27" not in stage.columns

    stage.write.parquet(os.path.join(root, "flights.parquet"))
    daily = sorted(tuple(r) for r in lake.avg_delay_by_day(spark, root).collect())
    assert daily == [
        (2009, 1, dt.date(2009, 1, 1), "AAA", 5.0),
        (2009, 12, dt.date(2009, 12, 31), "BBB", 0.0),
    ]

    run = dt.datetime(2011, 1, 1, tzinfo=dt.timezone.utc)
    scored = scoring.score_airport_years(spark, root).withColumn("date_time_dag_run", F.lit(run).cast("timestamp"))
    extra = spark.createDataFrame(
        [("ZZZ", 1.0, 2009, 3, dt.date(2009, 3, 1), None, "no", run)],
        "origin_airport string, avg_dep_delay_time double, flight_year int, flight_month int, "
        "flight_date date, score double, outlier string, date_time_dag_run timestamp",
    )
    scored.select(*WAREHOUSE_COLUMNS).unionByName(extra).write.parquet(os.path.join(root, "departure_anomalies.parquet"))
    board = dashboard.dashboard_rows(
        spark.read.parquet(os.path.join(root, "departure_anomalies.parquet")),
        spark.read.parquet(os.path.join(root, "flights.parquet")),
    ).collect()
    by_airport = {}
    for r in board:
        by_airport.setdefault(r.origin_airport_code, []).append(r)
    assert len(by_airport["AAA"]) == 6
    assert len(by_airport["BBB"]) == 1
    assert 6 not in {r.flight_number for r in board}
    assert len(by_airport["ZZZ"]) == 1 and by_airport["ZZZ"][0].airline_identifier is None
    one_row_groups = [r for r in scored.collect()]
    assert all(r.score is None and r.outlier == "no" for r in one_row_groups)
