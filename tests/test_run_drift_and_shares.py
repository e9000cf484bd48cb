"""Hand-made warehouse rows, batches and flights for run drift and carrier shares."""

import datetime as dt
import math
import os

from tarmac.plans import dashboard, warehouse

WAREHOUSE_SCHEMA = (
    "origin_airport string, avg_dep_delay_time double, flight_year int, flight_month int, "
    "flight_date date, score double, outlier string, date_time_dag_run timestamp"
)
R1 = dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc)
R2 = dt.datetime(2011, 1, 1, tzinfo=dt.timezone.utc)
R3 = dt.datetime(2012, 1, 1, tzinfo=dt.timezone.utc)
D1 = dt.date(2009, 1, 1)
D2 = dt.date(2009, 1, 2)
D3 = dt.date(2009, 1, 3)


def _row(airport, day, mean, score, outlier, run):
    return (airport, mean, day.year if day else None, day.month if day else None, day, score, outlier, run)


def _write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))


def _utc(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v


def _naive(run):
    return run.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_run_drift_compares_the_last_two_distinct_runs(spark, tmp_root):
    # Invented scoring history: an exact copy, a batch sent twice, a key with
    # three runs, a run whose copies disagree, a row without run time, a row
    # without airport, and a label that was missing in the earlier run.
    current = [
        _row("AAA", D1, 10.0, 0.1, "no", R1),
        _row("AAA", D1, 10.0, 0.1, "no", R1),
        _row("AAA", D2, 4.0, 0.2, "no", R1),
        _row("BBB", D1, 3.0, 0.2, "no", R2),
        _row("BBB", D1, 9.0, -0.3, "yes", R2),
        _row("BBB", D2, 3.0, 0.2, "no", None),
        _row("CCC", D1, 5.0, 0.3, "no", R1),
        _row("CCC", D1, 7.0, -0.1, "yes", R1),
        _row("DDD", D1, 2.0, 0.4, None, R1),
    ]
    batches = [
        (1, *_row("AAA", D1, 30.0, -0.2, "yes", R2)),
        (2, *_row("AAA", D1, 30.0, -0.2, "yes", R2)),
        (1, *_row("AAA", D2, 6.0, 0.1, "no", R2)),
        (3, *_row("AAA", D2, 50.0, -0.4, "yes", R3)),
        (1, *_row("BBB", D2, 3.0, 0.1, "no", R2)),
        (1, *_row(None, D2, 3.0, 0.1, "no", R2)),
        (1, *_row("CCC", D1, 7.0, -0.1, "yes", R2)),
        (1, *_row("DDD", D1, 2.0, 0.4, "no", R2)),
    ]
    root = os.path.join(tmp_root, "tables")
    _write(spark, root, "departure_anomalies", current, WAREHOUSE_SCHEMA)
    _write(spark, root, "anomaly_updates", batches, "batch_id bigint, " + WAREHOUSE_SCHEMA)

    got = {(r.origin_airport, r.flight_date): r for r in warehouse.scoring_run_drift(spark, root).collect()}
    assert sorted(got) == [("AAA", D1), ("AAA", D2), ("CCC", D1), ("DDD", D1)]

    a1 = got[("AAA", D1)]
    assert a1.runs == 2
    assert (_utc(a1.previous_run), _utc(a1.latest_run)) == (_naive(R1), _naive(R2))
    assert (a1.previous_score, a1.latest_score) == (0.1, -0.2)
    assert math.isclose(a1.score_change, -0.3)
    assert (a1.previous_outlier, a1.latest_outlier, a1.label_changed) == ("no", "yes", True)
    assert a1.delay_change == 20.0

    a2 = got[("AAA", D2)]
    assert a2.runs == 3
    assert (_utc(a2.previous_run), _utc(a2.latest_run)) == (_naive(R2), _naive(R3))
    assert a2.delay_change == 44.0 and a2.label_changed is True

    c1 = got[("CCC", D1)]
    assert (c1.previous_score, c1.score_change, c1.label_changed) == (-0.1, 0.0, False)

    d1 = got[("DDD", D1)]
    assert (d1.previous_outlier, d1.latest_outlier, d1.label_changed) == (None, "no", True)


def test_carrier_shares_count_each_labelled_day_once(spark, tmp_root):
    # Invented airport-days: a key repeated with an older opposite label, an
    # unlabelled day, and an airport that had no normal day.
    days = [
        _row("AAA", D1, 40.0, -0.2, "yes", R2),
        _row("AAA", D1, 40.0, 0.1, "no", R1),
        _row("AAA", D2, 5.0, 0.2, "no", R1),
        _row("AAA", D3, 5.0, 0.2, None, R1),
        _row("BBB", D1, 50.0, -0.3, "yes", R1),
    ]
    flights = (
        [("AAA", D1, "XA")] * 2
        + [("AAA", D1, "XB"), ("AAA", D1, None)]
        + [("AAA", D2, "XA")]
        + [("AAA", D2, "XB")] * 3
        + [("AAA", D3, "XA")] * 5
        + [("BBB", D1, "XA")] * 2
        + [("CCC", D1, "XA")]
    )
    root = os.path.join(tmp_root, "tables")
    _write(spark, root, "departure_anomalies", days, WAREHOUSE_SCHEMA)
    _write(spark, root, "flights", flights, "origin string, fl_date date, op_carrier string")

    got = sorted(tuple(r) for r in dashboard.carrier_share_on_outlier_days(spark, root).collect())
    assert got == [
        ("AAA", "XA", 2, 0.5, 1, 0.25, 0.25),
        ("AAA", "XB", 1, 0.25, 3, 0.75, -0.5),
        ("BBB", "XA", 2, 1.0, 0, None, None),
    ]


def test_simultaneous_outlier_days_count_each_airport_day_once(spark, tmp_root):
    # Invented labels: a key rescored from normal to outlier, an exact copy,
    # copies of one run that disagree, a missing label, rows without a date
    # or airport, and a day with only normal airports.
    current = [
        _row("AAA", D1, 10.0, 0.1, "no", R1),
        _row("AAA", D1, 30.0, -0.2, "yes", R2),
        _row("BBB", D1, 20.0, -0.1, "yes", R1),
        _row("BBB", D1, 20.0, -0.1, "yes", R1),
        _row("CCC", D1, 5.0, 0.3, "no", R1),
        _row("CCC", D1, 7.0, -0.1, "yes", R1),
        _row("DDD", D1, 2.0, 0.4, None, R1),
        _row("AAA", D2, 3.0, 0.2, "no", R1),
        _row("BBB", D2, 4.0, 0.2, "no", None),
        _row(None, D2, 40.0, -0.3, "yes", R1),
        _row("AAA", None, 40.0, -0.3, "yes", R1),
    ]
    root = os.path.join(tmp_root, "tables")
    _write(spark, root, "departure_anomalies", current, WAREHOUSE_SCHEMA)

    got = {r.flight_date: r for r in warehouse.simultaneous_outlier_days(spark, root).collect()}
    assert sorted(got) == [D1, D2]
    assert (got[D1].scored_airports, got[D1].outlier_airports) == (4, 3)
    assert math.isclose(got[D1].outlier_share, 0.75)
    assert (got[D2].scored_airports, got[D2].outlier_airports, got[D2].outlier_share) == (2, 0, 0.0)
