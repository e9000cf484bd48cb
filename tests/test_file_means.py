import datetime as dt

import pytest

from tarmac.operators import partitions
from tarmac.operators.aggregates import daily_mean
from tarmac.plans import file_means

HEADER = "FL_DATE,ORIGIN,DEP_DELAY,CANCELLED"


@pytest.fixture()
def sent(spark):
    """Lines of small files, made up for the test."""

    def build(**files):
        stamp = dt.datetime(2013, 1, 1)
        rows = [(f, n, x, 2012, stamp) for f, lines in files.items() for n, x in enumerate([HEADER, *lines], 1)]
        return spark.createDataFrame(rows, "file_name string, line_number long, line string, year int, received_at timestamp")

    return build


def _means(spark, folder):
    return {(r.flight_date.day, r.origin_airport): (r.n_flights, r.avg_dep_delay_time) for r in file_means.read_means(spark, folder).collect()}


def test_a_corrected_file_replaces_its_own_share_only(spark, sent, tmp_root):
    a, wrong = ["2012-05-01,AAA,10,0", "2012-05-02,AAA,4,0"], ["2012-05-01,AAA,50,0", "2012-05-03,BBB,1,0"]
    file_means.apply_files(spark, sent(a=a, b=wrong), tmp_root)
    before = file_means.read_means(spark, tmp_root)
    assert _means(spark, tmp_root)[1, "AAA"] == (2, 30.0)
    for _ in range(2):
        file_means.apply_files(spark, sent(b=["2012-05-01,AAA,20,0", "2012-05-01,CCC,2,0"]), tmp_root)
        assert _means(spark, tmp_root) == {(1, "AAA"): (2, 15.0), (2, "AAA"): (1, 4.0), (1, "CCC"): (1, 2.0)}
    found = file_means.with_previous(file_means.read_means(spark, tmp_root), before).collect()
    assert {(r.flight_date.day, r.origin_airport): r.previous_mean for r in found} == {(1, "AAA"): 30.0, (2, "AAA"): 4.0, (1, "CCC"): None}
    file_means.apply_files(spark, sent(b=["2012-05-01,AAA,20,1"]), tmp_root)
    assert _means(spark, tmp_root) == {(1, "AAA"): (1, 10.0), (2, "AAA"): (1, 4.0)}


def test_an_interrupted_correction_counts_wholly_or_not_at_all(spark, sent, tmp_root, monkeypatch):
    file_means.apply_files(spark, sent(a=["2012-05-01,AAA,1,0"], b=["2012-05-01,BBB,1,0"]), tmp_root)
    with monkeypatch.context() as stop:
        stop.setattr(partitions, "finish_replacement", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            file_means.apply_files(spark, sent(a=["2012-05-02,AAA,5,0"], b=["2012-05-02,BBB,5,0"]), tmp_root)
    assert set(_means(spark, tmp_root)) == {(1, "AAA"), (1, "BBB")}
    file_means.apply_files(spark, sent(c=["2012-05-03,CCC,1,0"]), tmp_root)
    assert set(_means(spark, tmp_root)) == {(2, "AAA"), (2, "BBB"), (3, "CCC")}
