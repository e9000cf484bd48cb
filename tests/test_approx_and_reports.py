"""Approximate statistics within their stated error, profiles, duplicates, SVG reports."""

import bisect
import xml.etree.ElementTree as ET
from collections import defaultdict

import pytest

from tarmac.plans import lake, warehouse
from tests.compare import assert_same, duck_connection

VALID = "cancelled = 0 AND fl_date IS NOT NULL AND origin IS NOT NULL AND dep_delay IS NOT NULL AND NOT isnan(dep_delay)"


def _rank_ok(values, p, q):
    """p is a group value whose rank range [L+1, U] holds r with |r - q n| <= 0.01 n + 1."""
    n = len(values)
    lo = bisect.bisect_left(values, p)
    hi = bisect.bisect_right(values, p)
    if hi == lo:
        return False
    target = q * n
    best = min(max(target, lo + 1), hi)
    return abs(best - target) <= 0.01 * n + 1


@pytest.fixture(scope="module")
def groups_by_year(sf001):
    con = duck_connection(sf001)
    rows = con.execute(f"SELECT CAST(year(fl_date) AS INT), origin, dep_delay FROM flights WHERE {VALID}").fetchall()
    out = defaultdict(list)
    for y, o, d in rows:
        out[(y, o)].append(d)
    return {k: sorted(v) for k, v in out.items()}


def test_percentiles_within_rank_error(spark, sf001, groups_by_year):
    got = lake.delay_percentiles_by_airport_year(spark, sf001).collect()
    assert len(got) == len(groups_by_year)
    for r in got:
        values = groups_by_year[(r.flight_year, r.origin)]
        assert r.flights == len(values)
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, p, q), (r, q)


def test_daily_median_within_rank_error(spark, sf001):
    con = duck_connection(sf001)
    rows = con.execute(f"SELECT fl_date, origin, dep_delay FROM flights WHERE {VALID}").fetchall()
    groups = defaultdict(list)
    for d, o, v in rows:
        groups[(d, o)].append(v)
    got = lake.approx_daily_delay_median(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.fl_date, r.origin)])
        assert r.flights == len(values)
        assert _rank_ok(values, r.median_delay, 0.5)


def test_distinct_routes_within_error(spark, sf001):
    con = duck_connection(sf001)
    exact = dict(
        ((y, c), n)
        for y, c, n in con.execute(
            "SELECT CAST(year(fl_date) AS INT), op_carrier, count(DISTINCT (origin, dest)) FROM flights "
            "WHERE fl_date IS NOT NULL AND op_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL "
            "GROUP BY 1, 2"
        ).fetchall()
    )
    got = lake.distinct_routes_approx(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        n = exact[(r.flight_year, r.op_carrier)]
        assert abs(r.routes - n) <= max(2, 0.05 * n)


def test_duplicates_match_sql(spark, sf001):
    assert_same(lake.duplicate_flight_rows(spark, sf001), lake.DUPLICATE_FLIGHT_ROWS_SQL, sf001)


def test_profile_columns(spark, sf001):
    con = duck_connection(sf001)
    names = [r[0] for r in con.execute("DESCRIBE flights").fetchall()]
    counts = con.execute("SELECT count(*), " + ", ".join(f'count("{n}")' for n in names) + " FROM flights").fetchone()
    got = sorted(lake.profile_columns(spark, sf001).collect(), key=lambda r: r.position)
    assert [r.column_name for r in got] == names
    assert [r.non_null for r in got] == list(counts[1:])
    assert all(r.rows == counts[0] for r in got)
    types = {r.column_name: r.data_type for r in got}
    assert types["fl_date"] == "date" and types["year"] == "int" and types["op_carrier_fl_num"] == "bigint"


def test_report_documents_are_svg_with_every_point(spark, sf001):
    docs = warehouse.report_documents(spark, sf001).collect()
    series = {(r.flight_year, r.origin_airport): r for r in warehouse.report_series(spark, sf001).collect()}
    assert docs
    ns = "{http://www.w3.org/2000/svg}"
    for d in docs:
        root = ET.fromstring(d.document)
        texts = [t.text for t in root.iter(f"{ns}text")]
        assert d.title in texts and "flight date" in texts and "avg departure delay time" in texts
        assert d.title == f"{d.flight_year} anual report for airport {d.origin_airport}"
        circles = [c for c in root.find(f"{ns}g").iter(f"{ns}circle")]
        s = series.get((d.flight_year, d.origin_airport))
        finite = [p for p in (s.points if s else []) if p.avg_dep_delay_time == p.avg_dep_delay_time]
        assert len(circles) == len(finite)
        assert sorted(c.get("fill") for c in circles) == sorted(p.colour for p in finite)
