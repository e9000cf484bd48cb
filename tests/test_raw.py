"""Raw CSV parsing checked against a plain Python reading of the same lines."""

import csv
import datetime as dt
import math
import os
import re
from collections import defaultdict

import duckdb
import pytest

from tarmac.plans import jobs, raw
from tarmac.schemas import STAGE_COLUMNS, STANDARD_HEADER
from tests.compare import assert_same, assert_same_rows, spark_rows

DEC = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$")
DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _lines(root):
    path = os.path.join(root, "flight_csv_lines.parquet")
    return duckdb.sql(f"SELECT file_name, line_number, line, year FROM read_parquet('{path}')").fetchall()


def _value(text, kind):
    """(typed value, bad) for one field, written independently of the library."""
    if text == "":
        return None, False
    if kind == "date":
        try:
            return (dt.date.fromisoformat(text), False) if DAY.match(text) else (None, True)
        except ValueError:
            return None, True
    if kind in ("bigint", "double"):
        if not DEC.match(text):
            return None, True
        number = float(text)
        if kind == "bigint":
            return (int(number), False) if number.is_integer() else (None, True)
        return number, False
    return text, False


def brute_force(root):
    files = defaultdict(list)
    for f, n, line, year in _lines(root):
        files[f].append((n, line, year))
    stage, rejected = [], []
    for f, rows in files.items():
        rows.sort()
        header = [h.strip().lower() for h in rows[0][1].lstrip("\ufeff").split(",")]
        for n, line, year in rows[1:]:
            if line == "":
                continue
            fields = next(csv.reader([line]))
            if len(fields) != len(header):
                rejected.append((f, n, year, "field_count", line))
                continue
            record, bad = [], False
            for name, dtype in STAGE_COLUMNS:
                text = fields[header.index(name)] if name in header else ""
                value, is_bad = _value(text, dtype.simpleString())
                record.append(value)
                bad = bad or is_bad
            stage.append((*record, year))
            if bad:
                rejected.append((f, n, year, "bad_value", line))
    return stage, rejected


@pytest.fixture(scope="module")
def expected(sf001):
    return brute_force(sf001)


def _norm_rows(rows):
    out = []
    for r in rows:
        out.append(tuple(("NaN" if isinstance(v, float) and math.isnan(v) else v) for v in r))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_quarantine_matches_brute_force(spark, sf001, expected):
    got = spark_rows(raw.quarantine_raw_lines(spark, sf001))
    assert_same_rows(got, _norm_rows(expected[1]))


@pytest.mark.parametrize("year", [2009, 2015, 2017])
def test_raw_to_stage_matches_brute_force(spark, sf001, expected, year, tmp_root):
    paths = jobs.LakePaths.under(tmp_root)
    got = spark_rows(jobs.raw_to_stage(spark, sf001, year, paths))
    want = _norm_rows([r for r in expected[0] if r[-1] == year])
    assert_same_rows(got, want)
    assert os.path.isdir(os.path.join(tmp_root, "stage", f"year={year}"))
    assert os.listdir(os.path.join(tmp_root, "stage")) == [f"year={year}"] or all(
        d.startswith("year=") or d.startswith("_") or d.startswith(".") for d in os.listdir(os.path.join(tmp_root, "stage"))
    )


def test_rerun_of_a_year_keeps_other_years(spark, sf001, tmp_root):
    paths = jobs.LakePaths.under(tmp_root)
    first = spark_rows(jobs.raw_to_stage(spark, sf001, 2010, paths))
    jobs.raw_to_stage(spark, sf001, 2011, paths)
    again = spark_rows(jobs.raw_to_stage(spark, sf001, 2010, paths))
    assert first == again
    years = {r[0] for r in spark.read.parquet(paths.stage).select("year").distinct().collect()}
    assert years == {2010, 2011}


def test_inventory_matches_brute_force(spark, sf001, expected):
    inv = {r.file_name: r for r in raw.raw_file_inventory(spark, sf001).collect()}
    files = defaultdict(list)
    for f, n, line, year in _lines(sf001):
        files[f].append((n, line))
    rejected = defaultdict(int)
    for f, n, year, reason, line in expected[1]:
        if reason == "field_count":
            rejected[f] += 1
    std = sorted(n.lower() for n in STANDARD_HEADER.split(","))
    for f, rows in files.items():
        rows.sort()
        head = rows[0][1].lstrip("\ufeff")
        r = inv[f]
        assert r.header_standard == (head == STANDARD_HEADER)
        assert r.header_names_ok == (sorted(h.strip().lower() for h in head.split(",")) == std)
        assert r.data_lines == sum(1 for _, line in rows[1:] if line != "")
        assert r.empty_lines == sum(1 for _, line in rows[1:] if line == "")
        assert r.rejected_lines == rejected[f]


def test_years_to_rerun(spark, sf001):
    assert_same(raw.years_to_rerun(spark, sf001), raw.YEARS_TO_RERUN_SQL, sf001)
