import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators.isolation_forest import score_groups, score_values
from tarmac.plans import scoring
from tests.compare import duck_rows
from tarmac.plans.lake import AVG_DELAY_BY_DAY_SQL


def _days(n, start=dt.date(2009, 1, 1)):
    return [str(start + dt.timedelta(days=i)) for i in range(n)]


# (values, expected {value: (score)}) for closed-form groups whose first
# split always separates the two distinct values.
CLOSED_FORM = [
    ([0.0] * 20 + [100.0], {100.0: -0.432356, 0.0: 0.0}),
    ([0.0] * 20 + [-100.0], {-100.0: -0.432356, 0.0: 0.0}),
    ([0.0] * 19 + [100.0], {100.0: -0.409317, 0.0: 0.021543}),
    ([0.0] * 18 + [100.0] * 2, {100.0: 0.0, 0.0: 0.314152}),
    ([7.0] * 10, {7.0: 0.0}),
    ([0.0, 100.0], {0.0: 0.0, 100.0: 0.0}),
]


@pytest.mark.parametrize("values,expected", CLOSED_FORM)
def test_closed_form_scores(values, expected):
    for seed in (1, 42, 7):
        s = score_values(np.array(values), _days(len(values)), "2009|AAA", seed=seed)
        for v, sc in zip(values, s):
            assert round(sc, 6) == pytest.approx(expected[v], abs=1e-6)


def test_one_row_and_nan_rows_get_no_score():
    assert math.isnan(score_values(np.array([5.0]), _days(1), "g")[0])
    s = score_values(np.array([1.0, float("nan"), 3.0, 2.0]), _days(4), "g")
    assert math.isnan(s[1]) and not math.isnan(s[0])


def test_laws_on_random_groups():
    rng = np.random.default_rng(3)
    for n in (3, 17, 120, 366, 700):
        v = np.round(rng.standard_t(3, n) * 10, 1)
        keys = _days(n)
        s = score_values(v, keys, "2010|BBB")
        assert (s < 0).sum() <= math.ceil(0.05 * (n - 1))
        for val in np.unique(v):
            assert len(set(s[v == val])) == 1
        perm = rng.permutation(n)
        s2 = score_values(v[perm], [keys[i] for i in perm], "2010|BBB")
        assert np.array_equal(s2, s[perm])


def test_spark_scoring_is_independent_of_other_groups(spark):
    rows = []
    rng = np.random.default_rng(5)
    for g in ("AAA", "BBB"):
        for i, d in enumerate(_days(60)):
            rows.append((2009, g, dt.date.fromisoformat(d), float(rng.integers(-10, 40))))
    rows.append((2009, "CCC", dt.date(2009, 1, 1), 4.0))
    df = spark.createDataFrame(rows, "flight_year int, origin_airport string, flight_date date, v double")
    both = score_groups(df, ["flight_year", "origin_airport"], "v", "flight_date").where("origin_airport = 'AAA'")
    alone = score_groups(
        df.where("origin_airport = 'AAA'").repartition(3), ["flight_year", "origin_airport"], "v", "flight_date"
    )
    a = sorted((r.flight_date, r.score) for r in both.collect())
    b = sorted((r.flight_date, r.score) for r in alone.collect())
    assert a == b
    ccc = score_groups(df, ["flight_year", "origin_airport"], "v", "flight_date").where("origin_airport = 'CCC'")
    row = ccc.first()
    assert row.score is None and row.outlier == "no"


def test_score_airport_years_covers_every_daily_row(spark, sf001):
    scored = scoring.score_airport_years(spark, sf001)
    daily = duck_rows(AVG_DELAY_BY_DAY_SQL, sf001)
    assert scored.count() == len(daily)
    per_group = scored.groupBy("flight_year", "origin_airport").agg(
        F.sum(F.when(F.col("outlier") == "yes", 1).otherwise(0)).alias("yes"),
        F.sum(F.when(~F.isnan("avg_dep_delay_time"), 1).otherwise(0)).alias("n"),
    )
    for r in per_group.collect():
        assert r.yes <= math.ceil(0.05 * max(r.n - 1, 0))
    again = scoring.score_airport_years(spark, sf001)
    assert sorted(map(tuple, scored.collect())) == sorted(map(tuple, again.collect()))
    nan_rows = scored.where(F.isnan("avg_dep_delay_time")).collect()
    assert all(r.score is None and r.outlier == "no" for r in nan_rows)


def test_national_and_multi_year(spark, sf001):
    nat = scoring.national_delay_anomalies(spark, sf001)
    assert nat.count() == nat.select("fl_date").distinct().count()
    multi = scoring.multi_year_airport_anomalies(spark, sf001)
    assert multi.count() == len(duck_rows(AVG_DELAY_BY_DAY_SQL, sf001))


def _brute_force_raw(values, keys, group, seed=42, trees=100, sample=256):
    """The forest written plainly: one tree at a time, recursive splits."""
    import hashlib

    p = 2**31 - 1

    def h(text):
        return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % p

    def c(m):
        if m <= 1:
            return 0.0
        if m == 2:
            return 1.0
        return 2.0 * (math.log(m - 1) + 0.5772156649015329) - 2.0 * (m - 1) / m

    n = len(values)
    psi = min(sample, n)
    totals = [0.0] * n
    for t in range(trees):
        a = 1 + h(f"a|{seed}|{group}|{t}") % (p - 1)
        b = h(f"b|{seed}|{group}|{t}")

        def draw(s):
            return (a * h(s) + b) % p

        order = sorted(range(n), key=lambda i: (draw(f"r|{keys[i]}"), keys[i]))
        sampled = [values[i] for i in order[:psi]]

        def grow(node, depth, pts):
            lo, hi = min(pts), max(pts)
            if hi > lo and 2**depth < psi:
                cut = lo + (draw(f"n|{node}") / p) * (hi - lo)
                return ("split", cut, grow(2 * node, depth + 1, [x for x in pts if x <= cut]) if any(x <= cut for x in pts) else ("leaf", 0),
                        grow(2 * node + 1, depth + 1, [x for x in pts if x > cut]) if any(x > cut for x in pts) else ("leaf", 0))
            return ("leaf", len(pts))

        tree = grow(1, 0, sampled)
        for i, x in enumerate(values):
            node, depth = tree, 0
            while node[0] == "split":
                node = node[3] if x > node[1] else node[2]
                depth += 1
            totals[i] += depth + c(node[1])
    return [-(2.0 ** (-(tot / trees) / c(psi))) for tot in totals]


@pytest.mark.parametrize("n,ties", [(5, False), (40, True), (300, False), (300, True)])
def test_vectorised_forest_equals_plain_forest(n, ties):
    from tarmac.operators.isolation_forest import raw_scores

    rng = np.random.default_rng(n)
    values = rng.normal(0, 10, n)
    if ties:
        values = np.round(values / 5) * 5
    keys = _days(n)
    fast = raw_scores(values, keys, "2011|CCC", 42, 30, 256)
    slow = _brute_force_raw(list(values), keys, "2011|CCC", trees=30)
    assert np.allclose(fast, slow, rtol=0, atol=1e-12)
