from collections import defaultdict

import numpy as np
import pytest

from tarmac.operators.upsert import latest_per_key
from tarmac.plans import long_term
from tests.conftest import data_dir


def thinned(points: list, most: int) -> list:
    """Positions by the definition, one point at a time."""
    n = len(points)
    if n <= most:
        return list(range(n))
    runs = defaultdict(list)
    for i in range(1, n - 1):
        runs[(i - 1) * (most - 2) // (n - 2)].append(i)
    chosen = [0]
    for run in range(most - 2):
        after = runs.get(run + 1, [n - 1])
        cx, cy = (sum(points[i][k] for i in after) / len(after) for k in (0, 1))
        ax, ay = points[chosen[-1]]
        areas = [abs((points[i][0] - ax) * (cy - ay) - (points[i][1] - ay) * (cx - ax)) for i in runs[run]]
        chosen.append(runs[run][areas.index(max(areas))])
    return [*chosen, n - 1]


@pytest.mark.parametrize("most", [3, 4, 10, 57])
def test_curve_points(most):
    draw = np.random.default_rng(most)
    for n in (1, 2, 3, 4, 11, 58, 400):
        x = np.sort(draw.choice(4000, n, replace=False)).astype(float)
        y = draw.integers(-5, 60, n).astype(float)
        assert long_term.curve_points(x, y, most).tolist() == thinned(list(zip(x, y)), most)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_keep_every_outlier(spark, folder, tmp_root):
    root = data_dir(folder)
    found = {r.origin_airport: r for r in long_term.long_term_reports(spark, root, 30, f"{tmp_root}/reports").collect()}
    days = defaultdict(list)
    for row in latest_per_key(long_term.anomalies(spark, root)).collect():
        if row.avg_dep_delay_time is not None and np.isfinite(row.avg_dep_delay_time):
            days[row.origin_airport].append((row.flight_date, row.avg_dep_delay_time, row.outlier))
    assert set(found) == set(days)
    for airport, rows in days.items():
        rows.sort(key=lambda r: r[0])
        curve = set(thinned([(r[0].toordinal(), r[1]) for r in rows], 30))
        want = [r for i, r in enumerate(rows) if i in curve or r[2] == "yes"]
        report = found[airport]
        assert [tuple(p) for p in report.points] == want
        assert report[1:5] == (rows[0][0], rows[-1][0], len(rows), sum(r[2] == "yes" for r in rows))
        assert report.document.count('r="3"') == len(want)
    one = long_term.read_long_term_report(spark, f"{tmp_root}/reports", max(found)).collect()
    assert one == [found[max(found)]]
