import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators.isolation_forest import raw_scores
from tarmac.operators.saved_forests import forest_steps
from tarmac.plans import scoring
from tests.conftest import data_dir


@pytest.mark.parametrize("n", [2, 3, 40, 700])
def test_stored_steps_equal_the_forest(n):
    draw = np.random.default_rng(n)
    x = np.round(draw.exponential(12, n), 1)
    keys = [str(i) for i in range(n)]
    cuts, raw = forest_steps(x, keys, "2012|ATL", 42, 100, 256)
    assert (np.diff(cuts) >= 0).all() and len(raw) == len(cuts) + 1
    np.testing.assert_allclose(raw[np.searchsorted(cuts, x)], raw_scores(x, keys, "2012|ATL", 42, 100, 256), atol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_days_are_scored_by_the_year_before(spark, folder, tmp_root):
    root = data_dir(folder)
    found = scoring.score_with_last_years_model(spark, root, folder=tmp_root).toPandas()
    daily = scoring.daily_mean(scoring.flights(spark, root)).toPandas()
    assert len(found) == len(daily) and not found.duplicated(["flight_date", "origin_airport"]).any()
    groups = dict(list(daily.groupby(["flight_year", "origin_airport"])))
    used = 0
    for (year, airport), rows in found.groupby(["flight_year", "origin_airport"]):
        model = groups.get((year - 1, airport))
        fitted = model[np.isfinite(model.avg_dep_delay_time)] if model is not None else ()
        if len(fitted) < 2:
            assert rows.model_year.isna().all() and rows.score.isna().all() and (rows.outlier == "no").all()
            continue
        used += 1
        assert (rows.model_year == year - 1).all()
        x, keys = fitted.avg_dep_delay_time.to_numpy(), [str(d) for d in fitted.flight_date]
        raw = raw_scores(x, keys, f"{year - 1}|{airport}", 42, 100, 256)
        cut_off = np.percentile(raw, 5)
        for row in rows.itertuples():
            if not np.isfinite(row.avg_dep_delay_time):
                assert np.isnan(row.score) and row.outlier == "no"
                continue
            assert row.outlier == ("yes" if row.score < 0 else "no")
            for end in (x.argmin(), x.argmax()):
                if row.avg_dep_delay_time == x[end] or (row.avg_dep_delay_time > x[end]) == (end == x.argmax()):
                    assert row.score == pytest.approx(raw[end] - cut_off, abs=1e-9)
                    break
    assert used


def test_a_later_session_scores_from_stored_models_alone(spark, tmp_root, monkeypatch):
    days = [dt.date(2014, 1, 1) + dt.timedelta(n) for n in range(500)]
    rows = [(d.year, d.month, d, "AAA", float(n % 17)) for n, d in enumerate(days)]
    daily = spark.createDataFrame(rows, "flight_year int, flight_month int, flight_date date, origin_airport string, avg_dep_delay_time double")
    scoring.save_airport_models(daily.where("flight_year = 2014"), tmp_root)
    monkeypatch.setattr("tarmac.operators.saved_forests.grow_forest", None)
    later = spark.newSession()
    models = scoring.read_airport_models(later, tmp_root)
    new = later.createDataFrame([(2015, 1, days[365], "AAA", v) for v in (3.0, 16.0, 99.0)], daily.schema)
    scores = {r.avg_dep_delay_time: r.score for r in scoring.score_by_year_before(new, models).collect()}
    assert scores[16.0] == scores[99.0] != scores[3.0]
    # Other rows of the year never matter.
    alone = scoring.score_by_year_before(new.where(F.col("avg_dep_delay_time") == 3.0), models).first()
    assert alone.score == scores[3.0]
