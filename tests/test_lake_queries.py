import pytest

from tarmac.plans import lake
from tests.compare import assert_same

CASES = [
    (lake.avg_delay_by_day, lake.AVG_DELAY_BY_DAY_SQL),
    (lake.national_daily_delay, lake.NATIONAL_DAILY_DELAY_SQL),
    (lake.route_delay_stats, lake.ROUTE_DELAY_STATS_SQL),
    (lake.carrier_on_time_rate, lake.CARRIER_ON_TIME_RATE_SQL),
    (lake.cancellation_reasons_by_airport_month, lake.CANCELLATION_REASONS_BY_AIRPORT_MONTH_SQL),
    (lake.cancellation_rate_by_airport_day, lake.CANCELLATION_RATE_BY_AIRPORT_DAY_SQL),
    (lake.delay_by_departure_hour, lake.DELAY_BY_DEPARTURE_HOUR_SQL),
    (lake.delay_cause_breakdown, lake.DELAY_CAUSE_BREAKDOWN_SQL),
    (lake.misfiled_rows, lake.MISFILED_ROWS_SQL),
    (lake.stage_quality_by_year, lake.STAGE_QUALITY_BY_YEAR_SQL),
    (lake.year_over_year_delay_change, lake.YEAR_OVER_YEAR_DELAY_CHANGE_SQL),
    (lake.rolling_week_delay, lake.ROLLING_WEEK_DELAY_SQL),
    (lake.missing_data_days, lake.MISSING_DATA_DAYS_SQL),
    (lake.top_delayed_airport_days, lake.TOP_DELAYED_AIRPORT_DAYS_SQL),
    (lake.top_cancelling_carriers, lake.TOP_CANCELLING_CARRIERS_SQL),
    (lake.airport_delay_ranking, lake.AIRPORT_DELAY_RANKING_SQL),
    (lake.distinct_airports_by_year, lake.DISTINCT_AIRPORTS_BY_YEAR_SQL),
    (lake.frequent_late_routes, lake.FREQUENT_LATE_ROUTES_SQL),
    (lake.delay_streaks, lake.DELAY_STREAKS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001)
