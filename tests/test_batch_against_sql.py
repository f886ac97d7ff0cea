"""Each batch job equals its DuckDB statement on the generated and the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck
from tillflow.plans import batch_jobs as J
from tillflow.plans import batch_sql as S

CASES = [
    (J.overview_counts, S.OVERVIEW_COUNTS_SQL),
    (J.global_stats, S.GLOBAL_STATS_SQL),
    (J.category_breakdown, S.CATEGORY_BREAKDOWN_SQL),
    (J.city_breakdown, S.CITY_BREAKDOWN_SQL),
    (J.payment_breakdown, S.PAYMENT_BREAKDOWN_SQL),
    (J.city_category_breakdown, S.CITY_CATEGORY_BREAKDOWN_SQL),
    (J.user_spend, S.USER_SPEND_SQL),
    (J.top_users, S.TOP_USERS_SQL),
    (J.top_categories, S.TOP_CATEGORIES_SQL),
    (J.top_transactions, S.TOP_TRANSACTIONS_SQL),
    (J.best_category, S.BEST_CATEGORY_SQL),
    (J.best_city, S.BEST_CITY_SQL),
    (J.report_summary, S.REPORT_SUMMARY_SQL),
    (J.daily_report_summary, S.DAILY_REPORT_SUMMARY_SQL),
    (J.dashboard_stats, S.DASHBOARD_STATS_SQL),
    (J.dashboard_categories, S.DASHBOARD_CATEGORIES_SQL),
    (J.dashboard_cities, S.DASHBOARD_CITIES_SQL),
    (J.dashboard_payments, S.DASHBOARD_PAYMENTS_SQL),
    (J.dashboard_top_transactions, S.DASHBOARD_TOP_TRANSACTIONS_SQL),
    (J.recent_transactions, S.RECENT_TRANSACTIONS_SQL),
    (J.chart_series, S.CHART_SERIES_SQL),
    (J.json_records, S.JSON_RECORDS_SQL),
    (J.dashboard_refresh, S.DASHBOARD_REFRESH_SQL),
    (J.label_variants, S.LABEL_VARIANTS_SQL),
    (J.city_top_category, S.CITY_TOP_CATEGORY_SQL),
    (J.high_ticket, S.HIGH_TICKET_SQL),
    (J.sales_by_hour, S.SALES_BY_HOUR_SQL),
    (J.peak_hours, S.PEAK_HOURS_SQL),
    (J.city_share, S.CITY_SHARE_SQL),
    (J.windowed_revenue, S.WINDOWED_REVENUE_SQL),
    (J.windowed_revenue_hourly, S.WINDOWED_REVENUE_HOURLY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    df = job(spark, data_dir)
    cols, expected = duck(sql, data_dir)
    assert df.columns == cols
    only_spark, only_duck = diff(df.collect(), expected)
    assert not only_spark and not only_duck, (list(only_spark)[:3], list(only_duck)[:3])
