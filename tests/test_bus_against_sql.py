"""Each bus and stream job equals its DuckDB statement on generated and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck
from tillflow.plans import batch_jobs
from tillflow.plans import batch_sql as BS
from tillflow.plans import bus_jobs as BJ
from tillflow.plans import bus_sql as S
from tillflow.plans import maintenance as MT
from tillflow.plans import stream_jobs as SJ

CASES = [
    (BJ.decode_transactions_job, S.DECODE_TRANSACTIONS_SQL),
    (BJ.union_batches, S.UNION_BATCHES_SQL),
    (BJ.ingest_rate, S.INGEST_RATE_SQL),
    (BJ.duplicate_transactions, S.DUPLICATE_TRANSACTIONS_SQL),
    (BJ.stream_windowed_revenue_append, S.STREAM_WINDOWED_REVENUE_APPEND_SQL),
    (BJ.stream_windowed_revenue_update, S.STREAM_WINDOWED_REVENUE_UPDATE_SQL),
    (BJ.late_row_audit, S.LATE_ROW_AUDIT_SQL),
    (BJ.ingest_audit, S.INGEST_AUDIT_SQL),
    (SJ.curated_ingest, S.CURATED_INGEST_SQL),
    (batch_jobs.conversion_funnel, BS.CONVERSION_FUNNEL_SQL),
    (BJ.warehouse_load, S.WAREHOUSE_LOAD_SQL),
    (SJ.visit_log, S.VISIT_LOG_SQL),
    (BJ.message_fields, S.MESSAGE_FIELDS_SQL),
    (SJ.revenue_watch, S.REVENUE_WATCH_SQL),
    (SJ.retry_free_ingest, S.RETRY_FREE_INGEST_SQL),
    (SJ.purchase_bursts, S.PURCHASE_BURSTS_SQL),
    (SJ.purchase_attribution, S.PURCHASE_ATTRIBUTION_SQL),
    (SJ.stream_ingest, S.STREAM_INGEST_SQL),
    (SJ.stream_windowed_revenue, S.STREAM_WINDOWED_REVENUE_SQL),
    (SJ.high_ticket_alerts, S.HIGH_TICKET_ALERTS_SQL),
    (SJ.land_by_event_date, S.LAND_BY_EVENT_DATE_SQL),
    (SJ.resume_ingest, S.RESUME_INGEST_SQL),
    (SJ.live_dashboard_stats, S.LIVE_DASHBOARD_STATS_SQL),
    (SJ.live_dashboard_categories, S.LIVE_DASHBOARD_CATEGORIES_SQL),
    (SJ.live_dashboard_cities, S.LIVE_DASHBOARD_CITIES_SQL),
    (SJ.live_dashboard_payments, S.LIVE_DASHBOARD_PAYMENTS_SQL),
    (SJ.live_top_transactions, S.LIVE_TOP_TRANSACTIONS_SQL),
    (SJ.live_dashboard, S.LIVE_DASHBOARD_SQL),
    (SJ.fraud_detection, S.FRAUD_DETECTION_SQL),
    (MT.read_transactions_job, BS.READ_TRANSACTIONS_SQL),
    (MT.compact_landed, BS.READ_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    df = job(spark, data_dir)
    cols, expected = duck(sql, data_dir)
    assert sorted(df.columns) == sorted(cols)
    df = df.select(*cols)
    only_spark, only_duck = diff(df.collect(), expected)
    assert not only_spark and not only_duck, (list(only_spark)[:3], list(only_duck)[:3])
