"""Physical plans: scans read only needed columns, top-k stays top-k, no Python in the plan."""

from __future__ import annotations

from tillflow.plans import batch_jobs, bus_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_breakdown_scan_reads_only_its_columns(spark, sf001):
    text = plan(batch_jobs.category_breakdown(spark, sf001))
    schema = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line][0]
    assert "category" in schema and "amount" in schema and "quantity" in schema
    for unused in ("transaction_id", "user_id", "payment_method", "city"):
        assert unused not in schema


def test_high_ticket_predicate_reaches_the_scan(spark, sf001):
    text = plan(batch_jobs.high_ticket(spark, sf001))
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,1000.0)]" in text


def test_top_lists_use_take_ordered(spark, sf001):
    for job in (batch_jobs.top_transactions, batch_jobs.top_users, batch_jobs.dashboard_top_transactions):
        assert "TakeOrderedAndProject" in plan(job(spark, sf001))


def test_no_python_evaluation_anywhere(spark, sf001):
    jobs = [
        batch_jobs.report_summary,
        batch_jobs.dashboard_refresh,
        batch_jobs.json_records,
        batch_jobs.chart_series,
        bus_jobs.decode_transactions_job,
        bus_jobs.ingest_latency_quantiles,
    ]
    for job in jobs:
        text = plan(job(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_refresh_aggregates_the_table_once(spark, sf001):
    from tillflow.operators.dashboard import grouped_measures
    from tillflow.plans.tables import landed

    assert "Expand" in plan(grouped_measures(landed(spark, sf001)))
    text = plan(batch_jobs.dashboard_refresh(spark, sf001))
    assert "Expand" not in text and "refresh-measures" in text
