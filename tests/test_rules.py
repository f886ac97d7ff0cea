"""Batch and dashboard rules on hand-made rows: nulls, ties, rounding, order, empty input."""

from __future__ import annotations

import datetime as dt
import math
import time

from pyspark.sql import functions as F

from tests.rows import RULE_ROWS, at, frame
from tillflow.functions import money
from tillflow.operators import dashboard as D
from tillflow.operators import insights as I
from tillflow.operators.windows import windowed_revenue
from tillflow.plans import report as R
from tillflow.schema import TRANSACTION_SCHEMA


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dashboard_categories_drop_null_keys_and_count_ids(spark):
    got = rows(D.dashboard_categories(frame(spark, RULE_ROWS)))
    assert got == [("Toys", 1000.0, 2), ("Books", 20.25, 2), ("Sports", 20.0, 0)]


def test_windowed_revenue_minute_edges(spark):
    got = rows(windowed_revenue(frame(spark, RULE_ROWS), "1 minute").select(
        "window_start", "category", "total_revenue", "num_transactions"
    ).orderBy("window_start", "category"))
    assert got == [
        (at(10, 0, 0), "Books", 10.0, 1),
        (at(10, 0, 0), "Toys", 500.0, 1),
        (at(10, 1, 0), "Books", 10.25, 1),
        (at(10, 1, 0), "Toys", 500.0, 1),
        (at(11, 15, 0), "Sports", 20.0, 0),
    ]


def test_report_summary_best_groups_and_daily_split(spark):
    tx = frame(spark, RULE_ROWS)
    s = R.report_summary(tx).first()
    assert (s.best_category, s.best_category_revenue, s.best_city, s.best_city_revenue) == (
        "Toys", 1000.0, "Fes", 510.25
    )
    days = R.daily_report_summary(tx).collect()
    assert [d.event_date for d in days] == [dt.date(2026, 1, 4)]
    assert days[0].total_transactions == 5


def test_city_top_category_and_share(spark):
    tx = frame(spark, RULE_ROWS)
    top = {r.city: r for r in I.city_top_category(tx).collect()}
    assert top["Fes"].top_category == "Toys" and top[None].top_category is None
    shares = {r.city: r.share_pct for r in I.city_share(tx).collect()}
    assert math.isclose(sum(shares.values()), 100.0) and None not in shares


def test_dashboard_tables_shorten_ids_and_print_times(spark):
    tx = frame(spark, RULE_ROWS)
    top = D.dashboard_top_transactions(tx, 2).collect()
    assert [r.transaction_id for r in top] == ["t2...", "t3..."]
    assert top[0].timestamp == "2026-01-04 10:00:59.999999" and top[1].timestamp == "2026-01-04 10:01:00"
    recent = D.recent_transactions(tx, 20).collect()
    assert recent[0].timestamp == "2026-01-04 11:15:00" and recent[-1].timestamp is None


def test_report_markdown_formats_and_marks_missing_values(spark):
    stamp = dt.datetime(2026, 1, 4, 23, 56)
    text = R.report_markdown(frame(spark, RULE_ROWS), stamp).first().report
    assert text.startswith("# Sales up to 04/01/2026 23:56\n")
    assert "| Revenue | 1,040.25€ |" in text and "| Articles sold | 12 |" in text
    assert text.index("## Activity") < text.index("## Money") < text.index("## Leaders")
    empty = R.report_markdown(spark.createDataFrame([], TRANSACTION_SCHEMA), stamp).first().report
    assert "| Average sale | n/a |" in empty and "| Top category | n/a, n/a |" in empty


def test_report_stamp_does_not_depend_on_the_local_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        report = R.report_markdown(frame(spark, RULE_ROWS), dt.datetime(2026, 1, 4, 10, 0)).first().report
    finally:
        monkeypatch.setenv("TZ", "UTC")
        time.tzset()
    assert report.startswith("# Sales up to 04/01/2026 10:00\n")


def test_very_large_amounts_count(spark):
    rows = spark.createDataFrame([("a", 1e12), ("a", 5.0)], "category string, amount double")
    total, mean = rows.agg(money.to_double(money.exact_sum()), money.mean_half_up(
        money.exact_sum(), money.exact_count())).first()
    assert total == 1e12 + 5 and mean == 500000000002.5


def test_means_round_the_exact_value(spark):
    sides = [(10_000, 10_001, 10.12), (10_001, 10_000, 10.13)]
    for high, low, mean in sides:
        amounts = spark.range(high + low).select(F.when(F.col("id") < high, 10.13).otherwise(10.12).alias("amount"))
        s, n = money.exact_sum(), money.exact_count()
        assert tuple(amounts.agg(money.mean_half_up(s, n), money.mean_half_even(s, n)).first()) == (mean, mean)
    ties = spark.createDataFrame([(1, 10.12), (1, 10.13), (2, -10.13), (2, -10.14), (3, None)], "k int, amount double")
    found = ties.groupBy("k").agg(money.mean_half_up(s, n), money.mean_half_even(s, n)).orderBy("k").collect()
    assert [tuple(r)[1:] for r in found] == [(10.13, 10.12), (-10.14, -10.14), (None, None)]
