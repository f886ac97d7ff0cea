"""Distinct users of ranges of days, against exact sets."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from tests.rows import frame
from tillflow.operators.active_users import active_users, add_days, read_days, users_between
from tillflow.plans import customers
from tillflow.plans.tables import landed


def purchase(user: str | None, day: int | None) -> tuple:
    """A made-up purchase on one day of January."""
    at = None if day is None else dt.datetime(2026, 1, day, 23, 59, 59)
    return ("t", user, "Fes", "Toys", 1.0, 1, "PayPal", at)


def test_ranges_count_each_user_once(spark, scratch):
    folder = f"{scratch}/days"
    first = [purchase("a", 1), purchase("b", 1), purchase("a", 2), purchase(None, 2), purchase("c", None)]
    add_days(frame(spark, first), folder)
    add_days(frame(spark, first), folder)
    add_days(frame(spark, [purchase("late", 1), purchase("d", 9)]), folder)
    days = read_days(spark, folder)
    found = {r.event_date.day: tuple(r)[1:] for r in active_users(days).collect()}
    assert found == {1: (3, 3, 3), 2: (1, 3, 3), 9: (1, 1, 4)}
    assert users_between(days, dt.date(2026, 1, 2), dt.date(2026, 1, 9)).first()[0] == 2
    assert users_between(days, dt.date(2025, 1, 2), dt.date(2025, 1, 9)).first()[0] == 0


def test_a_range_reads_only_its_days(spark, scratch):
    add_days(frame(spark, [purchase("a", 1), purchase("b", 5)]), f"{scratch}/days")
    found = users_between(read_days(spark, f"{scratch}/days"), dt.date(2026, 1, 5), dt.date(2026, 1, 5))
    assert "PartitionFilters: [isnotnull(event_date" in found._jdf.queryExecution().executedPlan().toString()


def test_counts_stay_within_the_error_of_the_sketch(spark, sf001):
    by_day = defaultdict(set)
    for row in landed(spark, sf001).where("user_id is not null and timestamp is not null").collect():
        by_day[row.timestamp.date()].add(row.user_id)
    found = customers.active_users(spark, sf001).collect()
    assert {r.event_date for r in found} == set(by_day)
    for row in found:
        for span in (1, 7, 30):
            reach = [by_day.get(row.event_date - dt.timedelta(days=k), set()) for k in range(span)]
            assert row[f"users_{span}d"] == pytest.approx(len(set().union(*reach)), rel=0.04, abs=1)
