"""Results kept as mergeable parts: late events, batch boundaries, folded blocks, restarts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.rows import RULE_ROWS, frame
from tillflow.operators import periods, visits
from tillflow.plans import bus_jobs, stream_jobs
from tillflow.sources.bus import read_file_stream
from tillflow.streaming import partials
from tillflow.streaming.ingest import run_until_drained

EVENTS = "event_id long, user_id long, ts timestamp, event_type string"


def event(minute: float, user: int | None = 1, kind: str | None = "view") -> tuple:
    return (0, user, dt.datetime(2026, 1, 4, 23, 0) + dt.timedelta(minutes=minute), kind)


def drop_file(spark, folder, number, rows):
    """Add one file of events to a folder, newer than those before."""
    part = f"{folder}-parts/{number}"
    spark.createDataFrame(rows, EVENTS).coalesce(1).write.parquet(part)
    os.makedirs(folder, exist_ok=True)
    (name,) = [n for n in os.listdir(part) if n.endswith(".parquet")]
    os.rename(f"{part}/{name}", f"{folder}/{number:03d}.parquet")
    os.utime(f"{folder}/{number:03d}.parquet", (1_700_000_000 + number,) * 2)


def slow_visits(rows: list[tuple]) -> set[tuple]:
    found = []
    for _, user, ts, kind in sorted((r for r in rows if r[1] and r[2]), key=lambda r: (r[1], r[2])):
        if not found or found[-1][0] != user or ts - found[-1][2] > dt.timedelta(minutes=30):
            found.append([user, ts, ts, 0, 0, 0, 0])
        visit = found[-1]
        visit[2], visit[3] = ts, visit[3] + 1
        if kind in visits.KINDS:
            visit[4 + visits.KINDS.index(kind)] += 1
    return {tuple(v) for v in found}


def run(spark, scratch, block):
    stream = read_file_stream(spark, f"{scratch}/events", spark.createDataFrame([], EVENTS).schema, None, 1)
    q = partials.keep_current(
        stream, visits.visits, visits.join_visits, f"{scratch}/out", f"{scratch}/ckpt", available_now=True, block=block
    )
    run_until_drained([q])
    schema = visits.visits(spark.createDataFrame([], EVENTS)).schema
    return [tuple(r) for r in partials.current(spark, visits.join_visits, f"{scratch}/out", schema).collect()]


def test_a_late_event_joins_two_visits(spark, scratch):
    rng = random.Random(2)
    # Exactly the gap apart, just over it, without user, without type, and across midnight.
    rows = [event(0), event(30, kind="click"), event(60.001), event(5, None), event(59, 2, None), event(80, 2)]
    rows += [event(rng.uniform(0, 3000), 3, rng.choice(["view", "click", "purchase", "scroll"])) for _ in range(150)]
    drop_file(spark, f"{scratch}/events", 0, rows[:60])
    drop_file(spark, f"{scratch}/events", 1, rows[60:])
    first = run(spark, scratch, block=2)
    assert set(first) == slow_visits(rows) and len(first) == len(set(first))
    late = [event(45, kind="purchase"), event(0)]
    drop_file(spark, f"{scratch}/events", 2, late)
    drop_file(spark, f"{scratch}/events", 3, [event(200, 4)])
    drop_file(spark, f"{scratch}/events", 4, [event(201, 4)])
    rows += [*late, event(200, 4), event(201, 4)]
    # The restarted query continues with the new files and folds two blocks on the way.
    assert set(run(spark, scratch, block=2)) == slow_visits(rows)
    assert os.path.isdir(f"{scratch}/out/total/block=1")


def test_period_totals_of_hand_made_rows(spark):
    daily = periods.daily_totals(frame(spark, RULE_ROWS))
    rows = {(r.period, r.dimension, r.label): tuple(r)[4:] for r in periods.sales_by_period(daily).collect()}
    assert rows["day", "all", None] == (5, 1040.25, 12, 4)
    assert rows["week", "category", "Toys"] == (2, 1000.0, 7, 2)
    assert rows["month", "city", "Agadir"] == (0, 20.0, 1, 1)
    assert not [r for r in rows if r[1] != "all" and r[2] is None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_period_totals_equal_a_direct_count(spark, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    tx = bus_jobs.union_batches(spark, data_dir).where("timestamp is not null").persist()
    got = stream_jobs.sales_by_period(spark, data_dir).persist()
    for period in periods.PERIODS:
        start = F.to_date(F.date_trunc(period, "timestamp"))
        exact = tx.where("city is not null").groupBy(start, "city").agg(
            F.count("transaction_id"), F.coalesce(F.sum("quantity"), F.lit(0)), F.count_distinct("user_id")
        )
        exact = {(r[0], r[1]): tuple(r)[2:] for r in exact.collect()}
        shown = got.where((F.col("period") == period) & (F.col("dimension") == "city")).collect()
        assert {(r.period_start, r.label): (r.transactions, r["items"]) for r in shown} == {k: v[:2] for k, v in exact.items()}
        for r in shown:
            users = exact[r.period_start, r.label][2]
            assert int(users * 0.95) <= r.active_users <= users * 1.05 + 1


def test_any_range_of_days_comes_from_stored_days(spark):
    days = [("t", f"u{i % 40}", "c", "k", 1.5, 1, "p", dt.datetime(2026, 1, 1 + i % 9)) for i in range(180)]
    daily = periods.daily_totals(frame(spark, days))
    (row,) = periods.sales_between(daily, dt.date(2026, 1, 2), dt.date(2026, 1, 4)).where("dimension = 'all'").collect()
    assert (row.transactions, row.revenue, row["items"]) == (60, 90.0, 60)
    assert row.active_users == len({u for _, u, *_, t in days if 2 <= t.day <= 4})
