"""The revenue watch adds up in any order; fields of messages at any depth."""

from __future__ import annotations

import datetime as dt
import random

from tillflow.operators import fields, watch

SENT = (
    "transaction_id string, category string, amount double, partition int, offset long, bus_timestamp timestamp"
)


def test_sales_of_several_triggers_add_up(spark):
    rng, start = random.Random(5), dt.datetime(2026, 1, 4)
    # Made-up sales over three days: copies within and beyond ten minutes, some without id or amount.
    rows = []
    for i in range(300):
        at = start + dt.timedelta(minutes=rng.uniform(0, 4300))
        tid, amount = rng.choice([None, f"t{i}", f"t{i}"]), rng.choice([5.25, 10.0, None, float("nan")])
        rows.append((tid, rng.choice(["Toys", " toys", None]), amount, 0, i, at))
        for again in rng.choice([[], [3], [3, 12, 21], [10, 25]]):
            rows.append((tid, "Toys", 1.5, 1, i, at + dt.timedelta(minutes=again)))
    whole = watch.revenue_watch(watch.sales(spark.createDataFrame(rows, SENT))).collect()
    ordered = sorted(rows, key=lambda r: r[-1])
    merged = None
    for k in range(0, len(ordered), 200):
        part = watch.sales(spark.createDataFrame(ordered[k : k + 200], SENT))
        merged = part if merged is None else watch.merge_sales(merged.unionByName(part)).checkpoint()
    assert sorted(watch.revenue_watch(merged).collect(), key=repr) == sorted(whole, key=repr)
    # What is older than a day is kept as sums per minute only.
    oldest = merged.where("transaction_id is not null").agg({"last": "min"}).first()[0]
    assert oldest >= ordered[-1][-1] - dt.timedelta(hours=watch.SETTLED_HOURS)


def test_no_messages_no_minutes(spark):
    assert watch.revenue_watch(watch.sales(spark.createDataFrame([], SENT))).count() == 0


def test_fields_at_any_depth():
    text = '{"a": 1, "a": "x", "b": {"c": {"d": [{"e": 1}]}, "f": null}, "g.h": true, "i": {}}'
    assert fields.fields_of(text) == {
        ("a", "number"), ("a", "string"), ("b", "object"), ("b.c", "object"), ("b.c.d", "array"),
        ("b.f", "null"), ("g.h", "boolean"), ("i", "object"),
    }
