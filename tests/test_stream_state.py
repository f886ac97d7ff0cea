"""Streams that remember: retries, purchase bursts and credited purchases over several triggers and restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.streams import record
from tillflow.operators.attribution import SLIM, attribute_purchases, relevant
from tillflow.schema import BUS_SCHEMA, TRANSACTION_SCHEMA
from tillflow.sources.bus import decode_transactions, read_file_stream
from tillflow.streaming import attributed, bursts, sinks
from tillflow.streaming.ingest import land_transactions, run_until_drained, without_retries

START = dt.datetime(2026, 1, 4, 10)


def later(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def drop_file(spark, folder, rows, schema) -> None:
    """Add one file to a folder that a stream reads, newer than those before."""
    os.makedirs(folder, exist_ok=True)
    number = len(os.listdir(folder))
    part = f"{folder}-parts/{number}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(part)
    (name,) = [n for n in os.listdir(part) if n.endswith(".parquet")]
    os.rename(f"{part}/{name}", f"{folder}/{number:03d}.parquet")
    os.utime(f"{folder}/{number:03d}.parquet", (1_700_000_000 + number,) * 2)


def send(spark, folder, sent: list[tuple[float, str]]) -> None:
    """One file of made-up bus records, each a minute and a message."""
    first = 100 * len(os.listdir(folder)) if os.path.isdir(folder) else 0
    rows = [(None, text.encode(), "shop", 0, first + i, later(at), 0) for i, (at, text) in enumerate(sent)]
    drop_file(spark, folder, rows, BUS_SCHEMA)


def test_a_retry_lands_once_also_after_a_restart(spark, scratch):
    buy, broken = record("a", START, 10), "not json"

    def run():
        messages = read_file_stream(spark, f"{scratch}/bus", BUS_SCHEMA, None, 1)
        query = land_transactions(without_retries(messages), f"{scratch}/landed", f"{scratch}/ckpt", available_now=True)
        run_until_drained([query])
        landed = sinks.read_sink(spark, f"{scratch}/landed", TRANSACTION_SCHEMA)
        state = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
        return sorted((r.transaction_id or "", r.amount or 0) for r in landed.collect()), state[-1]

    send(spark, f"{scratch}/bus", [(0, buy), (0.1, buy), (0.2, broken), (0.3, broken)])
    assert run()[0] == [("", 0), ("", 0), ("a", 10)]
    # Sent again after a restart, and once with another amount, which is no retry.
    send(spark, f"{scratch}/bus", [(5, buy), (5, record("a", START, 12))])
    assert run()[0] == [("", 0), ("", 0), ("a", 10), ("a", 12)]
    for minute in (60, 120):
        send(spark, f"{scratch}/bus", [(minute, record("b", later(minute), minute))])
    # Only the last message is remembered once the watermark has passed the others.
    assert run() == ([("", 0), ("", 0), ("a", 10), ("a", 12), ("b", 60), ("b", 120)], 1)


def test_the_fifth_purchase_in_ten_minutes_is_flagged(spark, scratch):
    def run():
        messages = read_file_stream(spark, f"{scratch}/bus", BUS_SCHEMA, None, 1)
        flags = bursts.purchase_bursts(decode_transactions(messages, carry=("timestamp",)))
        query = sinks.append_parquet(flags, f"{scratch}/flags", f"{scratch}/ckpt", available_now=True)
        run_until_drained([query])
        state = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
        found = sinks.read_sink(spark, f"{scratch}/flags", flags.schema).collect()
        return sorted((r.transaction_id, r.sent_at) for r in found), state[-1]

    # One user, as ids start with the same letter. The third one is sent twice.
    buys = {n: (n, record(f"a{n}", later(n), 5)) for n in (0, 2, 4, 9, 10, 12, 30)}
    send(spark, f"{scratch}/bus", [buys[0], buys[2], buys[4], (4.5, buys[4][1])])
    assert run()[0] == []
    send(spark, f"{scratch}/bus", [buys[10]])
    assert run()[0] == []
    # A late one makes the one at minute 10 the fifth.
    send(spark, f"{scratch}/bus", [buys[9]])
    assert run()[0] == [("a10", later(10))]
    send(spark, f"{scratch}/bus", [buys[12], buys[30]])
    flagged = [("a10", later(10)), ("a12", later(12))]
    assert run() == (flagged, 1)
    for minute in (100, 200, 300):
        send(spark, f"{scratch}/bus", [(minute, record(f"b{minute}", later(minute), 5))])
    # The first user is idle and no longer in the state.
    assert run() == (flagged, 1)


def test_users_share_the_state_but_not_their_purchases(spark, scratch):
    # Made-up buyers, one for each first letter of an id; every third one buys fast enough.
    users = [chr(0x4E00 + n) for n in range(3 * bursts.GROUPS)]
    fast = set(users[::3])
    for first, last in ((0, 3), (3, 5)):
        buys = [(n * (2 if u in fast else 3), f"{u}{n}") for u in users for n in range(first, last)]
        send(spark, f"{scratch}/bus", [(at, record(name, later(at), 5)) for at, name in buys])
    messages = read_file_stream(spark, f"{scratch}/bus", BUS_SCHEMA, None, 1)
    flags = bursts.purchase_bursts(decode_transactions(messages, carry=("timestamp",)))
    query = sinks.append_parquet(flags, f"{scratch}/flags", f"{scratch}/ckpt", available_now=True)
    run_until_drained([query])
    state = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert 0 < max(state) <= bursts.GROUPS
    found = sinks.read_sink(spark, f"{scratch}/flags", flags.schema).collect()
    assert sorted((r.transaction_id, r.sent_at) for r in found) == sorted((f"{u}4", later(8)) for u in fast)


def test_late_views_change_what_purchases_are_credited_to(spark, scratch):
    def event(number, minute, kind, user=1):
        return (number, user, later(minute), 9.5, kind)

    def run():
        stream = read_file_stream(spark, f"{scratch}/events", relevant(spark.createDataFrame([], SLIM)).schema, None, 1)
        run_until_drained([attributed.keep_attributed(stream, f"{scratch}/out", f"{scratch}/ckpt", available_now=True)])
        return {r.event_id: r.touch_id for r in attributed.credited_purchases(spark, f"{scratch}/out").collect()}

    day = 24 * 60
    rows = [event(1, 0, "view"), event(2, 0, "purchase"), event(3, 5, "purchase"), event(4, day, "purchase")]
    rows += [event(5, day + 1, "purchase"), event(6, 4, "click", 2), event(7, 5, "scroll")]
    drop_file(spark, f"{scratch}/events", rows, SLIM)
    # Not at the same moment, not after more than a day, not another user's.
    assert run() == {2: None, 3: 1, 4: 1, 5: None}
    drop_file(spark, f"{scratch}/events", [event(8, -1, "view"), event(9, 30, "click"), event(9, 30, "view")], SLIM)
    assert run() == {2: 8, 3: 1, 4: 9, 5: 9}
    drop_file(spark, f"{scratch}/events", [event(10, 3, "purchase"), event(10, 3, "purchase")], SLIM)
    assert run() == {2: 8, 3: 1, 4: 9, 5: 9, 10: 1}
    again = attributed.credited_purchases(spark, f"{scratch}/out")
    assert again.count() == 6
    whole = spark.read.schema(SLIM).parquet(f"{scratch}/events")
    assert sorted(attribute_purchases(relevant(whole)).collect()) == sorted(again.collect())
    assert again.where(F.col("event_id") == 5).first().touch_type == "click"
