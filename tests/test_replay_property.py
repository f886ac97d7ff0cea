"""The micro-batch replay against a plain-Python run of the watermark rule."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tillflow.operators import replay as RP
from tillflow.schema import BUS_SCHEMA, OFFSET_LOG_SCHEMA
from tillflow.sources.bus import decode_transactions

BASE = dt.datetime(2026, 1, 5, 10, 0, 0)
# Made-up records: seconds after BASE (or no event time), category, amount.
record = st.tuples(
    st.one_of(st.none(), st.integers(0, 900)),
    st.sampled_from(["Books", "Toys", None]),
    st.integers(-500, 50_000).map(lambda c: c / 100),
)
batches = st.lists(st.lists(record, max_size=6), min_size=1, max_size=6)


def build(spark, generated):
    messages, log, offset = [], [], 0
    for b, rows in enumerate(generated):
        start = offset
        for seconds, category, amount in rows:
            when = None if seconds is None else (BASE + dt.timedelta(seconds=seconds)).isoformat()
            value = json.dumps({"transaction_id": f"id{offset}", "category": category, "amount": amount, "timestamp": when})
            messages.append((None, value.encode(), "shop", 0, offset, BASE, 0))
            offset += 1
        log.append((b, "shop", 0, start, offset, BASE, True))
    return spark.createDataFrame(messages, BUS_SCHEMA), spark.createDataFrame(log, OFFSET_LOG_SCHEMA)


def simulate(generated):
    seen_max, late, kept = None, set(), defaultdict(lambda: [Decimal(0), 0])
    offset = 0
    all_times = []
    for rows in generated:
        wm = None if seen_max is None else seen_max - 60
        batch_max = None
        for seconds, category, amount in rows:
            if seconds is not None:
                start = seconds // 60 * 60
                if wm is not None and start + 60 <= wm:
                    late.add(offset)
                else:
                    k = kept[(start, category)]
                    k[0] += Decimal(repr(amount))
                    k[1] += 1
                batch_max = seconds if batch_max is None else max(batch_max, seconds)
                all_times.append(seconds)
            offset += 1
        if batch_max is not None:
            seen_max = batch_max if seen_max is None else max(seen_max, batch_max)
    final = None if not all_times else max(all_times) - 60
    update = {(s, c): (float(v[0]), v[1]) for (s, c), v in kept.items()}
    append = {k: v for k, v in update.items() if final is not None and k[0] + 60 <= final}
    return update, append, late


def as_map(df):
    return {
        (int((r.window_start - BASE).total_seconds()), r.category): (r.total_revenue, r.num_transactions)
        for r in df.collect()
    }


@settings(max_examples=8, deadline=None)
@given(batches)
def test_replay_follows_the_watermark_rule(spark, generated):
    messages, log = build(spark, generated)

    def decode(df):
        return decode_transactions(df, True, ("batch_id",)).withColumnRenamed("bus_batch_id", "batch_id")

    replay = RP.Replay(messages, log, decode)
    update, append, late = simulate(generated)
    assert as_map(replay.update()) == update
    assert as_map(replay.append()) == append
    assert {r.offset for r in replay.late_rows().collect()} == late
