"""Approximate queries against brute-force answers on the generated tables."""

from __future__ import annotations

import math
from collections import defaultdict

from tillflow.plans import bus_jobs, stream_jobs
from tillflow.plans.tables import decoded_bus


def test_latency_quantiles_stay_within_rank_bound(spark, sf001):
    got = {r.hour_start: r for r in bus_jobs.ingest_latency_quantiles(spark, sf001).collect()}
    rows = decoded_bus(spark, sf001, keep_position=False).where("timestamp is not null")
    bus = spark.read.parquet(f"{sf001}/tx_messages.parquet").select("partition", "offset", "timestamp")
    joined = decoded_bus(spark, sf001).where("timestamp is not null").join(
        bus.withColumnRenamed("timestamp", "bus_ts"), ["partition", "offset"]
    )
    per_hour = defaultdict(list)
    for r in joined.select("bus_ts", "timestamp").collect():
        hour = r.bus_ts.replace(minute=0, second=0, microsecond=0)
        per_hour[hour].append((r.bus_ts - r.timestamp).total_seconds())
    assert rows.count() == sum(len(v) for v in per_hour.values())
    assert set(got) == set(per_hour)
    for hour, lats in per_hour.items():
        lats.sort()
        n = len(lats)
        assert got[hour].records == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, got[hour].p50_s), (0.95, got[hour].p95_s), (0.99, got[hour].p99_s)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(lats) if abs(v - value) < 1e-6]
            assert ranks, (hour, q, value)
            assert min(abs(r - target) for r in ranks) <= slack, (hour, q)


def test_distinct_users_within_five_percent(spark, sf001):
    got = {r.window_start: r for r in stream_jobs.stream_distinct_users_approx(spark, sf001).collect()}
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in decoded_bus(spark, sf001, False).where("timestamp is not null").select("timestamp", "user_id").collect():
        h = r.timestamp.replace(minute=0, second=0, microsecond=0)
        counts[h] += 1
        if r.user_id is not None:
            exact[h].add(r.user_id)
    assert set(got) == set(counts)
    for h, n in counts.items():
        assert got[h].transactions == n
        e = len(exact[h])
        assert math.floor(e * 0.95) <= got[h].active_users <= math.ceil(e * 1.05)
