"""Streams driven batch by batch: output modes, late rows, restart, live dashboard."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest

from tests.streams import LATE_SCRIPT, TOPIC, at, record, write_batches
from tillflow.operators import dashboard as D
from tillflow.operators import replay as RP
from tillflow.sources.bus import decode_transactions, read_bus, read_bus_stream
from tillflow.sources.landed import read_transactions
from tillflow.streaming import curated, live, sinks
from tillflow.streaming.ingest import land_transactions, run_until_drained
from tillflow.streaming.windowed import windowed_revenue_stream


def drained(spark, folder, scratch, mode):
    stream = decode_transactions(read_bus_stream(spark, folder, "bus-*.parquet", 1), keep_position=False)
    agg = windowed_revenue_stream(stream, "1 minute", "1 minute")
    q = sinks.snapshot_per_epoch(agg, f"{scratch}/out", f"{scratch}/ckpt", mode, available_now=True)
    run_until_drained([q])
    return q


def summary(df):
    return sorted(
        (r.window_start.strftime("%H:%M"), r.total_revenue, r.num_transactions)
        for r in df.collect()
    )


def test_complete_mode_counts_late_rows(spark, scratch):
    write_batches(spark, f"{scratch}/bus", LATE_SCRIPT)
    drained(spark, f"{scratch}/bus", scratch, "complete")
    assert summary(sinks.latest_snapshot(spark, f"{scratch}/out")) == [
        ("10:00", 130.0, 3),
        ("10:05", 6.0, 2),
    ]


def test_update_mode_drops_the_late_row(spark, scratch):
    write_batches(spark, f"{scratch}/bus", LATE_SCRIPT)
    drained(spark, f"{scratch}/bus", scratch, "update")
    emitted = summary(spark.read.parquet(f"{scratch}/out"))
    assert emitted == [("10:00", 30.0, 2), ("10:05", 5.0, 1), ("10:05", 6.0, 2)]
    final = sinks.latest_per_key(spark, f"{scratch}/out", ["window_start", "category"])
    assert summary(final) == [("10:00", 30.0, 2), ("10:05", 6.0, 2)]


def test_append_mode_emits_closed_windows_only(spark, scratch):
    write_batches(spark, f"{scratch}/bus", LATE_SCRIPT)
    drained(spark, f"{scratch}/bus", scratch, "append")
    assert summary(spark.read.parquet(f"{scratch}/out")) == [("10:00", 30.0, 2)]


def test_replay_matches_the_real_stream(spark, scratch):
    ranges = write_batches(spark, f"{scratch}/bus", LATE_SCRIPT)
    log = spark.createDataFrame(
        [(b, TOPIC, 0, s, e, dt.datetime(2026, 1, 4, 12), True) for b, s, e in ranges],
        "batch_id long, topic string, partition int, start_offset long, end_offset long, "
        "trigger_time timestamp, committed boolean",
    )
    bus = read_bus(spark, f"{scratch}/bus")

    def decode(df):
        return decode_transactions(df, True, ("batch_id",)).withColumnRenamed("bus_batch_id", "batch_id")

    replay = RP.Replay(bus, log, decode)
    assert summary(replay.append()) == [("10:00", 30.0, 2)]
    assert summary(replay.update()) == [("10:00", 30.0, 2), ("10:05", 6.0, 2)]
    late = replay.late_rows().collect()
    assert [(r.offset, r.batch_id, r.watermark) for r in late] == [(4, 3, at(4, 10))]


def test_landing_survives_rerun_and_stray_files(spark, scratch):
    write_batches(spark, f"{scratch}/bus", LATE_SCRIPT)
    for _ in range(2):
        stream = decode_transactions(read_bus_stream(spark, f"{scratch}/bus", "bus-*.parquet", 1), False)
        query = land_transactions(
            stream, f"{scratch}/landed", f"{scratch}/ckpt", available_now=True, files_per_trigger=1
        )
        run_until_drained([query])
        assert read_transactions(spark, f"{scratch}/landed").count() == 6
    part = sorted(glob.glob(f"{scratch}/landed/part-*.parquet"))[0]
    shutil.copy(part, os.path.join(os.path.dirname(part), "part-99999-copy.parquet"))
    assert read_transactions(spark, f"{scratch}/landed").count() == 6
    assert read_transactions(spark, f"{scratch}/missing").count() == 0


def test_live_dashboard_equals_batch_after_restart(spark, scratch):
    """Five triggers over two runs, merged after every second one."""
    state, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    assert live.live_stats(spark, state).first().total_transactions == 0
    assert live.live_categories(spark, state).count() == live.live_top_transactions(spark, state).count() == 0

    def run():
        stream = decode_transactions(read_bus_stream(spark, f"{scratch}/bus", "bus-*.parquet", 1), False)
        query = live.live_dashboard(stream, state, ckpt, available_now=True, top_n=3, block=2)
        run_until_drained([query])

    write_batches(spark, f"{scratch}/bus", LATE_SCRIPT[:3])
    run()
    assert live.live_stats(spark, state).first().total_transactions == 4
    write_batches(spark, f"{scratch}/more", LATE_SCRIPT[3:], start_offset=4)
    for name in sorted(n for n in os.listdir(f"{scratch}/more") if n.startswith("bus-")):
        if name.endswith(".parquet"):
            target = f"{scratch}/bus/{name.replace('bus-', 'bus-1')}"
            shutil.copy(f"{scratch}/more/{name}", target)
            os.utime(target, (1_800_000_000, 1_800_000_000))
    run()
    batch = decode_transactions(read_bus(spark, f"{scratch}/bus"), False)
    assert sorted(os.listdir(f"{scratch}/state/total/measures")) == ["block=0", "block=1"]
    assert live.live_stats(spark, state).collect() == D.dashboard_stats(batch).collect()
    assert live.live_categories(spark, state).collect() == D.dashboard_categories(batch).collect()
    assert live.live_cities(spark, state).collect() == D.dashboard_cities(batch).collect()
    assert live.live_payments(spark, state).collect() == D.dashboard_payments(batch).collect()
    assert live.live_chart_series(spark, state).collect() == D.chart_series(batch).collect()
    assert live.live_top_transactions(spark, state, 3).collect() == D.dashboard_top_transactions(batch, 3).collect()


@pytest.mark.parametrize("mode", ["append", "update"])
def test_stream_drops_a_late_row_right_after_the_watermark_moved(spark, scratch, mode):
    """The late row comes in the very trigger that follows the watermark's advance."""
    script = [LATE_SCRIPT[0], LATE_SCRIPT[1], LATE_SCRIPT[3]]
    ranges = write_batches(spark, f"{scratch}/bus", script)
    drained(spark, f"{scratch}/bus", scratch, mode)
    log = spark.createDataFrame(
        [(b, TOPIC, 0, s, e, dt.datetime(2026, 1, 4, 12), True) for b, s, e in ranges],
        "batch_id long, topic string, partition int, start_offset long, end_offset long, "
        "trigger_time timestamp, committed boolean",
    )

    def decode(df):
        return decode_transactions(df, True, ("batch_id",)).withColumnRenamed("bus_batch_id", "batch_id")

    replay = RP.Replay(read_bus(spark, f"{scratch}/bus"), log, decode)
    if mode == "append":
        live_rows, expected = spark.read.parquet(f"{scratch}/out"), replay.append()
        assert summary(expected) == [("10:00", 30.0, 2)]
    else:
        live_rows = sinks.latest_per_key(spark, f"{scratch}/out", ["window_start", "category"])
        expected = replay.update()
        assert summary(expected) == [("10:00", 30.0, 2), ("10:05", 5.0, 1)]
    assert summary(live_rows) == summary(expected)
    assert spark.conf.get("spark.sql.streaming.statefulOperator.allowMultiple") == "true"


def test_alert_sink_without_rows_reads_empty(spark, scratch):
    write_batches(spark, f"{scratch}/bus", LATE_SCRIPT[:2])
    from tillflow.streaming.alerts import high_ticket_alerts

    decoded = decode_transactions(read_bus_stream(spark, f"{scratch}/bus", "bus-*.parquet"), True)
    q = high_ticket_alerts(decoded, f"{scratch}/alerts", f"{scratch}/ckpt", 1e9, available_now=True)
    run_until_drained([q])
    got = sinks.read_sink(spark, f"{scratch}/alerts", decoded.schema)
    assert got.count() == 0 and got.columns == decoded.columns


def test_curated_table_and_quarantine_hold_every_record(spark, scratch):
    """A retry with another amount replaces the row, also after a restart."""
    first, later, broken = record("a", at(0, 1), 10), record("a", at(0, 1), 12), "heartbeat"
    write_batches(spark, f"{scratch}/bus", [[first, record("b", at(0, 2), 5), broken], [later, record("c", None, 1)]])
    for _ in range(2):
        stream = read_bus_stream(spark, f"{scratch}/bus", "bus-*.parquet", 1)
        run_until_drained(curated.curated_ingest(stream, scratch, f"{scratch}/ckpt", available_now=True))
        rows = sinks.latest_per_key(spark, f"{scratch}/curated", ["transaction_id"]).collect()
        assert sorted((r.transaction_id, r.amount, r.versions, r.offset) for r in rows) == [
            ("a", 12.0, 2, 3), ("b", 5.0, 1, 1)
        ]
        aside = spark.read.parquet(f"{scratch}/quarantine").collect()
        assert sorted((r.offset, r.reason) for r in aside) == [(2, "no transaction id"), (4, "no event time")]
