"""Sources and sinks at the edges: Kafka options, resume points, no-data checks, batch report."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

from tests.rows import RULE_ROWS, frame
from tests.streams import TOPIC, at, record, write_batches
from tillflow.plans import report as R
from tillflow.schema import OFFSET_LOG_SCHEMA
from tillflow.sources import compacted
from tillflow.sources.bus import decode_transactions, kafka_options, read_bus, read_bus_stream
from tillflow.sources.landed import has_data, read_transactions, union_batches
from tillflow.sources.offset_log import resume_offsets_json, resume_points
from tillflow.streaming import resume
from tillflow.streaming.ingest import land_transactions, run_until_drained


def test_kafka_options_subscribe_one_topic():
    opts = kafka_options("broker:9092", "shop", '{"shop": {"0": 5}}')
    assert opts["subscribe"] == "shop" and opts["startingOffsets"] == '{"shop": {"0": 5}}'
    assert opts["kafka.bootstrap.servers"] == "broker:9092" and "minPartitions" not in opts
    assert "failOnDataLoss" not in opts
    scaled = kafka_options("broker:9092", "shop", "latest", min_partitions=512, max_offsets_per_trigger=10_000_000)
    assert scaled["minPartitions"] == "512" and scaled["maxOffsetsPerTrigger"] == "10000000"


def test_resume_points_rerun_the_cut_short_batch(spark):
    t = dt.datetime(2026, 1, 5)
    log = spark.createDataFrame(
        [
            (0, "shop", 0, 10, 12, t, True),
            (1, "shop", 0, 12, 15, t, False),
            (0, "shop", 1, 3, 4, t, True),
            (1, "shop", 1, 4, 4, t, True),
        ],
        "batch_id long, topic string, partition int, start_offset long, end_offset long, "
        "trigger_time timestamp, committed boolean",
    )
    points = {(r.partition, r.redo_start, r.redo_end) for r in resume_points(log).collect()}
    assert points == {(0, 12, 15), (1, 4, 4)}
    assert json.loads(resume_offsets_json(resume_points(log))) == {"shop": {"0": 12, "1": 4}}


def test_no_data_is_reported_not_raised(spark, scratch):
    assert not has_data(spark, f"{scratch}/nothing")
    assert read_transactions(spark, f"{scratch}/nothing").count() == 0
    out = R.batch_report(spark, f"{scratch}/nothing", f"{scratch}/out", dt.datetime(2026, 1, 4))
    assert out.count() == 0 and "report" in out.columns


def test_batch_report_writes_outputs_and_text(spark, scratch):
    frame(spark, RULE_ROWS).write.parquet(f"{scratch}/landed")
    out = R.batch_report(spark, f"{scratch}/landed", f"{scratch}/out", dt.datetime(2026, 1, 4, 23, 56))
    row = out.first()
    assert row.total_transactions == 6 and row.report.startswith("# Sales up to 04/01/2026 23:56")
    for name in ("overview_counts", "category_breakdown", "top_users", "top_transactions", "report"):
        assert os.path.isdir(f"{scratch}/out/{name}")
    text = spark.read.text(f"{scratch}/out/report", wholetext=True).first().value
    assert text.rstrip("\n") == row.report.rstrip("\n")


def test_union_fills_missing_columns_with_nulls(spark):
    tx = frame(spark, RULE_ROWS)
    partial = tx.select("transaction_id", "amount")
    both = union_batches(tx, partial)
    assert both.count() == 12 and both.columns == tx.columns
    assert both.where("city is null").count() == 1 + 6


def test_compaction_keeps_every_landed_row_once(spark, scratch):
    """Rows landed by a stream before, between and after two compactions."""
    source, folder = f"{scratch}/landed", f"{scratch}/compacted"

    def land(n: int) -> None:
        write_batches(spark, f"{scratch}/new{n}", [[record(f"{n}{i}", at(n, i), i)] for i in range(3)])
        for name in os.listdir(f"{scratch}/new{n}"):
            if name.startswith("bus-"):
                os.makedirs(f"{scratch}/bus", exist_ok=True)
                shutil.copy(f"{scratch}/new{n}/{name}", f"{scratch}/bus/{n}-{name}")
        stream = decode_transactions(read_bus_stream(spark, f"{scratch}/bus", "*.parquet", 1), False)
        run_until_drained([land_transactions(stream, source, f"{scratch}/ckpt", available_now=True)])

    def ids() -> list[str]:
        return sorted(r.transaction_id for r in compacted.read_compacted(spark, source, folder).collect())

    assert compacted.compact(spark, source, folder) is None and ids() == []
    land(1)
    assert compacted.compact(spark, source, folder)
    assert ids() == ["10", "11", "12"]
    assert len(compacted.read_compacted(spark, source, folder).select("amount").inputFiles()) >= 1
    assert compacted.compact(spark, source, folder) is None
    land(2)
    assert ids() == ["10", "11", "12", "20", "21", "22"]
    assert compacted.compact(spark, source, folder)
    assert ids() == ["10", "11", "12", "20", "21", "22"]
    segments = [s.path for s in compacted.segments(spark, folder)]
    assert [spark.read.parquet(path).count() for path in segments] == [3, 3]


def test_batch_jobs_read_compacted_files(spark, scratch):
    from tillflow.plans import batch_jobs, maintenance

    tx = frame(spark, RULE_ROWS)
    for _ in range(3):
        tx.write.mode("append").parquet(f"{scratch}/transactions.parquet")
    try:
        assert maintenance.compact_landed(spark, scratch).count() == 18
        root = spark.conf.get(compacted.SETTING)
        tx.write.mode("append").parquet(f"{scratch}/transactions.parquet")
        assert batch_jobs.overview_counts(spark, scratch).first()[0] == 24
        files = maintenance.read_transactions_job(spark, scratch).inputFiles()
        assert any(root.split("/")[-1] in name for name in files)
    finally:
        spark.conf.unset(compacted.SETTING)


def test_restart_completes_the_landed_folder(spark, scratch):
    """Batches 0 and 1 are committed, batch 2 was cut short after writing a part."""
    batches = [[record(f"{b}{i}", at(b, i), i) for i in range(b + 1)] for b in range(5)]
    ranges = write_batches(spark, f"{scratch}/bus", batches)
    bus = read_bus(spark, f"{scratch}/bus")
    log = spark.createDataFrame(
        [(b, TOPIC, 0, s, e, dt.datetime(2026, 1, 4, 12), b < 2) for b, s, e in ranges[:3]],
        OFFSET_LOG_SCHEMA,
    )
    folder = f"{scratch}/consumer"
    for b, start, end in ranges[:2]:
        resume.land_batch(bus.where(f"offset >= {start} AND offset < {end}"), b, folder)
    torn = decode_transactions(bus.where("offset = 3"), False)
    torn.write.parquet(f"{folder}/landed/batch=2")
    assert resume.committed_rows(spark, folder).count() == 3
    for _ in range(2):
        stream = read_bus_stream(spark, f"{scratch}/bus", "bus-*.parquet", 2)
        run_until_drained([
            resume.resume_ingest(bus, stream, log, folder, f"{scratch}/ckpt", available_now=True)
        ])
        got = sorted(r.transaction_id for r in resume.committed_rows(spark, folder).collect())
        assert got == sorted(f"{b}{i}" for b in range(5) for i in range(b + 1))
        redone = spark.read.parquet(f"{folder}/landed/batch=2").select("transaction_id").collect()
        assert sorted(r[0] for r in redone) == ["20", "21", "22"]
