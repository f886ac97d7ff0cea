"""Laws that hold on any input: counts add up, partitioning changes nothing, streams equal batch."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from tillflow.operators import dashboard as D
from tillflow.operators import insights as I
from tillflow.operators.windows import windowed_revenue
from tillflow.plans import stream_jobs
from tillflow.plans.tables import decoded_bus, landed


def test_shares_add_up_to_one_hundred(spark, odd_dir):
    total = I.city_share(landed(spark, odd_dir)).agg(F.sum("share_pct")).first()[0]
    assert math.isclose(total, 100.0, rel_tol=1e-9)


def test_drained_complete_stream_equals_batch_windows(spark, sf001):
    streamed = stream_jobs.stream_windowed_revenue(spark, sf001)
    batch = windowed_revenue(decoded_bus(spark, sf001, keep_position=False), "1 minute")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_live_panels_equal_batch_panels_over_the_bus(spark, sf001):
    decoded = decoded_bus(spark, sf001, keep_position=False)
    assert stream_jobs.live_dashboard_stats(spark, sf001).collect() == D.dashboard_stats(decoded).collect()
    assert stream_jobs.live_dashboard_payments(spark, sf001).collect() == D.dashboard_payments(decoded).collect()
    assert stream_jobs.live_top_transactions(spark, sf001).collect() == D.dashboard_top_transactions(decoded).collect()


def test_landed_stream_equals_decoded_bus(spark, sf001):
    landed_rows = stream_jobs.stream_ingest(spark, sf001)
    decoded = decoded_bus(spark, sf001, keep_position=False)
    assert landed_rows.count() == decoded.count()
    assert landed_rows.exceptAll(decoded).count() == 0


def test_pipeline_lands_rows_and_keeps_the_aggregate(spark, sf001, scratch):
    from tillflow.sources.bus import read_bus_stream
    from tillflow.sources.landed import read_transactions
    from tillflow.streaming.ingest import PipelineConfig, run_until_drained, start_pipeline
    from tillflow.streaming.sinks import latest_snapshot

    config = PipelineConfig(
        landed_path=f"{scratch}/landed",
        checkpoint_root=f"{scratch}/ckpt",
        aggregate_path=f"{scratch}/aggregate",
        console=False,
        available_now=True,
    )
    queries = start_pipeline(read_bus_stream(spark, f"{sf001}/tx_messages.parquet"), config)
    assert len(queries) == 2
    run_until_drained(queries)
    decoded = decoded_bus(spark, sf001, keep_position=False)
    landed_rows = read_transactions(spark, config.landed_path)
    assert landed_rows.exceptAll(decoded).count() == 0 and decoded.exceptAll(landed_rows).count() == 0
    agg = latest_snapshot(spark, config.aggregate_path)
    batch = windowed_revenue(decoded, "1 minute")
    assert agg.exceptAll(batch).count() == 0 and batch.exceptAll(agg).count() == 0
