"""Streaming jobs over the bus table of a data folder, run until the bus is drained.

Each job reads ``tx_messages.parquet`` as a stream, runs its queries with an
``availableNow`` trigger into a fresh folder under the checkpoint root, and
returns what the sink holds, read back with Spark. In production the same
functions run on ``read_kafka`` with processing-time triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import dashboard as D
from tillflow.operators import periods, visits, watch
from tillflow.plans.tables import BUS, EVENTS, bus, landed, offset_log, table_path
from tillflow.schema import TRANSACTION_SCHEMA
from tillflow.session import configure_session, materialize, new_work_dir
from tillflow.sources.bus import decode_transactions, read_bus_stream, read_file_stream
from tillflow.sources.landed import read_transactions
from tillflow.streaming import alerts, attributed, bursts, curated, live, partials, resume, sinks
from tillflow.streaming.ingest import (
    PipelineConfig,
    land_transactions,
    run_until_drained,
    start_pipeline,
    without_retries,
)
from tillflow.streaming.users import distinct_users_per_hour
from tillflow.streaming.windowed import windowed_revenue_stream


def _bus_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return read_bus_stream(spark, table_path(data_dir, BUS))


def _decoded_stream(spark: SparkSession, data_dir: str, keep_position: bool = False) -> DataFrame:
    return decode_transactions(_bus_stream(spark, data_dir), keep_position=keep_position)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer over the whole bus; return the landed folder read back."""
    work = new_work_dir(spark, "stream_ingest")
    config = PipelineConfig(
        landed_path=f"{work}/landed",
        checkpoint_root=f"{work}/checkpoints",
        aggregate_path=f"{work}/aggregate",
        available_now=True,
    )
    run_until_drained(start_pipeline(_bus_stream(spark, data_dir), config))
    return read_transactions(spark, config.landed_path)


def stream_windowed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete-mode windowed aggregate after the bus has drained."""
    work = new_work_dir(spark, "windowed_complete")
    agg = windowed_revenue_stream(_decoded_stream(spark, data_dir))
    q = sinks.snapshot_per_epoch(agg, f"{work}/out", f"{work}/checkpoint", "complete", available_now=True)
    run_until_drained([q])
    return sinks.latest_snapshot(spark, f"{work}/out", agg.schema)


def high_ticket_alerts(spark: SparkSession, data_dir: str, threshold: float = 1000.0) -> DataFrame:
    """Alerts appended while the bus streams by, read back from the alert folder."""
    work = new_work_dir(spark, "high_ticket_alerts")
    decoded = _decoded_stream(spark, data_dir, keep_position=True)
    q = alerts.high_ticket_alerts(
        decoded, f"{work}/alerts", f"{work}/checkpoint", threshold, available_now=True
    )
    run_until_drained([q])
    return sinks.read_sink(spark, f"{work}/alerts", decoded.schema)


def land_by_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the bus partitioned by event date; return the folder read back."""
    work = new_work_dir(spark, "land_by_event_date")
    decoded = _decoded_stream(spark, data_dir)
    q = alerts.land_by_event_date(decoded, f"{work}/landed", f"{work}/checkpoint", available_now=True)
    run_until_drained([q])
    landed = sinks.read_sink(spark, f"{work}/landed", alerts.with_event_date(decoded).schema)
    return landed.select(*TRANSACTION_SCHEMA.fieldNames(), "event_date")


def stream_distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per event-time hour, complete mode, after draining."""
    work = new_work_dir(spark, "distinct_users")
    agg = distinct_users_per_hour(_decoded_stream(spark, data_dir))
    q = sinks.snapshot_per_epoch(agg, f"{work}/out", f"{work}/checkpoint", "complete", available_now=True)
    run_until_drained([q])
    return sinks.latest_snapshot(spark, f"{work}/out", agg.schema)


def resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart from the offset log; return what the restarted consumer landed."""
    work = new_work_dir(spark, "resume_ingest")
    log = offset_log(spark, data_dir)
    q = resume.resume_ingest(
        bus(spark, data_dir), _bus_stream(spark, data_dir), log, work, f"{work}/checkpoint", available_now=True
    )
    run_until_drained([q])
    return resume.committed_rows(spark, work, resume.first_open_batch(log))


def curated_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per transaction on the bus, after draining it; the rest is quarantined."""
    work = new_work_dir(spark, "curated_ingest")
    messages = _bus_stream(spark, data_dir)
    run_until_drained(curated.curated_ingest(messages, work, f"{work}/checkpoint", available_now=True))
    columns = ["partition", "offset", *TRANSACTION_SCHEMA.fieldNames(), "versions"]
    return sinks.latest_per_key(spark, f"{work}/curated", ["transaction_id"]).select(*columns)


def _live_state(spark: SparkSession, data_dir: str) -> str:
    work = new_work_dir(spark, "live_dashboard")
    q = live.live_dashboard(
        _decoded_stream(spark, data_dir), f"{work}/state", f"{work}/checkpoint", available_now=True
    )
    run_until_drained([q])
    return f"{work}/state"


def live_dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.live_stats(spark, _live_state(spark, data_dir))


def live_dashboard_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.live_categories(spark, _live_state(spark, data_dir))


def live_dashboard_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.live_cities(spark, _live_state(spark, data_dir))


def live_dashboard_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.live_payments(spark, _live_state(spark, data_dir))


def live_top_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.live_top_transactions(spark, _live_state(spark, data_dir))


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All live panels as JSON records (panel, position, record) from one stream run."""
    state = _live_state(spark, data_dir)
    measures = live.live_measures(spark, state)
    top = D.format_top_transactions(
        D.largest_rows(live.live_top_rows(spark, state), 10, "position"), keep=["position"]
    )
    return D.panel_records(
        D.stats_from_grouped(measures),
        D.numbered_categories(measures),
        D.numbered_cities(measures),
        D.numbered_payments(measures),
        top,
    )


def fraud_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag suspicious records as the bus streams by; return the flag folder read back."""
    from tillflow.operators.fraud import fraud_flags

    work = new_work_dir(spark, "fraud_flags")
    decoded = decode_transactions(_bus_stream(spark, data_dir), keep_position=True, carry=("timestamp",))
    flags = fraud_flags(decoded)
    q = sinks.append_parquet(flags, f"{work}/flags", f"{work}/checkpoint", available_now=True)
    run_until_drained([q])
    return sinks.read_sink(spark, f"{work}/flags", flags.schema)


def _event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop's visitor events as a stream."""
    configure_session(spark)
    path = table_path(data_dir, EVENTS)
    return read_file_stream(spark, path, spark.read.parquet(path).schema)


def visit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visitors' visits, kept current while events stream by, late ones included."""
    work = new_work_dir(spark, "visit_log")
    events = _event_stream(spark, data_dir)
    q = partials.keep_current(
        events, visits.visits, visits.join_visits, f"{work}/visits", f"{work}/checkpoint", available_now=True
    )
    run_until_drained([q])
    schema = visits.visits(spark.createDataFrame([], events.schema)).schema
    return partials.current(spark, visits.join_visits, f"{work}/visits", schema)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored totals per day: those of the landed history, then kept current from the bus."""
    work = new_work_dir(spark, "daily_sales")
    history = periods.daily_totals(landed(spark, data_dir))
    partials.start_from(history, f"{work}/days")
    q = partials.keep_current(
        _decoded_stream(spark, data_dir),
        periods.daily_totals,
        periods.merge_totals,
        f"{work}/days",
        f"{work}/checkpoint",
        available_now=True,
    )
    run_until_drained([q])
    return partials.current(spark, periods.merge_totals, f"{work}/days", history.schema)


def sales_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, week and month totals per category, city and payment method from stored days."""
    return periods.sales_by_period(daily_sales(spark, data_dir))


def retry_free_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the bus without the messages that producers sent again; return the folder read back."""
    work = new_work_dir(spark, "retry_free_ingest")
    sent_once = without_retries(_bus_stream(spark, data_dir))
    run_until_drained([land_transactions(sent_once, f"{work}/landed", f"{work}/checkpoint", available_now=True)])
    return read_transactions(spark, f"{work}/landed")


def purchase_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases that are at least the user's fifth within ten minutes, flagged on the stream."""
    work = new_work_dir(spark, "purchase_bursts")
    decoded = decode_transactions(_bus_stream(spark, data_dir), carry=("timestamp",))
    flags = bursts.purchase_bursts(decoded)
    run_until_drained([sinks.append_parquet(flags, f"{work}/flags", f"{work}/checkpoint", available_now=True)])
    return sinks.read_sink(spark, f"{work}/flags", flags.schema)


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase of the visitors with the view or click before it, kept current on the stream."""
    work = new_work_dir(spark, "purchase_attribution")
    q = attributed.keep_attributed(_event_stream(spark, data_dir), work, f"{work}/checkpoint", available_now=True)
    run_until_drained([q])
    return attributed.credited_purchases(spark, work)


def revenue_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each minute's revenue of the past hour beside the same hour a day earlier, from the stream."""
    work = new_work_dir(spark, "revenue_watch")
    decoded = decode_transactions(_bus_stream(spark, data_dir), carry=("timestamp",))
    q = partials.keep_current(
        decoded, watch.sales, watch.merge_sales, f"{work}/sales", f"{work}/checkpoint", available_now=True
    )
    run_until_drained([q])
    schema = watch.sales(spark.createDataFrame([], decoded.schema)).schema
    merged = partials.current(spark, watch.merge_sales, f"{work}/sales", schema)
    return watch.revenue_watch(materialize(merged, "sales"))
