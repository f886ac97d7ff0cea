"""The streaming consumer: decode bus records, land them, keep the live aggregate.

One decoded stream fans out to independent queries: the Parquet landing (the
system of record), the windowed-revenue aggregate and, optionally, console
views of raw rows and of the aggregate. Each query has its own checkpoint, so
a failing console or aggregate query never stops the landing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.schema import TRANSACTION_FIELDS
from tillflow.sources.bus import decode_transactions
from tillflow.streaming import sinks
from tillflow.streaming.windowed import windowed_revenue_stream


def land_transactions(
    decoded: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = "30 seconds",
    available_now: bool = False,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every decoded row, late or malformed, to the landed Parquet folder."""
    return sinks.append_parquet(
        decoded, path, checkpoint, trigger, available_now, files_per_trigger=files_per_trigger
    )


def without_retries(messages: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Decoded transactions of a bus stream, each once however often its message was sent.

    A retry repeats an earlier message byte by byte, at most ``delay`` later. The state
    forgets a message when the watermark on the send time has passed it by that much.
    A transaction sent again with other values is a correction and stays, and so does
    every message without a transaction id.
    """
    decoded = decode_transactions(messages, carry=("timestamp", "value"))
    place = F.concat_ws(":", "partition", "offset")
    message = F.when(F.col("transaction_id").isNotNull(), F.md5("bus_value")).otherwise(place)
    sent = decoded.withColumn("message", message).withWatermark("bus_timestamp", delay)
    return sent.dropDuplicatesWithinWatermark(["message"]).select(*TRANSACTION_FIELDS)


@dataclass
class PipelineConfig:
    """Where and how often the consumer's queries write."""

    landed_path: str
    checkpoint_root: str
    aggregate_path: str | None = None
    window: str = "1 minute"
    delay: str = "1 minute"
    mode: str = "complete"
    landing_trigger: str = "30 seconds"
    aggregate_trigger: str = "30 seconds"
    console_trigger: str = "10 seconds"
    console: bool = True
    available_now: bool = False
    files_per_trigger: int | None = None


def start_pipeline(messages: DataFrame, config: PipelineConfig) -> list[StreamingQuery]:
    """Start the consumer's queries over a bus stream; returns them, landing first.

    The aggregate goes to epoch snapshots under ``aggregate_path`` when given,
    and is printed from there, else only to the console.
    """
    decoded = decode_transactions(messages, keep_position=False)
    ckpt = config.checkpoint_root.rstrip("/")
    queries = [
        land_transactions(
            decoded,
            config.landed_path,
            f"{ckpt}/landed",
            config.landing_trigger,
            config.available_now,
            config.files_per_trigger,
        )
    ]
    agg = windowed_revenue_stream(decoded, config.window, config.delay)
    if config.aggregate_path:
        queries.append(
            sinks.snapshot_per_epoch(
                agg,
                config.aggregate_path,
                f"{ckpt}/aggregate",
                config.mode,
                config.aggregate_trigger,
                config.available_now,
                show_rows=20 if config.console else 0,
            )
        )
    if config.console:
        queries.append(
            sinks.console(
                decoded,
                "append",
                config.console_trigger,
                config.available_now,
                checkpoint=f"{ckpt}/console_rows",
            )
        )
    if config.console and not config.aggregate_path:
        queries.append(
            sinks.console(
                agg,
                config.mode,
                config.aggregate_trigger,
                config.available_now,
                checkpoint=f"{ckpt}/console_aggregate",
            )
        )
    return queries


def run_until_drained(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception():
            raise q.exception()


def console_rows(decoded: DataFrame, trigger: str = "10 seconds", available_now: bool = False) -> StreamingQuery:
    """Print decoded rows as they arrive, untruncated."""
    return sinks.console(decoded, "append", trigger, available_now)


def console_aggregate(
    agg: DataFrame, mode: str = "complete", trigger: str = "30 seconds", available_now: bool = False
) -> StreamingQuery:
    """Print the windowed aggregate each trigger (the whole result in complete mode)."""
    return sinks.console(agg, mode, trigger, available_now)
