"""Streaming outputs that append decoded records as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.eventtime import utc_date
from tillflow.operators.insights import high_ticket
from tillflow.streaming import sinks


def high_ticket_alerts(
    decoded: DataFrame,
    path: str,
    checkpoint: str,
    threshold: float = 1000.0,
    trigger: str | None = "10 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Append every record whose amount is above ``threshold`` to an alert folder."""
    return sinks.append_parquet(high_ticket(decoded, threshold), path, checkpoint, trigger, available_now)


def with_event_date(decoded: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of the event time (null without one)."""
    return decoded.withColumn("event_date", utc_date(F.col("timestamp")))


def land_by_event_date(
    decoded: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = "30 seconds",
    available_now: bool = False,
    files_per_date: int = 4,
) -> StreamingQuery:
    """Land decoded records in one sub-folder per event date, null dates in their own.

    Daily jobs then read only their days through partition pruning. Each trigger
    writes at most ``files_per_date`` files a date, so a busy date is split over
    as many tasks.
    """
    dated = with_event_date(decoded)
    part = F.pmod(F.xxhash64("transaction_id", "user_id", "timestamp"), F.lit(files_per_date))
    return sinks.append_parquet(
        dated.repartition("event_date", part), path, checkpoint, trigger, available_now, ["event_date"]
    )
