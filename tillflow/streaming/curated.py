"""A clean transaction table from the bus: one current row per transaction.

Producers retry, so the bus may carry a transaction several times, sometimes
with a changed amount. The latest record counts. Records without id, amount or
event time cannot be used and go to quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.schema import TRANSACTION_FIELDS
from tillflow.sources.bus import decode_transactions
from tillflow.streaming import sinks


def unusable() -> Column:
    """Why a decoded record cannot be used; null if it can."""
    return (
        F.when(F.col("transaction_id").isNull(), "no transaction id")
        .when(F.col("amount").isNull() | F.isnan("amount"), "no amount")
        .when(F.col("timestamp").isNull(), "no event time")
    )


def current_records(decoded: DataFrame) -> DataFrame:
    """The latest usable record per transaction id, and how many there were.

    Latest by bus time, then partition, then offset, so the order of reading
    does not matter. ``decoded`` has positions and ``bus_timestamp``.
    """
    row = F.struct("partition", "offset", *[c for c in TRANSACTION_FIELDS if c != "transaction_id"])
    newest = F.max_by(row, F.struct("bus_timestamp", "partition", "offset"))
    valid = decoded.where(unusable().isNull())
    per_id = valid.groupBy("transaction_id").agg(newest.alias("row"), F.count(F.lit(1)).alias("versions"))
    return per_id.select("row.partition", "row.offset", *[
        F.col(c if c == "transaction_id" else f"row.{c}") for c in TRANSACTION_FIELDS
    ], "versions")


def curated_ingest(
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: str | None = "30 seconds",
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Start the two queries that keep ``folder/curated`` and ``folder/quarantine``.

    Each trigger writes the transactions it changed; ``sinks.latest_per_key``
    by transaction id reads the current table. A retry may come at any time, so
    the state keeps every id: use the RocksDB state store for large buses.
    """
    decoded = decode_transactions(messages, carry=("timestamp", "value"))
    rejected = decoded.withColumn("reason", unusable()).where(F.col("reason").isNotNull())
    rejected = rejected.select("partition", "offset", F.col("bus_value").alias("value"), "reason")
    return [
        sinks.append_parquet(
            rejected, f"{folder}/quarantine", f"{checkpoint}/quarantine", trigger, available_now
        ),
        sinks.snapshot_per_epoch(
            current_records(decoded), f"{folder}/curated", f"{checkpoint}/curated", "update", trigger, available_now
        ),
    ]
