"""Batch jobs over the bus tables of a data folder: decoding, publishing, replay.

Each job takes ``(spark, data_dir)`` and reads ``tx_messages.parquet``,
``offset_log.parquet`` and, where needed, ``transactions.parquet`` from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import bus_metrics as M
from tillflow.operators import fields
from tillflow.operators import replay as RP
from tillflow.plans.tables import bus, decoded_bus, landed, offset_log
from tillflow.session import checkpoint_root, new_work_dir
from tillflow.sources.bus import complete_objects, decode_transactions, encode_transactions, publish_folder
from tillflow.sources import warehouse
from tillflow.sources.landed import union_batches as union_frames


def decode_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bus record decoded into the eight fields, with partition and offset."""
    return decoded_bus(spark, data_dir)


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the landed table as JSON messages, publish them to a folder, read them back."""
    out = new_work_dir(spark, "published")
    publish_folder(encode_transactions(landed(spark, data_dir)), out)
    return spark.read.text(out)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed history plus the newly decoded bus records, aligned by column name."""
    return union_frames(landed(spark, data_dir), decoded_bus(spark, data_dir, keep_position=False))


def ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.ingest_rate(bus(spark, data_dir))


def ingest_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = decode_transactions(bus(spark, data_dir), keep_position=False, carry=("timestamp",))
    return M.ingest_latency_quantiles(decoded)


def _replay(spark: SparkSession, data_dir: str) -> RP.Replay:
    checkpoint_root(spark)

    def decode(placed: DataFrame) -> DataFrame:
        return decode_transactions(placed, keep_position=True, carry=("batch_id",)).withColumnRenamed(
            "bus_batch_id", "batch_id"
        )

    return RP.Replay(bus(spark, data_dir), offset_log(spark, data_dir), decode)


def stream_windowed_revenue_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the append-mode aggregate emitted over the logged micro-batches."""
    return _replay(spark, data_dir).append()


def stream_windowed_revenue_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final sink state of the update-mode aggregate over the logged micro-batches."""
    return _replay(spark, data_dir).update()


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the watermark excluded, with the watermark in force for their batch."""
    return _replay(spark, data_dir).late_rows()


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every logged micro-batch read, lost and found broken, and how long records waited."""
    log = offset_log(spark, data_dir)
    read = RP.assign_batches(bus(spark, data_dir), log)
    decoded = decode_transactions(read, keep_position=False, carry=("batch_id", "trigger_time", "timestamp"))
    return M.ingest_audit(decoded, log)


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids sent more than once on the bus, with how the copies differ."""
    decoded = decode_transactions(bus(spark, data_dir), keep_position=False, carry=("timestamp", "value"))
    return M.duplicate_transactions(decoded)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed history and the bus into a star schema; return the facts with their labels."""
    folder = new_work_dir(spark, "warehouse")
    warehouse.load(landed(spark, data_dir), folder, "history")
    warehouse.load(decoded_bus(spark, data_dir, keep_position=False), folder, "bus")
    return warehouse.read_sales(spark, folder)


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that the messages on the bus hold, by JSON type, with how often and when."""
    return fields.message_fields(complete_objects(bus(spark, data_dir), "timestamp"))
