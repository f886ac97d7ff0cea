"""Restarting a stopped consumer from its offset log.

Batches marked committed have landed and stay as they are. The one batch that
was planned but cut short is run again with exactly its logged offsets; the
stream then reads every later record. All batches append to one folder, each
in a sub-folder of its own, and are logged when complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.schema import OFFSET_LOG_SCHEMA, TRANSACTION_FIELDS, TRANSACTION_SCHEMA
from tillflow.sources.bus import decode_transactions
from tillflow.sources.offset_log import resume_points
from tillflow.streaming.sinks import read_sink, with_trigger


def land_batch(messages: DataFrame, batch_id: int, folder: str) -> None:
    """Land one batch's records in ``folder/landed`` and commit it in ``folder/offsets``.

    A batch that ended before its commit is replaced when run again.
    """
    rows = decode_transactions(messages, keep_position=False)
    rows.write.mode("overwrite").parquet(f"{folder}/landed/batch={batch_id}")
    ranges = messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset")
    )
    entry = ranges.select(
        F.lit(batch_id).cast("long").alias("batch_id"),
        "topic",
        "partition",
        "start_offset",
        "end_offset",
        F.current_timestamp().alias("trigger_time"),
        F.lit(True).alias("committed"),
    )
    entry.write.mode("overwrite").parquet(f"{folder}/offsets/batch={batch_id}")


def committed_rows(spark: SparkSession, folder: str, first_batch: int = 0) -> DataFrame:
    """Rows of the committed batches from ``first_batch`` on, in the landed table's columns."""
    landed = read_sink(spark, f"{folder}/landed", TRANSACTION_SCHEMA)
    log = read_sink(spark, f"{folder}/offsets", OFFSET_LOG_SCHEMA)
    if "batch" not in landed.columns:
        return landed
    done = log.select(F.col("batch_id").alias("batch")).distinct()
    rows = landed.where(F.col("batch") >= first_batch).join(done, "batch", "left_semi")
    return rows.select(*TRANSACTION_FIELDS)


def first_open_batch(log: DataFrame) -> int:
    """Id of the batch that was cut short, or else of the next one."""
    open_batch = F.min(F.when(~F.col("committed"), F.col("batch_id")))
    return log.agg(F.coalesce(open_batch, F.max("batch_id") + 1, F.lit(0))).first()[0]


def resume_ingest(
    history: DataFrame,
    messages: DataFrame,
    log: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: str | None = "30 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Land what the committed batches of ``log`` had not landed, then keep going.

    ``history`` reads the bus as a table, for the batch that was cut short;
    ``messages`` reads it as a stream. Partitions missing from the log were
    never planned, so the stream reads all of their records. Started again with
    the same checkpoint, the stream goes on where it stopped.
    """
    spark = history.sparkSession
    batch = first_open_batch(log)
    points = resume_points(log)
    place = ["topic", "partition"]
    logged = read_sink(spark, f"{folder}/offsets", OFFSET_LOG_SCHEMA)
    if logged.where(F.col("batch_id") == batch).isEmpty():
        cut_short = history.join(points, place).where("offset >= redo_start AND offset < redo_end")
        land_batch(cut_short.select(*history.columns), batch, folder)
    later = messages.join(points, place, "left").where("redo_end IS NULL OR offset >= redo_end")
    writer = later.select(*messages.columns).writeStream.foreachBatch(
        lambda rows, epoch: land_batch(rows, batch + 1 + epoch, folder)
    )
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger, available_now).start()
