"""Sink helpers shared by the streaming jobs.

Every sink carries its own checkpoint, so a rerun or restart continues where
the last committed micro-batch ended and lands no record twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def with_trigger(
    writer: DataStreamWriter, processing_time: str | None, available_now: bool = False
) -> DataStreamWriter:
    """Processing-time trigger, or drain what is there and stop (``availableNow``)."""
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


@contextmanager
def current_watermark(spark: SparkSession) -> Iterator[None]:
    """Queries started inside drop late rows by the watermark of all earlier triggers.

    By default Spark prepares for chained stateful operators and filters late
    rows with the watermark of the trigger before, so a row can still join a
    window that the watermark has closed. A query keeps the setting it started
    with, also after a restart; the session gets its own value back.
    """
    setting = "spark.sql.streaming.statefulOperator.allowMultiple"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def append_parquet(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = "30 seconds",
    available_now: bool = False,
    partition_by: list[str] | None = None,
    name: str | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every row to a Parquet folder through the file sink and its commit log.

    ``files_per_trigger`` merges each micro-batch into at most that many files
    (fewer small files when triggers are frequent).
    """
    if files_per_trigger:
        stream = stream.coalesce(files_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger, available_now).start()


def console(
    stream: DataFrame,
    mode: str = "append",
    trigger: str | None = "10 seconds",
    available_now: bool = False,
    num_rows: int = 20,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Print each trigger's row count and a look at its first ``num_rows`` rows.

    ``num_rows`` only sets how much is displayed: just these rows reach the
    driver, however large the trigger.
    """
    writer = stream.writeStream.outputMode(mode).foreachBatch(
        lambda batch, epoch_id: show_batch(batch, epoch_id, num_rows)
    )
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    with current_watermark(stream.sparkSession):
        return with_trigger(writer, trigger, available_now).start()


def show_batch(batch: DataFrame, epoch_id: int, num_rows: int) -> None:
    """Print the size of a trigger's output and its first rows, untruncated."""
    print(f"Trigger {epoch_id}: {batch.count()} rows")
    batch.show(num_rows, truncate=False)


def snapshot_per_epoch(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    mode: str = "complete",
    trigger: str | None = "30 seconds",
    available_now: bool = False,
    show_rows: int = 0,
) -> StreamingQuery:
    """Write each trigger's output to ``out_dir/epoch=<id>``, and print ``show_rows`` of it.

    Rewriting an epoch replaces its folder, so a replayed trigger overwrites
    itself. In complete mode the newest epoch is the whole result; in update
    mode the newest row per key across epochs is.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        path = f"{out_dir}/epoch={epoch_id}"
        batch.write.mode("overwrite").parquet(path)
        if show_rows:
            show_batch(batch.sparkSession.read.schema(batch.schema).parquet(path), epoch_id, show_rows)

    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    with current_watermark(stream.sparkSession):
        return with_trigger(writer, trigger, available_now).start()


def latest_snapshot(spark: SparkSession, out_dir: str, schema: StructType | None = None) -> DataFrame:
    """The newest epoch of a complete-mode snapshot folder.

    With ``schema`` (the aggregate's), a stream that never ran a trigger
    gives an empty frame.
    """
    try:
        newest = spark.read.parquet(out_dir).agg(F.max("epoch")).first()[0]
    except AnalysisException as err:
        if schema is not None and ("PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)):
            return spark.createDataFrame([], schema)
        raise
    return spark.read.parquet(f"{out_dir}/epoch={newest or 0}")


def latest_per_key(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """For update-mode snapshots: each key's row from the newest epoch that changed it."""
    snaps = spark.read.parquet(out_dir)
    values = [c for c in snaps.columns if c not in keys and c != "epoch"]
    latest = snaps.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("epoch")).alias("_row")
    )
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def read_sink(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """What an append sink holds, read with the stream's schema.

    The sink's commit log decides which files count; a sink that never
    received a row gives an empty frame instead of failing schema inference.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
