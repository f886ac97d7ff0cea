"""Replaying a consumer's logged micro-batches as one batch job.

A streaming consumer's offset log says which bus offsets each micro-batch
read. Given the log, every event-time decision the stream made can be
recomputed declaratively: which batch read a record, the watermark in force
for each batch (latest event time of all earlier batches minus the delay),
which rows arrived too late for their window, and what an ``append`` or
``update`` aggregate emitted.

Placing records in batches is a range lookup. It runs as an equi-join on
(topic, partition, offset block) followed by the exact range test, so each
record meets only the few ranges that overlap its block and no range is
ever compared with the whole bus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.eventtime import MINUTE_MICROS, floor_time
from tillflow.operators.windows import windowed_revenue
from tillflow.session import materialize

# Batch ids per block when the watermark prefix is computed in two levels.
_BATCH_BLOCK = 1024


def _block_size(mean_span: float | None) -> int:
    """A power of two near the mean offset span of one logged range."""
    span = max(1.0, float(mean_span or 1.0))
    size = 1
    while size * 2 <= span:
        size *= 2
    return size


def assign_batches(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Messages read by a logged batch, each with its ``batch_id`` and ``trigger_time``.

    Records outside every logged range are dropped; repeated rows stay.
    """
    ranges = log.where(F.col("end_offset") > F.col("start_offset")).select(
        "batch_id", "topic", "partition", "start_offset", "end_offset", "trigger_time"
    )
    span = ranges.agg(F.avg(F.col("end_offset") - F.col("start_offset"))).first()[0]
    block = _block_size(span)
    blocks = ranges.withColumn(
        "_blk",
        F.explode(
            F.sequence(
                F.floor(F.col("start_offset") / block).cast("long"),
                F.floor((F.col("end_offset") - 1) / block).cast("long"),
            )
        ),
    )
    keyed = messages.withColumn("_blk", F.floor(F.col("offset") / block).cast("long"))
    joined = keyed.join(blocks, ["topic", "partition", "_blk"]).where(
        (F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset"))
    )
    return joined.drop("_blk", "start_offset", "end_offset")


def batch_watermarks(placed: DataFrame, log: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Per logged batch: latest event time it read (``batch_max``) and the watermark in
    force for it (the latest event time of all earlier batches minus ``delay``).

    ``placed`` holds decoded rows with ``batch_id`` and ``timestamp``. The
    running maximum runs in two levels (blocks of batch ids, then within a
    block), so no single task sees every batch unless the log is tiny.
    """
    batch_max = placed.where(F.col("timestamp").isNotNull()).groupBy("batch_id").agg(
        F.max("timestamp").alias("batch_max")
    )
    batches = log.select("batch_id").distinct().join(batch_max, "batch_id", "left")
    batches = batches.withColumn("_blk", F.floor(F.col("batch_id") / _BATCH_BLOCK))
    before = Window.unboundedPreceding
    per_block = batches.groupBy("_blk").agg(F.max("batch_max").alias("_bmx"))
    per_block = per_block.select(
        "_blk", F.max("_bmx").over(Window.orderBy("_blk").rowsBetween(before, -1)).alias("_prev")
    )
    inside = batches.select(
        "batch_id",
        "_blk",
        "batch_max",
        F.max("batch_max")
        .over(Window.partitionBy("_blk").orderBy("batch_id").rowsBetween(before, -1))
        .alias("_in"),
    )
    latest = F.greatest(F.col("_prev"), F.col("_in"))
    return inside.join(per_block, "_blk").select(
        "batch_id", "batch_max", (latest - F.expr(f"INTERVAL {delay}")).alias("watermark")
    )


def mark_late(
    placed: DataFrame,
    watermarks: DataFrame,
    size_micros: int = MINUTE_MICROS,
) -> DataFrame:
    """Rows with event time, their window and the watermark; ``late`` when the window
    ends at or before that watermark."""
    start = floor_time(F.col("timestamp"), size_micros)
    marks = watermarks.select("batch_id", "watermark")
    rows = placed.where(F.col("timestamp").isNotNull()).join(marks, "batch_id", "left")
    end = start + F.expr(f"INTERVAL {size_micros // 1_000_000} SECONDS")
    return rows.select(
        "*",
        start.alias("window_start"),
        F.coalesce(end <= F.col("watermark"), F.lit(False)).alias("late"),
    )


def late_row_audit(marked: DataFrame) -> DataFrame:
    """Every row left out as late, with the watermark that excluded it."""
    return marked.where("late").select(
        "partition",
        "offset",
        "batch_id",
        F.col("timestamp").alias("event_time"),
        "window_start",
        "watermark",
        "category",
        "amount",
    )


def replay_update(marked: DataFrame, size: str = "1 minute") -> DataFrame:
    """Final state of an ``update``-mode sink: every window that took a non-late row."""
    return windowed_revenue(marked.where(~F.col("late")), size)


def replay_append(
    marked: DataFrame, watermarks: DataFrame, size: str = "1 minute", delay: str = "1 minute"
) -> DataFrame:
    """What an ``append``-mode sink emitted: closed windows of non-late rows.

    A window is emitted once the final watermark (latest event time of all
    replayed rows minus ``delay``) has passed its end.
    """
    final = watermarks.agg(
        (F.max("batch_max") - F.expr(f"INTERVAL {delay}")).alias("_final"),
        F.lit(1).alias("_one"),
    )
    windows = replay_update(marked, size).withColumn("_one", F.lit(1))
    # ``final`` is a global aggregate: one row.
    closed = windows.join(F.broadcast(final), "_one").where(
        F.col("window_end") <= F.col("_final")
    )
    return closed.drop("_one", "_final")


class Replay:
    """One replay of a logged stream: rows placed in batches, watermarks, late marks.

    The decoded rows the replay needs (position, batch, event time, category,
    amount, id) are written once as a table under the checkpoint folder, which
    cuts the lineage: the later passes read that narrow table instead of parsing the
    bus again, and a lost executor recomputes nothing upstream of it.
    """

    COLUMNS = ["partition", "offset", "batch_id", "timestamp", "category", "amount", "transaction_id"]

    def __init__(self, messages: DataFrame, log: DataFrame, decode, delay: str = "1 minute"):
        placed = decode(assign_batches(messages, log)).select(*self.COLUMNS)
        self.placed = materialize(placed, "replay-placed")
        self.watermarks = materialize(batch_watermarks(self.placed, log, delay), "replay-watermarks")
        self.marked = mark_late(self.placed, self.watermarks)
        self.delay = delay

    def append(self, size: str = "1 minute") -> DataFrame:
        return replay_append(self.marked, self.watermarks, size, self.delay)

    def update(self, size: str = "1 minute") -> DataFrame:
        return replay_update(self.marked, size)

    def late_rows(self) -> DataFrame:
        return late_row_audit(self.marked)
