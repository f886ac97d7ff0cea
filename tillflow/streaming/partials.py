"""Results kept current by a stream as partial results that can be merged.

Each trigger writes a small summary of the rows it read. A ``merge`` function turns
any number of summaries into one, in any order, so late and repeated rows need
no state and no watermark, and batch boundaries don't matter. Triggers are numbered
in blocks. The first trigger of a block folds the block before it into a new total,
so a reader merges one total and the triggers of one block, however long the stream
has run. A trigger that runs again replaces its own summary and counts once.

Summaries lie in ``recent/block=…/batch=…`` and ``total/block=…``; ``merged`` lists the
blocks that were folded completely.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillflow.streaming.sinks import read_sink, with_trigger

# Triggers between two merges.
BLOCK = 100
Step = Callable[[DataFrame], DataFrame]


def keep_current(
    stream: DataFrame,
    summarize: Step,
    merge: Step,
    folder: str,
    checkpoint: str,
    trigger: str | None = "1 minute",
    available_now: bool = False,
    block: int = BLOCK,
) -> StreamingQuery:
    """Start the query that writes a summary of every trigger to ``folder``.

    ``summarize`` turns the rows of one trigger into a summary; ``merge`` turns joined
    summaries into one with the same columns.
    """

    def write(batch: DataFrame, number: int) -> None:
        this, place = divmod(number, block)
        summary = summarize(batch)
        if this and not place:
            fold_block(batch.sparkSession, merge, folder, this - 1, summary.schema)
        summary.write.mode("overwrite").parquet(f"{folder}/recent/block={this}/batch={number}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger, available_now).start()


def start_from(summary: DataFrame, folder: str) -> None:
    """Begin with the summary of rows from before the stream. Call it once, before the first trigger."""
    summary.write.parquet(f"{folder}/total/block=-1")


def _last_folded(spark: SparkSession, folder: str) -> int:
    """Number of the newest block in the total, -1 before any."""
    merged = read_sink(spark, f"{folder}/merged", "block long")
    return merged.agg(F.coalesce(F.max("block"), F.lit(-1))).first()[0]


def fold_block(spark: SparkSession, merge: Step, folder: str, block: int, schema: StructType) -> None:
    """Fold a finished block and the total before it into the next total.

    The total counts once its number is listed, so readers see the old or the new
    state, never a mix.
    """
    if _last_folded(spark, folder) >= block:
        return
    current(spark, merge, folder, schema).write.mode("overwrite").parquet(f"{folder}/total/block={block}")
    done = spark.range(1).select(F.lit(block).cast("long").alias("block"))
    done.coalesce(1).write.mode("append").parquet(f"{folder}/merged")


def current(spark: SparkSession, merge: Step, folder: str, schema: StructType) -> DataFrame:
    """The merged summary of everything the stream has read; empty before its first trigger."""
    done = _last_folded(spark, folder)
    total = read_sink(spark, f"{folder}/total/block={done}", schema)
    recent = read_sink(spark, f"{folder}/recent/block={done + 1}", schema).select(*schema.fieldNames())
    return merge(total.unionByName(recent))
