"""Live dashboard: panels kept current from the bus stream, incrementally.

Instead of recomputing all history on every refresh, each trigger writes
mergeable partial results for the records it read:

* ``measures``: additive measures summed per category, per city, per payment
  method and per user, exact decimal money;
* ``top``: that trigger's largest rows, enough to rebuild any top-n up to
  ``top_n``.

Triggers are numbered in blocks. The first trigger of a block folds the block
before it into a new total, so a refresh reads one total and the triggers of
one block, however long the stream has run. A trigger rewrites only its own
folder, so a replayed trigger replaces its earlier output and nothing is
counted twice. Before the first trigger all panels are empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators import dashboard as D
from tillflow.schema import TRANSACTION_SCHEMA
from tillflow.streaming.sinks import read_sink, with_trigger

# Triggers between two merges.
BLOCK = 100


def live_dashboard(
    decoded: DataFrame,
    state_dir: str,
    checkpoint: str,
    trigger: str | None = "10 seconds",
    available_now: bool = False,
    top_n: int = 10,
    block: int = BLOCK,
) -> StreamingQuery:
    """Start the query that keeps the dashboard's partial results current.

    ``block`` is the number of triggers between two merges.
    """

    def write_partials(batch: DataFrame, batch_id: int) -> None:
        number, place = divmod(batch_id, block)
        if number and not place:
            merge_block(batch.sparkSession, state_dir, number - 1, top_n)
        batch = batch.persist()
        try:
            folder = f"block={number}/batch={batch_id}"
            D.largest_rows(batch, top_n).write.mode("overwrite").parquet(f"{state_dir}/top/{folder}")
            D.grouped_measures(batch).write.mode("overwrite").parquet(f"{state_dir}/measures/{folder}")
        finally:
            batch.unpersist()

    writer = decoded.writeStream.foreachBatch(write_partials).option(
        "checkpointLocation", checkpoint
    )
    return with_trigger(writer, trigger, available_now).start()


def _last_merged(spark: SparkSession, state_dir: str) -> int:
    """Number of the newest block folded into a total, -1 before any merge."""
    merged = read_sink(spark, f"{state_dir}/merged", "block long")
    return merged.agg(F.coalesce(F.max("block"), F.lit(-1))).first()[0]


def merge_block(spark: SparkSession, state_dir: str, block: int, top_n: int) -> None:
    """Fold a finished block and the total before it into the next total.

    The total counts once its number is logged, after it is written, so
    readers see the old or the new state, never a mix.
    """
    if _last_merged(spark, state_dir) >= block:
        return
    top = D.largest_rows(live_top_rows(spark, state_dir), top_n)
    top.write.mode("overwrite").parquet(f"{state_dir}/total/top/block={block}")
    measures = live_measures(spark, state_dir)
    measures.write.mode("overwrite").parquet(f"{state_dir}/total/measures/block={block}")
    done = spark.range(1).select(F.lit(block).cast("long").alias("block"))
    done.coalesce(1).write.mode("append").parquet(f"{state_dir}/merged")


def _current(spark: SparkSession, state_dir: str, kind: str, like: DataFrame) -> DataFrame:
    """The newest total of ``kind`` and the triggers since, with the columns of ``like``."""
    done = _last_merged(spark, state_dir)
    total = read_sink(spark, f"{state_dir}/total/{kind}/block={done}", like.schema)
    recent = read_sink(spark, f"{state_dir}/{kind}/block={done + 1}", like.schema)
    return total.unionByName(recent.select(*like.columns))


def live_measures(spark: SparkSession, state_dir: str) -> DataFrame:
    """Measures per single key over everything the stream has read."""
    nothing = D.grouped_measures(spark.createDataFrame([], TRANSACTION_SCHEMA))
    return D.merge_grouped(_current(spark, state_dir, "measures", nothing))


def live_top_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Candidate rows for the top table."""
    return _current(spark, state_dir, "top", spark.createDataFrame([], TRANSACTION_SCHEMA))


def live_stats(spark: SparkSession, state_dir: str) -> DataFrame:
    return D.stats_from_grouped(live_measures(spark, state_dir))


def live_categories(spark: SparkSession, state_dir: str) -> DataFrame:
    return D.categories_panel(live_measures(spark, state_dir))


def live_cities(spark: SparkSession, state_dir: str) -> DataFrame:
    return D.cities_panel(live_measures(spark, state_dir))


def live_payments(spark: SparkSession, state_dir: str) -> DataFrame:
    return D.payments_panel(live_measures(spark, state_dir))


def live_top_transactions(spark: SparkSession, state_dir: str, n: int = 10) -> DataFrame:
    return D.format_top_transactions(D.largest_rows(live_top_rows(spark, state_dir), n))


def live_chart_series(spark: SparkSession, state_dir: str) -> DataFrame:
    return D.chart_series_from(live_measures(spark, state_dir))
