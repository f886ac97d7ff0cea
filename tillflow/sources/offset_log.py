"""The micro-batch log of a streaming consumer: which bus offsets each batch read."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.schema import OFFSET_LOG_SCHEMA


def read_offset_log(spark: SparkSession, path: str) -> DataFrame:
    """The log, one row per (batch, topic, partition); repeated copies removed."""
    log = spark.read.schema(OFFSET_LOG_SCHEMA).parquet(path)
    return log.dropDuplicates(["batch_id", "topic", "partition"])


def resume_points(log: DataFrame) -> DataFrame:
    """Where a restarted consumer picks up, per (topic, partition).

    The batch that was planned but not committed is re-run with exactly its
    logged offsets; with every batch committed, reading resumes after the last
    one. Columns: topic, partition, redo_start, redo_end (redo_end equals
    redo_start when there is nothing to re-run).
    """
    per_partition = log.groupBy("topic", "partition").agg(
        F.min(F.when(~F.col("committed"), F.col("start_offset"))).alias("open_start"),
        F.max(F.when(~F.col("committed"), F.col("end_offset"))).alias("open_end"),
        F.max(F.when(F.col("committed"), F.col("end_offset"))).alias("done_end"),
    )
    start = F.coalesce("open_start", "done_end")
    return per_partition.select(
        "topic",
        "partition",
        start.alias("redo_start"),
        F.coalesce("open_end", "done_end").alias("redo_end"),
    )


def resume_offsets_json(points: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON for the resume points.

    Collects one row per bus partition, which is configuration-sized.
    """
    offsets: dict[str, dict[str, int]] = {}
    for row in points.select("topic", "partition", "redo_start").collect():
        offsets.setdefault(row.topic, {})[str(row.partition)] = int(row.redo_start)
    return json.dumps(offsets)
