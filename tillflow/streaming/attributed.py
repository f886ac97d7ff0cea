"""Purchases credited to views and clicks while events arrive, late ones included.

Each trigger stores its events by day and credits anew the purchases of the days
that it touches: its own days and, as a view may lead to a purchase the next day, the
days after them. Other days stay as they are. Every trigger writes to a folder of
its own, so one that runs again replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.attribution import HOURS, SLIM, attribute_purchases, relevant
from tillflow.streaming.sinks import read_sink, with_trigger


def keep_attributed(
    events: DataFrame, folder: str, checkpoint: str, trigger: str | None = "1 minute", available_now: bool = False
) -> StreamingQuery:
    """Start the query that keeps the credited purchases under ``folder`` current."""

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        new = relevant(batch).withColumn("day", F.to_date("ts"))
        new.write.mode("overwrite").partitionBy("day").parquet(f"{folder}/events/batch={number}")
        stored = read_sink(spark, f"{folder}/events", f"{SLIM}, day date, batch long")
        days = stored.where(F.col("batch") == number).select("day").distinct()
        touched = days.union(days.select(F.date_add("day", 1))).distinct()
        needed = touched.union(touched.select(F.date_sub("day", 1))).distinct()
        found = attribute_purchases(stored.join(needed, "day", "left_semi").drop("day", "batch"), HOURS)
        found = found.withColumn("day", F.to_date("purchase_ts")).join(touched, "day", "left_semi")
        found.write.mode("overwrite").partitionBy("day").parquet(f"{folder}/credited/batch={number}")

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger, available_now).start()


def credited_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """All purchases of the stream with what they are credited to, each day as last written."""
    nothing = attribute_purchases(spark.createDataFrame([], SLIM))
    schema = nothing.withColumns({"day": F.lit(None).cast("date"), "batch": F.lit(None).cast("long")}).schema
    written = read_sink(spark, f"{folder}/credited", schema)
    newest = written.groupBy("day").agg(F.max("batch").alias("batch"))
    return written.join(newest, ["day", "batch"], "left_semi").select(*nothing.columns)
