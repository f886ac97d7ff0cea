"""Active users of any range of days, from one distinct-count sketch a day.

Distinct users of several days are not the sum of the days' counts. Sketches of
users merge without counting anyone twice, so a range needs a few kilobytes a
day and no transaction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Buckets of a sketch, as a power of two: a standard error of 0.8 % in up to 16 KB.
SKETCH_BITS = 14
DAYS_SCHEMA = "users binary, event_date date"


def add_days(tx: DataFrame, folder: str) -> None:
    """Add the users of these transactions to the daily sketches in ``folder``.

    Late rows only add a sketch to their day, and rows added twice change no
    count. Rows without a user or an event time are left out.
    """
    known = tx.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    days = known.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users")
    )
    days.write.mode("append").partitionBy("event_date").parquet(folder)


def read_days(spark: SparkSession, folder: str) -> DataFrame:
    """The daily sketches: ``users, event_date``, one row or more a day."""
    return spark.read.schema(DAYS_SCHEMA).parquet(folder)


def users_between(days: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``active_users`` of the days from ``first`` to ``last``, both included; reads no other day."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("users"))
    chosen = days.where(F.col("event_date").between(F.lit(first), F.lit(last)))
    return chosen.agg(F.coalesce(merged, F.lit(0)).alias("active_users"))


def active_users(days: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per day with purchases: distinct users of the last 1, 7 and 30 days, that day included."""
    merged = days.groupBy("event_date").agg(F.hll_union_agg("users").alias("users"))
    counted = merged.select("users", F.posexplode(F.expr(f"sequence(event_date, event_date + {max(spans) - 1})")))
    counted = counted.toDF("users", "age", "event_date").join(days.select("event_date").distinct(), "event_date")
    return counted.groupBy("event_date").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < span, F.col("users")))).alias(f"users_{span}d")
        for span in spans
    ])
