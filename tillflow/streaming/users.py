"""Approximate active users per event-time hour, kept incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_users_per_hour(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct non-null users per 1-hour event-time window.

    Exact distinct counts are not supported on streams; a HyperLogLog++ sketch
    per window is mergeable, fixed in size and accurate to about ``rsd``.
    """
    grouped = (
        decoded.where(F.col("timestamp").isNotNull())
        .groupBy(F.window("timestamp", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.approx_count_distinct("user_id", rsd).alias("active_users"),
        )
    )
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "transactions",
        "active_users",
    )
