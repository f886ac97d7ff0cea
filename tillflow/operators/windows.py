"""Event-time windowed revenue per category, for batch tables and streams alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import exact_count, exact_sum, mean_of, to_double

WINDOW_COLUMNS = [
    "window_start",
    "window_end",
    "category",
    "total_revenue",
    "avg_transaction",
    "num_transactions",
]


def windowed_revenue(tx: DataFrame, size: str = "1 minute") -> DataFrame:
    """Revenue, mean and id count per tumbling event-time window and category.

    Windows are ``[start, start + size)`` aligned to the epoch; rows without an
    event time are left out. The same expression serves a streaming frame
    (after ``withWatermark``) and a batch table.
    """
    s, n = exact_sum(), exact_count()
    grouped = (
        tx.where(F.col("timestamp").isNotNull())
        .groupBy(F.window("timestamp", size).alias("w"), "category")
        .agg(
            s.alias("_rev"),
            n.alias("_cnt"),
            F.count("transaction_id").alias("num_transactions"),
        )
    )
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "category",
        to_double(F.col("_rev")).alias("total_revenue"),
        mean_of(F.col("_rev"), F.col("_cnt")).alias("avg_transaction"),
        "num_transactions",
    )
