"""Visits of the shop: runs of a visitor's events without a long break.

A visit is a span of time with counts, and spans merge like events do: two that
lie at most the gap apart are one. So the same step makes visits of events and
joins visits that a late event connects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MINUTES = 30
KINDS = ("view", "click", "purchase")
COUNTS = ["events", *(f"{kind}s" for kind in KINDS)]


def moments(events: DataFrame) -> DataFrame:
    """Events summed per user and moment, each a span of no length.

    ``events`` has user_id, ts and event_type. Events without user or time are left
    out; all types count as events.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    at = F.col("ts").cast("timestamp")
    counts = [F.count_if(F.col("event_type") == kind).alias(f"{kind}s") for kind in KINDS]
    per_moment = known.groupBy("user_id", at.alias("visit_start")).agg(F.count("*").alias("events"), *counts)
    return per_moment.select("user_id", "visit_start", F.col("visit_start").alias("visit_end"), *COUNTS)


def _join(spans: DataFrame, gap_minutes: int, keys: list[str]) -> DataFrame:
    by_time = Window.partitionBy(*keys).orderBy("visit_start", "visit_end")
    before = by_time.rowsBetween(Window.unboundedPreceding, -1)
    pause = F.unix_micros("visit_start") - F.unix_micros(F.max("visit_end").over(before))
    starts = F.coalesce(pause > gap_minutes * 60_000_000, F.lit(True)).cast("long")
    numbered = spans.withColumn("_starts", starts).withColumn("_visit", F.sum("_starts").over(by_time))
    return numbered.groupBy(*keys, "_visit").agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        *[F.sum(c).alias(c) for c in COUNTS],
    ).select("user_id", "visit_start", "visit_end", *COUNTS)


def join_visits(spans: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Visits from spans that may overlap, touch or lie apart, in any order.

    Spans are joined within each day first, so a visitor with very many events is
    one task's work a day at most, and then across days.
    """
    daily = _join(spans.withColumn("_day", F.to_date("visit_start")), gap_minutes, ["user_id", "_day"])
    return _join(daily, gap_minutes, ["user_id"])


def visits(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per visit: user_id, visit_start, visit_end and its events by type."""
    return join_visits(moments(events), gap_minutes)
