"""Sales per day that add up to any range of days, active users included.

A day's totals hold a sketch of its users. Sketches merge without counting a user
twice, so weeks, months and free ranges come from stored days, never from raw rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import exact_sum, or_zero, round_half_even

DIMENSIONS = ("category", "city", "payment_method")
PERIODS = ("day", "week", "month")
# Registers of a user sketch as a power of two: a relative error of 0.8 % on average.
SKETCH_BITS = 14
KEYS = ["day", "dimension", "label"]


def daily_totals(tx: DataFrame) -> DataFrame:
    """``day, dimension, label`` with transactions, revenue, items and a sketch of the users.

    Dimension 'all' has no label and counts every row; the others count rows with
    an id. Rows without event time are left out.
    """
    views = [F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("label"))]
    views += [F.struct(F.lit(c).alias("dimension"), F.col(c).alias("label")) for c in DIMENSIONS]
    dated = tx.where(F.col("timestamp").isNotNull()).withColumn("day", F.to_date("timestamp"))
    spread = dated.withColumn("view", F.explode(F.array(*views))).select("*", "view.*")
    whole = F.col("dimension") == "all"
    return spread.where(whole | F.col("label").isNotNull()).groupBy(*KEYS).agg(
        F.count_if(whole | F.col("transaction_id").isNotNull()).alias("transactions"),
        exact_sum().alias("revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("items"),
        F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"),
    )


def merge_totals(totals: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Totals of separate rows or days added up per ``keys``."""
    return totals.groupBy(*keys).agg(
        F.sum("transactions").alias("transactions"),
        F.try_sum("revenue").alias("revenue"),
        F.sum("items").alias("items"),
        F.hll_union_agg("users").alias("users"),
    )


def _shown(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.select(
        *keys,
        "transactions",
        round_half_even(or_zero(F.col("revenue"))).alias("revenue"),
        "items",
        F.hll_sketch_estimate("users").alias("active_users"),
    )


def sales_by_period(daily: DataFrame) -> DataFrame:
    """Totals per day, week (from Monday) and month, for every dimension and label."""

    def start(period: str) -> Column:
        return F.col("day") if period == "day" else F.trunc("day", period)

    parts = [daily.select(F.lit(p).alias("period"), start(p).alias("period_start"), "*") for p in PERIODS]
    keys = ["period", "period_start", "dimension", "label"]
    return _shown(merge_totals(reduce(DataFrame.union, parts), keys), *keys)


def sales_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Totals from ``first`` to ``last``, both included, for every dimension and label."""
    chosen = daily.where(F.col("day").between(F.lit(first), F.lit(last)))
    return _shown(merge_totals(chosen, ["dimension", "label"]), "dimension", "label")
