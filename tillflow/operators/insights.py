"""Derived shop insights: city summaries, high tickets, hourly profile, shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.eventtime import utc_hour
from tillflow.functions.money import (
    exact_count,
    exact_sum,
    mean_half_up,
    or_zero,
    round_half_up,
    to_double,
)
from tillflow.operators.ordering import asc, desc


def city_top_category(tx: DataFrame) -> DataFrame:
    """Per city: revenue, row count, average basket and top category by revenue.

    Aggregates once per (city, category), then ranks the few categories of
    each city; the city totals are sums of the pair totals, so they stay exact.
    """
    pairs = tx.groupBy("city", "category").agg(
        exact_sum().alias("_rev"),
        exact_count().alias("_cnt"),
        F.count(F.lit(1)).alias("_rows"),
    )
    in_city = Window.partitionBy("city")
    ranked = pairs.select(
        "*",
        F.row_number()
        .over(in_city.orderBy(F.col("category").isNull(), desc("_rev"), asc("category")))
        .alias("_rank"),
        F.sum("_rev").over(in_city).alias("_city_rev"),
        F.sum("_cnt").over(in_city).alias("_city_cnt"),
        F.sum("_rows").over(in_city).alias("_city_rows"),
    )
    return ranked.where(F.col("_rank") == 1).select(
        "city",
        round_half_up(F.col("_city_rev")).alias("total_revenue"),
        F.col("_city_rows").cast("bigint").alias("transaction_count"),
        mean_half_up(F.col("_city_rev"), F.col("_city_cnt")).alias("avg_basket"),
        F.col("category").alias("top_category"),
    )


def high_ticket(tx: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """Rows whose amount is strictly above ``threshold``; null and NaN never qualify.

    A plain predicate, so it reaches the Parquet scan as a pushed filter and
    works on streams unchanged.
    """
    a = F.col("amount")
    return tx.where((a > F.lit(threshold)) & ~F.isnan(a))


def sales_by_hour(tx: DataFrame) -> DataFrame:
    """Revenue (rounded) and row count per UTC hour of day; null times left out."""
    return (
        tx.where(F.col("timestamp").isNotNull())
        .groupBy(utc_hour(F.col("timestamp")).alias("hour"))
        .agg(exact_sum().alias("_rev"), F.count(F.lit(1)).alias("transactions"))
    )


def sales_profile(tx: DataFrame) -> DataFrame:
    """The hourly series behind the peak hour, hour 0 first."""
    return sales_by_hour(tx).select(
        "hour", round_half_up(F.col("_rev")).alias("revenue"), "transactions"
    ).orderBy("hour")


def peak_hours(tx: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` hours of day with the highest exact revenue, earlier hour on ties."""
    top = sales_by_hour(tx).orderBy(desc("_rev"), asc("hour")).limit(n)
    return top.select("hour", round_half_up(F.col("_rev")).alias("revenue"), "transactions")


def city_share(tx: DataFrame) -> DataFrame:
    """Each non-null city's share of revenue in percent, unrounded.

    The total runs over the grouped rows (one per city), not over the table.
    """
    per_city = (
        tx.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(or_zero(exact_sum()).alias("_rev"))
    )
    total = to_double(F.sum("_rev").over(Window.partitionBy()))
    revenue = to_double(F.col("_rev"))
    return per_city.select(
        "city",
        revenue.alias("revenue"),
        F.when(total != 0, F.lit(100.0) * revenue / total).alias("share_pct"),
    ).orderBy(desc("revenue"), asc("city"))
