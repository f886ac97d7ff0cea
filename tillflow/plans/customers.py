"""Customer and trend jobs over the landed table of a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import active_users as A
from tillflow.operators import customers as C
from tillflow.operators import recommend
from tillflow.plans.tables import landed
from tillflow.session import new_work_dir


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rfm_scores(landed(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.customer_segments(landed(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cohort_retention(landed(spark, data_dir), "week")


def period_comparison(
    spark: SparkSession,
    data_dir: str,
    base: tuple[dt.date, dt.date] | None = None,
    other: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """KPIs of two periods side by side, each from its first to its last UTC date.

    By default the table's last 7 days against the 7 days before them.
    """
    tx = landed(spark, data_dir)
    if base and other:
        days = [[(day - dt.date(1970, 1, 1)).days for day in period] for period in (base, other)]
    else:
        last = C.newest_day(tx) or 0
        days = [(last - 13, last - 7), (last - 6, last)]
    kpis = [C.period_kpis(name, C.within_days(tx, *period)) for name, period in zip(("base", "other"), days)]
    return C.compare_periods(kpis[0].unionByName(kpis[1]), "base", "other")


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.revenue_forecast(landed(spark, data_dir), "category")


def category_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories that each user has not bought, scored by what similar users bought."""
    return recommend.category_recommendations(landed(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: distinct users of the last 1, 7 and 30 days, from stored daily sketches."""
    folder = new_work_dir(spark, "active_users")
    A.add_days(landed(spark, data_dir), folder)
    return A.active_users(A.read_days(spark, folder))
