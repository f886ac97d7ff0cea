"""Batch jobs over the landed transaction table of a data folder.

Each job takes ``(spark, data_dir)``, reads ``transactions.parquet`` from that
folder with the fixed schema and returns the result DataFrame unevaluated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import breakdowns as B
from tillflow.operators import dashboard as D
from tillflow.operators import funnel
from tillflow.operators import insights as I
from tillflow.operators import windows as W
from tillflow.plans import report as R
from tillflow.plans.tables import LANDED, landed, table_path
from tillflow.session import configure_session, new_work_dir


def overview_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.overview_counts(landed(spark, data_dir))


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.global_stats(landed(spark, data_dir))


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.category_breakdown(landed(spark, data_dir))


def city_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.city_breakdown(landed(spark, data_dir))


def payment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.payment_breakdown(landed(spark, data_dir))


def user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.user_spend(landed(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.top_users(landed(spark, data_dir), 10)


def top_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.top_transactions(landed(spark, data_dir), 10)


def best_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.best_category(landed(spark, data_dir))


def best_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.best_city(landed(spark, data_dir))


def city_category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.city_category_breakdown(landed(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.top_categories(landed(spark, data_dir), 3)


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.report_summary(landed(spark, data_dir))


def daily_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_report_summary(landed(spark, data_dir))


def report_markdown(
    spark: SparkSession, data_dir: str, generated_at: dt.datetime | None = None
) -> DataFrame:
    """The Markdown report, also written as a text file under the checkpoint folder."""
    path = new_work_dir(spark, "report")
    R.write_report(R.report_markdown(landed(spark, data_dir), generated_at), path)
    written = spark.read.text(path, wholetext=True)
    return written.select(F.regexp_replace("value", r"\n\z", "").alias("report"))


def dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.dashboard_stats(landed(spark, data_dir))


def dashboard_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.dashboard_categories(landed(spark, data_dir))


def dashboard_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.dashboard_cities(landed(spark, data_dir))


def dashboard_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.dashboard_payments(landed(spark, data_dir))


def dashboard_top_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.dashboard_top_transactions(landed(spark, data_dir), 10)


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.recent_transactions(landed(spark, data_dir), 20)


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.chart_series(landed(spark, data_dir))


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.json_records(landed(spark, data_dir))


def city_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.city_top_category(landed(spark, data_dir))


def high_ticket(spark: SparkSession, data_dir: str, threshold: float = 1000.0) -> DataFrame:
    return I.high_ticket(landed(spark, data_dir), threshold)


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.peak_hours(landed(spark, data_dir), 1)


def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.sales_profile(landed(spark, data_dir))


def city_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.city_share(landed(spark, data_dir))


def windowed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.windowed_revenue(landed(spark, data_dir), "1 minute")


def windowed_revenue_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.windowed_revenue(landed(spark, data_dir), "1 hour")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh of the five polled panels over all landed rows, as JSON records."""
    return D.dashboard_refresh(landed(spark, data_dir))


def batch_report(spark: SparkSession, data_dir: str, generated_at: dt.datetime | None = None) -> DataFrame:
    """The full batch analysis: writes every output and the report, returns summary + text."""
    configure_session(spark)
    out = new_work_dir(spark, "batch_report")
    return R.batch_report(spark, table_path(data_dir, LANDED), out, generated_at)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of the same city, category or payment label that reports count apart."""
    from tillflow.operators.quality import label_variants as variants

    return variants(landed(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: visitors who viewed, went on to click and went on to buy."""
    configure_session(spark)
    events = spark.read.parquet(table_path(data_dir, "events.parquet"))
    return funnel.conversion_funnel(events)
