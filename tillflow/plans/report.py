"""The batch report: thirteen headline values, per day or overall, and their Markdown.

``report_summary`` reads the table once: a grouping-sets aggregation per user,
city and category, then one small aggregation over those grouped rows gives
the counts (one grouped row per distinct value), the money totals and the
best category and city (``min_by`` over per-group sums). No join, no
broadcast, no group collected anywhere. The daily form adds the UTC event
date to every grouping set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.eventtime import utc_date
from tillflow.functions.money import amount_or_null, mean_of, money, to_double
from tillflow.functions.text import euros, plain, report_time, thousands
from tillflow.operators import breakdowns as B

SUMMARY_COLUMNS = [
    "total_transactions",
    "total_users",
    "total_cities",
    "total_categories",
    "revenue_total",
    "avg_amount",
    "max_amount",
    "min_amount",
    "best_category",
    "best_category_revenue",
    "best_city",
    "best_city_revenue",
    "items_sold",
]


_SETS = ("user_id", "city", "category")


def _grouped(tx: DataFrame, keys: list[str]) -> DataFrame:
    """Per-group measures for every key in ``_SETS`` (each with ``keys``), in one pass.

    One scan and one shuffle: grouping sets (keys + user), (keys + city),
    (keys + category). Each row carries flags telling which set it belongs to.
    """
    sets = [[*keys, c] for c in _SETS]
    m = money()
    return tx.groupingSets(sets, *keys, *_SETS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(m).alias("amt_sum"),
        F.count(m).alias("amt_cnt"),
        F.max(amount_or_null()).alias("amt_max"),
        F.min(amount_or_null()).alias("amt_min"),
        F.sum("quantity").alias("qty_sum"),
        *[(F.grouping(c) == 0).alias(f"_in_{c}") for c in _SETS],
    )


def _best_of(key: str) -> Column:
    """Aggregate over grouped rows: the ``key`` group with the highest exact revenue.

    Ties go to the smaller key, a null key last; a group of only null amounts
    ranks after every group with revenue.
    """
    inside = F.col(f"_in_{key}")
    rank = F.struct(
        F.col("amt_sum").isNull(), -F.col("amt_sum"), F.col(key).isNull(), F.col(key)
    )
    value = F.struct(F.col(key).alias("k"), F.col("amt_sum").alias("r"))
    return F.min_by(F.when(inside, value), F.when(inside, rank))


def summarize(tx: DataFrame, keys: list[str]) -> DataFrame:
    """The thirteen headline values per ``keys`` (one row overall when empty).

    Counts treat null as a value: each distinct key, null included, is one
    grouped row. Money totals add up the category groups' exact sums.
    """
    grouped = _grouped(tx, keys)
    in_cat = F.col("_in_category")

    def over_categories(c: Column) -> Column:
        return F.when(in_cat, c)

    s = F.sum(over_categories(F.col("amt_sum")))
    n = F.sum(over_categories(F.col("amt_cnt")))
    aggs = [
        F.coalesce(F.sum(over_categories(F.col("n_rows"))), F.lit(0)).cast("bigint").alias("total_transactions"),
        F.count(F.when(F.col("_in_user_id"), 1)).alias("total_users"),
        F.count(F.when(F.col("_in_city"), 1)).alias("total_cities"),
        F.count(F.when(in_cat, 1)).alias("total_categories"),
        to_double(s).alias("revenue_total"),
        mean_of(s, n).alias("avg_amount"),
        F.max(over_categories(F.col("amt_max"))).alias("max_amount"),
        F.min(over_categories(F.col("amt_min"))).alias("min_amount"),
        _best_of("category").alias("_cat"),
        _best_of("city").alias("_city"),
        F.sum(over_categories(F.col("qty_sum"))).cast("bigint").alias("items_sold"),
    ]
    out = (grouped.groupBy(*keys) if keys else grouped).agg(*aggs)
    return out.select(
        *keys,
        "total_transactions",
        "total_users",
        "total_cities",
        "total_categories",
        "revenue_total",
        "avg_amount",
        "max_amount",
        "min_amount",
        F.col("_cat.k").alias("best_category"),
        to_double(F.col("_cat.r")).alias("best_category_revenue"),
        F.col("_city.k").alias("best_city"),
        to_double(F.col("_city.r")).alias("best_city_revenue"),
        "items_sold",
    )


def report_summary(tx: DataFrame) -> DataFrame:
    """One row, also for empty input: the report's thirteen headline values."""
    return summarize(tx, [])


def daily_report_summary(tx: DataFrame) -> DataFrame:
    """The thirteen values per UTC event date; rows without event time left out."""
    dated = tx.where(F.col("timestamp").isNotNull()).withColumn(
        "event_date", utc_date(F.col("timestamp"))
    )
    return summarize(dated, ["event_date"]).orderBy("event_date")


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("n/a"))


def _table(heading: str, rows: dict[str, Column]) -> list[Column]:
    """A section: its heading and one table row per named value."""
    lines = [F.lit(""), F.lit(f"## {heading}"), F.lit(""), F.lit("| Measure | Value |"), F.lit("|---|---:|")]
    return lines + [F.concat(F.lit(f"| {name} | "), value, F.lit(" |")) for name, value in rows.items()]


def markdown_column(generated_at: dt.datetime) -> Column:
    """Markdown text of a summary row: a stamped title, then one table per section.

    A stamp without a time zone is UTC.
    """
    c = F.col
    stamp = generated_at if generated_at.tzinfo else generated_at.replace(tzinfo=dt.timezone.utc)

    def leader(name: str) -> Column:
        return F.concat(_text(c(name)), F.lit(", "), euros(thousands(c(f"{name}_revenue"), 2)))

    sections = [
        *_table("Activity", {
            "Transactions": thousands(c("total_transactions")),
            "Customers": _text(c("total_users")),
            "Cities": _text(c("total_cities")),
            "Product categories": _text(c("total_categories")),
        }),
        *_table("Money", {
            "Revenue": euros(thousands(c("revenue_total"), 2)),
            "Average sale": euros(plain(c("avg_amount"))),
            "Highest sale": euros(plain(c("max_amount"))),
            "Lowest sale": euros(plain(c("min_amount"))),
        }),
        *_table("Leaders", {
            "Top category": leader("best_category"),
            "Top city": leader("best_city"),
            "Articles sold": thousands(c("items_sold")),
        }),
    ]
    title = F.concat(F.lit("# Sales up to "), report_time(F.lit(stamp)))
    return F.concat_ws("\n", title, *sections, F.lit(""))


def markdown_from_summary(summary: DataFrame, generated_at: dt.datetime) -> DataFrame:
    """Render summary rows as the Markdown report, one ``report`` column."""
    return summary.select(markdown_column(generated_at).alias("report"))


def report_markdown(tx: DataFrame, generated_at: dt.datetime | None = None) -> DataFrame:
    """The Markdown report of ``tx`` stamped with ``generated_at`` (default: now, UTC)."""
    stamp = generated_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return markdown_from_summary(report_summary(tx), stamp)


def write_report(report: DataFrame, path: str) -> None:
    """Write the one-row report as a text file (a folder with one part file).

    Refuses to replace an existing folder.
    """
    report.coalesce(1).write.mode("errorifexists").text(path)


def run_analysis(tx: DataFrame) -> dict[str, DataFrame]:
    """Breakdowns and top lists of one table, in report order."""
    return {
        "overview_counts": B.overview_counts(tx),
        "global_stats": B.global_stats(tx),
        "category_breakdown": B.category_breakdown(tx),
        "city_breakdown": B.city_breakdown(tx),
        "payment_breakdown": B.payment_breakdown(tx),
        "top_users": B.top_users(tx),
        "top_transactions": B.top_transactions(tx),
    }


def batch_report(
    spark: SparkSession,
    landed_path: str,
    out_dir: str,
    generated_at: dt.datetime | None = None,
) -> DataFrame:
    """The batch analysis run over the landed folder.

    Reads one snapshot with the fixed schema, writes each breakdown and top
    list as Parquet under ``out_dir`` and the report under ``out_dir/report``,
    and returns the summary row with its report text. ``out_dir`` must not
    hold earlier outputs; nothing existing is replaced. An absent or empty
    folder is reported as no data and returns no row.
    """
    from tillflow.sources.compacted import read_landed
    from tillflow.sources.landed import has_data

    stamp = generated_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if not has_data(spark, landed_path):
        empty = report_summary(spark.createDataFrame([], read_landed(spark, landed_path).schema))
        return empty.withColumn("report", F.lit(None).cast("string")).limit(0)
    # One listing of the files serves all outputs; each reads only its columns.
    tx = read_landed(spark, landed_path)
    for name, df in run_analysis(tx).items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    with_text = report_summary(tx).select("*", markdown_column(stamp).alias("report"))
    with_text.write.mode("errorifexists").parquet(f"{out_dir}/summary")
    summary = spark.read.parquet(f"{out_dir}/summary")
    write_report(summary.select("report"), f"{out_dir}/report")
    return summary
