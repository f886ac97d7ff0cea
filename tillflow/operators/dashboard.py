"""Dashboard panels: KPIs, category/city/payment charts, top and recent tables.

Dashboard rules differ from the batch report on purpose: rows with a null key
are dropped, distinct counts ignore null, empty money sums are 0, counts per
group take only rows with a transaction id, and money is rounded half to even.

Panels are computed from *measures*: additive columns, per row or summed per
single key (one row per category, per city, per payment method and per user).
A batch panel takes per-row measures straight from the table; the refresh and
the live dashboard take the summed ones. Both give the same answer because
every measure is an exact sum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tillflow.functions.eventtime import event_time_text
from tillflow.functions.money import mean_half_even, money, or_zero, round_half_even
from tillflow.functions.text import short_id
from tillflow.operators.ordering import (
    asc,
    desc,
    largest_amount_order,
    latest_time_order,
    top_rows,
)
from tillflow.schema import TRANSACTION_FIELDS
from tillflow.session import materialize

MEASURE_KEYS = ["user_id", "city", "category", "payment_method"]
MEASURES = ["n_rows", "n_ids", "amt_sum", "amt_cnt", "qty_sum"]


def row_measures(tx: DataFrame) -> DataFrame:
    """Each row's contribution to every panel; no aggregation, no shuffle."""
    m = money()
    return tx.select(
        *MEASURE_KEYS,
        F.lit(1).cast("long").alias("n_rows"),
        F.col("transaction_id").isNotNull().cast("long").alias("n_ids"),
        m.alias("amt_sum"),
        m.isNotNull().cast("long").alias("amt_cnt"),
        F.col("quantity").cast("long").alias("qty_sum"),
    )


def merge_grouped(grouped: DataFrame) -> DataFrame:
    """Several ``grouped_measures`` of disjoint rows merged into one."""
    return grouped.groupBy(*MEASURE_KEYS, "_gid").agg(*[F.sum(c).alias(c) for c in MEASURES])


def stats_panel(measures: DataFrame) -> DataFrame:
    """KPI row: counts, distinct non-null users/cities/categories, revenue, mean, quantity."""
    s, n = F.sum("amt_sum"), F.sum("amt_cnt")
    return measures.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("total_transactions"),
        F.count_distinct("user_id").alias("total_users"),
        F.count_distinct("city").alias("total_cities"),
        F.count_distinct("category").alias("total_categories"),
        round_half_even(or_zero(s)).alias("revenue_total"),
        mean_half_even(s, n).alias("avg_amount"),
        F.coalesce(F.sum("qty_sum"), F.lit(0)).cast("bigint").alias("total_quantity"),
    )


def _key_panel(measures: DataFrame, key: str) -> DataFrame:
    grouped = measures.where(F.col(key).isNotNull()).groupBy(key)
    return grouped.agg(
        or_zero(F.sum("amt_sum")).alias("_exact"),
        F.coalesce(F.sum("n_ids"), F.lit(0)).cast("bigint").alias("transactions"),
    ).withColumn("revenue", round_half_even(F.col("_exact")))


def _numbered(panel: DataFrame, order: list[Column], columns: list[str]) -> DataFrame:
    """Panel rows with their 1-based ``position``; a panel has one row per label."""
    return panel.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), *columns
    )


def numbered_categories(measures: DataFrame) -> DataFrame:
    return _numbered(
        _key_panel(measures, "category"),
        [desc("_exact"), asc("category")],
        ["category", "revenue", "transactions"],
    )


def numbered_cities(measures: DataFrame) -> DataFrame:
    return _numbered(
        _key_panel(measures, "city"), [desc("_exact"), asc("city")], ["city", "revenue"]
    )


def numbered_payments(measures: DataFrame) -> DataFrame:
    return _numbered(
        _key_panel(measures, "payment_method"),
        [desc("transactions"), asc("payment_method")],
        ["payment_method", "transactions", "revenue"],
    )


def categories_panel(measures: DataFrame) -> DataFrame:
    """Revenue and id count per category, by exact revenue descending."""
    p = _key_panel(measures, "category")
    return p.orderBy(desc("_exact"), asc("category")).select("category", "revenue", "transactions")


def cities_panel(measures: DataFrame) -> DataFrame:
    """Revenue per city, by exact revenue descending."""
    p = _key_panel(measures, "city")
    return p.orderBy(desc("_exact"), asc("city")).select("city", "revenue")


def payments_panel(measures: DataFrame) -> DataFrame:
    """Id count and revenue per payment method, most used first."""
    p = _key_panel(measures, "payment_method")
    return p.orderBy(desc("transactions"), asc("payment_method")).select(
        "payment_method", "transactions", "revenue"
    )


def grouped_measures(tx: DataFrame, keys: list[str] = MEASURE_KEYS) -> DataFrame:
    """Measures per single key (category, city, payment method, user), in one pass.

    One scan and one shuffle (grouping sets) feed every summary panel: the
    per-key rows give the charts, and counting the non-null keys of a set
    gives its distinct count.
    """
    return (
        row_measures(tx)
        .groupingSets([[key] for key in keys], *keys)
        .agg(*[F.sum(c).alias(c) for c in MEASURES], F.grouping_id().alias("_gid"))
    )


def _set_id(key: str) -> int:
    """Grouping id of the set that groups by ``key`` alone: a bit for every other key."""
    return sum(1 << i for i, k in enumerate(reversed(MEASURE_KEYS)) if k != key)


def stats_from_grouped(grouped: DataFrame) -> DataFrame:
    """The KPI row from ``grouped_measures``: one pass, no distinct aggregation.

    A key is null outside its own grouping set, so counting it counts its
    distinct values. Totals add up the rows of the category set.
    """

    def total(measure: str) -> Column:
        return F.sum(F.when(F.col("_gid") == _set_id("category"), F.col(measure)))

    s, n = total("amt_sum"), total("amt_cnt")
    return grouped.agg(
        F.coalesce(total("n_rows"), F.lit(0)).cast("bigint").alias("total_transactions"),
        F.count("user_id").alias("total_users"),
        F.count("city").alias("total_cities"),
        F.count("category").alias("total_categories"),
        round_half_even(or_zero(s)).alias("revenue_total"),
        mean_half_even(s, n).alias("avg_amount"),
        F.coalesce(total("qty_sum"), F.lit(0)).cast("bigint").alias("total_quantity"),
    )


def panel_records(
    stats: DataFrame,
    categories: DataFrame,
    cities: DataFrame,
    payments: DataFrame,
    top: DataFrame,
) -> DataFrame:
    """Panels as JSON records: (panel, position, record), in each panel's order.

    ``categories``, ``cities`` and ``payments`` are numbered panels; ``top``
    is a formatted top table with a ``position`` column.
    """

    parts = [
        _records(stats, "stats"),
        _records(categories, "categories"),
        _records(cities, "cities"),
        _records(payments, "payments"),
        _records(top, "top_transactions"),
    ]
    return reduce(DataFrame.unionByName, parts)


def dashboard_refresh(tx: DataFrame, top_n: int = 10) -> DataFrame:
    """The five panels the page polls, from one snapshot, as JSON records.

    Summary panels share one grouping-sets aggregation (one scan, one
    shuffle), written once under the checkpoint folder so every panel reads
    that small table; the top table is a separate top-k over the snapshot.
    """
    grouped = materialize(grouped_measures(tx), "refresh-measures")
    top = format_top_transactions(largest_rows(tx, top_n, "position"), keep=["position"])
    return panel_records(
        stats_from_grouped(grouped),
        numbered_categories(grouped),
        numbered_cities(grouped),
        numbered_payments(grouped),
        top,
    )


def dashboard_stats(tx: DataFrame) -> DataFrame:
    return stats_panel(row_measures(tx))


def dashboard_categories(tx: DataFrame) -> DataFrame:
    return categories_panel(row_measures(tx))


def dashboard_cities(tx: DataFrame) -> DataFrame:
    return cities_panel(row_measures(tx))


def dashboard_payments(tx: DataFrame) -> DataFrame:
    return payments_panel(row_measures(tx))


def shown_amount(c: str = "amount") -> Column:
    """Amount rounded half to even on its decimal text; NaN and null kept."""
    return F.bround(F.col(c), 2)


def largest_rows(tx: DataFrame, n: int, position: str | None = None) -> DataFrame:
    """The ``n`` largest transactions, raw columns, in dashboard order."""
    return top_rows(tx, n, largest_amount_order(list(TRANSACTION_FIELDS)), position)


def format_top_transactions(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Dashboard shape of a top-transactions table: short id, rounded amount, text time."""
    keep = keep or []
    return rows.select(
        *keep,
        short_id(F.col("transaction_id")).alias("transaction_id"),
        "user_id",
        "city",
        "category",
        shown_amount().alias("amount"),
        F.col("quantity").cast("bigint").alias("quantity"),
        "payment_method",
        event_time_text(F.col("timestamp")).alias("timestamp"),
    )


def dashboard_top_transactions(tx: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest transactions with shortened id and event time as text."""
    return format_top_transactions(largest_rows(tx, n))


def recent_rows(tx: DataFrame, n: int, position: str | None = None) -> DataFrame:
    return top_rows(tx, n, latest_time_order(list(TRANSACTION_FIELDS)), position)


def format_recent(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    return rows.select(
        *keep,
        "user_id",
        "city",
        "category",
        shown_amount().alias("amount"),
        "payment_method",
        event_time_text(F.col("timestamp")).alias("timestamp"),
    )


def recent_transactions(tx: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recent transactions by event time, as the dashboard lists them."""
    return format_recent(recent_rows(tx, n))


def _chart(label: str, first: Column, exact: Column) -> Column:
    """Aggregate: a chart's (label, revenue, transactions) elements, smallest ``first`` on top."""
    item = F.struct(
        first.alias("first"),
        F.col(label).alias("label"),
        round_half_even(exact).alias("revenue"),
        F.col("n_ids").alias("transactions"),
    )
    return F.sort_array(F.collect_list(F.when(F.col(label).isNotNull(), item))).alias(label)


def chart_series_from(grouped: DataFrame) -> DataFrame:
    """The three charts as one row each of aligned, ordered arrays, in one pass.

    ``grouped`` has one row per label and chart (``grouped_measures``), so the
    arrays hold a handful of elements. Null labels are left out.
    """
    exact = or_zero(F.col("amt_sum"))
    charts = grouped.agg(
        _chart("category", -exact, exact),
        _chart("city", -exact, exact),
        _chart("payment_method", -F.col("n_ids"), exact),
    )
    none = F.lit(None).cast(ArrayType(LongType()))

    def row(chart: str, label: str, transactions: Column) -> Column:
        return F.struct(
            F.lit(chart).alias("chart"),
            F.col(f"{label}.label").alias("labels"),
            F.col(f"{label}.revenue").alias("revenue"),
            transactions.alias("transactions"),
        )

    return charts.select(
        F.inline(
            F.array(
                row("categories", "category", F.col("category.transactions")),
                row("cities", "city", none),
                row("payments", "payment_method", F.col("payment_method.transactions")),
            )
        )
    )


def chart_series(tx: DataFrame) -> DataFrame:
    """The three dashboard charts of a transaction table, from one scan."""
    return chart_series_from(grouped_measures(tx, ["category", "city", "payment_method"]))


def _json(cols: list[Column]) -> Column:
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


_MONEY_COLUMNS = {"revenue", "amount", "revenue_total", "avg_amount"}


def _json_money(c: str) -> Column:
    """Money for JSON: a plain decimal number, NaN written as null."""
    v = F.col(c)
    return F.when(~F.isnan(v), v.cast("decimal(38,2)")).alias(c)


def _records(df: DataFrame, panel: str) -> DataFrame:
    """Rows of ``df`` as (panel, position, record) with JSON text records.

    Keys are the column names; nulls and NaN become JSON null; money is a
    plain decimal. ``position`` comes from the frame, or is 1 for one row.
    """
    cols = [c for c in df.columns if c != "position"]
    pos = F.col("position").cast("int") if "position" in df.columns else F.lit(1)
    return df.select(
        F.lit(panel).alias("panel"),
        pos.alias("position"),
        _json([_json_money(c) if c in _MONEY_COLUMNS else F.col(c) for c in cols]).alias("record"),
    )


def json_records(tx: DataFrame, top_n: int = 10, recent_n: int = 20) -> DataFrame:
    """The dashboard's record replies as JSON text, one row per record.

    panel 'stats' holds the KPI object, 'top_transactions' and
    'recent_transactions' one record per table row, numbered from 1.
    """
    top = format_top_transactions(largest_rows(tx, top_n, "position"), keep=["position"])
    recent = format_recent(recent_rows(tx, recent_n, "position"), keep=["position"])
    return reduce(
        DataFrame.unionByName,
        [
            _records(dashboard_stats(tx), "stats"),
            _records(top, "top_transactions"),
            _records(recent, "recent_transactions"),
        ],
    )
