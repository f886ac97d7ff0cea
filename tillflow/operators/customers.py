"""Customer and trend analytics over the landed table.

Everything here is aggregation: per-user measures, quantile cut points from a
bounded sketch (``percentile_approx``), cohorts from distinct (user, period)
pairs, and least-squares trends from running sums. No step sorts all users
globally, joins the table with itself, or builds a user x period grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.eventtime import utc_date
from tillflow.functions.money import exact_count, exact_sum, mean_of, or_zero, to_double
from tillflow.operators.ordering import asc, desc
from tillflow.session import materialize

# RFM scores run 1..5 from quintile cut points.
_QUINTILES = [0.2, 0.4, 0.6, 0.8]


def user_activity(tx: DataFrame) -> DataFrame:
    """Per user with an id: last purchase, purchase count and exact spend.

    Rows without user id or event time cannot be attributed and are left out.
    """
    known = tx.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    return known.groupBy("user_id").agg(
        F.max("timestamp").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        or_zero(exact_sum()).alias("_spend"),
    )


def _score(value: Column, cuts: Column, higher_is_better: bool = True) -> Column:
    """1..5 by how many quintile cut points ``value`` exceeds."""
    above = F.aggregate(cuts, F.lit(0), lambda acc, c: acc + F.when(value > c, 1).otherwise(0))
    return (F.lit(1) + above) if higher_is_better else (F.lit(5) - above)


def rfm_scores(tx: DataFrame, as_of: Column | None = None, accuracy: int = 10_000) -> DataFrame:
    """Recency, frequency and monetary value per user, each scored 1 (low) to 5 (high).

    Recency is whole days from the last purchase to ``as_of`` (default: the
    latest event time in the table). Scores come from approximate quintiles
    computed once over all users and broadcast as one row. The per-user table
    is written once under the checkpoint folder, so the transactions are
    scanned once for both the cut points and the scores.
    """
    users = materialize(user_activity(tx), "rfm-users")
    ref = users.agg(F.max("last_purchase").alias("_as_of")) if as_of is None else None
    base = users.withColumn("monetary", to_double(F.col("_spend")))
    base = base.withColumn("_one", F.lit(1))
    if ref is not None:
        base = base.join(F.broadcast(ref.withColumn("_one", F.lit(1))), "_one")
    else:
        base = base.withColumn("_as_of", as_of)
    base = base.withColumn(
        "recency_days",
        F.floor(
            (F.unix_micros("_as_of") - F.unix_micros("last_purchase")) / F.lit(86_400_000_000)
        ).cast("int"),
    )
    cuts = base.agg(
        F.percentile_approx("recency_days", _QUINTILES, accuracy).alias("_r"),
        F.percentile_approx("frequency", _QUINTILES, accuracy).alias("_f"),
        F.percentile_approx("monetary", _QUINTILES, accuracy).alias("_m"),
        F.lit(1).alias("_one"),
    )
    # ``cuts`` is a global aggregate: one row of three short arrays.
    scored = base.join(F.broadcast(cuts), "_one")
    return scored.select(
        "user_id",
        "last_purchase",
        "recency_days",
        "frequency",
        "monetary",
        _score(F.col("recency_days"), F.col("_r"), higher_is_better=False).alias("r_score"),
        _score(F.col("frequency"), F.col("_f")).alias("f_score"),
        _score(F.col("monetary"), F.col("_m")).alias("m_score"),
    )


def segment_of(r: Column, f: Column, m: Column) -> Column:
    """Named segment from RFM scores (a common rule-of-thumb grid)."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "champions")
        .when((f >= 4) & (m >= 3), "loyal")
        .when((r >= 4) & (f <= 2), "new")
        .when((r <= 2) & (f >= 3), "at_risk")
        .when((r <= 2) & (f <= 2), "hibernating")
        .otherwise("regular")
    )


def customer_segments(tx: DataFrame) -> DataFrame:
    """Users per segment with their purchases, spend and mean recency."""
    scored = rfm_scores(tx).withColumn(
        "segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score"))
    )
    return (
        scored.groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("frequency").alias("transactions"),
            to_double(exact_sum("monetary")).alias("revenue"),
            F.avg("recency_days").alias("avg_recency_days"),
            F.avg("frequency").alias("avg_frequency"),
        )
        .orderBy(desc("revenue"), asc("segment"))
    )


def cohort_retention(tx: DataFrame, period: str = "week") -> DataFrame:
    """Users active per cohort (period of first purchase) and later period.

    Works on distinct (user, period) pairs, at most one per user and period,
    so a very active user weighs no more than any other in the shuffle.
    """
    known = tx.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    active = known.select(
        "user_id", F.date_trunc(period, F.col("timestamp")).alias("period_start")
    ).distinct()
    first = F.min("period_start").over(Window.partitionBy("user_id"))
    pairs = active.withColumn("cohort_start", first)
    unit_days = {"day": 1, "week": 7}.get(period)
    if unit_days:
        offset = (F.datediff("period_start", "cohort_start") / F.lit(unit_days)).cast("int")
    else:
        offset = F.months_between("period_start", "cohort_start").cast("int")
    counts = pairs.groupBy("cohort_start", offset.alias("periods_after")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    size = F.max(F.when(F.col("periods_after") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_start")
    )
    return counts.select(
        "cohort_start",
        "periods_after",
        size.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / size).alias("retention"),
    ).orderBy("cohort_start", "periods_after")


def newest_day(tx: DataFrame) -> int | None:
    """UTC date of the latest event, in days since 1970; null without events."""
    return tx.agg(F.unix_date(utc_date(F.max("timestamp")))).first()[0]


def within_days(tx: DataFrame, first: int, last: int) -> DataFrame:
    """Rows of the UTC dates ``first`` to ``last`` (days since 1970).

    The bounds are literals, so the scan skips row groups outside them.
    """
    start, end = (F.timestamp_seconds(F.lit(day * 86_400)) for day in (first, last + 1))
    return tx.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))


def period_kpis(period: str, rows: DataFrame) -> DataFrame:
    """KPIs of one period's ``rows``, named ``period``; no row without rows."""
    s, n = exact_sum(), exact_count()
    return rows.groupBy(F.lit(period).alias("period")).agg(
        F.count(F.lit(1)).alias("transactions"),
        to_double(s).alias("revenue"),
        mean_of(s, n).alias("avg_amount"),
        F.count_distinct("user_id").alias("active_users"),
        F.sum("quantity").cast("bigint").alias("items_sold"),
    )


def compare_periods(kpis: DataFrame, base: str, other: str) -> DataFrame:
    """One row per KPI: value in ``base``, value in ``other`` and the change in percent."""
    metrics = ["transactions", "revenue", "avg_amount", "active_users", "items_sold"]
    long = kpis.select(
        "period",
        F.explode(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
            )
        ).alias("kv"),
    ).select("period", "kv.metric", "kv.value")
    wide = long.groupBy("metric").agg(
        F.max(F.when(F.col("period") == base, F.col("value"))).alias("base_value"),
        F.max(F.when(F.col("period") == other, F.col("value"))).alias("other_value"),
    )
    change = F.when(
        F.col("base_value") != 0,
        F.lit(100.0) * (F.col("other_value") - F.col("base_value")) / F.col("base_value"),
    )
    return wide.select(
        "metric", "base_value", "other_value", change.alias("change_pct")
    ).orderBy("metric")


def daily_revenue(tx: DataFrame, key: str) -> DataFrame:
    """Exact revenue per (key, UTC event date)."""
    dated = tx.where(F.col("timestamp").isNotNull())
    return dated.groupBy(key, utc_date(F.col("timestamp")).alias("day")).agg(
        or_zero(exact_sum()).alias("revenue")
    )


def revenue_forecast(tx: DataFrame, key: str = "category", history_days: int = 28, horizon: int = 7) -> DataFrame:
    """Linear-trend forecast of daily revenue per ``key`` for the next ``horizon`` days.

    Fits revenue = a + b * day over the last ``history_days`` days of the table
    by least squares. Days without sales count as zero revenue; their terms
    are added in closed form, so no key x day grid is materialized.
    """
    last = newest_day(tx) or 0
    first = last - history_days + 1
    daily = daily_revenue(within_days(tx, first, last), key)
    x = F.unix_date("day") - F.lit(first)
    recent = daily.select(key, x.alias("x"), F.col("revenue").alias("y"))
    n = float(history_days)
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    # Sums of revenue and of day x revenue are exact decimals, converted once.
    fit = recent.groupBy(key).agg(
        to_double(F.sum("y")).alias("sy"),
        to_double(F.sum(F.col("x").cast("decimal(10,0)") * F.col("y"))).alias("sxy"),
    )
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(n)
    fit = fit.select(key, slope.alias("slope"), intercept.alias("intercept"))
    ahead = fit.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return ahead.select(
        key,
        F.date_from_unix_date(F.lit(last) + F.col("h")).alias("forecast_date"),
        (F.col("intercept") + F.col("slope") * (F.lit(history_days - 1) + F.col("h"))).alias(
            "forecast_revenue"
        ),
        "slope",
    ).orderBy(asc(key), "forecast_date")
