"""Revenue of the past hour beside the same hour a day earlier, for every minute.

Sales are summed per minute once. A minute's sum enters the past hour one minute later
and leaves it after an hour, and does the same again a day later. Running sums over these
four changes give every minute's values, so no sale is copied into the sixty minutes
that it counts in.

Producers send some messages again. Copies of a transaction that follow each other
within ``RETRY_MINUTES`` form a chain that counts as one sale, its first. Chains merge
like spans of time, so sales of several stream triggers add up in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.eventtime import MINUTE_MICROS, floor_time
from tillflow.functions.money import money, or_zero, to_double
from tillflow.operators.labels import normalized

RETRY_MINUTES = 10
# A chain this much older than the newest record gets no more copies and is only a sum.
SETTLED_HOURS = 24
HOUR, DAY = 60, 24 * 60


def sales(decoded: DataFrame) -> DataFrame:
    """Mergeable sales of bus records decoded with ``bus_timestamp``.

    One row per chain of copies, with its id, first copy and last time; sales without id
    are summed per minute. A row without sales holds the time span of all records.
    """
    place = F.struct(F.col("bus_timestamp").alias("sent"), "partition", "offset")
    rows = decoded.select(
        "transaction_id",
        "category",
        place.alias("first"),
        F.col("bus_timestamp").alias("last"),
        money().alias("revenue"),
        F.lit(1).cast("long").alias("sales"),
    )
    sold = rows.where(F.col("revenue").isNotNull()).withColumn("revenue", or_zero(F.col("revenue")))
    return merge_sales(_span(rows).unionByName(sold))


def _span(rows: DataFrame) -> DataFrame:
    """One row without sales from the first to the last time of ``rows``; none if there are none."""
    span = rows.agg(F.min("first").alias("first"), F.max("last").alias("last")).where("last is not null")
    return span.select(
        F.lit(None).cast("string").alias("transaction_id"),
        F.lit(None).cast("string").alias("category"),
        "first",
        "last",
        or_zero(F.lit(None)).alias("revenue"),
        F.lit(0).cast("long").alias("sales"),
    )


def merge_sales(parts: DataFrame) -> DataFrame:
    """Several ``sales`` of different records as one."""
    chained = F.col("transaction_id").isNotNull()
    span = _span(parts.where("sales = 0"))
    by_time = Window.partitionBy("transaction_id").orderBy("first")
    before = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("first.sent") - F.unix_micros(before)
    begins = F.coalesce(pause > RETRY_MINUTES * MINUTE_MICROS, F.lit(True)).cast("long")
    copies = parts.where(chained).withColumn("begins", begins)
    copies = copies.withColumn("chain", F.sum("begins").over(by_time))
    chains = copies.groupBy("transaction_id", "chain").agg(
        F.min_by(F.struct("category", "revenue"), "first").alias("sale"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    # The span is one row, so this only adds a column.
    newest = F.broadcast(span.select(F.col("last").alias("newest")))
    open_until = F.col("newest") - F.expr(f"INTERVAL {SETTLED_HOURS} HOURS")
    chains = chains.join(newest).select(
        F.when(F.col("last") >= open_until, F.col("transaction_id")).alias("transaction_id"),
        "sale.category",
        "first",
        "last",
        "sale.revenue",
        F.lit(1).cast("long").alias("sales"),
    )
    loose = parts.where(~chained & (F.col("sales") > 0)).union(chains.where(~chained))
    minute = F.struct(
        floor_time(F.col("first.sent"), MINUTE_MICROS).alias("sent"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
    )
    summed = loose.groupBy("category", minute.alias("first")).agg(
        F.max("last").alias("last"), F.try_sum("revenue").alias("revenue"), F.sum("sales").alias("sales")
    )
    summed = summed.withColumn("transaction_id", F.lit(None).cast("string"))
    return span.unionByName(summed).unionByName(chains.where(chained))


def revenue_watch(merged: DataFrame) -> DataFrame:
    """Per minute and category: revenue and sales of the hour before it, and a day earlier.

    ``merged`` is as from ``merge_sales``. Minutes run from the first after the first record to
    the first after the last one; those without a sale in either hour have no row. Categories
    are trimmed, in lower case and composed form; null is one of its own.
    """
    sold = merged.where("sales > 0")
    spelled = normalized(sold.select(F.col("category").alias("spelling")).where("category is not null").distinct())
    named = sold.join(spelled, F.col("category") == F.col("spelling"), "left")
    at = F.floor(F.unix_micros("first.sent") / MINUTE_MICROS)
    per_minute = named.groupBy(F.col("member").alias("category"), at.alias("at")).agg(
        F.try_sum("revenue").alias("revenue"), F.sum("sales").alias("sales")
    )
    none, values = F.lit(0), ["revenue", "sales", "revenue_day_before", "sales_day_before"]
    now, then = [F.col("revenue"), F.col("sales"), none, none], [none, none, F.col("revenue"), F.col("sales")]
    changes = [(1, 1, now), (1 + HOUR, -1, now), (1 + DAY, 1, then), (1 + DAY + HOUR, -1, then)]
    types = ["decimal(38,12)", "long"] * 2
    entries = [
        F.struct((F.col("at") + wait).alias("at"), *[(sign * v).cast(t).alias(n) for v, t, n in zip(what, types, values)])
        for wait, sign, what in changes
    ]
    moved = per_minute.select("category", F.inline(F.array(*entries))).groupBy("category", "at")
    moved = moved.agg(*[F.sum(v).alias(v) for v in values])
    by_minute = Window.partitionBy("category").orderBy("at")
    so_far = by_minute.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.lead("at").over(by_minute) - 1
    steady = moved.select("category", "at", until.alias("until"), *[F.sum(v).over(so_far).alias(v) for v in values])
    end = merged.where("sales = 0").agg(F.max("last").alias("last"))
    end = end.select((F.floor(F.unix_micros("last") / MINUTE_MICROS) + 1).alias("end"))
    steady = steady.where("sales > 0 or sales_day_before > 0").join(F.broadcast(end)).where("at <= end")
    minutes = F.explode(F.sequence("at", F.least("until", "end")))
    return steady.withColumn("minute", minutes).select(
        F.timestamp_micros(F.col("minute") * MINUTE_MICROS).alias("minute"),
        "category",
        to_double(F.col("revenue")).alias("revenue"),
        "sales",
        to_double(F.col("revenue_day_before")).alias("revenue_day_before"),
        "sales_day_before",
    )
