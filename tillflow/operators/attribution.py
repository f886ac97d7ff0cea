"""Which view or click led to a purchase: the visitor's last one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOURS = 24
# What attribution reads of an event, with its time as ts.
SLIM = "event_id long, user_id long, ts timestamp, value double, event_type string"


def relevant(events: DataFrame) -> DataFrame:
    """Purchases, views and clicks with a user and a time, in the columns of SLIM."""
    columns = [F.col(f.split()[0]).cast(f.split()[1]) for f in SLIM.split(", ")]
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(*columns)
    return known.where(F.col("event_type").isin("purchase", "view", "click"))


def attribute_purchases(events: DataFrame, hours: int = HOURS) -> DataFrame:
    """Every purchase with the same user's latest view or click that is earlier, by ``hours`` at most.

    ``events`` is as from ``relevant``. Ties in time go to the higher event id, then to the
    click. Each hour of a user is sorted by itself, and starts with the last touch
    of the hours before it, so a visitor with very many events does not fill a task.
    """
    bought = F.col("event_type") == "purchase"
    # In this order the greatest touch is the one to credit.
    touch = F.struct("ts", "event_id", (F.col("event_type") == "click").alias("clicked"), "event_type")
    rows = events.withColumns({"hour": F.date_trunc("hour", "ts"), "touch": F.when(~bought, touch)})
    hourly = rows.groupBy("user_id", "hour").agg(F.max("touch").alias("touch"))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hourly.select("user_id", "hour", F.last("touch", ignorenulls=True).over(earlier).alias("touch"))
    in_hour = Window.partitionBy("user_id", "hour").orderBy(
        F.col("ts").asc_nulls_first(), F.col("touch").asc_nulls_first()
    )
    before = in_hour.rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.unionByName(carried, allowMissingColumns=True)
    found = placed.withColumn("touch", F.last("touch", ignorenulls=True).over(before)).where(bought)
    age = F.unix_micros("ts") - F.unix_micros("touch.ts")
    credited = F.when(age <= hours * 3_600_000_000, F.col("touch"))
    return found.select("event_id", "user_id", F.col("ts").alias("purchase_ts"), "value", credited.alias("touch")).select(
        "event_id",
        "user_id",
        "purchase_ts",
        "value",
        F.col("touch.event_id").alias("touch_id"),
        F.col("touch.event_type").alias("touch_type"),
        F.col("touch.ts").alias("touch_ts"),
    )
