"""Conversion of the shop's visitors: view, then click, then purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.session import materialize


def _time_of(event_type: str) -> Column:
    return F.when(F.col("event_type") == event_type, F.col("ts"))


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Viewers, clickers and buyers per UTC date, with their rates.

    ``events`` has user_id, event_type and ts. A visitor clicks if any click
    follows their first view of the day, and buys if their last purchase
    follows the first such click, so minima and maxima per visitor and day are
    enough and a visitor with very many events is summed up before the shuffle.
    The table of visits serves twice, so it is written once.
    """
    visit = ["event_date", "user_id"]
    known = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    dated = known.withColumn("event_date", F.to_date("ts"))
    visits = (
        dated.where(F.col("event_type").isin("view", "purchase"))
        .groupBy(*visit)
        .agg(F.min(_time_of("view")).alias("first_view"), F.max(_time_of("purchase")).alias("last_purchase"))
        .where(F.col("first_view").isNotNull())
    )
    visits = materialize(visits, "visits")
    clicks = dated.where(F.col("event_type") == "click").join(visits, visit)
    first_click = clicks.where(F.col("ts") > F.col("first_view")).groupBy(*visit).agg(F.min("ts").alias("first_click"))
    bought = F.col("last_purchase") > F.col("first_click")
    return (
        visits.join(first_click, visit, "left")
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("viewers"),
            F.count("first_click").alias("clickers"),
            F.count(F.when(bought, 1)).alias("buyers"),
        )
        .withColumn("click_rate", F.col("clickers") / F.col("viewers"))
        .withColumn("conversion_rate", F.col("buyers") / F.col("viewers"))
    )
