"""Positions of rows in sorted groups of any size, without a task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import materialize


def numbered(df: DataFrame, group: str, order: list[str], into: str) -> DataFrame:
    """``df`` with each row's position from 0 in its group and the group's size, ``<into>_size``.

    Rows are sorted in ranges that cut through large groups. Only the number of
    rows per group and range is summed up, so a group may hold most of the table.
    ``group`` has no nulls; nulls of ``order`` come first. Equal rows are numbered
    in any order. Sorting samples ``df``, so it should be cheap to read.
    """
    keys = [group, *order, "_row"]
    rows = df.withColumn("_row", F.monotonically_increasing_id())
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_row")
    # The high bits of this id number the range, the low bits the row in it.
    ranged = materialize(ranged.withColumn("_at", F.monotonically_increasing_id()), "ranged")
    ranged = ranged.withColumn("_range", F.shiftright("_at", 33))
    runs = ranged.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        group,
        "_range",
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias(f"{into}_size"),
    )
    placed = ranged.join(runs, [group, "_range"])
    return placed.withColumn(into, F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift")
