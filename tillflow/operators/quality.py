"""Data-quality views of the landed labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LABEL_COLUMNS = ("city", "category", "payment_method")


def label_variants(tx: DataFrame, columns: tuple[str, ...] = LABEL_COLUMNS) -> DataFrame:
    """Spellings of the same label that reports count apart.

    Labels are the same when they match after trimming spaces, ignoring case
    and Unicode composition (ICU collation ``UNICODE_CI``). One row per
    spelling in a group with more than one spelling: the column, the group's
    most common spelling (``canonical``, ties to the smaller text), the
    spelling, its row count and the number of spellings in its group. Rows
    are counted per exact spelling first, so the grouping by label runs over
    distinct spellings only.
    """
    spelled = reduce(
        DataFrame.unionByName,
        [
            tx.where(F.col(c).isNotNull())
            .groupBy(F.col(c).alias("spelling"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(c).alias("column"), "spelling", "rows")
            for c in columns
        ],
    )
    keyed = spelled.withColumn("_key", F.collate(F.trim("spelling"), "UNICODE_CI"))
    group = Window.partitionBy("column", "_key")
    ranked = keyed.select(
        "*",
        F.count(F.lit(1)).over(group).alias("spellings"),
        F.first("spelling").over(
            group.orderBy(F.col("rows").desc(), F.col("spelling").asc())
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ).alias("canonical"),
    )
    return ranked.where(F.col("spellings") > 1).select(
        "column", "canonical", "spelling", "rows", "spellings"
    ).orderBy("column", "canonical", F.col("rows").desc(), "spelling")
