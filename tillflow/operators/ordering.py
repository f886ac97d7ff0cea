"""Deterministic orderings and top-k selection.

Every ranking ends with a tie-break on the group key or on the row's columns,
so equal measures always come out in the same order. Top-k is an ordered
``limit``, which Spark plans as a per-partition top-k and a small merge
(``TakeOrderedAndProject``), never a global row number over all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import amount_or_null


def desc(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_last()


def asc(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def row_order(first: list[Column], columns: list[str]) -> list[Column]:
    """``first`` keys, then every remaining column ascending, nulls last.

    A NaN amount sorts like a null one.
    """
    return first + [asc(amount_or_null(c)) if c == "amount" else asc(c) for c in columns]


def largest_amount_order(columns: list[str]) -> list[Column]:
    """Amount descending (null and NaN last), then transaction_id, then the rest."""
    rest = [c for c in columns if c not in ("amount", "transaction_id")]
    return row_order([desc(amount_or_null("amount")), asc("transaction_id")], rest)


def latest_time_order(columns: list[str]) -> list[Column]:
    """Event time descending (null last), then transaction_id, then the rest."""
    rest = [c for c in columns if c not in ("timestamp", "transaction_id")]
    return row_order([desc("timestamp"), asc("transaction_id")], rest)


def top_rows(df: DataFrame, n: int, order: list[Column], position: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order``; optionally numbered 1..n in ``position``.

    The numbering runs after the limit, over at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    if position:
        top = top.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    return top
