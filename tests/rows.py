"""Small hand-made transaction rows for rule tests (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillflow.schema import TRANSACTION_SCHEMA


def at(hh: int, mm: int, ss: int, us: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, 4, hh, mm, ss, us)


# Nulls, a price tie, a half-cent mean and a row that a broken message becomes.
RULE_ROWS = [
    ("t1", "USER_101", "Rabat", "Books", 10.00, 1, "PayPal", at(10, 0, 5)),
    ("t2", "USER_101", "Rabat", "Toys", 500.00, 2, "Credit Card", at(10, 0, 59, 999999)),
    ("t3", "USER_102", "Fes", "Toys", 500.00, 5, "PayPal", at(10, 1, 0)),
    ("t4", "USER_103", "Fes", "Books", 10.25, 3, "Credit Card", at(10, 1, 30)),
    (None, "USER_104", "Agadir", "Sports", 20.00, 1, "Wire Transfer", at(11, 15, 0)),
    (None, None, None, None, None, None, None, None),
]


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA)
