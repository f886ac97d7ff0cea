"""The landed transaction folder: a Parquet directory a streaming sink appends to.

Reading the directory (never a ``*.parquet`` glob) lets Spark follow the sink's
commit log, so files the writer did not commit, such as a stray copy of a part
file, are ignored. The schema is always the fixed eight-column one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.schema import TRANSACTION_FIELDS, TRANSACTION_SCHEMA


class NoData(Exception):
    """The landed folder is missing or holds no rows."""


def _is_missing_path(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Scan the landed folder with its fixed schema; a missing folder gives no rows."""
    try:
        return spark.read.schema(TRANSACTION_SCHEMA).parquet(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], TRANSACTION_SCHEMA)
        raise


def has_data(spark: SparkSession, path: str) -> bool:
    """True when the landed folder exists and holds at least one row."""
    try:
        df = spark.read.schema(TRANSACTION_SCHEMA).parquet(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return False
        raise
    return not df.isEmpty()


def require_data(spark: SparkSession, path: str) -> DataFrame:
    """The landed table, or ``NoData`` when there is nothing to report on."""
    if not has_data(spark, path):
        raise NoData(f"no landed transactions under {path}")
    return read_transactions(spark, path)


def union_batches(*frames: DataFrame) -> DataFrame:
    """Multiset union of transaction frames, matched by column name.

    Columns a frame lacks are filled with nulls, every column takes the table
    type, and duplicates are kept within and across frames.
    """
    parts = [
        f.select(
            *[
                (f[c] if c in f.columns else F.lit(None)).cast(TRANSACTION_SCHEMA[c].dataType).alias(c)
                for c in TRANSACTION_FIELDS
            ]
        )
        for f in frames
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
