"""Upkeep of the landed folder: reading it as stored, and compacting small files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans.tables import LANDED, landed, table_path
from tillflow.sources import compacted


def read_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed table exactly as stored, with the fixed schema."""
    return landed(spark, data_dir)


def compact_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact what landed since the last time; return the table as all batch jobs now read it."""
    compacted.compact_landed(spark, table_path(data_dir, LANDED))
    return landed(spark, data_dir)
