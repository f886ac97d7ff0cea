"""Where a data folder keeps its tables: one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.session import configure_session
from tillflow.sources.bus import decode_transactions, read_bus
from tillflow.sources.compacted import read_landed
from tillflow.sources.offset_log import read_offset_log

LANDED = "transactions.parquet"
BUS = "tx_messages.parquet"
OFFSET_LOG = "offset_log.parquet"
EVENTS = "events.parquet"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}"


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed transaction table of a data folder, compacted files included, in a UTC session."""
    configure_session(spark)
    return read_landed(spark, table_path(data_dir, LANDED))


def bus(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return read_bus(spark, table_path(data_dir, BUS))


def decoded_bus(spark: SparkSession, data_dir: str, keep_position: bool = True) -> DataFrame:
    return decode_transactions(bus(spark, data_dir), keep_position)


def offset_log(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return read_offset_log(spark, table_path(data_dir, OFFSET_LOG))
