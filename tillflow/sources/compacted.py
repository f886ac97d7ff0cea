"""Compacting the landed folder while its stream goes on appending.

A compaction copies the rows landed since the one before into a few large
files, a *segment*, and then logs the segment in one append. Readers take all
logged segments plus the files landed later, so they see each row exactly once
and the old or the new file set, never a mix. The stream's folder is only read.

The log row says which files a segment covers: all up to a modification time,
and by name those of that very instant. A stream's later triggers write later
files, so nothing else has to be listed. Run one compaction of a folder at a time.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillflow.schema import TRANSACTION_SCHEMA
from tillflow.session import new_work_dir
from tillflow.sources.landed import read_transactions
from tillflow.streaming.sinks import read_sink

# Session setting: folder of the segments of all compacted tables.
SETTING = "spark.tillflow.compacted.dir"
# Aim for files of about this many bytes after compaction.
TARGET_FILE_BYTES = 256 * 1024 * 1024
_LOG = "path string, upto long, names array<string>"
# Columns that Spark gives about the file a row comes from.
_WRITTEN = "_metadata.file_modification_time"
_NAME = "_metadata.file_name"


def _segments_dir(root: str, source: str) -> str:
    """Where the segments of one landed folder lie under the common folder."""
    return f"{root.rstrip('/')}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def segments(spark: SparkSession, folder: str) -> list[Row]:
    """The logged segments, oldest first: one row per compaction."""
    return read_sink(spark, f"{folder}/log", _LOG).orderBy("upto").collect()


def _covered(upto: int, names: list[str]) -> Column:
    """Whether a landed file is among those up to ``upto`` (milliseconds)."""
    cut = F.timestamp_millis(F.lit(upto))
    written = F.col(_WRITTEN)
    return (written < cut) | ((written == cut) & F.col(_NAME).isin(names))


def _landed_since(spark: SparkSession, source: str, done: list[Row]) -> DataFrame:
    rows = read_transactions(spark, source)
    # Files that the newest segment covers are left out before the scan.
    return rows.where(~_covered(done[-1].upto, done[-1].names)) if done else rows


def read_compacted(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """The landed table: the segments in ``folder`` and the files landed since."""
    done = segments(spark, folder)
    since = _landed_since(spark, source, done)
    if not done:
        return since
    packed = spark.read.schema(TRANSACTION_SCHEMA).parquet(*[s.path for s in done])
    return packed.unionByName(since)


def compact(
    spark: SparkSession, source: str, folder: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> str | None:
    """Pack the rows landed since the last compaction; the new segment's path, if any.

    Neighbouring input splits are merged without a shuffle; rows stay unchanged.
    """
    done = segments(spark, folder)
    since = _landed_since(spark, source, done)
    if since.isEmpty():
        return None
    files = since.select(
        F.col(_NAME).alias("name"),
        F.unix_millis(_WRITTEN).alias("written"),
        F.col("_metadata.file_size").alias("size"),
    ).distinct()
    size, upto = files.agg(F.sum("size"), F.max("written")).first()
    names = [r.name for r in files.where(F.col("written") == upto).collect()]
    path = f"{folder}/segment={len(done)}-{upto}"
    packed = since.where(_covered(upto, names)).coalesce(max(1, math.ceil(size / target_file_bytes)))
    packed.write.mode("overwrite").parquet(path)
    entry = spark.createDataFrame([(path, upto, names)], _LOG)
    entry.coalesce(1).write.mode("append").parquet(f"{folder}/log")
    return path


def read_landed(spark: SparkSession, source: str) -> DataFrame:
    """The landed table at ``source``, through its compacted files if the session names any."""
    root = spark.conf.get(SETTING, None)
    if not root:
        return read_transactions(spark, source)
    return read_compacted(spark, source, _segments_dir(root, source))


def compact_landed(spark: SparkSession, source: str) -> None:
    """Compact ``source`` into the folder that the session names for compacted tables.

    A session without that setting gets a new folder under the checkpoint root.
    """
    if not spark.conf.get(SETTING, None):
        spark.conf.set(SETTING, new_work_dir(spark, "compacted"))
    compact(spark, source, _segments_dir(spark.conf.get(SETTING), source))
