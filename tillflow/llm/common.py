"""Shared pieces of the corpus operators: table reading, folds and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Rows and bytes per Arrow batch handed to Python: keeps a batch of long texts small.
BATCH = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}
# Passages that a sample takes of a very long text.
PASSAGES = 16
# Characters that separate words: space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def small_batches(spark: SparkSession) -> None:
    """Bound what the session hands to Python at a time."""
    for setting, value in BATCH.items():
        spark.conf.set(setting, value)


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one table of a data folder, in small Arrow batches."""
    small_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*columns)


def fold(key: Column, folds: int) -> Column:
    """CRC-32 of the key's text, modulo ``folds``: a stable split of the rows."""
    return F.pmod(F.crc32(key.cast("string")), F.lit(folds))


def bounded_sample(
    labels: DataFrame, label: str, docs: DataFrame, key: str, text: str, size: int, max_bytes: int
) -> DataFrame:
    """``(key, label, text)`` of at most ``size`` rows and ``max_bytes`` of text per label.

    ``labels`` holds keys with their labels, ``docs`` keys with their texts. The
    pick goes by key hash and depends on the rows alone, so reruns agree. Only
    keys are ranked, after a cut by hash that leaves a few times ``size`` rows of
    a frequent label, and only the picked texts move. A text above a sixteenth of
    ``max_bytes`` comes after all shorter ones and gives passages spread evenly over
    its whole length, so no text keeps others out and a label of long texts has a
    sample too.
    """
    place = F.xxhash64(F.col(key).cast("string"))
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, label)
    totals = known.groupBy(label).agg(F.count("*").alias("_total"))
    share = F.pmod(place, F.lit(1 << 20)) * F.col("_total")
    rank = Window.partitionBy(label).orderBy(place, key)
    ids = known.join(F.broadcast(totals), label).where(share <= 4 * size * (1 << 20))
    ids = ids.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= size)
    picked = docs.where(F.col(text).isNotNull()).select(key, text)
    picked = picked.join(F.broadcast(ids.select(key, label)), key)
    # Characters of a passage; a character takes up to four bytes.
    long = F.octet_length(text) > max_bytes // 16
    width = F.lit(max(1, max_bytes // (64 * PASSAGES) - 1))
    passages = F.transform(
        F.sequence(F.lit(0), F.lit(PASSAGES - 1)),
        lambda k: F.substr(text, (k * F.length(text) / PASSAGES).cast("int") + 1, width),
    )
    picked = picked.withColumns({"_long": long, text: F.when(long, F.array_join(passages, " ")).otherwise(F.col(text))})
    order = Window.partitionBy(label).orderBy("_long", place, key)
    total = F.sum(F.octet_length(text)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return picked.withColumn("_bytes", total).where(F.col("_bytes") <= max_bytes).drop("_bytes", "_long")
