"""Bus-side measures: input rate per partition and minute, send-delay quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.eventtime import HOUR_MICROS, MINUTE_MICROS, floor_time
from tillflow.schema import TRANSACTION_FIELDS


def ingest_rate(messages: DataFrame) -> DataFrame:
    """Records and value bytes per (partition, minute of bus time).

    Repeats and tombstones count; a null value adds 0 bytes.
    """
    return messages.groupBy(
        "partition", floor_time(F.col("timestamp"), MINUTE_MICROS).alias("minute_start")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
    )


def ingest_latency_quantiles(decoded: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate p50/p95/p99 of send delay (bus time minus event time) per bus hour.

    ``decoded`` carries ``bus_timestamp`` (see ``decode_transactions(carry=...)``).
    ``percentile_approx`` keeps a bounded sketch per hour, so a skewed hour
    costs no more memory than any other; its rank error is at most 1/accuracy
    of the hour's row count (0.1 % by default).
    """
    latency = (F.unix_micros("bus_timestamp") - F.unix_micros("timestamp")) / F.lit(1e6)
    q = F.percentile_approx(latency, [0.5, 0.95, 0.99], accuracy)
    per_hour = (
        decoded.where(F.col("timestamp").isNotNull())
        .groupBy(floor_time(F.col("bus_timestamp"), HOUR_MICROS).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
    )
    return per_hour.select(
        "hour_start",
        "records",
        F.col("q")[0].alias("p50_s"),
        F.col("q")[1].alias("p95_s"),
        F.col("q")[2].alias("p99_s"),
    )


def ingest_audit(read: DataFrame, log: DataFrame) -> DataFrame:
    """Per logged batch: records planned, found, lost and broken, and their waiting time.

    ``read`` holds the decoded records with ``bus_batch_id``, ``bus_trigger_time``
    and ``bus_timestamp``; ``log`` the planned offsets. Waits are in seconds.
    """
    wait = F.unix_micros("bus_trigger_time") - F.unix_micros("bus_timestamp")
    broken = F.coalesce(*[F.col(c).cast("string") for c in TRANSACTION_FIELDS]).isNull()
    found = read.groupBy(F.col("bus_batch_id").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if(broken).alias("broken"),
        (F.sum(wait) / (F.count(F.lit(1)) * F.lit(1e6))).alias("mean_wait_s"),
        (F.max(wait) / F.lit(1e6)).alias("max_wait_s"),
    )
    planned = log.groupBy("batch_id").agg(
        F.min("committed").alias("committed"),
        F.sum(F.col("end_offset") - F.col("start_offset")).alias("planned_records"),
    )
    records = F.coalesce("found", F.lit(0))
    return planned.join(found, "batch_id", "left").select(
        "batch_id",
        "committed",
        "planned_records",
        records.alias("records"),
        (F.col("planned_records") - records).alias("lost_records"),
        F.coalesce("broken", F.lit(0)).alias("broken_records"),
        "mean_wait_s",
        "max_wait_s",
    )


def duplicate_transactions(decoded: DataFrame) -> DataFrame:
    """Transaction ids carried by more than one bus record: producer retries.

    ``decoded`` carries ``bus_timestamp`` and ``bus_value`` (the raw message).
    Per id (compared exactly): how many records, when the first and last were
    sent, whether every copy has the same bytes, and whether the amount
    changed between copies (including to or from null or NaN). Uses min/max
    comparisons, so the check is one partial-then-final aggregation.
    """
    a = F.col("amount")
    # A fixed-size stand-in for the message keeps the shuffle and its buffers small.
    message = F.xxhash64("bus_value")
    per_id = decoded.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("bus_timestamp").alias("first_seen"),
        F.max("bus_timestamp").alias("last_seen"),
        F.min(message).alias("_vmin"),
        F.max(message).alias("_vmax"),
        F.min(a).alias("_amin"),
        F.max(a).alias("_amax"),
        F.count(a).alias("_acount"),
        F.count(F.when(F.isnan(a), 1)).alias("_anan"),
    )
    some_missing = (F.col("_acount") > 0) & (F.col("_acount") < F.col("records"))
    some_nan = (F.col("_anan") > 0) & (F.col("_anan") < F.col("_acount"))
    return per_id.where(F.col("records") > 1).select(
        "transaction_id",
        "records",
        "first_seen",
        "last_seen",
        ((F.unix_micros("last_seen") - F.unix_micros("first_seen")) / F.lit(1e6)).alias("span_seconds"),
        F.coalesce(F.col("_vmin") == F.col("_vmax"), F.lit(False)).alias("same_bytes"),
        (F.coalesce(F.col("_amin") != F.col("_amax"), F.lit(False)) | some_missing | some_nan).alias(
            "amount_changed"
        ),
    )
