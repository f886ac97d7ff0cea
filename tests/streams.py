"""Scripted bus streams: one Parquet file of bus records per micro-batch."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession

from tillflow.schema import BUS_SCHEMA

TOPIC = "shop"


def record(tid: str, when: dt.datetime | None, amount: float, category: str = "Books") -> str:
    """One made-up transaction message."""
    return json.dumps(
        {
            "transaction_id": tid,
            "user_id": f"USER_{ord(tid[0])}",
            "city": "Rabat",
            "category": category,
            "amount": amount,
            "quantity": 1,
            "payment_method": "PayPal",
            "timestamp": when.isoformat() if when else None,
        }
    )


def write_batches(spark: SparkSession, folder: str, batches: list[list[str]], start_offset: int = 0) -> list[tuple]:
    """Write each batch as its own file with increasing modification times.

    Returns the offset ranges as (batch_id, start, end) for an offset log.
    """
    os.makedirs(folder, exist_ok=True)
    offset = start_offset
    ranges = []
    base = 1_700_000_000
    for i, values in enumerate(batches):
        rows = []
        for v in values:
            rows.append((None, v.encode(), TOPIC, 0, offset, dt.datetime(2026, 1, 4, 12, 0, 0), 0))
            offset += 1
        ranges.append((i, offset - len(values), offset))
        path = os.path.join(folder, f"batch-{i:04d}")
        spark.createDataFrame(rows, BUS_SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"bus-{i:04d}.parquet")
                os.rename(os.path.join(path, name), target)
                os.utime(target, (base + i * 10, base + i * 10))
    return ranges


def at(mm: int, ss: int) -> dt.datetime:
    return dt.datetime(2026, 1, 4, 10, mm, ss)


# Late-data script: open the 10:00 window, move the watermark to 10:04, a spacer,
# a late row for 10:00, then a row without event time.
LATE_SCRIPT = [
    [record("a", at(0, 10), 10), record("b", at(0, 50), 20)],
    [record("c", at(5, 0), 5)],
    [record("d", at(5, 10), 1)],
    [record("e", at(0, 30), 100)],
    [record("f", None, 7)],
]
