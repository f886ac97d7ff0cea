"""Which fields producers really send, whatever the fixed schema reads."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOUND = "field string, json_type string, records long, first_seen timestamp, last_seen timestamp"
TYPES = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", list: "array"}
# Fields that a task counts before it hands them on.
HELD = 100_000


class Pairs(tuple):
    """The keys and values of a JSON object, repeated keys included."""


def fields_of(text: str) -> set[tuple[str, str]]:
    """Field names and JSON types in one object; nested ones follow the outer field and a dot."""
    found, inside = set(), [("", json.loads(text, object_pairs_hook=Pairs))]
    while inside:
        prefix, pairs = inside.pop()
        for key, value in pairs:
            found.add((prefix + key, TYPES.get(type(value), "object")))
            if isinstance(value, Pairs):
                inside.append((f"{prefix}{key}.", value))
    return found


def message_fields(objects: DataFrame) -> DataFrame:
    """``field, json_type`` with the number of records that hold it, and the first and last time.

    ``objects`` has the ``text`` of complete JSON objects and their ``timestamp``. Arrays are not
    searched. Tasks hand on counts, never messages.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[tuple[str, str], list] = {}

        def counted() -> pd.DataFrame:
            rows = [(*field, *what) for field, what in seen.items()]
            return pd.DataFrame(rows, columns=[f.split()[0] for f in FOUND.split(", ")])

        for batch in batches:
            for text, at in zip(batch.text, batch.timestamp):
                for field in fields_of(text):
                    n, first, last = seen.get(field, (0, at, at))
                    seen[field] = [n + 1, min(first, at), max(last, at)]
            if len(seen) > HELD:
                yield counted()
                seen.clear()
        if seen:
            yield counted()

    parts = objects.select("text", "timestamp").mapInPandas(count, FOUND)
    return parts.groupBy("field", "json_type").agg(
        F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
