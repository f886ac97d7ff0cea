"""Parsing event-time text and deriving calendar fields from it.

The wire carries ISO 8601 text: a date and a time separated by ``T`` or one
space, an optional fraction of up to six digits and an optional ``Z`` or
``+hh:mm`` offset. Text without an offset is UTC wall time. Anything else,
impossible dates included, becomes null rather than failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted event time: date, T or space, time, optional fraction of
# up to six digits, optional Z or +hh:mm offset.
ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
# Text that ends in the time itself, i.e. carries no offset.
_NO_OFFSET = r"(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)$"


def parse_event_time(text: Column) -> Column:
    """ISO 8601 text to a timestamp, independent of the session time zone.

    Text of the wrong shape becomes empty, text without an offset gets ``Z``
    (UTC), and ``try_cast`` rejects impossible dates. ``text`` is referenced
    once, so the JSON field behind it is read once even when Catalyst inlines
    the expression into a pushed-down filter.
    """
    valid = F.regexp_extract(text, ISO_EVENT_TIME, 0)
    return F.regexp_replace(valid, _NO_OFFSET, "$1Z").try_cast("timestamp")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day, 0 to 23, of a timestamp read in UTC."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def event_time_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.ffffff`` in UTC, without the fraction when it is zero.

    Expects a session pinned to UTC (``configure_session``).
    """
    full = F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def floor_time(ts: Column, unit_micros: int) -> Column:
    """Truncate a timestamp to a multiple of ``unit_micros`` since the epoch (UTC)."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(unit_micros)).cast("long") * F.lit(unit_micros)
    )


MINUTE_MICROS = 60_000_000
HOUR_MICROS = 3_600_000_000
