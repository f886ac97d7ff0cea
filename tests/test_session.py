"""Session helpers: the shared checkpoint folder and time-zone independent fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillflow.functions.eventtime import parse_event_time, utc_date, utc_hour
from tillflow.session import checkpoint_root, new_work_dir


def test_checkpoint_root_comes_from_the_session(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(checkpoint_root(spark))


def test_calendar_fields_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(
            parse_event_time(F.lit("2026-01-04T23:30:00")).alias("t"),
        ).select(
            utc_hour(F.col("t")).alias("h"),
            utc_date(F.col("t")).alias("d"),
            F.unix_micros("t").alias("us"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    expected = int(dt.datetime(2026, 1, 4, 23, 30, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert (row.h, row.d, row.us) == (23, dt.date(2026, 1, 4), expected)
