"""Event-time parsing against Python's own ISO 8601 reader on generated texts."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillflow.functions.eventtime import parse_event_time

parts = st.tuples(
    st.integers(1990, 2100),
    st.integers(0, 13),
    st.integers(0, 32),
    st.integers(0, 25),
    st.integers(0, 61),
    st.integers(0, 61),
    st.one_of(st.just(""), st.text("0123456789", min_size=1, max_size=7).map(lambda d: "." + d)),
    st.sampled_from(["", "Z", "+01:00", "-03:30", "+14:00"]),
    st.sampled_from(["T", " "]),
)


def text_of(p) -> str:
    y, mo, d, h, mi, s, frac, off, sep = p
    return f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{off}"


def expected(p):
    y, mo, d, h, mi, s, frac, off, sep = p
    if len(frac) > 7 or s > 59:
        return None
    try:
        parsed = dt.datetime.fromisoformat(text_of(p).replace("Z", "+00:00"))
    except ValueError:
        return None
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)


@settings(max_examples=10, deadline=None)
@given(st.lists(parts, min_size=1, max_size=40))
def test_parse_matches_python(spark, generated):
    texts = [text_of(p) for p in generated]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.ts for r in df.select("i", parse_event_time(F.col("t")).alias("ts")).collect()}
    for i, p in enumerate(generated):
        assert got[i] == expected(p), texts[i]
