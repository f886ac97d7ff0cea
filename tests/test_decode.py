"""Decoding bus messages: malformed input, field rules, and the encode/decode round trip."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.rows import RULE_ROWS, frame
from tillflow.sources.bus import decode_transactions, encode_transactions
from tillflow.schema import TRANSACTION_SCHEMA

# A well-formed message made up for the test; cases below edit one field.
BASE = (
    '{"transaction_id": "0b9f6c1e", "user_id": "USER_101", "city": "Rabat", "category": "Books", '
    '"amount": 12.5, "quantity": 2, "payment_method": "PayPal", "timestamp": %s}'
)


def decode_texts(spark, texts):
    msgs = spark.createDataFrame(
        [(i, 0, t.encode() if t is not None else None) for i, t in enumerate(texts)],
        "offset long, partition int, value binary",
    )
    return [r for r in decode_transactions(msgs).orderBy("offset").collect()]


def test_event_time_forms(spark):
    forms = [
        '"2026-01-04T10:00:05.123456"',
        '"2026-01-04T10:00:05"',
        '"2026-01-04T10:00:05+01:00"',
        '"2026-01-04 10:00:05Z"',
        '"yesterday"',
        '"2026-13-45T99:00:00"',
        '""',
        "null",
    ]
    got = [r.timestamp for r in decode_texts(spark, [BASE % f for f in forms])]
    assert got == [
        dt.datetime(2026, 1, 4, 10, 0, 5, 123456),
        dt.datetime(2026, 1, 4, 10, 0, 5),
        dt.datetime(2026, 1, 4, 9, 0, 5),
        dt.datetime(2026, 1, 4, 10, 0, 5),
        None,
        None,
        None,
        None,
    ]


def test_bad_fields_null_only_themselves(spark):
    texts = [
        '{"amount": 12, "quantity": 3, "city": "Fes"}',
        '{"amount": "abc", "quantity": 2.5, "city": "Fes"}',
        '{"amount": "12.5", "quantity": 3000000000, "city": "Fes"}',
        '{"amount": "NaN", "quantity": -1, "city": " fes ", "device": "kiosk", "coupon": {"x": [1]}}',
        '{"city": "Fes"}',
    ]
    got = decode_texts(spark, texts)
    assert (got[0].amount, got[0].quantity) == (12.0, 3)
    assert (got[1].amount, got[1].quantity, got[1].city) == (None, None, "Fes")
    assert (got[2].amount, got[2].quantity) == (None, None)
    assert math.isnan(got[3].amount) and got[3].quantity == -1 and got[3].city == " fes "
    assert got[4].transaction_id is None and got[4].city == "Fes"


def test_broken_messages_give_all_null_rows(spark):
    texts = ["not json", "{}", "[]", "null", '{"transaction_id": "x", "amo', None]
    got = decode_texts(spark, texts)
    assert len(got) == len(texts)
    for r in got:
        assert all(r[c] is None for c in TRANSACTION_SCHEMA.fieldNames())


def test_encode_then_decode_returns_the_rows(spark):
    rows = RULE_ROWS + [("n", "USER_9", "Sélestra", "Books", float("nan"), 0, "Card", None)]
    tx = frame(spark, rows)
    values = encode_transactions(tx)
    msgs = values.selectExpr("CAST(value AS BINARY) AS value", "0 AS partition", "0L AS offset")
    back = decode_transactions(msgs, keep_position=False)

    def key(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(key, back.collect()), key=repr) == sorted(map(key, tx.collect()), key=repr)
    text = values.collect()[0].value
    assert '"timestamp":"2026-01-04T10:00:05.000000"' in text


stamps = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2100, 1, 1))
amounts = st.one_of(st.none(), st.decimals(min_value=-10_000, max_value=10_000, places=3).map(float))
texts = st.one_of(st.none(), st.text(max_size=12))
rows_strategy = st.lists(
    st.tuples(texts, texts, texts, texts, amounts, st.one_of(st.none(), st.integers(-5, 5)), texts,
              st.one_of(st.none(), stamps)),
    min_size=1,
    max_size=15,
)


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_round_trip_property(spark, rows):
    tx = frame(spark, rows)
    msgs = encode_transactions(tx).selectExpr("CAST(value AS BINARY) AS value", "0 AS partition", "0L AS offset")
    back = decode_transactions(msgs, keep_position=False)
    assert sorted(back.collect(), key=repr) == sorted(tx.collect(), key=repr)


def test_publish_to_a_folder_and_decode_back(spark, scratch):
    from tillflow.sources.bus import publish_folder, read_text_messages
    from tillflow.streaming.ingest import land_transactions, run_until_drained
    from tillflow.sources.landed import read_transactions

    tx = frame(spark, RULE_ROWS)
    publish_folder(encode_transactions(tx), f"{scratch}/topic")
    batch = decode_transactions(read_text_messages(spark, f"{scratch}/topic"), keep_position=False)
    assert sorted(batch.collect(), key=repr) == sorted(tx.collect(), key=repr)
    stream = decode_transactions(read_text_messages(spark, f"{scratch}/topic", stream=True), keep_position=False)
    run_until_drained([land_transactions(stream, f"{scratch}/landed", f"{scratch}/ckpt", available_now=True)])
    assert sorted(read_transactions(spark, f"{scratch}/landed").collect(), key=repr) == sorted(tx.collect(), key=repr)


def test_only_one_complete_object_is_a_transaction(spark):
    # Messages corrupted on purpose for the test.
    broken = [
        '{"city": "A"} trailing', '{"city": "A"}{"city": "B"}', '{"city": "A"}, {"city": "B"}',
        "{'city': 'A'}", '{"city": "A", "amount": NaN}', '{"city": "A"}] [', '[{"city": "A"}]', '{"city": "A"',
        '{"city": "A"}] [{"city": "B"}', '{"city": "A"}, "x": {"city": "B"}', '{"city": "A"}}, {"v": {"city": "B"}',
        '{"amount": "NaN"} {"amount": "NaN"}',
    ]
    for row in decode_texts(spark, broken):
        assert all(row[c] is None for c in row.asDict() if c not in ("offset", "partition")), row
    padded, *infinite = decode_texts(
        spark, [' {"city": "A"} ', '{"city": "A", "amount": "Infinity"}', '{"city": "A", "amount": "-INF"}']
    )
    assert padded.city == "A" and all(r.city == "A" and r.amount is None for r in infinite)


def test_event_time_with_a_newline_is_rejected(spark):
    (row,) = decode_texts(spark, [BASE % '"2026-01-04T10:00:05\\n"'])
    assert row.city == "Rabat" and row.timestamp is None


def test_white_space_around_an_object_is_no_part_of_it(spark):
    texts = ['{"city": "A"}\n', '\t{"city": "A"}', ' \r\n{"city": "A", "tags": [{"x": 1}]}\r\n', '{"city": "A\\n"}']
    assert [r.city for r in decode_texts(spark, texts)] == ["A", "A", "A", "A\n"]


def test_filters_do_not_parse_messages_again(spark):
    messages = spark.createDataFrame([], "offset long, partition int, value binary")
    recent = decode_transactions(messages).where("timestamp is not null and amount > 5")
    plan = recent._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(ArrayType") == 1
