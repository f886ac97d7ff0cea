"""The star schema: keys, repeated and broken loads, one spelling per label."""

from __future__ import annotations

import pytest

from tests.rows import RULE_ROWS, at, frame
from tillflow.sources import warehouse

# Made-up sales whose labels are spelled in several ways; the accent is composed, then apart.
SPELLED = [
    ("a", "u1", "Fès", "Books", 1.0, 1, "Card", at(9, 0, 0)),
    ("b", "u1", " fès", "BOOKS", 2.0, 1, "Card", at(9, 1, 0)),
    ("c", "U1", "Fès ", "books", 3.0, 1, None, None),
    ("c", "U1", "Fès ", "books", 3.0, 1, None, None),
    ("d", None, "  ", "", 4.0, None, "Card", at(9, 1, 0)),
]


def sales(spark, folder):
    return sorted(warehouse.read_sales(spark, folder).collect(), key=repr)


def test_labels_take_their_most_frequent_spelling(spark, scratch):
    assert warehouse.load(frame(spark, SPELLED), scratch, "first")
    rows = warehouse.read_sales(spark, scratch).orderBy("amount").collect()
    assert [r.city for r in rows] == ["Fès ", "Fès ", "Fès ", "Fès ", "  "]
    assert [r.category for r in rows] == ["books"] * 4 + [""]
    assert [r.user_id for r in rows] == ["u1", "u1", "U1", "U1", None]
    assert [r.event_date is None for r in rows] == [False, False, True, True, False]
    assert warehouse.labels(spark, scratch, "city").count() == 2
    assert warehouse.users(spark, scratch).count() == 2 and warehouse.dates(spark, scratch).count() == 1


def test_a_repeated_load_changes_nothing(spark, scratch):
    warehouse.load(frame(spark, SPELLED), scratch, "first")
    before = sales(spark, scratch)
    assert not warehouse.load(frame(spark, SPELLED), scratch, "first")
    assert sales(spark, scratch) == before


def test_loading_the_output_changes_no_label(spark, scratch):
    warehouse.load(frame(spark, SPELLED), f"{scratch}/one", "first")
    shown = warehouse.read_sales(spark, f"{scratch}/one")
    warehouse.load(shown.drop("event_date"), f"{scratch}/two", "first")
    assert sales(spark, f"{scratch}/two") == sales(spark, f"{scratch}/one")


def test_later_loads_add_members_and_may_change_a_spelling(spark, scratch):
    warehouse.load(frame(spark, SPELLED), scratch, "first")
    keys = {r.city_key: r.city for r in warehouse.labels(spark, scratch, "city").collect()}
    more = [("e", "u2", "FÈS", "Toys", 5.0, 1, "Card", at(9, 2, 0))] * 3
    assert warehouse.load(frame(spark, more), scratch, "second")
    assert warehouse.read_sales(spark, scratch).count() == len(SPELLED) + 3
    now = {r.city_key: r.city for r in warehouse.labels(spark, scratch, "city").collect()}
    assert set(now) == set(keys) and set(now.values()) == {"FÈS", "  "}
    assert warehouse.users(spark, scratch).count() == 3 and warehouse.dates(spark, scratch).count() == 1


def test_a_broken_load_is_invisible_and_can_be_repeated(spark, scratch, monkeypatch):
    warehouse.load(frame(spark, RULE_ROWS), scratch, "first")
    before = sales(spark, scratch)
    monkeypatch.setattr(warehouse, "dates", None)
    with pytest.raises(TypeError):
        warehouse.load(frame(spark, SPELLED), scratch, "second")
    monkeypatch.undo()
    assert sales(spark, scratch) == before
    assert warehouse.load(frame(spark, SPELLED), scratch, "second")
    assert warehouse.read_sales(spark, scratch).count() == len(RULE_ROWS) + len(SPELLED)
