"""SimHash near duplicates against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash

from tillflow.llm import simhash


def slow_fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint rule bit by bit, for small texts."""
    raw = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        raw = raw.replace(c, " ")
    words = [w for w in raw.split(" ") if w]
    if not words:
        return 0
    runs = [" ".join(words[k : k + shingle]) for k in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(rows: list[tuple[int, int]], max_bits: int) -> dict[int, int]:
    root = {key: key for key, _ in rows}
    changed = True
    while changed:
        changed = False
        for (a, x), (b, y) in itertools.combinations(rows, 2):
            if (x ^ y).bit_count() <= max_bits and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def invented_rows() -> list[tuple]:
    """Texts made up for the test: copies, near copies, chains, odd and empty texts."""
    rng = random.Random(5)
    words = [f"w{k}é" for k in range(300)]
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "One"), (904, "ONE"), (905, "a b c")]
    for group in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([2, 40, 400]))]
        for copy in range(8):
            text = list(base)
            for _ in range(copy // 3):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((group * 10 + copy, " ".join(text)))
    return rows + [(906, "x " * 50_000)]


@pytest.mark.parametrize("long_list", [2, 100_000])
def test_matches_all_pairs(spark, long_list):
    rows = invented_rows()
    docs = spark.createDataFrame(
        [(k, t, "other") for k, t in rows], "doc_id long, text string, component string"
    )
    found = simhash.near_duplicates(docs, "doc_id", "text", 3, 3, long_list).collect()
    prints = {k: slow_fingerprint(t, 3) for k, t in rows}
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component for r in found} == slow_components(list(prints.items()), 3)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    found = simhash.near_duplicates(docs, "doc_id", "text", 3, 3)
    assert [(r.doc_id, r.component) for r in found.orderBy("doc_id").collect()] == [
        (None, 1), (1, 1), (1, 1),
    ]
    assert simhash.near_duplicates(docs.limit(0), "doc_id", "text", 3, 3).count() == 0


def test_any_three_spoilt_bytes_leave_a_position_set():
    sets = simhash.position_sets()
    assert len(sets) == 14
    for spoilt in itertools.combinations(range(8), 3):
        assert any(not set(spoilt) & set(s) for s in sets)


def test_links_connect_a_chain():
    chain = np.array([0, 7, 63, 511, 15 << 40], np.int64)
    links = simhash.close_links(chain, 3)
    assert len(links) == 3
