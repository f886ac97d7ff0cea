"""Mixing, vectors, components and the language model against brute force."""

from __future__ import annotations

import collections
import math
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillflow.llm import language_model, mixing, nearest, vector_links, vectors
from tillflow.llm.components import connected_components


def slow_targets(sizes: dict, weights: list[int], share: float, most: float) -> dict:
    """Targets by handing the excess on until no source is above its limit."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full, total = set(), share * sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / open_weight for s in order}
        above = {s for s in order if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def mixed_docs(spark, seed: int):
    """Invented documents: one source holds a third of all, sizes vary widely."""
    rng = random.Random(seed)
    rows = [
        (k, " ".join(["w"] * int(rng.paretovariate(1.0) * 5)), rng.choice(["hot", "é", "Z", "a", None, "b"]))
        for k in range(1500)
    ]
    rows += [(9000, None, "a"), (9001, "", "only empty"), (9002, " \t", None)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string")


@pytest.mark.parametrize("shard_rows", [20, 50_000])
def test_mix_meets_targets(spark, shard_rows):
    rows, docs = mixed_docs(spark, 4)
    how = dict(weights=[5, 2, 1], share=1.5, most=2, shard_rows=shard_rows)
    found = mixing.mix(docs, "doc_id", "text", "source", **how).toPandas().set_index("doc_id")
    size = {k: len((t or "").split()) for k, t, _ in rows}
    assert found["size"].to_dict() == size
    source = {k: s for k, _, s in rows}
    sizes = collections.Counter()
    taken = collections.Counter()
    for k, n in size.items():
        sizes[source[k]] += n
        taken[source[k]] += n * found.copies[k]
    targets = slow_targets(dict(sizes), [5, 2, 1], 1.5, 2)
    for k in size:
        assert found.target[k] == pytest.approx(targets[source[k]])
    for s, n in sizes.items():
        assert abs(taken[s] - targets[s]) <= max(30, 0.02 * n)
    assert found.copies.between(0, 2).all()
    again = mixing.mix(docs.repartition(5), "doc_id", "text", "source", **how).toPandas()
    assert again.set_index("doc_id").copies.sort_index().equals(found.copies.sort_index())


def test_settling_keeps_expected_words():
    size, chance = np.array([9.0, 5, 5, 3, 2, 1]), np.full(6, 0.4)
    runs = [mixing.settle(size, chance, np.random.default_rng(k)) for k in range(4000)]
    assert all(((x > 0) & (x < 1)).sum() <= 1 for x in runs)
    assert all(abs(x @ size - 10) < 1e-6 for x in runs)
    assert np.allclose(np.mean(runs, 0), 0.4, atol=0.04)


def test_mix_of_an_empty_table(spark):
    _, docs = mixed_docs(spark, 1)
    found = mixing.mix(docs.limit(0), "doc_id", "text", "source", weights=[1], share=1.5, most=2)
    assert found.count() == 0


def invented_vectors(spark):
    """Random vectors, copies, groups of near copies, chains and unusable rows."""
    rng = np.random.default_rng(8)
    rows = list(rng.normal(size=(600, 24)))
    for spread in (0.001, 0.02, 0.08, 0.12):
        centre = rng.normal(size=24)
        rows += [centre + spread * rng.normal(size=24) for _ in range(60)]
    rows += [rows[0]] * 40 + [rows[0] * 3]
    start, turn = rows[1] / np.linalg.norm(rows[1]), rng.normal(size=24)
    turn -= (turn @ start) * start
    turn /= np.linalg.norm(turn)
    rows += [math.cos(a) * start + math.sin(a) * turn for a in np.arange(1, 9) * 0.4]
    data = [(k, [float(x) for x in v], "x") for k, v in enumerate(rows)]
    odd = [None, [], [0.0] * 24, [None] * 24, [math.nan] * 24, [math.inf] + [1.0] * 23, [1.0, 2.0]]
    data += [(5000 + k, v, "y") for k, v in enumerate(odd)]
    units = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    return spark.createDataFrame(data, "vec_id long, embedding array<double>, id string"), units


def test_nearest_vectors(spark):
    rows, units = invented_vectors(spark)
    for block_rows in (50, 20_000):
        found = nearest.nearest(rows, "vec_id", "embedding", every=10, count=5, block_rows=block_rows)
        found = found.toPandas().sort_values(["query_id", "rank"])
        cosine = units @ units.T
        hits = total = 0
        for q, mine in found.groupby("query_id"):
            row = cosine[q].copy()
            row[q] = -9
            best = np.lexsort((np.arange(len(row)), -row.round(12)))[:5]
            hits, total = hits + len(set(best) & set(mine.vec_id)), total + 5
            assert list(mine["rank"]) == [1, 2, 3, 4, 5]
            assert np.allclose(mine.score, cosine[q][mine.vec_id])
        assert total == 5 * len(range(0, len(units), 10)) and hits >= 0.95 * total
    assert nearest.nearest(rows.limit(0), "vec_id", "embedding", 10, 5).count() == 0


def test_copies_tie_to_smaller_ids(spark):
    rows = spark.createDataFrame([(k, [1.0, 2.0, 2.0]) for k in range(30)], "k long, v array<double>")
    found = nearest.nearest(rows, "k", "v", every=10, count=3).toPandas()
    lists = found.sort_values("rank").groupby("query_id").k.apply(list).to_dict()
    assert lists == {0: [1, 2, 3], 10: [0, 1, 2], 20: [0, 1, 2]}


def test_linked_vectors_equal_all_pairs(spark):
    rows, units = invented_vectors(spark)
    found = vector_links.link_vectors(rows, "vec_id", "embedding", 0.9).toPandas()
    found = found.set_index("vec_id").sort_index()
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    root = np.arange(len(units))
    for _ in range(len(units)):
        new = np.array([min(root[k], root[linked[k]].min(initial=root[k])) for k in range(len(root))])
        if (new == root).all():
            break
        root = new
    assert (found.n_links.loc[range(len(units))] == linked.sum(1)).all()
    assert (found.component.loc[range(len(units))] == root).all()
    odd = found.loc[5000:]
    assert len(odd) == 7 and (odd.n_links == 0).all() and (odd.component == odd.index).all()
    assert vector_links.link_vectors(rows.limit(0), "vec_id", "embedding", 0.9).count() == 0


def test_rare_pairs_of_a_large_table_are_linked(spark):
    rng = np.random.default_rng(3)
    units = rng.normal(size=(20_000, 64))
    units /= np.linalg.norm(units, axis=1)[:, None]
    turn = rng.normal(size=(100, 64))
    turn -= (turn * units[:100]).sum(1)[:, None] * units[:100]
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    units[-100:] = 0.92 * units[:100] + math.sqrt(1 - 0.92**2) * turn
    rows = spark.createDataFrame(pd.DataFrame({"k": range(len(units)), "v": units.tolist()}))
    found = vector_links.link_vectors(rows, "k", "v", 0.9).where("n_links > 0").toPandas()
    assert len(found) >= 2 * 99 and (found.n_links == 1).all()
    assert (found.component == found.k % (len(units) - 100)).all()


def test_members_of_a_large_meeting_all_meet():
    units = np.eye(700, dtype=np.float32)
    units[699] = units[0]
    a, b, _ = vector_links.introduce(np.arange(700), units, np.full(700, 2.0), np.zeros(700), 0.4, 8)
    assert sorted(zip(a, b)) == [(0, 699), (699, 0)]


def test_rotation_keeps_lengths():
    units = np.random.default_rng(1).normal(size=(10, 20))
    turned = vectors.rotate(units, 3)
    assert np.allclose(turned @ turned.T, units @ units.T)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(7, k) for k in range(1000, 1200)] + [(1100, 5)]
    odd = [(3, 3), (None, 4), (9, 8), (8, 9)]
    links = spark.createDataFrame(chain + star + odd, "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = {k: 100 for k in range(100, 161)} | {k: 5 for k in [5, 7, *range(1000, 1200)]} | {8: 8, 9: 8}
    assert found == expected
    assert connected_components(links.limit(0)).count() == 0


def test_language_model(spark):
    rng = random.Random(6)
    speech = [["ka", "to", "mi", "ru"], ["ein", "ver", "ung", "auf"]]

    def text() -> str:
        kind = rng.choice(speech)
        return " ".join("".join(rng.choices(kind, k=2)) for _ in range(60))

    rows = [(k, text()) for k in range(300)] + [(900, None), (901, ""), (902, "Unseen WORDS " * 500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.score(docs, "doc_id", "text", F.col("doc_id") % 5 == 2).toPandas()
    found = found.set_index("doc_id")
    words = {k: (t or "").lower().split() + ["\n"] for k, t in rows}
    counts = collections.Counter(w for k in words if k % 5 != 2 for w in words[k])
    total, kinds = sum(counts.values()), len(counts)
    for k, mine in words.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in mine)
        assert found.base_score[k] == pytest.approx(base)
        assert found.n_tokens[k] == len(mine) and found.n_known[k] == sum(counts[w] > 0 for w in mine)
        assert found.train_tokens[k] == total and found.score[k] <= 0
    held = found[found.held_out & (found.index < 900)]
    assert held.score.sum() > held.base_score.sum() + 0.2 * held.n_tokens.sum()


def test_class_gradient_equals_differences():
    rng = np.random.default_rng(2)
    contexts = rng.integers(0, language_model.CLASSES + 1, (6, 3))
    counts = rng.integers(0, 5, (6, language_model.CLASSES))
    weights = rng.normal(size=(1 << language_model.FEATURE_BITS, language_model.CLASSES))

    def likelihood(w: np.ndarray) -> float:
        rows = language_model.features(contexts)
        return (counts * language_model._log_softmax(w[rows].sum(1))).sum()

    slope = language_model.gradient(contexts, counts, weights)
    row = language_model.features(contexts)[0, 1]
    step = np.zeros_like(weights)
    step[row, 4] = 1e-5
    measured = (likelihood(weights + step) - likelihood(weights - step)) / 2e-5
    assert slope[row, 4] == pytest.approx(measured, rel=1e-4, abs=1e-6)


def test_counts_reach_the_driver_in_little_memory(spark):
    docs = spark.createDataFrame([(1, "a " * 300_000)], "id long, text string").withColumn("held", F.lit(False))
    blocks = docs.mapInPandas(language_model._encode, language_model.BLOCKS)
    tracemalloc.start()
    try:
        found = language_model._counted(blocks, 300_001, lambda words, starts: np.arange(len(words)))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == 300_001 and (found["n"] == 1).all()
    assert most < 30 << 20


def test_language_model_learns_which_word_follows_which(spark):
    # Invented words with one ending, so that only the words themselves tell what comes next.
    rng = random.Random(8)
    after = {f"{a}{b}ing": [f"{b}{a}ing", f"{b}{b}ing"] for a in "bdfgklmn" for b in "prstvwxz"}
    after |= {w: [rng.choice(list(after))] for follow in list(after.values()) for w in follow}

    def text() -> str:
        words = [rng.choice(list(after))]
        while len(words) < 60:
            words.append(rng.choice(after[words[-1]]))
        return " ".join(words)

    docs = spark.createDataFrame([(k, text()) for k in range(400)], "doc_id long, text string")
    found = language_model.score(docs, "doc_id", "text", F.col("doc_id") % 5 == 2).where("held_out").toPandas()
    assert found.score.sum() > found.base_score.sum() + 0.3 * found.n_tokens.sum()


def test_chances_of_all_words_add_up_to_one():
    rng = np.random.default_rng(4)
    side = language_model.CLASSES + 1
    depth = language_model.TOP + language_model.DEEP
    guess = language_model._log_odds(rng.random((side**3, language_model.CLASSES)))
    tree = language_model.Tree(
        guess, language_model._log_odds(rng.random(1 << depth)), rng.normal(size=1 << 14).astype(np.float32)
    )
    # One word for each leaf, all after the same two words.
    kinds = np.repeat(np.arange(language_model.CLASSES), 1 << language_model.DEEP)
    bits = np.tile(np.arange(1 << language_model.DEEP), language_model.CLASSES).astype(np.uint64)
    last = bits << np.uint64(language_model.HASH_BITS - language_model.DEEP)
    words = np.stack([np.full_like(last, 7), np.full_like(last, 9), last], 1).reshape(-1)
    kinds = np.stack([np.full_like(kinds, 3), np.full_like(kinds, 5), kinds], 1).reshape(-1)
    chance = np.zeros(len(words))
    for part, _, _, odds, turn in tree.decisions(words, kinds, np.arange(0, len(words), 3)):
        chance[part] -= np.log1p(np.exp(np.where(turn, -odds, odds).astype(float)))
    assert np.exp(chance[2::3]).sum() == pytest.approx(1, rel=1e-4)


def test_language_model_of_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string").limit(0)
    assert language_model.score(docs, "doc_id", "text", F.lit(False)).count() == 0


@pytest.mark.parametrize("rows", [1, 2, 4, 6, 10])
def test_small_tables_return_every_candidate(spark, rows):
    rng = np.random.default_rng(rows)
    vectors = [(k, rng.normal(size=16).tolist()) for k in range(rows)]
    table = spark.createDataFrame(vectors * 2, "id long, v array<double>")
    found = nearest.nearest(table, "id", "v", every=3, count=5).collect()
    asked = len(range(0, rows, 3))
    assert len(found) == asked * min(5, rows - 1)
    assert len({(r.query_id, r.id) for r in found}) == len(found)
