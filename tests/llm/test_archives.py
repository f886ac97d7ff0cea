"""Token files, Merkle proofs and the conversation tree against plain Python on small rows."""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm import conversations, merkle, token_files
from tillflow.llm.jobs import tokenizer_file

# Invented texts: one long, one repeated, one empty, one null.
TEXTS = [(5, "Hello there"), (1, "été " * 4000), (3, ""), (9, None), (5, "Hello there"), (None, "no key"), (2, "a b")]


@pytest.fixture(scope="module")
def definition() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file("byte_bpe_50k.json")


def write(spark, rows, definition, folder, file_bytes=50):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("clash"))
    return token_files.write_documents(docs, "doc_id", "text", definition, 2, f"{folder}/tokens", file_bytes)


def test_documents_come_back_in_key_order(spark, definition, scratch):
    files = write(spark, TEXTS, definition, scratch)
    assert files.count() > 1
    rows = token_files.read_documents(token_files.list_documents(files, "bigint")).orderBy("start").collect()
    plain, start = Tokenizer.from_str(definition), 0
    assert [r.key for r in rows] == [None, 1, 2, 3, 5, 5, 9]
    texts = dict(TEXTS)
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == start
        assert ids == plain.encode(texts[row.key] or "", add_special_tokens=False).ids + [2]
        start += len(ids)


def test_any_zstandard_reader_unpacks_a_whole_file(spark, definition, scratch):
    (row,) = write(spark, TEXTS, definition, scratch, file_bytes=1 << 20).collect()
    with open(row.file, "rb") as file:
        data = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert len(data) == 4 * row.ids and row.documents == len(TEXTS)


def test_only_requested_frames_are_read(spark, definition, scratch):
    files = write(spark, TEXTS, definition, scratch, file_bytes=1 << 20)
    listed = token_files.list_documents(files, "bigint").persist()
    (bad,) = listed.where("key = 1").collect()
    with open(bad.file, "r+b") as file:
        file.seek(bad["at"] + bad["size"] // 2)
        byte = file.read(1)
        file.seek(-1, 1)
        file.write(bytes([byte[0] ^ 1]))
    assert token_files.read_documents(listed.where("key = 9")).count() == 1
    with pytest.raises(Exception, match="DamagedFile|ZstdError"):
        token_files.read_documents(listed.where("key = 1")).collect()


def test_no_documents_no_files(spark, definition, scratch):
    files = write(spark, [], definition, scratch)
    assert token_files.read_documents(token_files.list_documents(files, "bigint")).count() == 0


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def slow_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top of a tree and, per leaf, what stands left and right of it on every level."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, proof in enumerate(proofs):
            run = at[i] // 8 * 8
            proof.append(("".join(nodes[run : at[i]]), "".join(nodes[at[i] + 1 : run + 8])))
            at[i] //= 8
        nodes = [h("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


@pytest.mark.parametrize("block_levels", [1, 4])
def test_proofs_equal_a_tree_built_in_one_place(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(merkle, "BLOCK", 8**block_levels)
    # One group holds most rows; others have one row, or no name.
    rows = [(k, "hot" if k % 9 else None if k % 2 else f"g{k}", h(str(k)), h("x") if k % 5 == 0 else None) for k in range(700)]
    leaves = spark.createDataFrame(rows, "id long, part string, node string, claimed string")
    got = {r.key: r for r in merkle.prove(leaves, "id", "part", "node", "claimed").collect()}
    groups: dict = {}
    for k, part, node, _ in rows:
        groups.setdefault(part, []).append((k, node))
    names = sorted(groups, key=lambda n: (n is not None, n or ""))
    inner = {n: slow_tree([node for _, node in groups[n]]) for n in names}
    root, outer = slow_tree([inner[n][0] for n in names])
    assert len(got) == len(rows)
    for n, above in zip(names, outer):
        for (k, node), proof in zip(groups[n], inner[n][1]):
            whole = proof + above
            assert (got[k].leaf, got[k].subroot, got[k].root) == (node, inner[n][0], root)
            assert got[k].proof == "".join(a + b for a, b in whole)
            assert (got[k].folded_root == root) == (k % 5 != 0)


def test_manifest_of_one_row_none_and_repeated_rows(spark):
    schema = "key long, tree string, node string, claimed string"
    (one,) = merkle.prove(spark.createDataFrame([(None, None, "n", None)], schema), "key", "tree", "node", "claimed").collect()
    assert (one.root, one.subroot, one.proof, one.folded_root) == ("n", "n", "", "n")
    assert merkle.prove(spark.createDataFrame([], schema), "key", "tree", "node", "claimed").count() == 0
    twice = merkle.prove(spark.createDataFrame([(1, "a", "n", None)] * 2, schema), "key", "tree", "node", "claimed").collect()
    assert [r.root for r in twice] == [h("nn")] * 2


def test_leaf_tells_null_from_empty_and_counts_bytes(spark):
    row = spark.createDataFrame([(7, "é", None, "")], "a long, b string, c string, d string")
    assert row.select(merkle.leaf("a", "b", "c", "d")).first()[0] == h("1:72:é-0:")


def slow_openings(said: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict = {}
    for c in sorted(said):
        for d in range(len(said[c]) + 1):
            members.setdefault(tuple(said[c][:d]), []).append(c)
    parents = {n[:-1] for n in members if n}
    rows = set()
    for node, who in members.items():
        below = [n for n in members if n[: len(node)] == node]
        rows.add((
            who[0], len(node), members[node[:-1]][0] if node else None, len(who),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            h(",".join(str(c) for c in who if len(said[c]) == len(node))),
        ))
    return rows


@pytest.mark.parametrize("shard,band", [(2048, 256), (3, 2)])
def test_tree_equals_slow_tree(spark, monkeypatch, shard, band):
    monkeypatch.setattr(conversations, "SHARD", shard)
    monkeypatch.setattr(conversations, "BAND", band)
    # Chat turns made up for the test: copies, a shared opening, a long one, clashing joins, nulls.
    said = {c: [("user", "hi"), ("bot", "hello")] for c in range(20, 31)}
    said |= {1: [("user", "hi")], 2: [("user", "hi"), ("bot", "ça va?"), ("user", "yes")], 3: [("", "")]}
    said |= {4: [("userh", "i")], 7: [("user", "again")] * 9, 8: [("user", "again")] * 8}
    rows = [(c, i or None, r or None, t or None, 0) for c, turns in said.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs to none", 0))
    turns = spark.createDataFrame(rows, "id long, n int, role string, text string, conversation int")
    placed = conversations.place_turns(turns, "id", "n", "role", "text")
    lengths = placed.groupBy("conversation").agg(F.count("*").alias("length"))
    # A conversation without turns is known by its length only.
    lengths = lengths.union(spark.createDataFrame([(99, 0)], lengths.schema))
    got = {tuple(r) for r in conversations.prefix_tree(placed, lengths).collect()}
    assert got == slow_openings(said | {99: []})


def test_conversations_take_the_opening_of_their_leader(spark):
    rows = [(c, i, 10 * c + i, 0, 1) for c, n in ((0, 3), (1, 5), (2, 1), (7, 4)) for i in range(1, n + 1)]
    turns = spark.createDataFrame(rows, "conversation long, position long, said_a long, said_b long, bytes long")
    joined, lengths = conversations.share_openings(turns, 5, F.lit(2))
    got: dict = {}
    for r in joined.orderBy("conversation", "position").collect():
        got.setdefault(r.conversation, []).append((r.position, r.said_a))
    # The last one's leader does not exist, so it only loses its opening.
    assert got == {
        0: [(1, 1), (2, 2), (3, 3)],
        1: [(1, 1), (2, 2), (3, 13), (4, 14), (5, 15)],
        2: [(1, 1), (2, 2)],
        7: [(1, 73), (2, 74)],
    }
    assert {r.conversation: r.length for r in lengths.collect()} == {0: 3, 1: 5, 2: 2, 7: 2}


def test_no_conversations_no_nodes(spark):
    turns = spark.createDataFrame([], "id long, n int, role string, text string")
    placed = conversations.place_turns(turns, "id", "n", "role", "text")
    lengths = placed.groupBy("conversation").agg(F.count("*").alias("length"))
    assert conversations.prefix_tree(placed, lengths).count() == 0
