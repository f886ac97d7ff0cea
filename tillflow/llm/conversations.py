"""A prefix tree of conversations: which openings they share and what sharing them saves.

Conversations are split into shards of ``SHARD`` and their turns into bands of
``BAND`` positions, so neither a popular opening nor an endless conversation fills
a task. In a shard, every (position, turn) has a bitmap of the conversations that
hold it. A node's bitmap intersected with those of the next position gives its
children, depth first. Nodes carry a hash of all turns up to them, by which
the shards' nodes are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.ordered import numbered
from tillflow.session import materialize

SHARD = 2048
BAND = 256
# A node found in one shard: the hash of its turns in two halves, its parent's, what it holds there.
FOUND = (
    "a long, b long, up_a long, up_b long, depth long, bytes long, members array<long>, shard long, ends string"
)


def place_turns(turns: DataFrame, conversation: str, order: str, role: str, text: str) -> DataFrame:
    """``conversation, position, said_a, said_b, bytes``: numbered turns, their words as two hashes.

    Positions count from 1. Nulls of ``order`` come first, a null role or text is
    empty, and rows without conversation belong to none.
    """
    said = [F.coalesce(c, F.lit("")) for c in (role, text)]
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conversation"),
        F.col(order).alias("turn"),
        F.xxhash64(F.lit(1), *said).alias("said_a"),
        F.xxhash64(F.lit(2), *said).alias("said_b"),
        F.octet_length(said[1]).cast("long").alias("bytes"),
    )
    placed = numbered(materialize(rows, "turns"), "conversation", ["turn", "said_a", "said_b"], "position")
    return placed.withColumn("position", F.col("position") + 1).drop("turn", "position_size")


def band(position: Column) -> Column:
    """Number of the run of BAND positions, counted from 1, that holds a position."""
    return F.floor((position - 1) / BAND)


def children(
    members: int, depth: int, said: list[dict], having: dict
) -> Iterator[tuple[tuple[int, int, int], int]]:
    """The next turns of a set of conversations, each with the bitmap of those that hold it.

    ``said[i]`` has the i-th conversation's turns by position, ``having`` the bitmap of every turn.
    """
    ended = 0
    while rest := members & ~ended:
        first = (rest & -rest).bit_length() - 1
        turn = said[first].get(depth + 1)
        if turn is None:
            ended |= 1 << first
            continue
        together = rest & having[depth + 1, turn]
        yield turn, together
        ended |= together


def bits(members: int) -> list[int]:
    """The set bits of a bitmap, ascending."""
    found = []
    while members:
        low = members & -members
        found.append(low.bit_length() - 1)
        members ^= low
    return found


def grow(turns: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one band of one shard.

    ``starts`` has each conversation's hash before the band and its length;
    ``turns`` the turns in the band. The first band adds the node of no turns.
    """
    starts = starts.sort_values("conversation")
    ids, lengths = starts.conversation.tolist(), starts["length"].tolist()
    shard, depth = int(starts.shard.iloc[0]), int(starts.band.iloc[0]) * BAND
    number = {c: i for i, c in enumerate(ids)}
    said, having = [{} for _ in ids], {}
    columns = (turns[c].tolist() for c in ("conversation", "position", "mark_a", "mark_b", "bytes"))
    for conversation, position, *turn in zip(*columns):
        i, turn = number[conversation], tuple(turn)
        said[i][position] = turn
        having[position, turn] = having.get((position, turn), 0) | 1 << i
    tops = {}
    for i, top in enumerate(zip(starts.start_a.tolist(), starts.start_b.tolist())):
        tops[top] = tops.get(top, 0) | 1 << i
    found = []

    def add(node: tuple, up: tuple, depth: int, size: int, members: int) -> None:
        here = [ids[i] for i in bits(members)]
        ends = ",".join(str(ids[i]) for i in bits(members) if lengths[i] == depth)
        found.append((*node, *up, depth, size, here, shard, ends))

    if depth == 0:
        for top, members in tops.items():
            add(top, (None, None), 0, 0, members)
    open_nodes = [(top, depth, members) for top, members in tops.items()]
    while open_nodes:
        node, at, members = open_nodes.pop()
        for (a, b, size), together in children(members, at, said, having):
            child = (node[0] ^ a, node[1] ^ b)
            add(child, node, at + 1, size, together)
            open_nodes.append((child, at + 1, together))
    names = [part.split()[0] for part in FOUND.split(", ")]
    # Half hashes need all 64 bits, which a column of floats would round.
    return pd.DataFrame(found, columns=names, dtype=object)


def hash_ends(found: DataFrame) -> DataFrame:
    """``a, b, ends_sha256``: hash of the comma-joined conversations that end at each node.

    Shards hold ascending ranges of conversations, so their lists follow one another.
    They are hashed as they stream by, however many conversations are the same.
    """
    rows = found.where("ends != ''").select("a", "b", "shard", "ends")
    rows = rows.repartition("a", "b").sortWithinPartitions("a", "b", "shard")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ends in zip(batch.a.tolist(), batch.b.tolist(), batch.ends):
                if (a, b) == node:
                    state.update(b"," + ends.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), sha256(ends.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["a", "b", "ends_sha256"])

    return rows.mapInPandas(digest, "a long, b long, ends_sha256 string")


def find_nodes(turns: DataFrame, lengths: DataFrame) -> DataFrame:
    """The nodes of every shard and band, in the columns of FOUND.

    ``turns`` is as from ``place_turns``; ``lengths`` has each conversation with
    its number of turns, which may be 0.
    """
    marked = turns.withColumns(
        {
            "band": band(F.col("position")),
            "mark_a": F.xxhash64("position", "said_a"),
            "mark_b": F.xxhash64("position", "said_b"),
        }
    )
    places = numbered(materialize(lengths.withColumn("all", F.lit(0)), "lengths"), "all", ["conversation"], "place")
    places = places.select("conversation", "length", F.floor(F.col("place") / SHARD).alias("shard"))
    bands = marked.groupBy("conversation", "band").agg(
        F.bit_xor("mark_a").alias("mark_a"), F.bit_xor("mark_b").alias("mark_b")
    )
    # A conversation without turns has a first band too.
    bands = places.join(bands, "conversation", "left").withColumn("band", F.coalesce("band", F.lit(0).cast("long")))
    before = Window.partitionBy("conversation").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    starts = bands.select(
        "conversation",
        "length",
        "shard",
        "band",
        F.coalesce(F.bit_xor("mark_a").over(before), F.lit(0).cast("long")).alias("start_a"),
        F.coalesce(F.bit_xor("mark_b").over(before), F.lit(0).cast("long")).alias("start_b"),
    )
    slim = marked.join(places.select("conversation", "shard"), "conversation")
    slim = slim.select("shard", "band", "conversation", "position", "mark_a", "mark_b", "bytes")
    key = ["shard", "band"]
    starts = materialize(starts, "starts")
    return slim.groupBy(*key).cogroup(starts.groupBy(*key)).applyInPandas(grow, FOUND)


def chains(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every node's savings below it in its first conversation, and each conversation's total.

    A conversation is the first of the nodes from some depth to its end: its chain.
    Returns the nodes with ``below``, and per chain ``conversation, top, saved, leaves``.
    """
    saved = (F.col("n_convs") - 1) * F.col("bytes")
    rows = nodes.withColumns({"saved": saved, "band": band(F.col("depth"))})
    bands = rows.groupBy("first", "band").agg(F.sum("saved").alias("in_band"))
    later = Window.partitionBy("first").orderBy(F.col("band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select("first", "band", F.coalesce(F.sum("in_band").over(later), F.lit(0)).alias("later"))
    deeper = Window.partitionBy("first", "band").orderBy(F.col("depth").desc())
    deeper = deeper.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = rows.join(bands, ["first", "band"]).withColumn("below", F.sum("saved").over(deeper) + F.col("later"))
    ends = rows.groupBy(F.col("first").alias("conversation")).agg(
        F.min("depth").alias("top"),
        F.sum("saved").alias("saved"),
        F.max((F.col("n_children") == 0).cast("long")).alias("leaves"),
    )
    return below.drop("band", "later", "saved"), ends


def prefix_tree(turns: DataFrame, lengths: DataFrame) -> DataFrame:
    """All distinct openings of the conversations, one row each.

    ``turns`` has ``conversation, position, said_a, said_b, bytes`` with positions from
    1 without gaps, ``lengths`` has ``conversation, length`` of every conversation. A node
    of depth d is a distinct sequence of first d turns; its members are the conversations
    that start with it. Returns ``first`` (smallest member), ``depth``, ``parent`` (the
    parent's first), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes
    in its subtree), ``saved`` (bytes of text in the subtree that members repeat) and
    ``ends_sha256`` of the conversations that end there. Without conversations there are
    no nodes.
    """
    found = materialize(find_nodes(turns, lengths), "found")
    node, up = ["a", "b", "depth"], ["up_a", "up_b"]
    nodes = found.groupBy(*node).agg(
        F.first("up_a").alias("up_a"),
        F.first("up_b").alias("up_b"),
        F.first("bytes").alias("bytes"),
        F.sum(F.size("members")).alias("n_convs"),
        F.min(F.array_min("members")).alias("first"),
    )
    nodes = materialize(nodes, "nodes")
    counts = nodes.where("depth > 0").groupBy(*up).agg(F.count("*").alias("n_children"))
    counts = counts.withColumnsRenamed({"up_a": "a", "up_b": "b"})
    nodes = nodes.join(counts, ["a", "b"], "left").fillna(0, "n_children")
    own, ends = chains(materialize(nodes, "counted"))
    # Chains that leave a node further down belong to its subtree as a whole.
    member = found.select(*node, F.explode("members").alias("conversation"))
    hanging = member.join(ends, "conversation").where("top > depth").groupBy(*node)
    hanging = hanging.agg(F.sum("saved").alias("hanging"), F.sum("leaves").alias("hanging_leaves"))
    leaves = ends.select(F.col("conversation").alias("first"), "leaves")
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("first").alias("parent"))
    whole = own.join(hanging, node, "left").join(leaves, "first").join(parents, up, "left")
    return whole.join(hash_ends(found), ["a", "b"], "left").select(
        "first",
        "depth",
        "parent",
        "n_convs",
        "n_children",
        (F.col("leaves") + F.coalesce("hanging_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("below") + F.coalesce("hanging", F.lit(0))).alias("saved"),
        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"),
    )


def share_openings(turns: DataFrame, every: int, opening: Column) -> tuple[DataFrame, DataFrame]:
    """Give each conversation the opening of the one that leads its run of ``every`` ids.

    The first ``opening`` turns (a number per conversation) come from conversation
    ``c - c % every``, all if it has fewer, and the conversation's own turns after its first
    ``opening`` follow. Returns turns and lengths for ``prefix_tree``.
    """
    own = turns.groupBy("conversation").agg(F.max("position").alias("own"))
    own = own.withColumns({"lead": F.col("conversation") - F.pmod("conversation", F.lit(every)), "opening": opening})
    leads = own.select(F.col("conversation").alias("lead"), F.col("own").alias("has"))
    plan = own.join(leads, "lead", "left")
    plan = plan.withColumn("taken", F.least("opening", F.coalesce("has", F.lit(0).cast("long"))))
    plan = materialize(plan, "openings")
    said = ["said_a", "said_b", "bytes"]
    led = turns.withColumnRenamed("conversation", "lead").join(plan.select("lead", "conversation", "taken"), "lead")
    led = led.where(F.col("position") <= F.col("taken")).select("conversation", "position", *said)
    rest = turns.join(plan.select("conversation", "opening", "taken"), "conversation")
    rest = rest.where(F.col("position") > F.col("opening"))
    rest = rest.select("conversation", (F.col("position") - F.col("opening") + F.col("taken")).alias("position"), *said)
    length = F.col("taken") + F.greatest(F.col("own") - F.col("opening"), F.lit(0))
    return led.union(rest), plan.select("conversation", length.alias("length"))
