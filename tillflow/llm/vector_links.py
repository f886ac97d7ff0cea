"""Near-duplicate embeddings by refining a neighbour graph (NN-descent).

Vectors so close that any two of them must be linked are first condensed into
one class, by the triangle inequality for angles, so groups of copies cost one
row each instead of all their pairs. The class leaders start with neighbours from
common hash cells, in so many tables that even a pair without other neighbours
shares a cell. Then every leader introduces its neighbours to each other, round by
round, until an audit against all leaders finds the links complete. A neighbour
list keeps its nearest few and every neighbour close enough to matter; when a
round finds nothing new too early, lists get longer and more tables are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillflow.llm.components import connected_components
from tillflow.llm.vectors import axes, unit_vectors, unpack
from tillflow.session import materialize

# Nearest neighbours every list keeps at first, however far they are.
NEIGHBOURS = 8
# Hash tables that supply those, and leaders per cell aimed at.
TABLES = 2
CELL_ROWS = 1024
# Neighbours one leader introduces to each other at a time.
MEETING = 256
# Rows handled by one task.
BLOCK_ROWS = 50_000
# Leaders whose links are first audited against all leaders, the links an audit
# must see, the comparisons it may take for that, and the share to be found.
AUDITED = 256
AUDIT_LINKS = 200
AUDIT_PAIRS = 4_000_000_000
RECALL = 0.99
# Slack for angles computed from rounded numbers.
_SLACK = 1e-5


def condense(ids: np.ndarray, units: np.ndarray, angle: float) -> tuple[np.ndarray, np.ndarray]:
    """Class leader of each vector and the angle to it, at most ``angle``.

    ``ids`` ascend; each leader is the smallest id of its class.
    """
    leader, apart = ids.copy(), np.zeros(len(ids))
    left = np.arange(len(ids))
    while len(left) > 1:
        turned = np.arccos(np.clip(units[left] @ units[left[0]], -1, 1))
        turned[0] = 0.0
        close = turned <= angle
        leader[left[close]], apart[left[close]] = ids[left[0]], turned[close]
        left = left[~close]
    return leader, apart


def introduce(
    ids: np.ndarray, units: np.ndarray, floor: np.ndarray, radius: np.ndarray, limit: float, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """New neighbours within one meeting, as ids, neighbour ids and cosines.

    Keeps for each vector its ``count`` nearest if they beat its present list,
    and every other vector within ``limit`` plus both class radii.
    """
    found = []
    widest = math.cos(min(limit + 2 * radius.max(initial=0.0) + _SLACK, math.pi))
    for start in range(0, len(ids), MEETING):
        cosine = units[start : start + MEETING] @ units.T
        own = np.arange(len(cosine))
        cosine[own, start + own] = -2.0
        least = floor[start : start + MEETING]
        if len(ids) > count and least.min() < 1:
            least = np.maximum(least, np.partition(cosine, -count, 1)[:, -count] - 1e-7)
        a, b = np.nonzero(cosine >= np.minimum(least, widest)[:, None])
        score, a_row = cosine[a, b], start + a
        matter = score >= np.cos(np.minimum(limit + radius[a_row] + radius[b] + _SLACK, math.pi))
        kept = (matter | (score > least[a])) & (score > -2.0)
        found.append((ids[a_row[kept]], ids[b[kept]], score[kept]))
    return tuple(map(np.concatenate, zip(*found)))


def _meet(members: DataFrame, nodes: DataFrame, limit: float, rows: int, count: int) -> DataFrame:
    """Neighbours found when the members of every meeting compare themselves."""
    blocks = max(1, -(-rows // BLOCK_ROWS))
    guests = members.join(nodes, "id").withColumn("block", F.pmod(F.xxhash64("meeting"), F.lit(blocks)))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["meeting", "id"])
        ids, radius = block["id"].to_numpy(), block["radius"].to_numpy()
        floor, units = block["floor"].to_numpy(), _single(block["unit"])
        ends = np.flatnonzero(np.diff(block["meeting"].to_numpy())) + 1
        found = [
            introduce(ids[at], units[at], floor[at], radius[at], limit, count)
            for at in np.split(np.arange(len(ids)), ends)
        ]
        a, b, score = map(np.concatenate, zip(*found))
        return pd.DataFrame({"id": a, "other": b, "score": score}).drop_duplicates(["id", "other"])

    return guests.groupBy("block").applyInPandas(compare, "id long, other long, score double")


def _single(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float32).reshape(len(packed), -1)


def _bound(limit: float, *radii: Column) -> Column:
    """Smallest cosine at which members of two classes may still be linked."""
    return F.cos(F.least(sum(radii, F.lit(limit + _SLACK)), F.lit(math.pi)))


def _shorten(found: DataFrame, nodes: DataFrame, limit: float, count: int) -> DataFrame:
    """Neighbour lists: the ``count`` nearest, and all that may hold links."""
    radii = nodes.select("id", "radius")
    links = found.groupBy("id", "other").agg(F.max("score").alias("score"))
    links = links.join(radii, "id").join(
        radii.select(F.col("id").alias("other"), F.col("radius").alias("other_radius")), "other"
    )
    matter = F.col("score") >= _bound(limit, F.col("radius"), F.col("other_radius"))
    order = Window.partitionBy("id").orderBy(F.desc("score"), "other")
    links = links.select("id", "other", "score", matter.alias("matter"))
    links = links.withColumn("rank", F.row_number().over(order))
    return materialize(links.where(F.col("matter") | (F.col("rank") <= count)), "neighbours")


def hash_cells(units: np.ndarray, table: int, cells: int) -> np.ndarray:
    """The cell of each vector in one of many hash tables of ``cells`` cells."""
    found, room, turn = np.zeros(len(units), np.int64), 1, 0
    while room < cells:
        # Three rotations a table are enough for more cells than a table can need.
        axis = axes(units, 3 * table + turn)[:, 0]
        wide = 2 << (units.shape[1] - 1).bit_length()
        found, room, turn = found * wide + axis, room * wide, turn + 1
        if turn == 3:
            break
    return found % cells


def tables_needed(width: int, limit: float, cells: int) -> int:
    """Tables in which vectors ``limit`` apart share a cell at least once, with chance ``RECALL``."""
    rng = np.random.default_rng(width)
    one, turn = rng.normal(size=(2, 2000, width))
    one /= np.linalg.norm(one, axis=1)[:, None]
    turn -= (turn * one).sum(1)[:, None] * one
    turn /= np.maximum(np.linalg.norm(turn, axis=1), 1e-300)[:, None]
    two = math.cos(limit) * one + math.sin(limit) * turn
    shared = np.mean([hash_cells(one, t, cells) == hash_cells(two, t, cells) for t in range(4)])
    return 1 if shared == 1 else math.ceil(math.log(1 - RECALL) / math.log1p(-max(shared, 1e-3)))


def _cell_mates(
    members: DataFrame, nodes: DataFrame, limit: float, cells: int, tables: range, count: int
) -> DataFrame:
    """Neighbours among the leaders whose classes share a cell in one of the tables.

    Cells hold every member, so classes meet wherever two of their members do. The
    first ``TABLES`` tables also give each leader its nearest few, all others only
    neighbours that may hold links.
    """

    @F.pandas_udf("array<long>")
    def places(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for packed in batches:
            units = unpack(packed)
            found = [hash_cells(units, t, cells) + t * cells for t in tables]
            yield pd.Series(list(np.stack(found, 1)))

    guests = members.select(F.col("leader").alias("id"), F.explode(places("unit")).alias("meeting")).distinct()
    floor = F.when(F.col("meeting") < (tables.start + TABLES) * cells, -1.0).otherwise(2.0)
    rows = nodes.count() * len(tables)
    return _meet(guests.withColumn("floor", floor), nodes, limit, rows, count)


def _next_lists(lists: DataFrame, nodes: DataFrame, limit: float, count: int) -> DataFrame:
    """One round: every leader introduces its neighbours, and those who list it."""
    both = lists.select(F.col("id").alias("meeting"), F.col("other").alias("id")).union(
        lists.select(F.col("other").alias("meeting"), "id")
    )
    both = both.distinct()
    # A leader that very many others list holds several meetings.
    seat = F.row_number().over(Window.partitionBy("meeting").orderBy(F.xxhash64("id"), "id"))
    members = both.withColumn("seat", F.floor(seat / MEETING)).select(
        "id", F.xxhash64("meeting", "seat").alias("meeting")
    )
    floors = lists.where(F.col("rank") == count).select("id", F.col("score").alias("floor"))
    nodes_now = nodes.join(floors, "id", "left").fillna(-1.0, ["floor"])
    found = _meet(members, nodes_now, limit, 2 * lists.count(), count)
    return _shorten(lists.select("id", "other", "score").union(found), nodes, limit, count)


def audit(lists: DataFrame, nodes: DataFrame, limit: float) -> float | None:
    """Share of a sample's possible links, found by comparing it with all leaders, that are listed.

    The sample grows until it has ``AUDIT_LINKS`` links, holds all leaders or takes
    ``AUDIT_PAIRS`` comparisons. None if it has no link and does not hold all leaders.
    """
    leaders, size = nodes.count(), AUDITED
    most = min(leaders, max(AUDITED, AUDIT_PAIRS // max(1, leaders)))
    while True:
        links, found = _audited(lists, nodes, limit, size)
        if links >= AUDIT_LINKS or size >= most:
            break
        size = min(8 * size, most)
    if links:
        return found / links
    return 1.0 if size >= leaders else None


def _audited(lists: DataFrame, nodes: DataFrame, limit: float, size: int) -> tuple[int, int]:
    """Possible links of ``size`` leaders, and how many of them are listed."""
    sample = nodes.orderBy(F.xxhash64("id"), "id").limit(size).toPandas()
    if sample.empty:
        return 0, 0
    ids, radius, units = sample["id"].to_numpy(), sample["radius"].to_numpy(), _single(sample["unit"])

    def against(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            others, wide, theirs = batch["id"].to_numpy(), batch["radius"].to_numpy(), _single(batch["unit"])
            for start in range(0, len(ids), 4096):
                cosine = units[start : start + 4096] @ theirs.T
                reach = limit + radius[start : start + 4096].max() + wide.max()
                a, b = np.nonzero(cosine >= math.cos(min(reach, math.pi)) - 1e-6)
                bound = np.cos(np.minimum(limit + radius[start + a] + wide[b], math.pi))
                true = (cosine[a, b] >= bound) & (ids[start + a] != others[b])
                yield pd.DataFrame({"id": ids[start + a[true]], "other": others[b[true]]})

    true = nodes.select("id", "unit", "radius").mapInPandas(against, "id long, other long")
    seen = true.join(lists.select("id", "other", F.lit(1).alias("seen")), ["id", "other"], "left")
    return tuple(seen.agg(F.count("*"), F.count("seen")).first())


def _compare_classes(pairs: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """Links between members of two classes that are neither all nor none linked."""

    def side(name: str) -> GroupedData:
        # Fresh column identities let both sides come from the same tables.
        own = members.select(*(F.col(c).alias(n) for c, n in (("leader", name), ("id", "id"), ("unit", "unit"))))
        fresh = pairs.select(F.col("a").alias("a"), F.col("b").alias("b"))
        return fresh.join(own, name).groupBy("a", "b")

    def count(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        x, y = unpack(left["unit"]), unpack(right["unit"])
        there, back = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)
        for start in range(0, len(x), 1024):
            linked = x[start : start + 1024] @ y.T >= threshold
            there[start : start + 1024] = linked.sum(1)
            back += linked.sum(0)
        ids = np.concatenate([left["id"], right["id"]])
        rows = pd.DataFrame({"id": ids, "links": np.concatenate([there, back])})
        if len(rows):
            rows["a"], rows["b"] = left["a"].iloc[0], left["b"].iloc[0]
        return rows[rows["links"] > 0].reindex(columns=["id", "links", "a", "b"])

    return side("a").cogroup(side("b")).applyInPandas(count, "id long, links long, a long, b long")


def link_vectors(rows: DataFrame, key: str, vector: str, threshold: float) -> DataFrame:
    """``(key, n_links, component)`` for every row, linking vectors by cosine.

    Two vectors are linked if their cosine, in double precision, is at least
    ``threshold`` (above 0). ``component`` is the smallest key reachable over
    links, the row's own if there are none. Null, zero and unusable vectors link
    with nothing. Keys are whole numbers; rows that repeat a key count once and
    get the same result.
    """
    limit = math.acos(threshold)
    units = materialize(unit_vectors(rows, key, vector).dropDuplicates(["id"]), "units")
    total = units.count()

    @F.pandas_udf("int")
    def cell(packed: pd.Series) -> pd.Series:
        return pd.Series(axes(unpack(packed), 0)[:, 0].astype("int32"))

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        leader, apart = condense(group["id"].to_numpy(), unpack(group["unit"]), limit / 2 - _SLACK)
        return group[["id", "unit"]].assign(leader=leader, apart=apart)

    salt = F.pmod(F.xxhash64("id"), F.lit(max(1, -(-total // BLOCK_ROWS)))).alias("salt")
    members = units.select("id", "unit", cell("unit").alias("cell"), salt).groupBy("cell", "salt")
    members = members.applyInPandas(gather, "id long, unit binary, leader long, apart double")
    members = materialize(members, "classes")

    @F.pandas_udf("binary")
    def single(packed: pd.Series) -> pd.Series:
        return pd.Series([x.tobytes() for x in unpack(packed).astype(np.float32)], dtype=object)

    classes = members.groupBy(F.col("leader").alias("id")).agg(
        F.max("apart").alias("radius"), F.count("*").alias("size")
    )
    nodes = members.where("id = leader").select("id", single("unit").alias("unit"))
    nodes = materialize(nodes.join(classes, "id"), "leaders")
    place = nodes.select("id", "unit", "radius")

    leaders = nodes.count()
    cells = max(1, -(-leaders // CELL_ROWS))
    first = nodes.select(F.octet_length("unit")).first()
    batch = tables_needed(first[0] // 4, limit, cells) if first else 1
    count, tables, known = NEIGHBOURS, batch, -1
    lists = _shorten(_cell_mates(members, place, limit, cells, range(batch), count), place, limit, count)
    while leaders:
        lists = _next_lists(lists, place, limit, count)
        links, share = lists.where("matter").count(), audit(lists, place, limit)
        # Links too rare for an audit are left to a second set of tables.
        if share is not None and share >= RECALL or share is None and tables > batch:
            break
        if links == known or share is None:
            count *= 2
            mates = _cell_mates(members, place, limit, cells, range(tables, tables + batch), count)
            tables += batch
            lists = _shorten(lists.select("id", "other", "score").union(mates), place, limit, count)
        known = links

    return _resolve(rows.select(F.col(key).alias("id")), lists, nodes, members, limit, threshold, key)


def _resolve(
    rows: DataFrame, lists: DataFrame, nodes: DataFrame, members: DataFrame,
    limit: float, threshold: float, key: str,
) -> DataFrame:
    """Exact links of every row from the classes that may be linked."""
    near = lists.where("matter").select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"), "score"
    )
    near = near.groupBy("a", "b").agg(F.max("score").alias("score"))
    for side in ("a", "b"):
        near = near.join(
            nodes.select(F.col("id").alias(side), F.col("radius").alias(f"{side}_radius"),
                         F.col("size").alias(f"{side}_size")), side,
        )
    angle = F.acos(F.least("score", F.lit(1.0)))
    all_linked = angle + F.col("a_radius") + F.col("b_radius") <= limit - 2 * _SLACK
    near = materialize(near.withColumn("all_linked", all_linked), "near")
    sure = near.where("all_linked")
    mixed = _compare_classes(near.where("not all_linked").select("a", "b"), members, threshold)
    mixed = materialize(mixed, "mixed")
    whole = sure.select(F.col("a").alias("leader"), F.col("b_size").alias("n")).union(
        sure.select("b", "a_size")
    )
    whole = whole.groupBy("leader").agg(F.sum("n").alias("whole"))
    single = mixed.groupBy("id").agg(F.sum("links").alias("single"))
    groups = connected_components(sure.select("a", "b").union(mixed.select("a", "b").distinct()))
    found = (
        members.select("id", "leader")
        .join(nodes.select(F.col("id").alias("leader"), "size"), "leader")
        .join(whole, "leader", "left")
        .join(single, "id", "left")
        .join(groups.withColumnRenamed("node", "leader"), "leader", "left")
    )
    links = F.col("size") - 1 + F.coalesce("whole", F.lit(0)) + F.coalesce("single", F.lit(0))
    found = found.select("id", links.alias("n_links"), F.coalesce("component", "leader").alias("component"))
    return rows.join(found, "id", "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
