"""A Merkle manifest of a data set: one hash for all rows, and a proof for each.

Every row is a leaf. The leaves of a group, in key order, are hashed in runs of
``FAN`` until one node is left, and so are the groups' nodes, up to the root. A
row's proof is the other nodes of its run on every level. Whoever holds the root
can check a row with its proof alone.

Trees are cut into blocks of ``BLOCK`` consecutive nodes. Blocks are reduced to one
node each, those nodes are proved the same way, and then each block meets the proof
of its own node in one task, which completes the proofs of all its rows.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.ordered import numbered
from tillflow.session import materialize

# Nodes hashed together, and nodes of one block: a power of FAN.
FAN = 8
BLOCK_LEVELS = 4
BLOCK = FAN**BLOCK_LEVELS


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*columns: str | Column) -> Column:
    """Hash of a row: each value as byte count, colon and text; null as a dash."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def levels(size: int) -> int:
    """How often the nodes of a tree of ``size`` leaves are hashed until one is left."""
    count = 0
    while size > 1:
        size, count = -(-size // FAN), count + 1
    return count


def reduce_block(nodes: list[str], size: int) -> list[list[str]]:
    """The levels of one block of a tree of ``size`` nodes, from its nodes to the block's own."""
    steps = [nodes]
    for _ in range(min(levels(size), BLOCK_LEVELS)):
        last = steps[-1]
        steps.append([digest("".join(last[i : i + FAN])) for i in range(0, len(last), FAN)])
    return steps


def others(steps: list[list[str]], at: int) -> list[str]:
    """What stands left and right of a node in its run, for every level of a block."""
    path = []
    for nodes in steps[:-1]:
        run = at - at % FAN
        path += ["".join(nodes[run:at]), "".join(nodes[at + 1 : run + FAN])]
        at //= FAN
    return path


def fold(node: str, path: list[str]) -> str:
    """The top of the tree, recomputed from one node and its proof."""
    for left, right in zip(path[::2], path[1::2]):
        node = digest(left + node + right)
    return node


def _blocks(nodes: DataFrame) -> DataFrame:
    """``tree, position, position_size, node``: one node for every block of ``nodes``."""

    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        size, place = int(rows.position_size.iloc[0]), int(rows.position.iloc[0]) // BLOCK
        top = reduce_block(rows.node.tolist(), size)[-1][0]
        one = {"tree": rows.tree.iloc[0], "position": place, "position_size": -(-size // BLOCK), "node": top}
        return pd.DataFrame([one])

    block = F.floor(F.col("position") / BLOCK).alias("block")
    shape = "tree string, position long, position_size long, node string"
    slim = nodes.select("tree", "position", "position_size", "node")
    return materialize(slim.groupBy("tree", block).applyInPandas(reduce, shape), "blocks")


def _paths(nodes: DataFrame) -> DataFrame:
    """``tree, position, path, top``: every node's proof up to the top of its tree."""
    if not (nodes.agg(F.max("position_size")).first()[0] or 0) > 1:
        none = F.array().cast("array<string>").alias("path")
        return nodes.select("tree", "position", none, F.col("node").alias("top"))

    def join(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        steps = reduce_block(rows.node.tolist(), int(rows.position_size.iloc[0]))
        outer, top = list(above.path.iloc[0]), above.top.iloc[0]
        paths = [others(steps, at) + outer for at in range(len(rows))]
        return pd.DataFrame({"tree": rows.tree, "position": rows.position, "path": paths, "top": top})

    shape = "tree string, position long, path array<string>, top string"
    return _meet(nodes, _paths(_blocks(nodes))).applyInPandas(join, shape)


def _meet(nodes: DataFrame, above: DataFrame):
    """Every block of nodes beside the proof of the block's own node."""
    block = F.floor(F.col("position") / BLOCK).alias("block")
    return nodes.groupBy("tree", block).cogroup(above.groupBy("tree", F.col("position").alias("block")))


def prove(leaves: DataFrame, key: str, group: str, node: str, claimed: str) -> DataFrame:
    """Prove every row of a manifest, and fold the proofs from the hashes that are claimed.

    ``leaves`` has one row per leaf: its key, its group, its hash ``node``, and in
    ``claimed`` the hash to check, null where that is the same. Returns per row
    ``key, leaf, subroot, root, proof, folded_root``: the hashes of its group and of the
    whole, its proof (the other nodes, level by level, left to right), and the root
    that follows from the claimed hash. They are equal only if the row is unchanged.

    Groups are ordered as text, null first. Rows without key come first in their
    group, repeated rows are a leaf each. Other columns of ``leaves`` are ignored.
    """
    # Nulls take the place of the smallest text.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    rows = leaves.select(F.col(key).alias("key"), tree, F.col(node).alias("node"), F.col(claimed).alias("claimed"))
    rows = materialize(numbered(materialize(rows, "leaves"), "tree", ["key", "node"], "position"), "numbered")
    inner = materialize(_paths(_blocks(rows)), "inner")
    tops = inner.where("position = 0").select("tree", F.col("top").alias("node"))
    tops = tops.select(F.lit("").alias("whole"), F.col("tree").alias("branch"), "node")
    tops = numbered(tops, "whole", ["branch"], "position").withColumnRenamed("whole", "tree")
    tops = materialize(tops, "tops")
    outer = _paths(tops).withColumnRenamed("top", "root").drop("tree")
    outer = tops.select("branch", "position").join(outer, "position")
    outer = outer.select(F.col("branch").alias("tree"), F.col("path").alias("_outer"), "root")
    above = inner.join(outer, "tree").withColumn("path", F.concat("path", "_outer")).drop("_outer")

    def finish(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        steps = reduce_block(rows.node.tolist(), int(rows.position_size.iloc[0]))
        top = above.iloc[0]
        paths = [others(steps, at) + list(top.path) for at in range(len(rows))]
        claims = rows.claimed.where(rows.claimed.notna(), rows.node)
        return pd.DataFrame(
            {
                "key": rows.key,
                "leaf": rows.node,
                "subroot": top.top,
                "root": top.root,
                "proof": ["".join(p) for p in paths],
                "folded_root": [fold(c, p) for c, p in zip(claims, paths)],
            }
        )

    kind = rows.schema["key"].dataType.simpleString()
    shape = f"key {kind}, leaf string, subroot string, root string, proof string, folded_root string"
    return _meet(rows, above).applyInPandas(finish, shape)
