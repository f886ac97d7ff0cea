"""Connected components of a link table, as Spark joins over shrinking stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: ``(node, component)``.

    ``links`` has two columns of node ids, read as undirected. Alternates the
    large-star and small-star steps (each node links its neighbours to the
    smallest one it sees) until the links form stars around the smallest node
    of each component. Every pass is written to the shared checkpoint folder,
    so a lost executor never recomputes earlier passes. Null ids and links of
    a node to itself are ignored; nodes without links are not returned.
    """
    a, b = links.columns
    pairs = links.select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    ).where("u is not null and v is not null and u > v")
    pairs = materialize(pairs.distinct(), "components")
    state = _state(pairs)
    while state[0]:
        stars = _star(_both_ways(pairs), above_only=True)
        pairs = materialize(_star(stars, above_only=False), "components")
        new = _state(pairs)
        if new == state:
            break
        state = new
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.distinct()
    )


def _state(pairs: DataFrame) -> tuple[int, int]:
    row = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return row[0], row[1] or 0


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _star(pairs: DataFrame, above_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node.

    ``above_only`` is the large star (only neighbours above the node move);
    otherwise ``pairs`` hold a node's smaller neighbours and the node moves too.
    """
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    least = least.select("u", F.least("u", "m").alias("m"))
    joined = pairs.join(least, "u")
    if above_only:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v"))
        )
    return moved.where("u > v").distinct()
