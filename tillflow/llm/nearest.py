"""Approximate nearest neighbours by cross-polytope hashing.

Each table rotates the unit vectors pseudo-randomly and files every vector under
its nearest signed axis. A query looks into the buckets of its several nearest
axes, compares itself with every vector filed there and keeps the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillflow.llm.vectors import axes, unit_vectors, unpack
from tillflow.session import materialize

# Tables, and buckets a query looks into per table. In 64 dimensions these find
# 99 % of the nearest neighbours even of vectors without any cluster.
TABLES = 4
PROBES = 32
# Rows of a bucket compared at a time; larger buckets are split.
BLOCK_ROWS = 20_000
# Scores closer than this are compared again, number by number.
_CLOSE = 1e-9


def filed(units: DataFrame, tables: int, probes: int) -> DataFrame:
    """``(id, unit, bucket)``: each vector under its nearest axes in every table."""

    @F.pandas_udf("array<int>")
    def buckets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for packed in batches:
            x = unpack(packed)
            found = [axes(x, t, probes) + t * 4 * x.shape[1] for t in range(tables)]
            yield pd.Series(list(np.concatenate(found, 1).astype("int32")))

    return units.select("id", "unit", F.explode(buckets("unit")).alias("bucket"))


def _parts(rows: DataFrame, block_rows: int) -> Column:
    """How many blocks each bucket needs; there are at most two buckets per axis and table."""
    sizes = rows.groupBy("bucket").count().where(F.col("count") > block_rows).collect()
    if not sizes:
        return F.lit(1)
    pairs = [F.lit(x) for r in sizes for x in (r.bucket, -(-r["count"] // block_rows))]
    return F.coalesce(F.create_map(*pairs)[F.col("bucket")], F.lit(1)).cast("int")


def block_nearest(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int
) -> pd.DataFrame:
    """The ``count`` nearest vectors of one block for each query; ties to smaller ids."""
    found = []
    for start in range(0, len(queries) if len(vectors) else 0, 256):
        rough = queries[start : start + 256] @ vectors.T
        for q, row in enumerate(rough, start):
            row[ids == query_ids[q]] = -np.inf
            least = np.partition(row, -count)[-count] if len(row) > count else -2.0
            near = np.flatnonzero(row >= max(least - _CLOSE, -2.0))
            exact = (vectors[near] * queries[q]).sum(1)
            best = np.lexsort((ids[near], -exact))[:count]
            found.append(
                pd.DataFrame({"query_id": query_ids[q], "id": ids[near[best]], "score": exact[best]})
            )
    columns = {"query_id": "int64", "id": "int64", "score": float}
    return pd.concat(found) if found else pd.DataFrame(columns=list(columns)).astype(columns)


def nearest(
    rows: DataFrame, key: str, vector: str, every: int, count: int,
    tables: int = TABLES, probes: int = PROBES, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``(query_id, rank, key, score)``: the nearest other vectors of each query by cosine.

    Queries are the rows whose key, a whole number, is divisible by ``every``;
    all other rows are their candidates. Ranks start at 1,
    ties go to the smaller key. Unusable vectors take no part. Repeated keys
    count as one row if their vectors agree. Both sides of a large bucket are
    split, so no task holds more than one block of each. A query whose buckets hold
    fewer than ``count`` vectors, as in small tables, is compared with all.
    """
    units = materialize(unit_vectors(rows, key, vector), "units")
    asked = units.where(F.col("id") % every == 0)
    found = _compared(filed(asked, tables, probes), filed(units, tables, 1), count, block_rows)
    best = materialize(_best(found, count), "nearest")
    served = best.where(F.col("rank") == count).select(F.col("query_id").alias("id"))
    short = materialize(asked.join(served, "id", "left_anti"), "short")
    if not short.isEmpty():
        one = F.lit(0).alias("bucket")
        rest = _compared(short.select("id", "unit", one), units.select("id", "unit", one), count, block_rows)
        full = best.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti")
        best = full.unionByName(_best(rest, count))
    return best.select("query_id", "rank", F.col("id").alias(key), "score")


def _best(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest vectors of each query among those found, ranked from 1."""
    best = found.where("score > -2").groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _compared(queries: DataFrame, base: DataFrame, count: int, block_rows: int) -> DataFrame:
    """``query_id, id, score``: the nearest vectors of each query in every bucket it looks into."""
    base_parts, query_parts = _parts(base, block_rows), _parts(queries, block_rows)

    def blocks(side: DataFrame, own: Column, other: Column, names: tuple[str, str]) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), own).cast("int").alias(names[0])
        each = F.explode(F.sequence(F.lit(0), other - 1)).alias(names[1])
        return side.select("id", "unit", "bucket", mine, each)

    place = ["bucket", "part", "query_part"]
    left = blocks(queries, query_parts, base_parts, ("query_part", "part")).groupBy(*place)
    right = blocks(base, base_parts, query_parts, ("part", "query_part")).groupBy(*place)

    def compare(queries: pd.DataFrame, base: pd.DataFrame) -> pd.DataFrame:
        return block_nearest(
            queries["id"].to_numpy(), unpack(queries["unit"]),
            base["id"].to_numpy(), unpack(base["unit"]), count,
        )

    return left.cogroup(right).applyInPandas(compare, "query_id long, id long, score double")
