"""Mixing sources to target weights by pivotal rounding of copy probabilities.

Every document of a source starts with the same expected number of copies: the
source's target over its size. The whole part is certain. The fractional parts
are paired, and words move at random from one document of a pair to the other
until one of the two is taken or left for certain. The expected copies of each
document and the words of each source stay exact throughout. Each shard ends
with at most one undecided document per source; those meet in ever fewer shards.
A document that is large for its source goes first and is paired with all smaller
ones together, so that no large one is left undecided at the end.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillflow.llm.common import WORD
from tillflow.session import materialize

# Documents settled by one task, and shards whose undecided documents meet in one.
SHARD_ROWS = 50_000
FAN_IN = 64
# A document is large if it holds more than one part in so many of its source's words.
LARGE = 100
SEED = 20_240


def source_targets(sizes: DataFrame, source: str, weights: list[int], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources in code-point order (null last) take the weights in turn and split
    ``share`` times the whole size. A target stops at ``most`` times its
    source's size; the excess goes to the others by weight until none is above.
    """
    cycle = F.array(*map(F.lit, weights))
    place = Window.orderBy(F.col(source).asc_nulls_last())
    sources = sizes.groupBy(source).agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "weight", F.element_at(cycle, ((F.row_number().over(place) - 1) % len(weights) + 1))
    )
    sources = materialize(sources.withColumn("most", F.col("source_size") * float(most)), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, F.lit(False)
    while True:
        spent, weight = sources.agg(
            F.sum(F.when(full, F.col("most")).otherwise(0.0)),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))),
        ).first()
        if not weight:
            break
        new = max(0.0, total * share - spent) / weight
        if new <= level:
            break
        level, full = new, F.col("weight") * new >= F.col("most")
    target = F.when(full, F.col("most")).otherwise(F.col("weight") * level)
    return sources.select(source, "source_size", target.cast("double").alias("target"))


def settle(size: np.ndarray, chance: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Chances after pairing: all 0 or 1 but at most one, with the same expected words.

    Expects sizes in descending order, so the one left open is a small one.
    """
    words, x, draws = size.tolist(), chance.tolist(), rng.random(len(size)).tolist()
    i = -1
    for j, wj in enumerate(words):
        if not 0.0 < x[j] < 1.0:
            continue
        if i < 0:
            i = j
            continue
        wi = words[i]
        to_i = min((1.0 - x[i]) * wi, x[j] * wj)
        to_j = min(x[i] * wi, (1.0 - x[j]) * wj)
        moved = to_i if draws[j] * (to_i + to_j) < to_j else -to_j
        x[i], x[j] = _snap(x[i] + moved / wi), _snap(x[j] - moved / wj)
        if x[i] in (0.0, 1.0):
            i = j if 0.0 < x[j] < 1.0 else -1
    return np.array(x)


def _snap(p: float) -> float:
    """Clear the rounding error of a chance that has reached 0 or 1."""
    return 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p


def settle_large(size: np.ndarray, words: float, chance: float, rng: np.random.Generator) -> np.ndarray:
    """Take (1) or leave (0) each large document of a source, the largest first.

    ``words`` is what the whole source holds. Taking or leaving a document shifts
    the chance of all others; it is only left to chance if they can make up for it.
    """
    wanted, rest, out = chance * words, words, np.zeros(len(size))
    for k, (w, draw) in enumerate(zip(size.tolist(), rng.random(len(size)).tolist())):
        over, short = w - wanted, wanted - (rest - w)
        take = draw * rest < wanted if max(over, short) <= 0 else over < short
        out[k] = take
        wanted, rest = wanted - w * take, rest - w
    return out


def _large_first(rows: DataFrame) -> DataFrame:
    """Decide the large documents and give the others the chance that is left."""
    open_now = (F.col("chance") > 0) & (F.col("chance") < 1)
    is_large = open_now & (F.col("size") * LARGE > F.col("source_size"))

    def decide(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "key"], ascending=False, kind="stable")
        size, chance = block["size"].to_numpy(), block["chance"].to_numpy().copy()
        for at in block.groupby("source", dropna=False, sort=True).indices.values():
            words, first = float(block["source_size"].iloc[at[0]]), chance[at[0]]
            rng = np.random.default_rng([SEED, int(words), len(at)])
            chance[at] = settle_large(size[at], words, first, rng)
        return block.assign(chance=chance)

    # A source has fewer than LARGE large documents, so blocks of sources stay small.
    large = rows.where(is_large)
    blocks = F.pmod(F.xxhash64("source"), F.lit(max(1, -(-large.count() // SHARD_ROWS))))
    large = materialize(large.groupBy(blocks).applyInPandas(decide, rows.schema), "large")
    taken = large.groupBy(F.col("source").alias("_source")).agg(
        F.sum("size").alias("_size"), F.sum(F.col("size") * F.col("chance")).alias("_taken")
    )
    left = F.try_divide(
        F.col("chance") * F.col("source_size") - F.col("_taken"), F.col("source_size") - F.col("_size")
    )
    left = F.greatest(F.lit(0.0), F.least(F.lit(1.0), left))
    others = rows.where(~is_large).join(taken, F.col("source").eqNullSafe(F.col("_source")), "left")
    chance = F.when(F.col("_size").isNotNull() & (F.col("chance") > 0), left).otherwise(F.col("chance"))
    return others.withColumn("chance", chance).select(*rows.columns).union(large)


def _decider(level: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The task that settles one shard of a level of the reduction tree."""

    def decide(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["size", "key"], ascending=False, kind="stable")
        rng = np.random.default_rng([SEED, level, int(shard["shard"].iloc[0])])
        size, chance = shard["size"].to_numpy(), shard["chance"].to_numpy().copy()
        for at in shard.groupby("source", dropna=False, sort=True).indices.values():
            chance[at] = settle(size[at], chance[at], rng)
        return shard.assign(chance=chance)

    return decide


def mix(
    docs: DataFrame, key: str, text: str, source: str,
    weights: list[int], share: float, most: float, shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """How often each document enters the mix: one row per row of ``docs``.

    Returns ``key, size, source_size, target, copies``: the document's words,
    its source's words, the words the mix wants from that source, and whole
    copies of this document (at most ``most``, a whole number). Null and empty
    texts have no words and never enter a random draw. The result depends on
    the rows alone, not on partitions. Other columns of ``docs`` are ignored.
    """
    sized = docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    sized = materialize(sized, "sizes")
    targets = source_targets(sized, "source", weights, share, most)
    ratio = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    rows = sized.join(
        targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
    ).select(
        "key", "source", "size", "source_size", "target", F.floor(ratio).alias("whole"),
        F.when(F.col("size") > 0, ratio - F.floor(ratio)).otherwise(0.0).alias("chance"),
    )
    shards = max(1, -(-sized.count() // shard_rows))
    rows = _large_first(rows).withColumn("shard", F.pmod(F.xxhash64("key", "size"), F.lit(shards)))
    schema, done, level = rows.schema, [], 0
    while True:
        rows = materialize(rows.groupBy("shard").applyInPandas(_decider(level), schema), "mix")
        if shards == 1:
            break
        done.append(rows.where("chance in (0, 1)"))
        shards, level = -(-shards // FAN_IN), level + 1
        rows = rows.where("chance not in (0, 1)").withColumn(
            "shard", F.floor(F.col("shard") / FAN_IN).cast(schema["shard"].dataType)
        )
    for part in done:
        rows = rows.union(part)
    copies = (F.col("whole") + F.round("chance")).cast("long").alias("copies")
    return rows.select(F.col("key").alias(key), "size", "source_size", "target", copies)
