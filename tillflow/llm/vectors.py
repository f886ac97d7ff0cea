"""Unit vectors and cross-polytope hashing, shared by the embedding operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROTATION_SEED = 7


def unit_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``(id, unit)``: each usable vector, scaled to length one, as packed doubles.

    Null and zero vectors, vectors holding null or non-finite numbers and
    vectors of another length than most take no part, nor do rows without key.
    """
    values = F.col(vector).cast("array<double>")
    rows = rows.select(F.col(key).alias("id"), values.alias("v")).where(
        F.col("id").isNotNull()
        & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0)
    )
    most = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()

    @F.pandas_udf("binary")
    def unit(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype=object)
        m = np.stack(vectors.to_numpy())
        m = m / np.abs(m).max(1, keepdims=True)
        m /= np.sqrt((m * m).sum(1, keepdims=True))
        return pd.Series([row.tobytes() for row in m])

    return rows.where(F.size("v") == (most.n if most else 0)).select("id", unit("v").alias("unit"))


def unpack(units: pd.Series) -> np.ndarray:
    """The matrix of a column of packed unit vectors."""
    if units.empty:
        return np.zeros((0, 1))
    return np.frombuffer(b"".join(units), float).reshape(len(units), -1)


def rotate(units: np.ndarray, table: int) -> np.ndarray:
    """A pseudo-random rotation: random signs and a fast Hadamard transform, three times."""
    size = 1 << (units.shape[1] - 1).bit_length()
    x = np.zeros((len(units), size))
    x[:, : units.shape[1]] = units
    rng = np.random.default_rng([ROTATION_SEED, table])
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
            x = x.reshape(len(units), size)
            half *= 2
        x /= np.sqrt(size)
    return x


def axes(units: np.ndarray, table: int, probes: int = 1) -> np.ndarray:
    """The ``probes`` signed axes nearest to each rotated vector, nearest first."""
    x = rotate(units, table)
    x = np.concatenate([x, -x], 1)
    if probes == 1:
        return x.argmax(1)[:, None]
    return np.argsort(-x, 1, kind="stable")[:, :probes]
