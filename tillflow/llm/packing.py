"""Packing tokenized documents into as few fixed-length training sequences as possible.

Minimum bin slack: for each sequence, a subset-sum search over the lengths
still available finds the fullest combination that fits, which is then taken
out. The search works on how many pieces of each length are left, so one found
combination fills as many sequences as its lengths allow.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm.tokens import byte_spelling
from tillflow.session import materialize

# Pieces packed together by one task. More shards leave at most one part-filled
# sequence each, and a piece's row is a few numbers, so this bounds memory only.
SHARD_PIECES = 200_000
# The split pattern of byte-level BPE vocabularies, as their tokenizer applies it.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PIECES = "piece int, start long, length long, ids_crc32 long"


class Encoder:
    """Token ids of whole texts under a byte-level BPE tokenizer file.

    Encodes with a fast library over the file's own vocabulary, and leaves to
    the file's tokenizer the texts on which that library gives up.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        hidden = {chr(new): chr(byte) for byte, new in byte_spelling().items()}
        spelled = str.maketrans(hidden)
        self.own = Tokenizer.from_str(definition)
        self.fast = tiktoken.Encoding(
            "vocabulary",
            pat_str=PATTERN,
            mergeable_ranks={
                token.translate(spelled).encode("latin-1"): i
                for token, i in parsed["model"]["vocab"].items()
                if token not in special
            },
            special_tokens=special,
        )

    def ids(self, text: str | None) -> list[int]:
        """Ids without added special tokens; null is an empty text."""
        try:
            return self.fast.encode(text or "", allowed_special="all")
        except BaseException as err:
            if type(err).__name__ != "PanicException":
                raise
            return self.own.encode(text, add_special_tokens=False).ids


def cut(ids: list[int], capacity: int) -> Iterator[tuple[int, int, int, int]]:
    """Pieces of a document as (piece, start, length, crc32 of its ids).

    A document that fits stays whole. A longer one is cut into full pieces,
    with the remainder in front.
    """
    raw = np.asarray(ids, "<u4")
    first = len(ids) % capacity or min(len(ids), capacity)
    start, end, piece = 0, first, 0
    while start < len(ids):
        yield piece, start, end - start, zlib.crc32(raw[start:end].tobytes())
        start, end, piece = end, end + capacity, piece + 1


def fullest(counts: np.ndarray, capacity: int) -> list[int]:
    """The available lengths whose sum comes nearest to ``capacity`` without passing it.

    ``counts[n]`` pieces of length n are left. Bit s of a bitset says that sum s
    can be reached. Long lengths enter first and the search stops as soon as the
    sequence is full; walking the bitsets back gives the combination.
    """
    reach, steps = 1, []
    whole, goal = (1 << (capacity + 1)) - 1, 1 << capacity
    for n in np.flatnonzero(counts)[::-1].tolist():
        left = min(int(counts[n]), capacity // n)
        part = 1
        while left:
            take = min(part, left)
            steps.append((n, take, reach))
            reach |= (reach << n * take) & whole
            left -= take
            part *= 2
        if reach & goal:
            break
    total, chosen = reach.bit_length() - 1, []
    for n, take, before in reversed(steps):
        if not before >> total & 1:
            chosen += [n] * take
            total -= n * take
    return chosen


def fill(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by minimum bin slack.

    ``lengths`` are sorted ascending, each between 1 and ``capacity``.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    ends = np.cumsum(counts)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    number = 0
    while counts.any():
        chosen = fullest(counts, capacity)
        kinds, each = np.unique(chosen, return_counts=True)
        times = int((counts[kinds] // each).min())
        numbers, place = np.arange(number, number + times), 0
        for n, k in zip(kinds.tolist(), each.tolist()):
            at = ends[n] - counts[n]
            for _ in range(k):
                sequence[at : at + times], offset[at : at + times] = numbers, place
                at, place = at + times, place + n
            counts[n] -= k * times
        number += times
    return sequence, offset


def pack(docs: DataFrame, key: str, text: str, definition: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's pieces with their place in a training sequence.

    Returns ``key, piece, start, length, ids_crc32, sequence_id, offset``. Each
    document is its token ids followed by ``end_id``, so an empty or null text
    is one token long. Only documents longer than ``capacity`` are cut. Repeated
    rows are packed once each. Other columns of ``docs`` are ignored.
    """

    @F.pandas_udf("array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(definition)
        names = ("piece", "start", "length", "ids_crc32")
        for texts in batches:
            ids = ([*encoder.ids(t), end_id] for t in texts)
            yield pd.Series([[dict(zip(names, p)) for p in cut(x, capacity)] for x in ids])

    rows = materialize(docs.select(key, F.inline(pieces(F.col(text)))), "pieces")
    shards = max(1, -(-rows.count() // SHARD_PIECES))
    shard = F.pmod(F.xxhash64(key, "piece"), F.lit(shards)).alias("shard")
    order = ["length", key, "piece"]

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(order, kind="stable")
        sequence, offset = fill(group["length"].to_numpy(), capacity)
        group["sequence_id"] = sequence + (group["shard"].to_numpy().astype("int64") << 32)
        return group.assign(offset=offset).drop(columns="shard")

    kind = rows.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, {PIECES}, sequence_id long, offset long"
    return rows.select("*", shard).groupBy("shard").applyInPandas(place, schema)
