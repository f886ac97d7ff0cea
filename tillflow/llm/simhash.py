"""Near-duplicate texts by 64-bit SimHash fingerprints within a few differing bits.

Fingerprints that differ in at most three bits differ in at most three of
their eight bytes, so they share at least five positional bytes. The inverted
index lists fingerprints under byte positions and values; single bytes would
give lists as long as the corpus over 256, so each list is keyed by four
positions at once. Fourteen sets of four positions are enough for every pair
with five shared bytes to meet in one list.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tillflow.llm.components import connected_components
from tillflow.session import materialize

SEED = 42
BYTES = 8
# Most differing bits the index is built for: each can spoil one positional byte.
MAX_BITS = 3
# Lists longer than this are split by a fifth byte, which leaves 24 free bits and
# so bounds any list, however many near copies a text has.
LONG_LIST = 100_000
_LINKS = ArrayType(
    StructType([StructField("a", LongType()), StructField("b", LongType())])
)


def text_fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer.

    Lower-cases A-Z, splits at ASCII white space and hashes every run of
    ``shingle`` words (repeats included) with XXH64. A bit is set if it is set
    in over half the hashes. Fewer words form one shingle; no words give zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        runs = [b" ".join(words)]
    else:
        runs = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(r, SEED) for r in runs), np.uint64)
    return _majority(hashes)


def _majority(hashes: np.ndarray) -> int:
    """Bits set in over half the hashes; counts in blocks to bound memory."""
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        block = hashes[start : start + 65536].astype("<u8").view(np.uint8).reshape(-1, BYTES)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``(key, fingerprint)`` for every row; null and empty texts get zero."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(key, of(F.col(text)).alias("fingerprint"))


def position_sets() -> list[tuple[int, ...]]:
    """Fourteen sets of four byte positions, one inside any five positions.

    These are the even-weight words of the extended Hamming code: every three
    positions lie in exactly one set, so for any three spoilt bytes the
    complement of that set (itself one of the fourteen) is intact.
    """
    sets = []
    for four in itertools.combinations(range(BYTES), 4):
        if four[0] ^ four[1] ^ four[2] ^ four[3] == 0:
            sets.append(four)
    return sets


def _byte(fp: Column, position: int) -> Column:
    return F.shiftrightunsigned(fp, 8 * position).bitwiseAND(F.lit(255))


def _posting_keys(fp: Column) -> Column:
    """One key per position set: the set's number and its four byte values."""
    keys = []
    for number, places in enumerate(position_sets()):
        key = F.lit(number).cast("long")
        for p in places:
            key = F.shiftleft(key, 8).bitwiseOR(_byte(fp, p))
        keys.append(key)
    return F.array(*keys)


def _split_keys(fp: Column, posting: Column) -> Column:
    """Keys of a long list's parts: one per position outside its set, with its byte.

    At most three of the four outer bytes can be spoilt, so every pair of the
    list still meets in one of the parts.
    """
    parts = [
        F.array(
            *[
                posting.bitwiseOR(F.shiftleft(F.lit(p + 1).cast("long"), 48)).bitwiseOR(
                    F.shiftleft(_byte(fp, p), 40)
                )
                for p in range(BYTES)
                if p not in places
            ]
        )
        for places in position_sets()
    ]
    return F.element_at(F.array(*parts), F.shiftright(posting, 32).cast("int") + 1)


def _posting_lists(distinct: DataFrame, long_list: int) -> DataFrame:
    """The inverted index: fingerprints listed under the byte values they share."""
    fp, posting = F.col("fingerprint"), F.col("posting")
    listed = distinct.select("fingerprint", F.explode(_posting_keys(fp)).alias("posting"))
    sizes = listed.groupBy("posting").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.when(F.col("n") > long_list, _split_keys(fp, posting)).otherwise(F.array(posting))
    shared = listed.join(sizes, "posting").select("fingerprint", F.explode(parts).alias("part"))
    return shared.groupBy("part").agg(F.collect_list("fingerprint").alias("members"))


def close_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one list exactly as all close pairs would.

    Takes one fingerprint at a time and compares it only with those not yet
    reached, tallying shared positional bytes first and bits second. A group
    of near copies is reached from its first member, so it costs one link per
    member instead of one per pair.
    """
    left = np.unique(values).view(np.uint64)
    links, queue = [], []
    while len(left):
        if not queue:
            queue.append(left[0])
            left = left[1:]
        here = queue.pop()
        if not len(left):
            break
        apart = left ^ here
        shared = (apart.view(np.uint8).reshape(-1, BYTES) == 0).sum(1)
        near = np.flatnonzero(shared >= BYTES - max_bits)
        near = near[np.bitwise_count(apart[near]) <= max_bits]
        if len(near):
            links += [(int(here.view(np.int64)), int(x)) for x in left[near].view(np.int64)]
            queue += list(left[near])
            left = np.delete(left, near)
    return links


def near_duplicates(
    docs: DataFrame, key: str, text: str, shingle: int, max_bits: int, long_list: int = LONG_LIST
) -> DataFrame:
    """``(key, fingerprint, component)`` for every row of ``docs``.

    ``component`` is the smallest key reachable over fingerprints that differ
    in at most ``max_bits`` bits. Rows with equal fingerprints are linked
    through that fingerprint, so copies never expand into pairs. Null and
    empty texts share fingerprint zero. Rows with a null key keep their
    fingerprint and do not lend their key to a component. Other columns of
    ``docs`` are ignored.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    prints = materialize(fingerprints(docs, key, text, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    lists = _posting_lists(distinct, long_list)

    @F.pandas_udf(_LINKS)
    def link(members: pd.Series) -> pd.Series:
        return pd.Series([close_links(np.asarray(m, np.int64), max_bits) for m in members])

    found = lists.where(F.size("members") > 1).select(F.explode(link("members")).alias("x"))
    groups = connected_components(found.select("x.a", "x.b"))
    classes = distinct.join(
        groups, distinct["fingerprint"] == groups["node"], "left"
    ).select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    roots = classes.groupBy("root").agg(F.min("first").alias("component"))
    named = classes.join(roots, "root").select("fingerprint", "component")
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component")
