"""Scoring texts with a hashed maximum-entropy language model.

A word is reached by yes-or-no decisions: first to its class, then by the bits
of its hash to a leaf that it shares with few others, where its smoothed
frequency decides. Classes group word endings that keep the same company.

Every decision starts from a first guess. For classes it is a softmax over hashed
n-gram and skip features of the previous three classes, fitted by gradient steps;
below them it is the frequency of the words on either side. Hashed n-gram and skip
features of the previous two words then correct the guess. Their weights are fitted
by iterative scaling: Spark tasks add up what all training texts hold and what the model
expects.

Texts are first turned into blocks: arrays of word numbers with the block's own
word list. Corpus-wide counts reach a block by joining that list, so no task
ever holds the whole vocabulary. Words that occur in one block only need no
join: the block's own count is the whole one.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.session import materialize

# Words of a block; its row is a few megabytes.
BLOCK_WORDS = 1_000_000
# Hashed word endings, and the classes they are grouped into.
ENDINGS = 1024
HASH_BITS = 54
CLASSES = 32
# Class number that stands for the places before a text.
START = CLASSES
# Rows of the hashed feature table, as a power of two, and gradient steps.
FEATURE_BITS = 14
STEPS = 40
# Penalty on squared weights, so that rare features stay modest.
RIDGE = 3.0
# Decisions that lead to a class, and from there to a leaf.
TOP = 5
DEEP = 9
# Most rows of the table of word features, as a power of two, and steps of iterative scaling.
WORD_BITS = 20
SCALINGS = 2
# Tokens handled at once, so that their arrays stay in the processor's cache.
STRIDE = 8192
# Share of a step that each word feature takes, and counts added to both sides of it.
PART = 0.5
CALM = 2.0
# Added to every count, and to one unseen word per class.
ADD = 0.1
# The token that ends every text; no word holds a space.
END = b" "

BLOCKS = (
    "block long, ids array<long>, held array<boolean>, sizes array<int>, tokens binary, "
    "words array<long>, uses array<int>"
)


class _Numbers(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _word_key(word: bytes) -> int:
    """64 bits that stand for a word: ten for its ending and the rest of its hash."""
    return zlib.crc32(word[-3:]) % ENDINGS << HASH_BITS | xxhash.xxh64_intdigest(word) >> (64 - HASH_BITS)


def _endings(words: np.ndarray) -> np.ndarray:
    return (np.asarray(words).view(np.uint64) >> np.uint64(HASH_BITS)).astype(np.int64)


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of texts as word numbers, with each word's key and training uses."""
    serial = itertools.count(TaskContext.get().partitionId() << 32)
    ids, held, parts, numbers, size = [], [], [], _Numbers(), 0

    def block() -> pd.DataFrame:
        tokens = np.concatenate(parts)
        learn = np.repeat(~np.array(held, bool), [len(p) for p in parts])
        uses = np.bincount(tokens[learn], minlength=len(numbers)).astype("int32")
        row = {
            "block": next(serial), "ids": ids, "held": held, "sizes": [len(p) for p in parts],
            "tokens": zstandard.compress(tokens.tobytes()), "uses": uses,
            "words": np.array([_word_key(w) for w in numbers], np.uint64).view(np.int64),
        }
        return pd.DataFrame({name: [value] for name, value in row.items()})

    for batch in batches:
        for key, text, out in zip(batch["id"], batch["text"], batch["held"]):
            words = (text or "").encode("utf-8", "replace").lower().split()
            words.append(END)
            parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            ids.append(None if pd.isna(key) else int(key))
            held.append(bool(out))
            size += len(words)
            if size >= BLOCK_WORDS:
                yield block()
                ids, held, parts, numbers, size = [], [], [], _Numbers(), 0
    if parts:
        yield block()


def _tokens(packed: bytes) -> np.ndarray:
    """The word numbers of a block."""
    return np.frombuffer(zstandard.decompress(packed), np.int32)


def _training(tokens: bytes, sizes: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers of a block's training texts, and where each text starts."""
    words = _tokens(tokens)
    words = words[np.repeat(~np.asarray(held, bool), sizes)]
    kept = np.asarray(sizes)[~np.asarray(held, bool)]
    return words, np.cumsum(kept) - kept


def _before(labels: np.ndarray, starts: np.ndarray, back: int, start: int) -> np.ndarray:
    """The label ``back`` places earlier in the same text, or ``start``."""
    out = np.full(len(labels), start, labels.dtype)
    out[back:] = labels[:-back]
    for k in range(back):
        at = starts + k
        out[at[at < len(out)]] = start
    return out


def _counted(blocks: DataFrame, cells: int, cell_of) -> pd.DataFrame:
    """Total training uses of every cell that ``cell_of`` gives a block's tokens."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(cells, np.int64)
        for batch in batches:
            for row in batch.itertuples():
                words, starts = _training(row.tokens, row.sizes, row.held)
                if len(words):
                    total += np.bincount(cell_of(_endings(row.words)[words], starts), minlength=cells)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"cell": used, "n": total[used]})

    columns = blocks.select("tokens", "sizes", "held", "words")
    counts = columns.mapInPandas(count, "cell long, n long")
    return counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow().to_pandas()


def word_classes(blocks: DataFrame) -> np.ndarray:
    """Class of every word ending: endings with the same neighbours share one."""

    def pairs(endings: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _before(endings, starts, 1, 0).astype(np.int64) * ENDINGS + endings

    found = _counted(blocks, ENDINGS * ENDINGS, pairs)
    joint = np.zeros(ENDINGS * ENDINGS)
    joint[found["cell"]] = found["n"]
    joint = joint.reshape(ENDINGS, ENDINGS)
    uses = joint.sum(0)
    company = np.concatenate([joint.T, joint], 1)
    company /= np.maximum(company.sum(1, keepdims=True), 1)
    np.sqrt(company, out=company)
    # Main components from the small product: a full decomposition takes several times the memory.
    joint = company @ company.T
    del company
    size, axes = np.linalg.eigh(joint)
    return cluster(axes[:, -16:] * np.sqrt(np.maximum(size[-16:], 0)), np.sqrt(uses), CLASSES)


def cluster(points: np.ndarray, weight: np.ndarray, count: int) -> np.ndarray:
    """Weighted k-means, seeded with heavy points far from the seeds before them."""
    centres = [points[weight.argmax()]]
    apart = ((points - centres[0]) ** 2).sum(1)
    for _ in range(count - 1):
        centres.append(points[(apart * weight).argmax()])
        apart = np.minimum(apart, ((points - centres[-1]) ** 2).sum(1))
    centres = np.array(centres)
    for _ in range(30):
        near = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        for k in range(count):
            mine = weight * (near == k)
            if mine.sum():
                centres[k] = mine @ points / mine.sum()
    return near


def features(contexts: np.ndarray) -> np.ndarray:
    """Hashed feature rows of contexts (n, 3): n-grams and skips of the classes before a word."""
    parts = [(), (0,), (1,), (2,), (0, 1), (1, 2), (0, 2), (0, 1, 2)]
    rows = np.zeros((len(contexts), len(parts)), np.int64)
    for k, places in enumerate(parts):
        value = np.full(len(contexts), k, np.uint64)
        for p in places:
            value = value * np.uint64(CLASSES + 2) + contexts[:, p].astype(np.uint64) + np.uint64(1)
        rows[:, k] = value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FEATURE_BITS)
    return rows


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def gradient(contexts: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Gradient of the log-likelihood of class counts (n, classes) after each context."""
    rows = features(contexts)
    share = np.exp(_log_softmax(weights[rows].sum(1)))
    rest = counts - counts.sum(1, keepdims=True) * share
    out = np.zeros(weights.shape)
    for column in rows.T:
        np.add.at(out, column, rest)
    return out


def fit_classes(spark, contexts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of the class softmax by accelerated gradient steps over Spark tasks.

    Every step adds up the tasks' gradients. A task sends those of its own features
    only, and neighbouring contexts share a task, so little reaches the driver at once.
    A feature's step is scaled by how often it occurs, which bounds the curvature, so
    no step length is tuned.
    """
    weights = np.zeros((1 << FEATURE_BITS, CLASSES))
    if not len(contexts):
        return weights
    often = np.zeros(1 << FEATURE_BITS)
    rows = features(contexts)
    for column in rows.T:
        np.add.at(often, column, counts.sum(1))
    pace = (1 / (rows.shape[1] * often / 2 + RIDGE))[:, None]
    pieces = zip(np.array_split(contexts, 4), np.array_split(counts, 4))
    table = [(k, c.tobytes(), n.tobytes()) for k, (c, n) in enumerate(pieces)]
    table = spark.createDataFrame(table, "piece int, contexts binary, counts binary")
    table = materialize(table.repartitionByRange(4, "piece"), "contexts")
    ahead, last, size = weights, weights, 1.0
    for _ in range(STEPS):
        # Destroyed after the step, or the copies of all steps would stay on every executor's disk.
        now = spark.sparkContext.broadcast(ahead.astype(np.float32))

        def part(batches: Iterator[pd.DataFrame], now: Broadcast = now) -> Iterator[pd.DataFrame]:
            total = np.zeros(now.value.shape)
            for batch in batches:
                found = np.frombuffer(b"".join(batch["contexts"]), np.int64).reshape(-1, 3)
                after = np.frombuffer(b"".join(batch["counts"]), np.int64).reshape(-1, CLASSES)
                total += gradient(found, after, now.value)
            used = np.flatnonzero(total.any(1))
            yield pd.DataFrame({"rows": [used.tobytes()], "g": [total[used].astype(np.float32).tobytes()]})

        slope = np.zeros(ahead.shape)
        for r in table.mapInPandas(part, "rows binary, g binary").collect():
            slope[np.frombuffer(r.rows, np.int64)] += np.frombuffer(r.g, np.float32).reshape(-1, CLASSES)
        now.destroy()
        weights = ahead + pace * (slope - RIDGE * ahead)
        larger = (1 + math.sqrt(1 + 4 * size * size)) / 2
        ahead = weights + (size - 1) / larger * (weights - last)
        last, size = weights, larger
    return weights


def class_model(blocks: DataFrame, classes: np.ndarray) -> np.ndarray:
    """log10 probability of every class after every context of three classes."""
    side = CLASSES + 1

    def cells(endings: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return context_cells(classes[endings], starts)

    found = _counted(blocks, side**3 * CLASSES, cells)
    counts = np.zeros((side**3, CLASSES), np.int64)
    counts.reshape(-1)[found["cell"]] = found["n"]
    grid = np.stack(np.unravel_index(np.arange(side**3), (side, side, side)), 1)
    seen = counts.any(1)
    weights = fit_classes(blocks.sparkSession, grid[seen], counts[seen])
    table = [_log_softmax(weights[features(part)].sum(1)) for part in np.array_split(grid, 16)]
    return (np.concatenate(table) / math.log(10)).astype(np.float32)


def context_cells(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each token's cell: its three previous classes, nearest first, and its own."""
    cell = np.zeros(len(classes), np.int64)
    for back in (1, 2, 3):
        cell = cell * (CLASSES + 1) + _before(classes, starts, back, START)
    return cell * CLASSES + classes


def word_features(words: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Hashes of the n-grams and skips of the words before each token, given by their keys."""
    one, two = (_before(words, starts, back, 0) for back in (1, 2))
    mix = np.uint64(0x9E3779B97F4A7C15)
    both = (one * mix + two) * mix
    return [one * mix + np.uint64(1), both + np.uint64(2), two * mix + np.uint64(3)]


def leaves(words: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Place of each word's leaf in the tree, whose root is 1 and whose node n leads to 2n and 2n + 1."""
    bits = (words >> np.uint64(HASH_BITS - DEEP)).astype(np.int64) % (1 << DEEP)
    return (1 << (TOP + DEEP)) + (classes.astype(np.int64) << DEEP) + bits


def _log_odds(mass: np.ndarray) -> np.ndarray:
    """First guess of every decision from the mass of the leaves (..., count), by node."""
    levels = [mass]
    while levels[0].shape[-1] > 1:
        levels.insert(0, levels[0][..., ::2] + levels[0][..., 1::2])
    tree = np.log(np.maximum(np.concatenate(levels[1:], -1), 1e-30))
    odds = tree[..., 1::2] - tree[..., ::2]
    return np.concatenate([np.zeros_like(odds[..., :1]), odds], -1).astype(np.float32)


class Tree(NamedTuple):
    """First guesses by context cell and by node, and the weights of the word features."""

    top: np.ndarray
    deep: np.ndarray
    weights: np.ndarray

    def decisions(self, words: np.ndarray, kinds: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
        """The decisions on the way to the tokens, for some thousand tokens and one level at a time.

        Gives the slice of tokens, the level, the rows of each feature, the log odds and the turns taken.
        """
        leaf, before = leaves(words, kinds), np.stack(word_features(words, starts))
        cells = context_cells(kinds, starts) // CLASSES
        shift = np.uint64(65 - len(self.weights).bit_length())
        for first in range(0, len(words), STRIDE):
            part = slice(first, first + STRIDE)
            ends, near, cell = leaf[part], before[:, part], cells[part]
            for level in range(TOP + DEEP):
                node = ends >> (TOP + DEEP - level)
                place = node.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
                rows = near ^ place
                rows *= np.uint64(0x9E3779B97F4A7C15)
                rows >>= shift
                rows = rows.view(np.int64)
                odds = self.top[cell, node] if level < TOP else self.deep[node]
                odds = odds + self.weights.take(rows).sum(0)
                yield part, level, rows, odds, (ends >> (TOP + DEEP - level - 1)) & 1


def _summed(blocks: DataFrame, classes: np.ndarray, tree: Tree, first: bool) -> np.ndarray:
    """Right turns that the tree expects for every word feature in all training texts.

    The ``first`` time, all turns and the right ones come before them.
    """
    spark = blocks.sparkSession
    shared, size = spark.sparkContext.broadcast(tree), len(tree.weights)
    slices = 64

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        guess, turns = np.zeros(size), np.zeros(size, np.int64)
        for batch in batches:
            for row in batch.itertuples():
                tokens, starts = _training(row.tokens, row.sizes, row.held)
                if not len(tokens):
                    continue
                words, kinds = np.asarray(row.words).view(np.uint64)[tokens], classes[_endings(row.words)][tokens]
                for _, _, rows, odds, turn in shared.value.decisions(words, kinds, starts):
                    right = 1 / (1 + np.exp(-odds.astype(float)))
                    for at in rows:
                        np.add.at(guess, at, right)
                        if first:
                            # Right turns in the lower half, all turns in the upper.
                            np.add.at(turns, at, turn + (1 << 32))
        total = np.stack([turns >> 32, turns % (1 << 32), guess] if first else [guess])
        for k, piece in enumerate(np.split(total.astype(np.float32), slices, 1)):
            yield pd.DataFrame({"slice": [k], "sums": [piece.tobytes()]})

    def join(pieces: pd.DataFrame) -> pd.DataFrame:
        sums = np.sum([np.frombuffer(p, np.float32) for p in sorted(pieces["sums"])], 0, np.float32)
        return pd.DataFrame({"slice": pieces["slice"][:1], "sums": [sums.tobytes()]})

    # A table of sums for every core, not for every part of the corpus.
    columns = blocks.select("tokens", "sizes", "held", "words")
    parts = columns.coalesce(spark.sparkContext.defaultParallelism).mapInPandas(add, "slice int, sums binary")
    found = parts.groupBy("slice").applyInPandas(join, "slice int, sums binary").collect()
    shared.destroy()
    sums = [np.frombuffer(r.sums, np.float32).reshape(-1, size // slices) for r in sorted(found)]
    return np.concatenate(sums, 1) if sums else np.zeros((3, size), np.float32)


def fit_words(blocks: DataFrame, classes: np.ndarray, tree: Tree) -> Tree:
    """The tree with weights under which every word feature sees as many right turns as in the texts."""
    seen, right, guess = _summed(blocks, classes, tree, first=True)
    for k in range(SCALINGS):
        if k:
            guess = _summed(blocks, classes, tree, first=False)[-1]
        guess = np.minimum(guess, seen)
        step = np.log((right + CALM) / (guess + CALM)) - np.log((seen - right + CALM) / (seen - guess + CALM))
        tree = tree._replace(weights=(tree.weights + PART * step).astype(np.float32))
    return tree


def score(docs: DataFrame, key: str, text: str, held_out: Column) -> DataFrame:
    """Score every row of ``docs`` after learning from those that are not held out.

    Returns ``key, held_out, n_tokens, n_known, train_tokens, base_score,
    score``: tokens are lower-cased words and one end mark, ``base_score`` is the
    text's log10 probability under smoothed word frequencies and ``score`` under
    the model. Both treat unseen words alike: one smoothed event, here per class.
    Keys are whole numbers. Null texts count as empty; other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), held_out.alias("held"))
    blocks = materialize(rows.mapInPandas(_encode, BLOCKS), "blocks")

    listed = blocks.select("block", F.posexplode(F.arrays_zip("words", "uses")))
    listed = listed.select("block", "pos", "col.words", "col.uses").toDF("block", "pos", "word", "uses")
    totals = listed.groupBy("word").agg(F.sum("uses").alias("total"), F.count("*").alias("blocks"))
    totals = materialize(totals, "totals")
    shared = totals.where("blocks > 1").select("word", "total")
    counts = listed.join(shared, "word").where("total != uses").select("block", "pos", "total")

    classes = word_classes(blocks)
    ending = F.shiftrightunsigned("word", HASH_BITS).cast("int")
    by_ending = totals.groupBy(ending.alias("ending")).agg(
        F.sum("total").alias("uses"), F.sum(F.signum("total")).alias("kinds")
    ).toPandas()
    mass = np.zeros(CLASSES)
    np.add.at(mass, classes[by_ending["ending"]], by_ending["uses"] + ADD * by_ending["kinds"])
    mass += ADD
    uses, kinds = int(by_ending["uses"].sum()), int(by_ending["kinds"].sum())
    base_mass = uses + ADD * (kinds + 1)
    bits = F.shiftrightunsigned("word", HASH_BITS - DEEP) % (1 << DEEP)
    leaf = F.get(F.lit(classes.tolist()), ending) * (1 << DEEP) + bits
    learned = totals.where("total > 0").groupBy(leaf.alias("leaf"))
    by_leaf = learned.agg(F.sum(F.col("total") + ADD).alias("mass")).toPandas()
    filled = np.zeros(1 << (TOP + DEEP))
    filled[by_leaf["leaf"]] = by_leaf["mass"]
    tree = Tree(
        _log_odds(10.0 ** class_model(blocks, classes)), _log_odds(filled),
        np.zeros(1 << min(WORD_BITS, max(FEATURE_BITS, uses.bit_length())), np.float32),
    )
    shared_tree = docs.sparkSession.sparkContext.broadcast(fit_words(blocks, classes, tree))

    def rate(block: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        total = np.array(row.uses, np.int64)
        total[counts["pos"]] = counts["total"]
        tokens, sizes = _tokens(row.tokens), np.asarray(row.sizes)
        starts = np.cumsum(sizes) - sizes
        words, kind = np.asarray(row.words).view(np.uint64), classes[_endings(row.words)]
        uses_of = np.log10(total + ADD)
        known = total > 0
        # An unseen word ends at its class, as one event beside all known words of the class.
        ends = np.where(known, filled[leaves(words, kind) - len(filled)] / (1 - ADD / mass[kind]), mass[kind])
        model = (uses_of - np.log10(ends))[tokens]
        for part, level, _, odds, turn in shared_tree.value.decisions(words[tokens], kind[tokens], starts):
            chance = -np.log1p(np.exp(np.where(turn, -odds, odds).astype(float))) / math.log(10)
            model[part] += chance if level < TOP else np.where(known[tokens[part]], chance, 0)
        return pd.DataFrame(
            {
                "id": pd.array(row.ids, "Int64"), "held_out": row.held, "n_tokens": sizes,
                "n_known": np.add.reduceat((total > 0)[tokens].astype(np.int64), starts),
                "train_tokens": uses,
                "base_score": np.add.reduceat((uses_of - math.log10(base_mass))[tokens], starts),
                "score": np.add.reduceat(model, starts),
            }
        )

    schema = (
        "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double"
    )
    own = blocks.select("block", "ids", "held", "sizes", "tokens", "words", "uses").groupBy("block")
    found = own.cogroup(counts.groupBy("block")).applyInPandas(rate, schema)
    return found.withColumnRenamed("id", key)
