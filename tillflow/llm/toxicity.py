"""Toxicity by compression distance: which of two dictionaries explains a text better.

Two zstandard dictionaries are trained, one on ordinary text and one on the
passages of toxic texts that hold words typical of them. A text is cut into windows of whole words, and
each window is compressed once with the ordinary dictionary and once with the
toxic one in front of it. The bytes saved by the toxic dictionary, counted at a
few thresholds and calibrated on labelled texts, give the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import bounded_sample

# Labelled training texts per class: at most so many, and so many bytes of them.
SAMPLE_ROWS = 4_000
SAMPLE_BYTES = 6_000_000
# Bytes of a window; it ends between two words.
WINDOW = 128
_WINDOWS = re.compile(rb"(?s).{1,%d}(?=\s|$)|.{1,%d}" % (WINDOW, WINDOW))
# Saved bytes from which a window counts.
SAVED = (2, 4, 6, 8)
ORDINARY_BYTES = 32_000
TOXIC_BYTES = 8_000
# A passage reaches so many bytes beyond its word; its dictionary is made of segments
# of so many bytes, chosen by the shorter runs that they share with other passages.
AROUND, SEGMENT, RUN = 2, 16, 8
# A word is typical of toxic text if its use there carries this log-likelihood
# evidence and is so many times more frequent than in ordinary text.
EVIDENCE = 25.0
TIMES = 10.0
_NOT_LETTERS = re.compile(rb"[^a-z\x80-\xff]+")
# Matches of at least five bytes, found by hash chains.
_SETTINGS = dict(
    window_log=17, chain_log=16, hash_log=16, search_log=5, min_match=5, target_length=16,
    strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False,
    write_dict_id=False,
)


def normal(text: str | None) -> bytes:
    """Lower-case UTF-8 bytes of a text; null is empty."""
    return (text or "").lower().encode("utf-8", "replace")


def word_uses(texts: list[bytes]) -> Counter:
    """How many different words each word follows: near copies of a text count once."""
    pairs = set()
    for text in texts:
        words = text.split()
        pairs.update(zip([b"", *words], words))
    return Counter(_NOT_LETTERS.sub(b"", word) for _, word in pairs)


def typical_words(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Words that mark toxic text, the strongest first."""
    ours, theirs = word_uses(toxic), word_uses(ordinary)
    n, m = max(1, ours.total()), max(1, theirs.total())
    found = []
    for word, uses in ours.items():
        ratio = (uses + 0.5) / n / ((theirs[word] + 0.5) / m)
        evidence = uses * math.log(ratio)
        if len(word) > 3 and ratio >= TIMES and evidence >= EVIDENCE:
            found.append((-evidence, word))
    return [word for _, word in sorted(found)]


def passages(texts: list[bytes], words: list[bytes]) -> list[bytes]:
    """Every place in the texts that holds one of the words, with the bytes around it."""
    longest_first = b"|".join(re.escape(w) for w in sorted(words, key=len, reverse=True))
    found = re.compile(rb"(?s).{0,%d}(?:%s).{0,%d}" % (AROUND, longest_first, AROUND))
    return [p for t in texts for p in found.findall(t)] if words else []


def toxic_dictionary(texts: list[bytes], words: list[bytes]) -> bytes:
    """A dictionary trained on toxic passages; the words alone if there are too few to train."""
    try:
        trained = zstandard.train_dictionary(TOXIC_BYTES, passages(texts, words), k=SEGMENT, d=RUN)
        return trained.as_bytes()[-TOXIC_BYTES:]
    except (zstandard.ZstdError, ValueError):
        return b"".join(b" " + word for word in reversed(words))[-TOXIC_BYTES:]


def ordinary_dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary of ordinary text; the text itself if there is too little to train."""
    samples = [t[k : k + 200] for t in texts for k in range(0, len(t), max(200, len(t) // 3))]
    try:
        trained = zstandard.train_dictionary(ORDINARY_BYTES, samples)
        return trained.as_bytes()[-ORDINARY_BYTES:]
    except zstandard.ZstdError:
        return b" ".join(samples)[:ORDINARY_BYTES]


@dataclass
class ToxicityModel:
    """Both dictionaries and the weights that turn saved bytes into a probability."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def scorer(self) -> Scorer:
        return Scorer(self)


class Scorer:
    """Scores texts in one task."""

    def __init__(self, model: ToxicityModel):
        self.weights = model.weights
        self.plain = _compressor(model.ordinary)
        self.toxic = _compressor(model.toxic + model.ordinary)

    def measures(self, text: bytes) -> list[float]:
        """Calibration inputs of a whole text: windows by saved bytes, the most saved, length."""
        plain, toxic = self.plain.compress, self.toxic.compress
        windows = [b" " + w.strip() + b" " for w in _WINDOWS.findall(text)]
        saved = np.array([len(plain(w)) - len(toxic(w)) for w in windows] or [0])
        counts = [math.log1p(np.count_nonzero(saved >= k)) for k in SAVED]
        rest = math.log1p(np.maximum(saved - SAVED[0], 0).sum())
        return [1.0, float(saved.max()), *counts, rest, math.log1p(len(saved))]

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        return float(_sigmoid(np.dot(self.measures(normal(text)), self.weights)))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(**_SETTINGS)
    if len(content) < 8:
        return zstandard.ZstdCompressor(compression_params=settings)
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=words)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def calibrate(measures: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton steps."""
    scale = measures.std(0) + 1e-6
    scale[0] = 1.0
    x, b = measures / scale, np.zeros(measures.shape[1])
    for _ in range(50):
        p = _sigmoid(x @ b)
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(len(b))
        b += np.linalg.solve(curve, x.T @ (weight * (labels - p)) - b)
    return b / scale


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> ToxicityModel:
    """Fit the model on a bounded sample of the documents that ``labels`` marks 0 or 1.

    Takes up to ``SAMPLE_ROWS`` texts and ``SAMPLE_BYTES`` bytes per class: every
    second one trains the dictionaries, the others calibrate the score, weighted
    to the classes' shares of all labelled rows. Unlabelled rows teach nothing.
    Without any toxic row every score is close to 0.
    """
    known = labels.where(F.col(label).isin(0, 1))
    totals = dict(known.groupBy(label).count().collect())
    texts: dict[int, list[bytes]] = {0: [], 1: []}
    sample = bounded_sample(known, label, docs, key, text, SAMPLE_ROWS, SAMPLE_BYTES)
    for row in sorted(sample.collect(), key=lambda r: r[key]):
        texts[row[label]].append(normal(row[text]))
    toxic = toxic_dictionary(texts[1][::2], typical_words(texts[1][::2], texts[0][::2]))
    model = ToxicityModel(ordinary_dictionary(texts[0][::2]), toxic, np.zeros(0))
    scorer = model.scorer()
    rest = [(t, x) for x in (0, 1) for t in texts[x][1::2]]
    labels = np.array([x for _, x in rest], float)
    if not labels.any():
        model.weights = np.array([-10.0, *[0.0] * (len(scorer.measures(b"")) - 1)])
        return model
    weight = np.array([totals[x] / len(texts[x]) for _, x in rest])
    measures = np.array([scorer.measures(t) for t, _ in rest])
    model.weights = calibrate(measures, labels, weight)
    return model


def score_toxicity(docs: DataFrame, text: str, model: ToxicityModel, into: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic in column ``into``.

    Null texts count as empty. An existing column named ``into`` is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.scorer()
        for texts in batches:
            yield pd.Series([scorer.score(t) for t in texts], dtype=float)

    return docs.withColumn(into, score(F.col(text)))
