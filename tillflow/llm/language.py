"""Language identification with one Bloom filter that answers for all languages at once.

The filter is bit-sliced: each slot holds one bit per language, so a lookup of
an n-gram returns the set of languages that use it. A text's n-grams are looked
up together, counted per language and corrected for the filter's false
positives; the language with the largest corrected share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import bounded_sample

UNKNOWN = "und"
# Training texts per language: at most so many, and so many bytes of them.
SAMPLE_ROWS = 1_000
SAMPLE_BYTES = 4_000_000
SLOT_BITS = 21
# Odd multipliers of the filter's hash functions.
HASHES = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)
# A language owns an n-gram if no other uses it over so many times as often.
OFTEN = 3.0
# ASCII bytes that are not letters become spaces.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def ngrams(text: str) -> np.ndarray:
    """Every run of four UTF-8 bytes of the lower-case text, as 32-bit numbers."""
    raw = b"  " + text.lower().encode("utf-8", "replace").translate(_LETTERS) + b"  "
    grams = [np.frombuffer(raw, "<u4", (len(raw) - k) // 4, k) for k in range(4)]
    grams = np.concatenate(grams)
    return grams[grams != 0x20202020]


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    for odd in HASHES:
        yield (grams * np.uint32(odd)) >> np.uint32(32 - SLOT_BITS)


@dataclass
class LanguageFilter:
    """The filter's slots, its languages and their false-positive rates.

    ``slots`` has one row of masks for every 64 languages.
    """

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray

    @classmethod
    def learn(cls, texts: dict[str, list[str]]) -> LanguageFilter:
        """Build the filter from texts by language."""
        languages = sorted(texts, key=lambda name: (-len(texts[name]), name))
        width = next((w for w in (8, 16, 32) if len(languages) <= w), 64)
        slots = np.zeros((max(1, -(-len(languages) // width)), 1 << SLOT_BITS), f"u{width // 8}")
        rates = []
        for name in languages:
            grams, counts = np.unique(np.concatenate([ngrams(t) for t in texts[name]]), return_counts=True)
            rates.append((grams[counts > 1], counts[counts > 1] / max(1, counts.sum())))
        every = np.unique(np.concatenate([grams for grams, _ in rates])) if rates else np.zeros(0)
        most = np.zeros(len(every))
        for grams, rate in rates:
            at = np.searchsorted(every, grams)
            most[at] = np.maximum(most[at], rate)
        fill = []
        for k, (grams, rate) in enumerate(rates):
            masks, bit = slots[k // width], slots.dtype.type(1 << k % width)
            for at in _slots(grams[rate * OFTEN >= most[np.searchsorted(every, grams)]]):
                np.bitwise_or.at(masks, at, bit)
            fill.append(np.count_nonzero(masks & bit))
        return cls(languages, slots, (np.array(fill) / slots.shape[1]) ** len(HASHES))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its corrected share of the n-grams, 0 to 1."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        grams = ngrams(text)
        first, *others = _slots(grams)
        masks = self.slots[:, first]
        for at in others:
            masks &= self.slots[:, at]
        kind, width = self.slots.dtype.type, 8 * self.slots.itemsize
        hits = [
            np.count_nonzero(masks[k // width] & kind(1 << k % width)) for k in range(len(self.languages))
        ]
        share = (np.array(hits) / max(1, len(grams)) - self.false_rate) / (1 - self.false_rate)
        best = int(share.argmax())
        return self.languages[best], float(min(1.0, max(0.0, share[best])))


def learn_languages(rows: DataFrame, key: str, text: str, lang: str) -> LanguageFilter:
    """Fit the filter on a bounded sample of the labelled rows.

    Takes up to ``SAMPLE_ROWS`` texts and ``SAMPLE_BYTES`` bytes per language.
    Rows without text or language teach nothing; without any, every text is
    ``und``.
    """
    texts: dict[str, list[str]] = {}
    for row in bounded_sample(rows, lang, rows, key, text, SAMPLE_ROWS, SAMPLE_BYTES).collect():
        texts.setdefault(row[lang], []).append(row[text])
    return LanguageFilter.learn(texts)


def identify(
    docs: DataFrame, text: str, model: LanguageFilter, into: tuple[str, str] = ("lang_pred", "score")
) -> DataFrame:
    """``docs`` with the predicted language and score of every whole text.

    Null texts and texts without a letter are ``und`` with score 0. Existing
    columns of the names in ``into`` are replaced.
    """

    @F.pandas_udf("lang string, share double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "share"])

    found = docs.withColumn("_found", predict(F.col(text)))
    return found.withColumns(
        {into[0]: F.col("_found.lang"), into[1]: F.col("_found.share")}
    ).drop("_found")
