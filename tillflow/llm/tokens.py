"""Exact token counts under a word-level BPE vocabulary, merging as little as possible.

Most words of a text are one token each. Which vocabulary strings encode alone
as exactly one token is proved once, before the job, by encoding every one of
them. The tasks then count matching pre-tokens by lookup and run the merge
rules only on the rest.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Remembered words per Python worker; the memory is emptied when it is full.
REMEMBERED = 1_000_000


def single_tokens(definition: str) -> frozenset[str]:
    """Pre-tokens proved to encode alone as one token, in byte-level spelling."""
    tokenizer = Tokenizer.from_str(definition)
    suffix = json.loads(definition)["model"].get("end_of_word_suffix") or ""
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    proved = set()
    for token in tokenizer.get_vocab(with_added_tokens=False):
        if token in special or not token.endswith(suffix):
            continue
        word = token[: len(token) - len(suffix)]
        if word and len(tokenizer.model.tokenize(word)) == 1:
            proved.add(word)
    return frozenset(proved)


class TokenCounter:
    """Counts tokens of whole texts exactly as the tokenizer would.

    Serves tokenizer files whose pre-tokens never span white space: a
    normalizer, one split pattern that drops white space, then byte-level
    spelling. Any other file is refused rather than counted wrongly.
    """

    def __init__(self, definition: str, single: frozenset[str]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.single = single
        self.pattern = regex.compile(_split_pattern(definition))
        added = json.loads(definition)["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in added):
            raise ValueError("added tokens that touch their surroundings are not supported")
        names = sorted((t["content"] for t in added), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, names))) if names else None
        self.spelling = byte_spelling()
        self.known: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        """Number of tokens; null and empty texts have none."""
        if not text:
            return 0
        known, total = self.known, 0
        for piece in text.replace("\n", " ").split(" "):
            n = known.get(piece)
            if n is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                n = self._count_piece(piece)
                if len(piece) <= 64:
                    known[piece] = n
            total += n
        return total

    def _count_piece(self, piece: str) -> int:
        if not self.special:
            return self._count_plain(piece)
        parts = self.special.split(piece)
        return len(parts) - 1 + sum(map(self._count_plain, parts))

    def _count_plain(self, part: str) -> int:
        if not part:
            return 0
        total = 0
        for word in self.pattern.findall(self.tokenizer.normalizer.normalize_str(part)):
            spelled = word.encode("utf-8").decode("latin-1").translate(self.spelling)
            if spelled in self.single:
                total += 1
            else:
                total += len(self.tokenizer.model.tokenize(spelled))
        return total


def _split_pattern(definition: str) -> str:
    steps = json.loads(definition)["pre_tokenizer"].get("pretokenizers", [])
    kinds = [s["type"] for s in steps]
    if kinds != ["Split", "ByteLevel"] or steps[1]["use_regex"] or steps[1]["add_prefix_space"]:
        raise ValueError("the tokenizer file does not split words before byte-level spelling")
    if steps[0]["behavior"] != "Removed" or not steps[0]["invert"]:
        raise ValueError("the tokenizer file keeps white space between words")
    return steps[0]["pattern"]["Regex"]


def byte_spelling() -> dict[int, int]:
    """Byte-level spelling: printable Latin-1 bytes stand for themselves, the rest from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 0x100 + k for k, b in enumerate(hidden)}


def count_tokens(docs: DataFrame, text: str, definition: str, into: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of each whole text in column ``into``.

    ``definition`` is the content of a tokenizer file. No begin, end or added
    special tokens are counted, but special strings inside a text count as the
    tokenizer's default treats them: one token each. Null texts count as empty.
    An existing column named ``into`` is replaced.
    """
    single = single_tokens(definition)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(definition, single)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return docs.withColumn(into, count(F.col(text)))
