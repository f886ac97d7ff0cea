"""Main text of web pages from flat text blocks and a small decision tree.

A page is read as a flat list of text blocks. Each block is described by its
word count and link density, those of the blocks before and after it, whether
the markup around it announces an article or boilerplate, and the size of the
article's part it stands in if only that part's name suggests boilerplate. A decision
tree trained on ``blocks.csv``, a small table of labelled blocks, decides which
blocks belong to the article.
"""

from __future__ import annotations

import csv
import re
from dataclasses import dataclass
from html.parser import HTMLParser
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that stay inside the running text; every other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Elements that never have an end tag.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never page text.
HIDDEN = frozenset(
    "title script style noscript template iframe object svg math audio video canvas".split()
)
# Start tags that end a paragraph left open.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul".split()
)
# Start tags that end such items left open, and the elements that hold items of their own.
_CELL, _TERM = ("td", "th"), ("dt", "dd")
ENDS_ITEM = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(_TERM, (_TERM, ("dl",))),
    **dict.fromkeys(_CELL, (_CELL, ("tr", "table"))),
    "tr": (("tr",), ("table",)),
    "option": (("option",), ("select", "datalist")),
}
ARTICLE_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form button select option textarea input label menu dialog".split()
)
# Words of class, id and role attributes that announce an article or boilerplate.
ARTICLE_WORDS = frozenset("article content entry main post story".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "contentinfo consent cookie cookies copyright disclaimer disqus footer form gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted "
    "related reply search share sharing sidebar signup social sponsor sponsored subscribe "
    "subscription toolbar widget".split()
)
# Those that name sections which may hold articles of their own: comments and teasers.
COMMENT_WORDS = frozenset("comment comments disqus reply".split())
TEASER_WORDS = frozenset("promo promoted related sponsor sponsored".split())
# An element with more than this share of a page's unlinked words wraps the page,
# whatever its name; a comment or teaser section needs the larger share.
WRAPPER_SHARE, SECTION_SHARE = 0.5, 0.9
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")
# Depth and smallest leaf of the decision tree.
MAX_DEPTH = 6
MIN_LEAF = 2


@dataclass
class Block:
    """One run of text between block-level tags."""

    text: str
    words: int
    links: float
    article: bool
    boilerplate: bool
    # Unlinked words of the element in the article whose name suggests boilerplate.
    named: int = 0


@dataclass
class Mark:
    """An element whose name suggests boilerplate, and the unlinked words in it."""

    share: float
    words: int = 0


@dataclass
class Element:
    """An open element and what it passes on to its content."""

    tag: str = ""
    hidden: bool = False
    article: bool = False
    boilerplate: bool = False
    marks: tuple[Mark, ...] = ()
    named: Mark | None = None


class BlockReader(HTMLParser):
    """Collects the text blocks of a page, however broken its markup."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Element()]
        # Where the open elements of each tag lie, so that none is searched for.
        self.at: dict[str, list[int]] = {}
        # The element that each block stands in.
        self.places: list[Element] = []
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = 0

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.in_link = 1
        elif tag == "br":
            self.parts.append(" ")
        named = _announced(attrs)
        if tag not in INLINE or named & BOILERPLATE_WORDS:
            self._end_block()
        self._end_left_open(tag)
        if tag in VOID or tag in INLINE and not named & BOILERPLATE_WORDS:
            return
        outer = self.open[-1]
        article, boilerplate, marks, mark = outer.article, outer.boilerplate, outer.marks, outer.named
        if article:
            named.discard("header")
        suspect = named & BOILERPLATE_WORDS
        inside = article
        if tag in ARTICLE_TAGS or named & ARTICLE_WORDS and not suspect:
            article = True
        if tag in ARTICLE_TAGS and not suspect & (COMMENT_WORDS | TEASER_WORDS):
            # What wraps an article says nothing about it.
            marks = tuple(m for m in marks if m.share == SECTION_SHARE)
        # An article's own header holds its headline.
        if tag == "form":
            marks += (Mark(WRAPPER_SHARE),)
        elif tag in BOILERPLATE_TAGS and not (tag == "header" and article):
            boilerplate = True
        # Headings are named after their own text.
        if suspect and tag not in ("html", "body", "article", "main", *HEADINGS):
            if suspect & (COMMENT_WORDS if inside else COMMENT_WORDS | TEASER_WORDS):
                marks += (Mark(SECTION_SHARE),)
            elif inside:
                mark = Mark(1.0)
            else:
                marks += (Mark(WRAPPER_SHARE),)
        self.at.setdefault(tag, []).append(len(self.open))
        self.open.append(Element(tag, outer.hidden or tag in HIDDEN, article, boilerplate, marks, mark))

    def _last(self, *tags: str) -> int:
        """Place of the innermost open element with one of these tags, 0 if there is none."""
        return max((self.at[tag][-1] for tag in tags if self.at.get(tag)), default=0)

    def _end_left_open(self, tag: str) -> None:
        """End the paragraph and the item that this start tag cannot stand in."""
        if tag in ENDS_PARAGRAPH and self._last("p") > self._last("td", "th", "button", "caption"):
            self._close(self._last("p"))
        items, holders = ENDS_ITEM.get(tag, ((), ()))
        if self._last(*items) > self._last(*holders):
            self._close(self._last(*items))

    def _close(self, at: int) -> None:
        """End an open element and all in it."""
        for element in self.open[at:]:
            self.at[element.tag].pop()
        del self.open[at:]

    def handle_startendtag(self, tag, attrs):
        if tag in VOID or tag not in INLINE:
            self.handle_starttag(tag, attrs)
            if tag not in VOID:
                self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = 0
        at = self._last(tag)
        if tag not in INLINE or at:
            self._end_block()
        if at:
            self._close(at)

    def handle_data(self, data):
        if self.open[-1].hidden:
            return
        self.parts.append(data)
        if self.in_link:
            self.linked += len(data.split())

    def close(self):
        super().close()
        self._end_block()
        plain = [b.words - round(b.links * b.words) for b in self.blocks]
        for words, place in zip(plain, self.places):
            for mark in (*place.marks, *self._named(place)):
                mark.words += words
        total = sum(plain)
        for block, place in zip(self.blocks, self.places):
            block.boilerplate |= any(m.words <= m.share * total for m in place.marks)
            block.named = sum(m.words for m in self._named(place))

    @staticmethod
    def _named(place: Element) -> tuple[Mark, ...]:
        return (place.named,) if place.named else ()

    def _end_block(self):
        words = "".join(self.parts).split()
        if words:
            place = self.open[-1]
            links = min(1.0, self.linked / len(words))
            self.blocks.append(Block(" ".join(words), len(words), links, place.article, place.boilerplate))
            self.places.append(place)
        self.parts, self.linked = [], 0


def _announced(attrs: list[tuple[str, str | None]]) -> set[str]:
    found: set[str] = set()
    for name, value in attrs:
        if value and name in ("class", "id", "role"):
            found.update(w.lower() for w in _WORDS.findall(value))
    return found


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block, in the column order of ``blocks.csv``."""
    around = [(0, 0.0), *((b.words, b.links) for b in blocks), (0, 0.0)]
    return np.array(
        [
            (b.words, b.links, *around[k], *around[k + 2], b.article, b.boilerplate, b.named)
            for k, b in enumerate(blocks)
        ],
        float,
    ).reshape(len(blocks), 9)


# A leaf is True or False; a branch is (column, threshold, below or equal, above).
Tree = bool | tuple[int, float, "Tree", "Tree"]


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = MAX_DEPTH) -> Tree:
    """A decision tree by the largest fall in Gini impurity, ties to the first column."""
    share = labels.mean()
    mixed, split = share * (1 - share) * len(labels) - 1e-9, None
    for column in range(rows.shape[1]) if depth else ():
        values = np.unique(rows[:, column])
        for threshold in (values[1:] + values[:-1]) / 2:
            below = rows[:, column] <= threshold
            sides = labels[below], labels[~below]
            left = sum(x.mean() * (1 - x.mean()) * len(x) for x in sides)
            if left < mixed and min(map(len, sides)) >= MIN_LEAF:
                mixed, split = left, (column, float(threshold), below)
    if split is None:
        return bool(share >= 0.5)
    column, threshold, below = split
    return (
        column, threshold,
        grow(rows[below], labels[below], depth - 1),
        grow(rows[~below], labels[~below], depth - 1),
    )


def decide(tree: Tree, row: np.ndarray) -> bool:
    """The tree's answer for one block."""
    while not isinstance(tree, bool):
        column, threshold, low, high = tree
        tree = low if row[column] <= threshold else high
    return tree


def train_tree() -> Tree:
    """The tree of the labelled blocks that come with the library."""
    with Path(__file__).with_name("blocks.csv").open(newline="") as file:
        table = np.array(list(csv.reader(file))[1:], float)
    return grow(table[:, :-1], table[:, -1])


def main_text(html: str | None, tree: Tree) -> str:
    """The article's blocks, joined by a blank line; empty if there is none."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    kept = [b.text for b, x in zip(reader.blocks, features(reader.blocks)) if decide(tree, x)]
    return "\n\n".join(kept)


def extract(pages: DataFrame, html: str, into: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in column ``into``.

    Null and empty pages give an empty text. White space inside a block becomes
    one space. An existing column named ``into`` is replaced. The time for a page grows
    with its length, whatever its markup leaves open. Repeated rows are read one by one.
    """
    tree = train_tree()

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, tree) for page in pages], dtype=object)

    return pages.withColumn(into, text(F.col(html)))
