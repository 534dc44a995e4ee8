"""Extracts the main text of web pages with a decision tree over flat text blocks.

A page becomes a list of text blocks.  Each block is described by its number of words
and the share of them in links, the same of the blocks before and after it, and by the
kind of page part it lies in.  A small decision tree, fitted to a table of labelled
blocks, decides which blocks are the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Elements whose content is never shown as text.
UNSEEN = frozenset("script style template noscript head title svg iframe object annotation annotation-xml".split())
# Elements that begin and end a block of text; all others run on within it.
BLOCKS = frozenset(
    "address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main menu nav ol option p pre section select summary table tbody td textarea tfoot th thead tr ul".split()
)
# Elements that hold something other than the article, and names of classes and ids that say so.
ASIDE = frozenset("nav header footer aside form button select textarea menu dialog fieldset".split())
ASIDE_WORDS = (
    "ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|header|menu|modal|nav|navbar|navigation"
    "|newsletter|notice|popup|promo|promotion|related|replies|reply|share|sharing|sidebar|signup|social|sponsored|subscribe|widget")
ASIDE_NAME = re.compile(rf"(?:^|[\s_-])(?:{ASIDE_WORDS})(?:$|[\s_-])", re.I)
# Inside an article an id is mostly its section's title, as in "related-work"; these name a part of the page all the same.
ASIDE_ID = re.compile(
    rf"(?:^|[\s_-])(?:{ASIDE_WORDS})(?:[\s_-](?:area|articles?|bar|box|buttons?|container|form|links?|list|posts?|section|stories|wrapper))?$", re.I)
ARTICLE = frozenset(("article", "main"))
HEAD_PARTS = frozenset("html head title base link meta style script noscript template".split())  # all others end the head
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BODY, INSIDE, BESIDE = 0, 1, 2  # where a block lies: just in the page, in its article, in something beside it


class Block(NamedTuple):
    text: str
    words: int
    linked: int
    part: int


class _BlockReader(HTMLParser):
    """Collects the text blocks of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, int]] = []  # elements that say where text lies, with the part inside them
        self._aside: list[bool] = []  # for each of these, whether an element that is no article by its kind encloses it
        self._has_main = self._has_article = False
        self._unseen: list[str] = []
        self._text: list[str] = []
        self._linked = self._links = 0

    def _end_block(self) -> None:
        words = "".join(self._text).split()
        if words:
            part = self._open[-1][1] if self._open else BODY
            self.blocks.append(Block(" ".join(words), len(words), min(self._linked, len(words)), part))
        self._text, self._linked = [], 0

    def _enter_article(self) -> None:
        """Undoes what names said of the elements around the article."""
        around = BODY
        for place, (tag, part) in enumerate(self._open):
            around = around if part == BESIDE else part
            self._open[place] = tag, around

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self._unseen == ["head"] and tag not in HEAD_PARTS:
            self._unseen.clear()
        if tag in UNSEEN:
            self._unseen.append(tag)
        elif tag == "body":
            self._unseen.clear()
        if tag in BLOCKS:
            self._end_block()
            self._links = 0
        elif tag == "a":
            self._links = 1
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID or tag in ("p", "html", "body"):
            return
        around = self._open[-1][1] if self._open else BODY
        own_header = tag == "header" and around == INSIDE  # it holds the article's title
        aside = bool(self._aside and self._aside[-1]) or tag in ASIDE and not own_header or any(name == "hidden" for name, _ in attributes)
        named = tag != "main" and any(
            value and (ASIDE_ID if name == "id" and around == INSIDE else ASIDE_NAME).search(value)
            for name, value in attributes if name in ("class", "id", "role"))
        first = not self._has_article and (not self._has_main or any(name == "main" for name, _ in self._open))
        if not aside and not named and (tag == "main" or tag == "article" and first):
            self._enter_article()
            self._has_main |= tag == "main"
            self._has_article |= tag == "article"
        around = self._open[-1][1] if self._open else BODY
        if around == BESIDE or aside or named:
            part = BESIDE
        else:
            part = INSIDE if tag in ARTICLE else around
        if tag in BLOCKS or part != around:
            self._open.append((tag, part))
            self._aside.append(aside)

    def handle_endtag(self, tag: str) -> None:
        if tag in self._unseen:
            del self._unseen[self._unseen.index(tag):]
        if tag in BLOCKS:
            self._end_block()
        if tag == "a":
            self._links = 0
        for place in range(len(self._open) - 1, -1, -1):
            if self._open[place][0] == tag:
                self._end_block()
                del self._open[place:], self._aside[place:]
                break

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._text.append(data)
            self._linked += self._links and len(data.split())

    def close(self) -> None:
        super().close()
        self._end_block()


def text_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded, white space as single spaces."""
    last = html.rfind("<")
    if last >= 0 and ">" not in html[last:] and re.match("[a-zA-Z/!]", html[last + 1 :]):
        html = html[:last]  # a tag that was cut off
    reader = _BlockReader()
    reader.feed(html)
    reader.close()
    return reader.blocks


def describe(blocks: list[Block]) -> list[tuple[float, ...]]:
    """For each block: words and link density of the one before it, its own and of the next, and its part of the page.

    The part is BESIDE as well for a block outside the article of a page that marks one.
    """
    edges = [(0, 0.0), *((block.words, block.linked / block.words) for block in blocks), (0, 0.0)]
    marked = any(block.part == INSIDE for block in blocks)
    return [
        (*edges[i], *edges[i + 1], *edges[i + 2], BESIDE if marked and block.part == BODY else block.part)
        for i, block in enumerate(blocks)
    ]


# Labelled pages, made up: for each block its words, the words in links, its part of the page, and whether it is main text.
LABELLED_PAGES = (
    ((6, 6, BESIDE, 0), (9, 0, BESIDE, 0), (8, 0, INSIDE, 1), (60, 2, INSIDE, 1), (1, 0, INSIDE, 1), (120, 0, INSIDE, 1), (9, 1, BESIDE, 0)),
    ((1, 1, BESIDE, 0), (1, 1, BESIDE, 0), (5, 0, INSIDE, 1), (3, 0, INSIDE, 1), (2, 2, INSIDE, 1), (40, 0, INSIDE, 1), (70, 0, BESIDE, 0), (25, 0, BESIDE, 0)),
    ((2, 2, BODY, 0), (1, 1, BODY, 0), (2, 2, BODY, 0), (7, 0, BODY, 1), (55, 3, BODY, 1), (80, 0, BODY, 1), (12, 0, BODY, 1), (35, 1, BODY, 1), (3, 3, BODY, 0), (4, 4, BODY, 0)),
    ((1, 1, BODY, 0), (3, 3, BODY, 0), (2, 2, BODY, 0), (30, 0, BODY, 1), (15, 0, BODY, 1), (45, 5, BODY, 1), (4, 0, BODY, 0), (2, 2, BODY, 0), (6, 3, BODY, 0)),
    ((150, 0, BESIDE, 0), (200, 4, INSIDE, 1), (3, 0, INSIDE, 1), (30, 30, BESIDE, 0), (18, 0, BESIDE, 0)),
    ((90, 0, BODY, 1), (20, 0, BODY, 1), (110, 1, BODY, 1), (5, 5, BODY, 0), (7, 6, BODY, 0), (3, 0, BODY, 0)),
    # Articles with links: in paragraphs, in lists of links, and after long menu entries.
    ((5, 5, BESIDE, 0), (6, 0, INSIDE, 1), (40, 12, INSIDE, 1), (30, 0, INSIDE, 1), (5, 5, INSIDE, 1), (7, 7, INSIDE, 1), (4, 4, INSIDE, 1), (20, 9, INSIDE, 1), (2, 0, INSIDE, 1), (30, 6, INSIDE, 1), (3, 0, INSIDE, 1), (25, 5, INSIDE, 1), (1, 0, INSIDE, 1), (6, 6, BESIDE, 0)),
    ((5, 5, BODY, 0), (6, 6, BODY, 0), (7, 0, BODY, 1), (40, 8, BODY, 1), (30, 0, BODY, 1), (24, 9, BODY, 1), (18, 0, BODY, 1), (50, 20, BODY, 1), (17, 11, BODY, 1), (40, 0, BODY, 1), (30, 19, BODY, 1), (12, 1, BODY, 1), (5, 5, BODY, 0), (6, 6, BODY, 0)),
    ((3, 3, BODY, 0), (8, 8, BODY, 0), (5, 0, BODY, 1), (22, 7, BODY, 1), (16, 6, BODY, 1), (28, 3, BODY, 1), (9, 0, BODY, 1), (33, 11, BODY, 1), (4, 4, BODY, 0), (9, 8, BODY, 0)),
    # Short paragraphs after one with links, before a short heading, and at the end.
    ((5, 5, BESIDE, 0), (6, 0, INSIDE, 1), (30, 4, INSIDE, 1), (8, 0, INSIDE, 1), (1, 0, INSIDE, 1), (25, 3, INSIDE, 1), (5, 0, INSIDE, 1), (3, 3, BESIDE, 0)),
    ((7, 0, INSIDE, 1), (22, 2, INSIDE, 1), (3, 0, INSIDE, 1), (2, 0, INSIDE, 1), (12, 12, INSIDE, 1), (9, 0, INSIDE, 1), (1, 0, INSIDE, 1), (4, 4, INSIDE, 1), (2, 1, INSIDE, 1)),
    ((2, 2, BODY, 0), (3, 3, BODY, 0), (6, 0, BODY, 1), (40, 6, BODY, 1), (10, 0, BODY, 1), (2, 0, BODY, 1), (35, 5, BODY, 1), (9, 0, BODY, 1), (2, 2, BODY, 0), (3, 3, BODY, 0)),
    ((25, 0, BODY, 1),), ((4, 0, BODY, 1),), ((1, 0, BODY, 1),), ((4, 4, BODY, 0),), ((10, 0, BODY, 1), (12, 0, BODY, 1)),
)

Tree = bool | tuple[int, float, "Tree", "Tree"]


def fit_tree(rows: list[tuple[float, ...]], labels: list[bool], depth: int = 6) -> Tree:
    """A decision tree by Gini impurity: a label, or (column, limit, tree up to the limit, tree above it)."""
    share = sum(labels) / len(labels)
    if depth == 0 or share in (0, 1):
        return share >= 0.5

    def impurity(part: list[bool]) -> float:
        return 2 * sum(part) * (len(part) - sum(part)) / len(part)

    splits = []
    for column in range(len(rows[0])):
        values = sorted({row[column] for row in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            sides = [[label for row, label in zip(rows, labels) if (row[column] > limit) == above] for above in (False, True)]
            splits.append((sum(map(impurity, sides)), column, limit))
    if not splits:
        return share >= 0.5
    _, column, limit = min(splits)
    below, above = ([i for i, row in enumerate(rows) if (row[column] > limit) == side] for side in (False, True))
    return column, limit, *(fit_tree([rows[i] for i in side], [labels[i] for i in side], depth - 1) for side in (below, above))


def fit_to_pages(pages: tuple = LABELLED_PAGES) -> Tree:
    """The tree that tells the main blocks of labelled pages from the others.

    It also learns each page without a marked article as if all of it lay in one, where
    everything is main text.
    """
    rows, labels = [], []
    inside = [[(words, linked, INSIDE, 1) for words, linked, *_ in page] for page in pages if all(part == BODY for *_, part, _ in page)]
    for page in [*pages, *inside]:
        rows += describe([Block("", words, linked, part) for words, linked, part, _ in page])
        labels += [bool(main) for *_, main in page]
    return fit_tree(rows, labels)


def is_main(tree: Tree, row: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        column, limit, below, above = tree
        tree = above if row[column] > limit else below
    return tree


def main_text(html: str | None, tree: Tree) -> str:
    """The main blocks of a page, one a line; empty if it has none."""
    blocks = text_blocks(html or "")
    return "\n".join(block.text for block, row in zip(blocks, describe(blocks)) if is_main(tree, row))


def extract_main_text(pages: DataFrame, tree: Tree | None = None, *, html: str = "html", text: str = "text") -> DataFrame:
    """The pages with their main text in place of their html, empty for null or empty pages.

    A column that is already named ``text`` is replaced; all other columns stay.
    """
    tree = fit_to_pages() if tree is None else tree
    kept = [field for field in pages.schema if field.name not in (html, text)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py(), tree) for page in batch.column(html)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(field.name) for field in kept), texts], [*(field.name for field in kept), text])

    return pages.mapInArrow(extract, T.StructType([*kept, T.StructField(text, T.StringType())]))
