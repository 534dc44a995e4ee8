"""Finds and removes passages of test sets in training documents.

The words of the test items form a generalised suffix automaton.  Each document's
words run through it once; the automaton's state tells how many of the latest words
occur in some item without a break, and which items hold them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.llm.automaton import SuffixAutomaton
from kennel.session import checkpoint_dir

# Lower-cases A-Z and turns every other ASCII character that is not a letter or digit into a space.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

Span = tuple[int, int]


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split() if text else []


class PassageFinder:
    """Finds the windows of test items in documents.

    A window is ``width`` consecutive words of an item, or the whole of a shorter item.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], width: int) -> None:
        self.width = width
        self.automaton = SuffixAutomaton(words for _, words in items)
        self.shortest = min((min(width, len(words)) for _, words in items if words), default=width)
        # state -> window length -> items with a window of that length ending in that state
        self.windows: dict[int, dict[int, set[str | None]]] = defaultdict(lambda: defaultdict(set))
        following, length, shorter = self.automaton.following, self.automaton.length, self.automaton.shorter
        for item, words in items:
            own = min(width, len(words))
            state = 0
            for position, word in enumerate(words, 1):
                state = following[state][word]
                if position >= own:
                    holder = state
                    while length[shorter[holder]] >= own:
                        holder = shorter[holder]
                    self.windows[holder][own].add(item)
        self.windows = {state: dict(by_length) for state, by_length in self.windows.items()}
        self._known: dict[Span, tuple[int, frozenset[str | None]]] = {}

    def _ending(self, state: int, matched: int) -> tuple[int, frozenset[str | None]]:
        """The longest window that ends here, 0 if none, and the items of all that do."""
        key = (state, matched)
        if key not in self._known:
            longest, items = 0, set()
            while state > 0:
                for own, holders in self.windows.get(state, {}).items():
                    if own <= matched:
                        longest = max(longest, own)
                        items |= holders
                state = self.automaton.shorter[state]
            self._known[key] = (longest, frozenset(items))
        return self._known[key]

    def find(self, words: list[bytes]) -> tuple[list[Span], set[str | None]]:
        """The merged word spans [start, end) that windows cover, and the items they come from."""
        following, length, shorter = self.automaton.following, self.automaton.length, self.automaton.shorter
        spans: list[Span] = []
        items: set[str | None] = set()
        shortest, width = self.shortest, self.width
        state = matched = 0
        options = start = following[0]
        for end, word in enumerate(words, 1):
            if word in options:
                state = options[word]
                matched += 1
            else:
                while state and word not in options:
                    state = shorter[state]
                    options = following[state]
                if word not in start:
                    matched = 0
                    continue
                matched = length[state] + 1
                state = options[word]
            options = following[state]
            if matched >= shortest:
                longest, holders = self._ending(state, min(matched, width))
                if longest:
                    items |= holders
                    begin = end - longest
                    while spans and spans[-1][1] >= begin:
                        begin = min(begin, spans.pop()[0])
                    spans.append((begin, end))
        return spans, items


def _finders(items: DataFrame, item_id: str, text: str, width: int, max_words: int) -> Iterator[PassageFinder]:
    """One finder for each group of items of about ``max_words`` words, so that each fits into every task."""
    items = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("words")).where(F.col("words").isNotNull())
    letters = items.agg(F.sum(F.length("words"))).first()[0] or 0
    groups = 1 + letters // (6 * max_words)
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(groups)) == group).distinct().collect()
        yield PassageFinder([(row["item"], words_of(row["words"].encode())) for row in rows], width)


def _merged(spans: list[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _marking(finder: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds what one finder finds to the spans and items of each document."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder.value.find
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            counts, hits, all_spans, all_items = [], [], [], []
            known = zip(columns["spans"].to_pylist(), columns["items"].to_pylist())
            for text, (flat, items) in zip(columns["text"].cast(pa.binary()), known):
                words = words_of(text.as_py())
                spans, found = find(words)
                if flat:
                    spans = _merged([*zip(flat[::2], flat[1::2]), *spans])
                counts.append(len(words))
                hits.append(sum(end - start for start, end in spans))
                all_spans.append([bound for span in spans for bound in span])
                all_items.append(items + sorted(found - {None}))
            columns |= {"n_words": pa.array(counts, pa.int64()), "n_hit": pa.array(hits, pa.int64()),
                        "spans": pa.array(all_spans, pa.list_(pa.int32())), "items": pa.array(all_items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_pydict(columns)

    return mark


def contamination(
    documents: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text", width: int = 10, max_words: int = 200_000,
) -> DataFrame:
    """How much of each document comes from the test items, one row per document row.

    Columns: the key, n_words, n_hit (words inside a window of an item), n_items,
    items_sha256 (of the item ids, sorted as strings and joined by commas) and
    contaminated.  A null or empty text has no words; repeated documents each get
    their row; items without an id mark words but are not counted; other columns play
    no part.  Test sets of more than ``max_words`` words are searched for in groups,
    one pass over the documents each.
    """
    context = documents.sparkSession.sparkContext
    found = documents.select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        F.array().cast("array<int>").alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    for number, finder in enumerate(_finders(items, item_id, item_text, width, max_words)):
        if number:
            checkpoint_dir(documents.sparkSession)
            found = found.checkpoint()
        found = found.mapInArrow(_marking(context.broadcast(finder)), found.schema)
    names = F.array_sort(F.array_distinct("items"))
    return found.select(
        F.col("key").alias(key), "n_words", "n_hit", F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_spans(text: bytes, spans: list[Span]) -> bytes:
    """The text without the given words; a line break beside a passage stays."""
    places = [match.span() for match in re.finditer(rb"[^ ]+", text.translate(WORD_BYTES))]
    kept, reached = [], 0
    for start, end in spans:
        kept.append(text[reached : places[start][0]])
        reached = places[end][0] if end < len(places) else len(text)
        if b"\n" in text[places[end - 1][1] : reached]:
            kept.append(b"\n")
    return b"".join([*kept, text[reached:]])


def cut_passages(text: bytes, finder: PassageFinder, max_share: float) -> bytes | None:
    """The text without the words that windows cover, or None if they were over ``max_share`` of its words.

    Cutting may bring the two sides of a passage together as a new one, so the rest is
    searched again until nothing is found.
    """
    total = len(words_of(text))
    removed = 0
    while spans := finder.find(words_of(text))[0]:
        removed += sum(end - start for start, end in spans)
        if removed > max_share * total:
            return None
        text = without_spans(text, spans)
    return text


def _cut_in_groups(documents: DataFrame, finders: list[Broadcast], text: str, max_share: float) -> DataFrame:
    """``cut_passages`` with more items than one finder holds: all groups search a text before it is cut.

    Texts that were cut are searched once more by all groups, until none has a passage left.
    """
    fresh = [F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
             F.array().cast("array<int>").alias("spans"), F.array().cast("array<string>").alias("items")]
    rows = documents.select(
        F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("row"), F.col(text).alias("text"),
        F.lit(0).cast("long").alias("removed"), F.lit(None).cast("long").alias("total"), *fresh)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                without_spans(content.as_py(), [*zip(flat[::2], flat[1::2])])
                for content, flat in zip(batch.column("text").cast(pa.binary()), batch.column("spans").to_pylist())]
            columns = dict(zip(batch.schema.names, batch.columns)) | {"text": pa.array(texts, pa.binary()).cast(pa.string())}
            yield pa.RecordBatch.from_pydict(columns)

    clean = []
    while True:
        for finder in finders:
            rows = rows.mapInArrow(_marking(finder), rows.schema).checkpoint()
        clean.append(rows.where("n_hit = 0").select("row", "text"))
        total = F.coalesce("total", "n_words")
        rows = rows.where("n_hit > 0").withColumns({"removed": F.col("removed") + F.col("n_hit"), "total": total})
        rows = rows.where(F.col("removed") <= max_share * F.col("total"))
        rows = rows.mapInArrow(cut, rows.schema).select("row", "text", "removed", "total", *fresh).checkpoint()
        if rows.isEmpty():
            break
    whole = reduce(DataFrame.unionByName, clean)
    return whole.select(*[F.col("text").alias(name) if name == text else F.col("row")[name].alias(name) for name in documents.columns])


def decontaminate(
    documents: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    width: int = 10, max_share: float = 0.5, max_words: int = 200_000,
) -> DataFrame:
    """The documents with every window of a test item cut out of their text.

    Documents with more than ``max_share`` of their words in such windows are dropped.
    All columns stay as they are but for the text; null and empty texts are kept.  Test
    sets of more than ``max_words`` words are searched for in groups, with the same result.
    """
    context = documents.sparkSession.sparkContext
    finders = [context.broadcast(finder) for finder in _finders(items, item_id, item_text, width, max_words)]
    if len(finders) > 1:
        checkpoint_dir(documents.sparkSession)
        return _cut_in_groups(documents, finders, text, max_share)
    place = documents.columns.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = [value.as_py() for value in batch.column(place).cast(pa.binary())]
            new = [value and cut_passages(value, finders[0].value, max_share) for value in old]
            columns = batch.columns
            columns[place] = pa.array(new, pa.binary()).cast(pa.string())
            whole = pa.RecordBatch.from_arrays(columns, batch.schema.names)
            yield whole.filter(pa.array([after is not None or before is None for before, after in zip(old, new)], pa.bool_()))

    return documents.mapInArrow(cut, documents.schema)
