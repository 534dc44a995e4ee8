"""Names the language of a text by how few phrases of known text it can be built from.

For each language a suffix automaton holds the commonest words of labelled texts, up to
the same number of characters.  Reading a word through it cuts the word into the longest
runs that the language's words contain.  The language in which a text needs the fewest
such phrases wins.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.llm.automaton import SuffixAutomaton

UNDETERMINED = "und"
# Lower-cases A-Z and turns ASCII characters other than letters into spaces.
LETTER_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
REMEMBERED_WORDS = 300_000


def letter_runs(text: bytes) -> list[str]:
    """The lower-cased runs of letters in a UTF-8 text."""
    return "".join(c if c.isalpha() else " " for c in text.decode().lower()).split()


class LanguageParser:
    """Counts the phrases of words in each known language."""

    def __init__(self, words: dict[str, list[str]]) -> None:
        """``words``: the reference words of each language."""
        self.languages = sorted(words)
        self.automata = [SuffixAutomaton(f" {word} " for word in words[language]).following for language in self.languages]
        self._known: dict[bytes, tuple[int, ...]] = {}

    def _phrases(self, following: list[dict[str, int]], run: str) -> int:
        phrases, options = 0, {}
        for symbol in f" {run} ":
            if symbol not in options:
                phrases += 1
                options = following[0]
            options = following[options[symbol]] if symbol in options else {}
        return phrases

    def phrases(self, word: bytes) -> tuple[int, ...]:
        """The word's letters, its runs of letters, then its phrases by language."""
        found = self._known.get(word)
        if found is None:
            if len(self._known) >= REMEMBERED_WORDS:
                self._known.clear()
            runs = letter_runs(word)
            found = self._known[word] = (sum(map(len, runs)), len(runs), *(sum(self._phrases(f, run) for run in runs) for f in self.automata))
        return found

    def identify(self, text: bytes | None) -> tuple[str, float, float]:
        """The language, the share of phrases it saves against the next best, and its breaks per letter."""
        letters, runs, totals = 0, 0, [0] * len(self.languages)
        for word, times in Counter(text.translate(LETTER_BYTES).split() if text else ()).items():
            own_letters, own_runs, *phrases = self.phrases(word)
            letters += own_letters * times
            runs += own_runs * times
            totals = [total + times * count for total, count in zip(totals, phrases)]
        if not letters or not totals:
            return UNDETERMINED, 0.0, 0.0
        best, *others = sorted(totals)
        return self.languages[totals.index(best)], 1 - best / others[0] if others else 1.0, (best - runs) / letters


def learn_languages(
    labelled: DataFrame, *, text: str = "text", language: str = "lang", texts: int = 300, characters: int = 40_000
) -> LanguageParser:
    """Fits a parser on about ``texts`` different texts of each language, picked by a hash of the text.

    From these it keeps each language's commonest words, ``characters`` long together,
    so that no language has more to quote from than another.  Rows without text or
    language are left out.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    counts = {row["language"]: row["count"] for row in labelled.groupBy("language").agg(F.approx_count_distinct("text").alias("count")).collect()}
    if not counts:
        return LanguageParser({})
    share = F.create_map(*(F.lit(x) for name, count in counts.items() for x in (name, texts / count)))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("language")] * (1 << 30)).distinct()
    seen: dict[str, Counter[str]] = defaultdict(Counter)
    for row in sample.toLocalIterator():
        seen[row["language"]].update(set(letter_runs(row["text"].encode())))
    words: dict[str, list[str]] = {}
    for name, counter in seen.items():
        room = characters
        words[name] = []
        for word, _ in sorted(counter.items(), key=lambda item: (-item[1], item[0])):
            room -= len(word)
            if room < 0:
                break
            words[name].append(word)
    return LanguageParser(words)


def identify_languages(documents: DataFrame, parser: LanguageParser, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, language, score, breaks) of each document row.

    ``score`` runs from 0 to 1: the share of phrases saved against the next best language.
    ``breaks`` is how many places per letter cut a word into phrases: 0 for known words,
    about 1 for a script that no known language has.  Equal counts go to the language that is first by name.  Null texts and
    texts without letters are ``und`` with score 0.  Other columns play no part.
    """
    shared = documents.sparkSession.sparkContext.broadcast(parser)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            found = [known.identify(value.as_py()) for value in batch.column(1).cast(pa.binary())]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*found), (pa.string(), pa.float64(), pa.float64()))] if found else [
                pa.array([], pa.string()), pa.array([], pa.float64()), pa.array([], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [key, "language", "score", "breaks"])

    schema = T.StructType([
        T.StructField(key, documents.schema[key].dataType), T.StructField("language", T.StringType()),
        T.StructField("score", T.DoubleType()), T.StructField("breaks", T.DoubleType()),
    ])
    return documents.select(F.col(key).alias("key"), text).mapInArrow(identify, schema)


def keep_known_languages(
    documents: DataFrame, parser: LanguageParser, *, text: str = "text", language: str = "lang", most_breaks: float = 0.8
) -> DataFrame:
    """The documents in a known language, with that language where they name none.

    Left out are null texts, texts without letters, and those that the best language has
    to break at more than ``most_breaks`` places per letter.
    """
    shared = documents.sparkSession.sparkContext.broadcast(parser)
    place = documents.columns.index(language)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.identify(value.as_py()) for value in batch.column(text).cast(pa.binary())]
            columns = batch.columns
            columns[place] = pc.coalesce(columns[place], pa.array([name for name, *_ in found], pa.string()))
            known = [name != UNDETERMINED and breaks <= most_breaks for name, _, breaks in found]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(pa.array(known, pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
