"""Scores texts for toxicity after undoing leetspeak, spacing and drawn-out letters.

A disguised word is read as a lattice: each character may stand for several letters or
for none.  A Viterbi search picks the reading that a language model of three letters,
counted over the whole corpus, finds likeliest.  The restored words are then scored by
how often labelled toxic texts hold words that begin like them.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LETTERS = " abcdefghijklmnopqrstuvwxyz"  # the symbols of the language model; the space is a word's border
# Letters that a character is used for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": LETTERS[1:], "#": LETTERS[1:],
}
# What a reading costs, as a negative natural logarithm.
SUBSTITUTED, MASKED, DROPPED, DRAWN, MARKED, SEPARATED = 1.0, 3.0, 9.0, 0.5, 0.5, 2.0
SPACED_OUT = re.compile(r"(?<![^\W_])[^\W_](?:[\s._*~-]{1,2}[^\W_]){2,}(?![^\W_])")
MASK_RUN = re.compile(r"[*#]{9,}")  # a line or a blank, not letters that could be told
PLAIN_START = re.compile("[a-z]*")  # letters that stand for themselves
DRAWN_OUT = re.compile(r"([a-z])\1\1+")
AROUND = "\"'.,;:?%&*#$!()[]{}<>|=-_~/\\+"  # marks beside a word that belong to no letter
PREFIXES = range(3, 9)
PRIOR_WEIGHT = 3
REMEMBERED_WORDS = 300_000


def fold(word: str) -> str:
    """The word in lower case without accents."""
    word = word.lower()
    return word if word.isascii() else "".join(c for c in unicodedata.normalize("NFKD", word) if not unicodedata.combining(c))


# The language model's symbol of each Latin character; other characters count as borders.
SYMBOLS = np.array([max(0, LETTERS.find(fold(chr(code))[:1] or " ")) for code in range(0x250)] + [0], np.int64)


def count_letter_triples(documents: DataFrame, text: str = "text") -> np.ndarray:
    """How often each three symbols follow one another in the texts of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(LETTERS) ** 3, np.int64)
        for batch in batches:
            for value in batch.column(0):
                if content := value.as_py():
                    symbols = SYMBOLS[np.minimum(np.frombuffer(f" {content} ".encode("utf-32-le"), np.uint32), 0x250)]
                    symbols = symbols[np.concatenate([[True], (symbols[1:] > 0) | (symbols[:-1] > 0)])]
                    total += np.bincount((symbols[:-2] * 27 + symbols[1:-1]) * 27 + symbols[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["triple", "times"])

    counts = np.zeros(len(LETTERS) ** 3)
    for row in documents.select(text).mapInArrow(count, "triple long, times long").groupBy("triple").agg(F.sum("times").alias("times")).collect():
        counts[row["triple"]] = row["times"]
    return counts.reshape(27, 27, 27)


class Deobfuscator:
    """Restores disguised words with a language model of letter triples."""

    def __init__(self, triples: np.ndarray) -> None:
        """``triples[a, b, c]``: how often symbol c follows a and b."""
        pairs = triples.sum(axis=0) + 0.1
        backed_off = pairs / pairs.sum(axis=1, keepdims=True)
        smoothed = triples + 20 * backed_off
        self.costs = -np.log(smoothed / smoothed.sum(axis=2, keepdims=True))
        self.ending = self.costs[:, :, 0].copy()
        self.ending[:, 0] = 0
        self.costs[:, 0, 0] = np.inf  # a space after a space is no further symbol
        self._known: dict[str, str] = {}
        self._readings: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}, "_readings": {}}

    @staticmethod
    def readings(character: str) -> list[tuple[str, float]]:
        """What a character may stand for, and at what cost; the empty string stands for nothing.

        A capital is a drawn-out letter, which may be meant twice or once.
        """
        if character.lower() in LETTERS[1:]:
            return [(character.lower(), 0.0), *([("", DRAWN)] if character.isupper() else [])]
        letters = STANDS_FOR.get(character, "")
        cost = MASKED if len(letters) > 2 else SUBSTITUTED
        return [*((letter, cost) for letter in letters), *([("", DROPPED), (" ", DROPPED)] if character.isalnum() else [("", MARKED), (" ", SEPARATED)])]

    def _options(self, character: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The symbols a character may add, the cost of each after every two symbols, and of adding none after each last one."""
        if character not in self._readings:
            costs = dict(self.readings(character))
            unread = np.full(len(LETTERS), costs.pop("", np.inf))
            unread[0] = min(unread[0], costs.get(" ", np.inf))
            symbols = np.array([LETTERS.index(c) for c in costs], np.intp)
            self._readings[character] = symbols, self.costs[:, :, symbols] + np.array([*costs.values()]), unread
        return self._readings[character]

    def decode(self, disguised: str) -> str:
        """The likeliest reading of a folded string, as words with single spaces between.

        ``totals[a, b]`` is the cost of the best reading so far that ends in the symbols a and b.
        """
        written = DRAWN_OUT.sub(lambda run: run[1] + run[1].upper(), MASK_RUN.sub(" ", disguised))
        plain = PLAIN_START.match(written)[0]
        totals = np.full((len(LETTERS), len(LETTERS)), np.inf)
        totals[tuple(LETTERS.index(c) for c in f"  {plain}"[-2:])] = 0
        steps = []
        for character in written[len(plain) :]:
            symbols, costs, unread = options = self._options(character)
            steps.append((totals, options))
            after = totals + unread
            if len(symbols):
                after[:, symbols] = np.minimum(after[:, symbols], (totals[:, :, None] + costs).min(axis=0))
            totals = after
        first, second = divmod(int((totals + self.ending).argmin()), len(LETTERS))
        letters = []
        for before, (symbols, costs, unread) in reversed(steps):
            for way in np.flatnonzero(symbols == second):
                ways = before[:, first] + costs[:, first, way]
                if ways.min() < before[first, second] + unread[second]:
                    letters.append(LETTERS[second])
                    first, second = int(ways.argmin()), first
        return " ".join((plain + "".join(reversed(letters))).split())

    def restore(self, word: str) -> str:
        """The folded word without marks around it, read as a lattice if it looks disguised."""
        word = fold(word).lstrip(AROUND.replace("$", "")).rstrip("".join(mark for mark in AROUND if mark not in STANDS_FOR))
        if word.isalpha() and not (DRAWN_OUT.search(word) and word.isascii()) or not any(c.isalpha() for c in word):
            return word
        if word not in self._known:
            if len(self._known) >= REMEMBERED_WORDS:
                self._known.clear()
            self._known[word] = self.decode(word)
        return self._known[word]


class ToxicityModel:
    """Scores words by the labelled texts that hold words with the same beginnings."""

    def __init__(self, deobfuscator: Deobfuscator, prior: float, beginnings: dict[str, tuple[int, int]]) -> None:
        """``beginnings``: in how many toxic texts, and in how many texts, a word begins so."""
        self.deobfuscator, self.prior, self.beginnings = deobfuscator, prior, beginnings
        self._known: dict[str, float] = {}

    def _word_score(self, word: str) -> float:
        """The highest share of toxic texts over the word's readings, each beginning refining the shorter one.

        The texts that hold the longer beginning count there only.
        """
        highest = 0.0
        for read in self.deobfuscator.restore(word).split():
            share, known = self.prior, [self.beginnings[start] for start in beginnings_of(read) if start in self.beginnings]
            for (toxic, total), (longer_toxic, longer_total) in zip(known, [*known[1:], (0, 0)]):
                share = (toxic - longer_toxic + PRIOR_WEIGHT * share) / (total - longer_total + PRIOR_WEIGHT)
            highest = max(highest, share)
        return highest

    def score(self, text: str | None) -> float:
        """From 0 to 1: that of the most telling word; the share of toxic texts if there is no word."""
        highest = 0.0
        for word in disguised_words(text):
            share = self._known.get(word)
            if share is None:
                if len(self._known) >= REMEMBERED_WORDS:
                    self._known.clear()
                share = self._known[word] = self._word_score(word)
            highest = max(highest, share)
        return highest or self.prior


def beginnings_of(word: str) -> list[str]:
    """The word's first letters, ever more of them; a whole short word ends in a space."""
    return [f"{word} "[:length] for length in PREFIXES if length <= len(word) + 1]


def disguised_words(text: str | None) -> set[str]:
    """The distinct words of a text as written; letters with marks or spaces between each two are one word."""
    if not text:
        return set()
    return {*text.split(), *(match[0] for match in SPACED_OUT.finditer(text))}


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the smallest hash of three words in a row, which near copies mostly share."""
    for batch in batches:
        texts = [text.encode().split() for text in batch.column("text").to_pylist()]
        marks = [min(map(xxhash.xxh32_intdigest, map(b" ".join, zip(words, words[1:] or [b""], words[2:] or [b""]))), default=-1) for words in texts]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(marks, pa.int64())], [*batch.schema.names, "mark"])


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic",
    texts: int = 20_000, least_texts: int = 5,
) -> ToxicityModel:
    """Fits a model: the letters of all documents, and the words of about ``texts`` labelled ones.

    The labelled documents are picked by a hash of their key.  Of those that share their
    smallest hash of three words, as near copies do, one teaches; otherwise every rare
    word of a much copied text would seem telling.  Beginnings of words that
    fewer than ``least_texts`` of them have are left out.  Rows without a key, text or
    label teach nothing.
    """
    deobfuscator = Deobfuscator(count_letter_triples(documents, text))
    labels = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
    share = texts / max(1, labels.count())
    picked = labels.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share * (1 << 30)).dropDuplicates(["key"])
    taught = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(picked), "key").dropna()
    marked = taught.mapInArrow(_marked, T.StructType([*taught.schema.fields, T.StructField("mark", T.LongType())]))
    taught = marked.groupBy("mark").agg(F.min_by("text", "key").alias("text"), F.min_by("label", "key").alias("label")).select("text", "label")
    shared = documents.sparkSession.sparkContext.broadcast(deobfuscator)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, total = Counter(), Counter()
        for batch in batches:
            for content, mark in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                read = {word for written in disguised_words(content) for word in shared.value.restore(written).split()}
                found = {"", *(start for word in read for start in beginnings_of(word))}
                total.update(found)
                if mark:
                    toxic.update(found)
        starts = list(total)
        yield pa.RecordBatch.from_pydict({
            "start": pa.array(starts, pa.string()), "toxic": pa.array([toxic[s] for s in starts], pa.int64()), "total": pa.array([total[s] for s in starts], pa.int64())})

    counts = taught.mapInArrow(count, "start string, toxic long, total long").groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    beginnings = {row["start"]: (row["toxic"], row["total"]) for row in counts.where((F.col("total") >= least_texts) | (F.col("start") == "")).toLocalIterator()}
    toxic, total = beginnings.pop("", (0, 0))
    return ToxicityModel(deobfuscator, (toxic + 0.5) / (total + 1), beginnings)


def score_toxicity(documents: DataFrame, model: ToxicityModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) of each document row; null and empty texts get the share of toxic texts. Other columns play no part."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(value.as_py()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [key, "score"])

    schema = T.StructType([T.StructField(key, documents.schema[key].dataType), T.StructField("score", T.DoubleType())])
    return documents.select(F.col(key).alias("key"), text).mapInArrow(score, schema)
