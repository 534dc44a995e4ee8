"""Mines fixed phrases: words that stand together more often than their parts explain.

Phrases are counted once and the counts kept as two sorted streams, one in the order of
the phrases' first words and one in that of their last words.  In such an order a phrase
directly follows the phrases it begins with, so one walk over a stream, holding only the
phrases that are open at the moment, meets the counts of all parts and extensions.  The
streams are cut into ranges anywhere, so a very common first word fills many tasks.

Counting would shuffle every rare phrase.  A first pass therefore finds which words and
pairs of words can be frequent at all, by the sums of their hashes, and a second one which
runs of three words can, among those made of such pairs.  A hash shared by chance only lets
some rare phrases through, which their exact counts then remove.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.session import checkpoint_dir

BORDERS = re.compile(rb"[.,;:!?\n-\r]+")
BORDER = b"."  # stands for a border between pieces; no word contains it
CHUNK = 16 << 20  # bytes of text that are counted together
SLOTS = 26  # the screen has 2 ** SLOTS bits, 8 MB, whatever the size of the corpus
COUNTED = 40  # leading bits of a hash that are shuffled: few enough to pack well, and rare pairs of words that share them seldom add up to a frequent one
MOST = (1 << 63 - COUNTED) - 1  # a count that is shuffled with them in one number
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first ^ (first >> np.uint64(29))) * MIX + second
    return (mixed ^ (mixed >> np.uint64(32))) * MIX


class Words:
    """The words of some texts, as numbers into their vocabulary."""

    def __init__(self, group: str, texts: list[bytes]):
        found = BORDERS.sub(b" . ", b" . ".join(texts).lower()).split()
        coded = pa.array(found, pa.binary()).dictionary_encode()
        self.group = group
        self.vocabulary: list[bytes] = coded.dictionary.to_pylist()
        self.ids = coded.indices.to_numpy().astype(np.int64)
        self.is_word = np.array([word != BORDER for word in self.vocabulary], bool)[self.ids]
        seed = xxhash.xxh64_intdigest(group)
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in self.vocabulary), np.uint64, len(self.vocabulary))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The places where two words follow each other within a piece, and hashes of these pairs."""
        places = np.flatnonzero(self.is_word[:-1] & self.is_word[1:])
        return places, _mixed(self.hashes[self.ids[places]], self.hashes[self.ids[places + 1]])

    def triples(self, screen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for three words of which both pairs pass ``screen``."""
        places, hashes = self.pairs()
        passing = _passes(screen, hashes)
        linked = np.zeros(len(self.ids) + 1, bool)
        linked[places[passing]] = True
        passing &= linked[places + 1]
        places = places[passing]
        return places, _mixed(hashes[passing], self.hashes[self.ids[places + 2]])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """Reads (group, text) rows as chunks of whole texts of one group each."""
    waiting: dict[str, tuple[list[bytes], int]] = {}
    for batch in batches:
        for group, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            texts, size = waiting.get(group, ([], 0))
            texts.append(text.as_py())
            waiting[group] = texts, size + len(texts[-1])
            if sum(size for _, size in waiting.values()) > CHUNK:
                largest = max(waiting, key=lambda name: waiting[name][1])
                yield Words(largest, waiting.pop(largest)[0])
    for group, (texts, _) in waiting.items():
        yield Words(group, texts)


def _packed(hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """The leading bits of each hash with its count above them.  Hashes in order take less room in a shuffle."""
    leading = (hashes >> np.uint64(64 - COUNTED)).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(counts, MOST) << COUNTED | leading)], ["counted"])


def _hash_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _chunks(batches):
        yield _packed(words.hashes, np.bincount(words.ids, minlength=len(words.vocabulary)))
        yield _packed(*np.unique(words.pairs()[1], return_counts=True))


def _triple_counts(screen: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _chunks(batches):
            yield _packed(*np.unique(words.triples(screen.value)[1], return_counts=True))

    return count


def _screen(texts: DataFrame, hash_counts: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], least: int) -> Broadcast:
    """A bit for every slot of hashes, set if something hashed into it may occur ``least`` times.

    Each chunk of text has summed its own counts, so nothing is summed again before the shuffle.
    """
    leading = F.col("counted").bitwiseAND(F.lit((1 << COUNTED) - 1))
    spread = texts.mapInArrow(hash_counts, "counted long").repartition(leading)
    counted = spread.select(leading.alias("hash"), F.shiftright("counted", COUNTED).alias("n")).groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min(least, MOST))
    slot = f"shiftright(hash, {COUNTED - SLOTS})"
    bits = counted.groupBy(F.expr(f"shiftright({slot}, 6)").alias("place")).agg(F.bit_or(F.expr(f"shiftleft(1L, int({slot} & 63))")).alias("bits"))
    screen = np.zeros(1 << SLOTS - 6, np.int64)
    found = bits.toArrow()
    screen[found["place"].to_numpy()] = found["bits"].to_numpy()
    return texts.sparkSession.sparkContext.broadcast(screen.view(np.uint64))


def _passes(screen: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes >> np.uint64(64 - SLOTS)
    return (screen[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def _count_phrases(words: Words, screen: np.ndarray, of_triples: np.ndarray, longest: int) -> Iterator[tuple[list[list[bytes]], np.ndarray]]:
    """(phrases, counts) for each length from 0, without those that the screens rule out."""
    yield [[]], np.array([words.is_word.sum()])
    often = np.bincount(words.ids, minlength=len(words.vocabulary))
    often[[word == BORDER for word in words.vocabulary]] = 0
    known = np.flatnonzero(_passes(screen, words.hashes) & (often > 0))
    yield [[words.vocabulary[i]] for i in known], often[known]
    places, hashes = words.pairs()
    starts = places[_passes(screen, hashes)]
    places, hashes = words.triples(screen)
    linked = np.zeros(len(words.ids) + longest, bool)
    linked[places[_passes(of_triples, hashes)]] = True
    begun = words.ids  # the number of the phrase that begins at each place
    for length in range(2, longest + 1):
        if length > 2:
            starts = starts[linked[starts + length - 3]]
        _, first, codes, counts = np.unique(
            begun[starts] << 32 | words.ids[starts + length - 1], return_index=True, return_inverse=True, return_counts=True
        )
        begun = np.zeros(len(words.ids), np.int64)
        begun[starts] = codes
        spelled = words.ids[starts[first][:, None] + np.arange(length)]
        yield [[words.vocabulary[i] for i in row] for row in spelled.tolist()], counts


def phrase_counts(texts: DataFrame, least: int, longest: int) -> DataFrame:
    """(group, words, n) of all phrases of up to ``longest`` words that occur ``least`` times.

    ``texts`` has the columns group and text.  The phrase without words counts all words.
    """
    screen = _screen(texts, _hash_counts, least)
    of_triples = _screen(texts, _triple_counts(screen), least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _chunks(batches):
            for phrases, counts in _count_phrases(words, screen.value, of_triples.value, longest):
                columns = [pa.array([words.group] * len(phrases), pa.string()), pa.array(phrases, pa.list_(pa.binary())), pa.array(counts.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["group", "words", "n"])

    counted = texts.mapInArrow(count, "group string, words array<binary>, n long")
    return counted.groupBy("group", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def with_beginnings(counts: DataFrame) -> DataFrame:
    """Adds ``shorter``: the counts of the first 0, 1, ... words of each phrase, without its own.

    ``counts`` holds (group, words, n), and for each phrase also all that it begins with.
    """
    ordered = counts.repartitionByRange("group", "words").sortWithinPartitions("group", "words").checkpoint()
    heads = ordered.groupBy(F.spark_partition_id()).agg(F.min(F.struct("group", "words")).alias("head")).select("head.*")
    opening = heads.select("group", F.explode(F.expr("transform(sequence(0, size(words)), i -> slice(words, 1, i))")).alias("words")).distinct()
    open_before = {(row["group"], *map(bytes, row["words"])): row["n"] for row in ordered.join(F.broadcast(opening), ["group", "words"]).collect()}

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path: list = []  # the group and words of the last phrase
        above: list[int] = []  # the counts of its beginnings and its own
        for batch in batches:
            shorter = []
            for group, words, n in zip(*(column.to_pylist() for column in batch.columns)):
                phrase = [group, *words]
                same = 0
                while same < min(len(path), len(phrase) - 1) and path[same] == phrase[same]:
                    same += 1
                above = above[:same] + [open_before[tuple(phrase[:size])] for size in range(same + 1, len(phrase))]
                shorter.append(above)
                path, above = phrase, [*above, n]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shorter, pa.list_(pa.int64()))], [*batch.schema.names, "shorter"])

    schema = T.StructType([*ordered.schema.fields, T.StructField("shorter", T.ArrayType(T.LongType()))])
    return ordered.mapInArrow(walk, schema)


def mine_phrases(
    documents: DataFrame, *, text: str = "text", group: str = "lang", unknown: str = "und",
    least: int = 30, longest: int = 4, covered: int = 80, best: int = 2000,
) -> DataFrame:
    """(group, rank, phrase, a, l, r, n, score): the ``best`` phrases of each group.

    A phrase has 2 to ``longest`` words without punctuation or a line break between them and
    occurs ``a`` times, at least ``least``.  Of its cuts into a first part, which occurs ``l``
    times, and a rest, which occurs ``r`` times, the one with the lowest score counts: two
    million times a, over l + r, rounded down.  ``n`` is the number of words in the group.  A
    phrase is left out if a longer one contains it in ``covered`` percent of its occurrences.
    Ties go to the more frequent phrase, then to the one first in byte order.

    Letters A to Z count as small ones.  A null text is empty, and a null group is ``unknown``.
    Repeated rows count each time; other columns play no part.
    """
    checkpoint_dir(documents.sparkSession)
    texts = documents.where(F.col(text).isNotNull()).select(F.coalesce(group, F.lit(unknown)).alias("group"), F.col(text).alias("text"))
    counts = phrase_counts(texts, least, longest).checkpoint()
    forward = with_beginnings(counts)
    backward = with_beginnings(counts.withColumn("words", F.reverse("words"))).select("group", F.reverse("words").alias("words"), F.col("shorter").alias("endings"))
    both = forward.where(F.size("words") > 1).hint("merge").join(backward, ["group", "words"]).checkpoint()

    # What contains a phrase with more words contains it with one more, at least as often.
    mostly = lambda part: (F.size("words") > 2) & (F.col("n") * 100 >= F.element_at(part, -1) * covered)
    inside = both.where(mostly("shorter")).select("group", F.expr("slice(words, 1, size(words) - 1)").alias("words")).unionByName(
        both.where(mostly("endings")).select("group", F.expr("slice(words, 2, size(words) - 1)").alias("words"))
    )
    cuts = F.expr(
        """array_min(transform(sequence(1, size(words) - 1), k -> struct(
            (cast(n as decimal(20, 0)) * 2000000) div (cast(shorter[k] as decimal(20, 0)) + endings[size(words) - k]) as score,
            k, shorter[k] as l, endings[size(words) - k] as r)))"""
    )
    phrase = F.array_join(F.transform("words", lambda word: word.cast("string")), " ")
    scored = both.join(inside.distinct(), ["group", "words"], "left_anti").withColumn("cut", cuts).select(
        F.col("group").alias(group), phrase.alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", F.col("shorter")[0].alias("n"), "cut.score"
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    parts = scored.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy(group, "share").orderBy(*order)))
    ranked = parts.where(F.col("rank") <= best).withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("rank") <= best).select(group, F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
