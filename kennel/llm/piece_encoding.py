"""Encodes text into the pieces of a SentencePiece model and back.

The distinct words of a batch are sorted by length, and all words of one length move
through a Viterbi search together.  Prefix hashes give the hash of every substring,
which is looked up among the sorted hashes of the pieces; the best way to reach each
place is a maximum over one array, and its piece is kept to walk back.

In a unigram model a way's worth is the sum of its pieces' scores.  In a BPE model a way
is open only while each two neighbouring pieces are what the merges make of their joined
text; exactly one way to each place then stays open, the one that the merges take.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
LIKELY_MASK = np.uint64((1 << 20) - 1)
UNKNOWN, NOTHING = -1, -2
CHARACTERS_TOGETHER = 100_000
PAIR_BITS = 20


class PieceModel:
    """The pieces of a SentencePiece model file, for encoding and decoding."""

    def __init__(self, serialized: bytes) -> None:
        """``serialized``: the content of a .model file.

        Raises ValueError for models that change or lose characters, or whose pieces run
        across words or lines.
        """
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(serialized)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        rules, trainer = model.normalizer_spec, model.trainer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces or trainer.model_type not in (1, 2):
            raise ValueError("only unigram and BPE models that keep characters and spaces as they are can be used")
        self.merges = trainer.model_type == 2
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        normal = [(number, piece.piece, piece.score) for number, piece in enumerate(model.pieces) if piece.type == kinds.NORMAL]
        if any(len(WORD.findall(piece)) != 1 for _, piece, _ in normal):
            raise ValueError("a piece runs across words or lines")
        self.pieces = {number: piece for number, piece, _ in normal}
        self.scores = {piece: score for _, piece, score in normal}
        self.unknown_score = min(self.scores.values(), default=0.0) - 10
        self.bytes = {int(piece.piece[1:-1], 16): number for number, piece in enumerate(model.pieces) if piece.type == kinds.BYTE}
        if len(self.bytes) < 256:
            raise ValueError("the model has no pieces for bytes, so that unknown characters would be lost")
        texts = [
            bytes([int(piece.piece[1:-1], 16)]) if piece.type == kinds.BYTE
            else " ⁇ ".encode() if piece.type == kinds.UNKNOWN
            else b"" if piece.type == kinds.CONTROL
            else piece.piece.replace(SPACE, " ").encode()
            for piece in model.pieces
        ]
        self.texts = pa.array(texts, pa.large_binary())
        self.longest = max(map(len, self.scores), default=1)
        keys = np.array([self._prefix_hashes(_codes([piece]))[-1, 0] for _, piece, _ in normal], np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.likely = np.zeros(int(LIKELY_MASK) + 1, bool)  # whether a piece's hash ends like this; spares most look-ups
        self.likely[keys & LIKELY_MASK] = True
        self.key_pieces = np.array([number for number, *_ in normal], np.int32)[order]
        self.key_scores = np.array([score for *_, score in normal], np.float32)[order]
        if (self.keys[1:] == self.keys[:-1]).any():
            raise ValueError("two pieces have the same hash")
        self._known_edges: dict[int, tuple[list[tuple[str, float]], list[tuple[str, float]]]] = {}
        self._pairs = np.full(1 << PAIR_BITS, -1, np.int64)  # pairs of pieces met before, each in the slot of its hash
        self._pair_stands = np.zeros(1 << PAIR_BITS, bool)

    @staticmethod
    def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
        """The hashes of the first 0, 1, 2, ... characters of each word."""
        hashes = np.zeros((len(codes) + 1, codes.shape[1]), np.uint64)
        for place, characters in enumerate(codes):
            hashes[place + 1] = hashes[place] * HASH_BASE + characters
        return hashes

    def _edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """What stands at the left and at the right edge of a piece while the merges build it, each with when it came.

        The best-scored neighbours join first, the left ones on a tie; a better score
        counts as an earlier time.
        """
        parts = list(piece)
        left, right = [(parts[0], -np.inf)], [(parts[-1], -np.inf)]
        while len(parts) > 1:
            joins = [(-self.scores[a + b], place) for place, (a, b) in enumerate(pairwise(parts)) if a + b in self.scores]
            if not joins:
                break
            time, place = min(joins)
            parts[place : place + 2] = [parts[place] + parts[place + 1]]
            if place == 0:
                left.append((parts[0], time))
            if place == len(parts) - 1:
                right.append((parts[-1], time))
        return left, right

    def _stands(self, first: int, second: int) -> bool:
        """Whether the merges leave the border between two pieces in place."""
        for piece in (first, second):
            if piece not in self._known_edges:
                self._known_edges[piece] = self._edges(self.pieces[piece])
        left, right = self._known_edges[first][1], self._known_edges[second][0]
        i = j = 0
        while True:
            across = -self.scores.get(left[i][0] + right[j][0], -np.inf)
            left_changes = left[i + 1][1] if i + 1 < len(left) else np.inf
            right_changes = right[j + 1][1] if j + 1 < len(right) else np.inf
            if across < left_changes and across <= right_changes:
                return False
            if left_changes == right_changes == np.inf:
                return True
            if left_changes <= right_changes:
                i += 1
            else:
                j += 1

    def _standing(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_stands`` for arrays of pieces."""
        pairs = left.astype(np.int64) << 32 | right
        slots = self._slots(pairs)
        stands, new = self._pair_stands[slots], self._pairs[slots] != pairs
        if new.any():
            met, places = np.unique(pairs[new], return_inverse=True)
            answers = np.array([self._stands(pair >> 32, pair & 0xFFFFFFFF) for pair in met.tolist()])
            stands[new] = answers[places]
            # Of several pairs with one slot, the first is remembered.
            slots, first = np.unique(self._slots(met), return_index=True)
            self._pairs[slots], self._pair_stands[slots] = met[first], answers[first]
        return stands

    @staticmethod
    def _slots(pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * HASH_BASE >> np.uint64(64 - PAIR_BITS)).view(np.int64)

    def _search(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of words of equal length, one word after another, and how many each has.

        Arrays run over the places in the words first, then over the words.
        """
        codes = _codes(words)
        size, count = codes.shape
        reach = min(self.longest, size)
        hashes = self._prefix_hashes(codes)
        pieces = np.full((size + 1, reach, count), UNKNOWN, np.int32)  # by end, length - 1 and word
        worth = np.full((size + 1, reach, count), -np.inf, np.float32)
        worth[:, 0] = self.unknown_score
        power = np.ones(1, np.uint64)
        for length in range(1, reach + 1):
            power = power * HASH_BASE
            keys = hashes[length:] - hashes[:-length] * power
            place, word = np.nonzero(self.likely[keys & LIKELY_MASK])
            keys = keys[place, word]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[at] == keys
            place, word, at = place[known] + length, word[known], at[known]
            pieces[place, length - 1, word] = self.key_pieces[at]
            worth[place, length - 1, word] = self.key_scores[at]
        best = np.full((size + 1, count), -np.inf)
        best[0] = 0
        last = np.full((size + 1, count), UNKNOWN, np.int32)
        steps = np.zeros((size + 1, count), np.int32)
        every = np.arange(count)
        for end in range(1, size + 1):
            near = min(reach, end)
            ways = best[end - near : end][::-1] + worth[end, :near]
            if self.merges:
                ways = np.where(ways > -np.inf, 0, ways)
                unsure = (ways == 0) & (last[end - near : end][::-1] != UNKNOWN) & (pieces[end, :near] != UNKNOWN)
                way, word = np.nonzero(unsure & (np.count_nonzero(ways == 0, axis=0) > 1))
                ways[way, word] = np.where(self._standing(last[end - 1 - way, word], pieces[end, way, word]), 0, -np.inf)
            chosen = ways.argmax(axis=0)
            best[end] = ways[chosen, every]
            last[end] = pieces[end, chosen, every]
            steps[end] = chosen + 1
        return self._walked_back(codes, last, steps)

    def _walked_back(self, codes: np.ndarray, last: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follows the kept steps from the end of each word; spells characters without a piece in bytes."""
        size, count = codes.shape
        place, every = np.full(count, size), np.arange(count)
        found, places = [], []
        while place.any():
            found.append(np.where(place > 0, last[place, every], NOTHING))
            place = place - steps[place, every]
            places.append(place)
        found, places = np.array(found[::-1]).T, np.array(places[::-1]).T
        there = found != NOTHING
        sizes, flat = there.sum(axis=1), found[there]
        unknown = np.flatnonzero(flat == UNKNOWN)
        if len(unknown):
            word = np.nonzero(there)[0][unknown]
            spelled = [[self.bytes[byte] for byte in chr(code).encode()] for code in codes[places[there][unknown], word].tolist()]
            np.add.at(sizes, word, [len(more) - 1 for more in spelled])
            pieces = np.split(flat, unknown)
            flat = np.concatenate([pieces[0], *(part for more, rest in zip(spelled, pieces[1:]) for part in (more, rest[1:]))])
        return flat.astype(np.int32), sizes

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray | None]:
        """The piece numbers of each text; None for None."""
        numbers: dict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        occurring = [
            None if text is None else np.fromiter(map(numbers.__getitem__, WORD.findall((text and self.prefix + text).replace(" ", SPACE))), np.int64)
            for text in texts
        ]
        by_length: dict[int, list[str]] = defaultdict(list)
        for word in numbers:
            by_length[len(word)].append(word)
        flat, sizes, order = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], []
        for length, words in by_length.items():
            together = max(1, CHARACTERS_TOGETHER // length)
            for first in range(0, len(words), together):
                part = words[first : first + together]
                order += map(numbers.__getitem__, part)
                for found, kept in zip(self._search(part), (flat, sizes)):
                    kept.append(found)
        flat, sizes, place = np.concatenate(flat), np.concatenate(sizes), np.argsort(order)
        starts = (np.cumsum(sizes) - sizes)[place] if len(place) else sizes
        sizes = sizes[place] if len(place) else sizes
        return [None if words is None else flat[_ranges(starts[words], sizes[words])] for words in occurring]

    def decode(self, pieces: pa.Array) -> pa.Array:
        """The texts of lists of piece numbers; bytes that are no UTF-8 become replacement characters."""
        parts = self.texts.take(pieces.flatten())
        counts = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False)
        # The pieces' bytes already stand one after another; a text ends where its last piece does.
        ends = np.frombuffer(parts.buffers()[1], np.int64)[np.append(0, np.cumsum(counts, dtype=np.int64))]
        joined = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(ends), parts.buffers()[2]])
        joined = pc.if_else(pieces.is_valid(), joined, None)
        try:
            texts = joined.cast(pa.large_string())
        except pa.ArrowInvalid:
            texts = pa.array([text if text is None else text.decode(errors="replace") for text in joined.to_pylist()], pa.large_string())
        if self.prefix:
            texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
        return texts.cast(pa.string())


def _codes(words: list[str]) -> np.ndarray:
    """The code points of words of equal length, a column for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).T.astype(np.uint64, order="C")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each range, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def load_piece_model(path: str) -> PieceModel:
    """Reads a .model file that the calling process can open."""
    with open(path, "rb") as file:
        return PieceModel(file.read())


PIECES = T.ArrayType(T.IntegerType()), pa.list_(pa.int32())
TEXT = T.StringType(), pa.string()


def _mapped(frame: DataFrame, *added: tuple[str, str, tuple[T.DataType, pa.DataType], Callable[[pa.Array], object]]) -> DataFrame:
    """The frame with further columns, each given as (source, name, type, function), made a few rows at a time.

    A column of the same name is replaced; a source may be a column added before it.
    """
    names = [name for _, name, _, _ in added]
    schema = T.StructType([*(field for field in frame.schema if field.name not in names), *(T.StructField(name, kind) for _, name, (kind, _), _ in added)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 2000):
                batch = whole.slice(first, 2000)
                columns = dict(zip(batch.schema.names, batch.columns))
                for source, name, (_, arrow), function in added:
                    columns[name] = pa.array(function(columns[source]), arrow)
                yield pa.RecordBatch.from_pydict({name: columns[name] for name in schema.names})

    return frame.mapInArrow(add, schema)


def encode_documents(
    documents: DataFrame, model: PieceModel, *, text: str = "text", pieces: str = "pieces", decoded: str | None = None
) -> DataFrame:
    """The documents with the piece numbers of their text in a further column, or in place of one of that name.

    A null text has null pieces, an empty one none.  A column named by ``decoded`` gets the
    text that the pieces decode to, in the same pass, to check what was encoded.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    added = [(text, pieces, PIECES, lambda column: shared.value.encode(column.to_pylist()))]
    if decoded:
        added.append((pieces, decoded, TEXT, lambda column: shared.value.decode(column)))
    return _mapped(documents, *added)


def decode_documents(documents: DataFrame, model: PieceModel, *, pieces: str = "pieces", text: str = "decoded") -> DataFrame:
    """The documents with the text of their piece numbers in a further column, or in place of one of that name."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return _mapped(documents, (pieces, text, TEXT, lambda column: shared.value.decode(column)))
