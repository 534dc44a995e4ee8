"""Removes lines that repeat, word for word or nearly, anywhere in a corpus.

Lines are compared without case and marks.  Equal lines share a
hash; nearly equal ones share some of the runs of words that have the smallest hashes,
and count as the same line if few edits of letters turn one into the other.

Only hashes are shuffled to find lines that may be similar.  The words of these lines, and of
few others, are then read from the texts again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain
from os.path import commonprefix
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.llm.components import connected_components
from kennel.session import checkpoint_dir, scratch_path

# Lower-cases A-Z and turns ASCII marks into spaces.
LINE_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
KEYS = 8  # shared runs of words by which a line is looked up
FAR = 24  # bits in which the sketches of similar lines may differ
COMMON = 0.33  # share of distinct words that similar lines have in common at least
SHORT = 10  # words up to which a line is looked up by pairs of words
MIX, SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)
GROUP, GROUP_LETTERS = 1000, 4_000_000  # lines, and their letters, in a slice of a group
LETTERS = 24  # bits for the letters of a line, below the leading bits of a key; a key shared by chance only costs a comparison
PAIRS = 1 << 20  # pairs of lines whose sketches are compared at once, about
SEEN = 1 << 20  # lines that a task remembers so as not to report them again
RUN, COLUMNS = 3, 512  # letters of a run, and counts of runs that are kept for a line
EDITS = 16, 64, 1000  # edits up to which pairs of lines are compared together; where more are allowed, a pair is compared on its own
CELLS = 1 << 14  # cells of edit tables that are filled at once, few enough for a processor's cache
COMPARED = 1 << 14  # pairs of lines whose runs of letters are compared together
SLOTS = 27  # the screen for lines whose words are wanted has 2 ** SLOTS bits, 16 MB


def normalised_lines(text: bytes | None) -> list[list[bytes]]:
    """The words of each line of a UTF-8 text."""
    return [line.split() for line in text.translate(LINE_BYTES[:10] + b"\n" + LINE_BYTES[11:]).split(b"\n")] if text else []


def _keys(lines: list[list[bytes]], sizes: np.ndarray, hashes: np.ndarray) -> list[list[int]]:
    """For each line the hashes of parts of it, of which a similar line most likely has one too.

    These are runs of three words; in short lines, where an edit breaks most runs, pairs
    of words with at most one between them; and halves of lines of one or two words.
    """
    padded = np.concatenate([hashes, np.zeros(2, np.uint64)])
    mixed = padded * MIX
    runs = ((mixed[:-2] ^ padded[1:-1]) * MIX ^ padded[2:]) * MIX
    beside, across = (mixed[:-2] ^ padded[1:-1]) * MIX, (mixed[:-2] ^ padded[2:]) * MIX
    for found in (runs, beside, across):
        found ^= found >> SHIFT
    runs, beside, across = (found.view(np.int64) for found in (runs, beside, across))
    keys = []
    for words, size, end in zip(lines, sizes.tolist(), np.cumsum(sizes).tolist()):
        start, chosen = end - size, set()
        if size < 3:
            line = b" ".join(words)
            halves = {len(line) // 2, (len(line) - 1) // 2} - {0}
            parts = [part for half in halves for part in (b"<" + line[:half], line[-half:] + b">")]
            chosen.update(np.array([xxhash.xxh64_intdigest(part) for part in parts], np.uint64).view(np.int64).tolist())
        elif size <= SHORT + 2:
            chosen.update(sorted(beside[start : end - 1].tolist() + across[start : end - 2].tolist())[: 2 * KEYS])
        if size > SHORT:
            own = runs[start : end - 2]
            chosen.update((np.partition(own, KEYS)[:KEYS] if len(own) > KEYS else own).tolist())
        keys.append(list(chosen))
    return keys


def _sketches(sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The 64-bit SimHash of each line, from its number of words and their hashes; no line may be empty."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    counts = np.add.reduceat(bits, np.cumsum(sizes) - sizes, axis=0, dtype=np.int32)
    return np.packbits(2 * counts > sizes[:, None], axis=1).view(np.int64).ravel()


def _new_lines(texts: pa.Array, seen: set[int]) -> Iterator[tuple[int, list[bytes], bytes]]:
    """(hash, words, line) of the lines with words that are not in ``seen``, which then holds them."""
    for text in texts.cast(pa.binary()):
        for words in normalised_lines(text.as_py()):
            if words:
                line = b" ".join(words)
                name = xxhash.xxh64_intdigest(line)
                if name not in seen:
                    if len(seen) >= SEEN:
                        seen.clear()
                    seen.add(name)
                    yield name, words, line


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (text): a row for each key of each line, with the line's letters in the key's last bits, its hash and its sketch."""
    seen: set[int] = set()
    for batch in batches:
        for first in range(0, len(batch), 256):
            found = list(_new_lines(batch.column(0).slice(first, 256), seen))
            if found:
                names, lines, whole = zip(*found)
                sizes = np.fromiter(map(len, lines), np.int64, len(lines))
                of_words = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(lines)), np.uint64, int(sizes.sum()))
                keys = _keys(lines, sizes, of_words)
                each = np.fromiter(map(len, keys), np.int64, len(keys))
                letters = np.fromiter((min(len(line.decode()), (1 << LETTERS) - 1) for line in whole), np.int64, len(whole))
                keyed = np.fromiter(chain.from_iterable(keys), np.int64, int(each.sum())) >> LETTERS << LETTERS | np.repeat(letters, each)
                columns = [keyed, np.repeat(np.array(names, np.uint64).view(np.int64), each), np.repeat(_sketches(sizes, of_words), each)]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["keyed", "line", "sketch"])


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (document, text): a row for each line with words, with its document, place and hash."""
    for batch in batches:
        rows, places, names = [], [], []
        for row, text in enumerate(batch.column(1).cast(pa.binary())):
            for place, words in enumerate(normalised_lines(text.as_py())):
                if words:
                    rows.append(row)
                    places.append(place)
                    names.append(xxhash.xxh64_intdigest(b" ".join(words)))
        columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(places, pa.int32()), pa.array(np.array(names, np.uint64).view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["document", "place", "line"])


def edits(left: str, right: str, most: int | None = None) -> int:
    """The Levenshtein distance, with a column of the table in the bits of two numbers.

    Ends early with some number above ``most`` once the distance must exceed it: a further
    symbol lowers it by one at best.  ``more`` and ``less`` hold where a value is one above or below the value before it in
    its column (Myers' bit-parallel algorithm), so a column costs a few operations.
    """
    if not left:
        return len(right)
    places: dict[str, int] = defaultdict(int)
    for place, symbol in enumerate(left):
        places[symbol] |= 1 << place
    everywhere, last = (1 << len(left)) - 1, 1 << len(left) - 1
    more, less, distance = everywhere, 0, len(left)
    most = len(left) + len(right) if most is None else most
    reachable = most + len(right)
    for symbol in right:
        equal = places.get(symbol, 0)
        level = ((equal & more) + more ^ more) | equal
        rising, falling = less | everywhere & ~(level | more), more & level
        distance += bool(rising & last) - bool(falling & last)
        reachable -= 1
        if distance > reachable:
            return distance - reachable + most
        rising, falling = rising << 1 | 1, falling << 1
        more, less = everywhere & (falling | ~(equal | less | rising)), everywhere & rising & (equal | less)
    return distance


def similar(left: str, right: str, similarity: float) -> bool:
    """Whether one minus the edits over the longer length is at least ``similarity``."""
    allowed = int((1 - similarity) * max(len(left), len(right)) + 1e-9)
    # Each symbol that the other side lacks takes an edit.
    if abs(len(left) - len(right)) > allowed or max(len({*left} - {*right}), len({*right} - {*left})) > allowed:
        return False
    start = len(commonprefix((left, right)))
    left, right = left[start:][::-1], right[start:][::-1]
    end = len(commonprefix((left, right)))
    return max(len(left), len(right)) - end <= allowed or edits(left[end:], right[end:], allowed) <= allowed


def _screen(lines: DataFrame) -> Broadcast:
    """A bit for every slot of hashes, set if a hash in the column line falls into it."""
    slot = F.shiftrightunsigned("line", 64 - SLOTS)
    bits = lines.select(slot.alias("slot")).groupBy(F.expr("shiftright(slot, 6)").alias("place")).agg(F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")).toArrow()
    screen = np.zeros(1 << SLOTS - 6, np.int64)
    screen[bits["place"].to_numpy()] = bits["bits"].to_numpy()
    return lines.sparkSession.sparkContext.broadcast(screen.view(np.uint64))


def _worded(screen: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From (text): (line, words) of the lines that pass the screen."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = list(_new_lines(batch.column(0), seen))
            names = np.fromiter((name for name, _, _ in found), np.uint64, len(found))
            slots = names >> np.uint64(64 - SLOTS)
            wanted = np.flatnonzero(screen.value[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1))
            yield pa.RecordBatch.from_arrays([pa.array(names[wanted].view(np.int64)), pa.array([found[i][2].decode() for i in wanted], pa.string())], ["line", "words"])

    return find


def _letter_runs(lines: list[str]) -> np.ndarray:
    """How often each run of RUN letters stands in each line; runs are hashed into few columns."""
    letters = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    mixed, count = np.zeros(len(letters), np.uint64), len(letters) - RUN + 1
    for place in range(RUN):
        mixed[:count] = (mixed[:count] ^ letters[place : place + count]) * MIX
    within = np.arange(len(letters)) + RUN <= np.repeat(np.cumsum(sizes), sizes)
    cells = np.repeat(np.arange(len(lines)) * COLUMNS, sizes) + (mixed >> np.uint64(40)).astype(np.int64) % COLUMNS
    found = np.bincount(cells[within], minlength=len(lines) * COLUMNS)
    return np.minimum(found, np.iinfo(np.int16).max).astype(np.int16).reshape(-1, COLUMNS)


def _near_pairs(ends: np.ndarray, sketches: np.ndarray, letters: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of positions in the same group with close sketches and lengths; ``ends`` has the end of each position's group."""
    places = np.arange(len(ends))
    after = ends - places - 1
    total = np.cumsum(after)
    left, right, first = [places[:0]], [places[:0]], 0
    while first < len(ends):
        before = total[first] - after[first]
        last = max(first + 1, int(np.searchsorted(total, before + PAIRS, "right")))
        a = np.repeat(places[first:last], after[first:last])
        b = a + 1 + np.arange(len(a)) - np.repeat(total[first:last] - after[first:last] - before, after[first:last])
        near = np.bitwise_count(sketches[a] ^ sketches[b]) <= FAR
        a, b = a[near], b[near]
        fits = np.minimum(letters[a], letters[b]) >= similarity * np.maximum(letters[a], letters[b]) - 1e-6
        left.append(a[fits])
        right.append(b[fits])
        first = last
    return np.concatenate(left), np.concatenate(right)


def _connected(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest label that each position reaches over the links between a and b."""
    before = None
    while before is None or (label != before).any():
        before = label.copy()
        lowest = np.minimum(label[a], label[b])
        np.minimum.at(label, a, lowest)
        np.minimum.at(label, b, lowest)
        label = label[label]
    return label


def _near_sets(ends: np.ndarray, lines: np.ndarray, sketches: np.ndarray, letters: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """(positions, names) of the lines that near pairs connect within their groups.

    Lines connected with each other share a name, which depends on these lines only: many
    keys bring the same lines together, but these need comparing once.
    """
    a, b = _near_pairs(ends, sketches, letters, similarity)
    label = _connected(np.arange(len(ends)), a, b)
    members = np.unique(np.concatenate([a, b]))
    names = np.zeros(len(ends), np.uint64)
    mixed = lines[members].view(np.uint64) * MIX
    np.add.at(names, label[members], (mixed ^ mixed >> SHIFT) * MIX)
    return members, names[label[members]].view(np.int64)


def _near_batch(large: bool, group: np.ndarray, line: np.ndarray, sketch: np.ndarray, letters: np.ndarray) -> pa.RecordBatch:
    columns = [np.full(len(line), large), group, line, sketch, letters.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["large", "key", "line", "sketch", "letters"])


def _near(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From rows of ``_keyed`` in order, with all rows of a key: the sets of lines that may be similar.

    The lines of a key that has too many for one task are passed on as they are, marked as large.
    """

    def split(rows: np.ndarray, spilt: int | None) -> Iterator[pa.RecordBatch]:
        new = np.ones(rows.shape[1], bool)
        new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        keyed, line, sketch = rows[:, new]
        keys, letters = keyed >> LETTERS, keyed & (1 << LETTERS) - 1
        starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        sizes = np.diff(starts, append=len(keys))
        large = (sizes > GROUP) | (sizes > 1) & (np.add.reduceat(letters, starts) > GROUP_LETTERS)
        if spilt is not None:
            large |= keys[starts] == spilt
        chosen = np.repeat(large, sizes)
        if chosen.any():
            yield _near_batch(True, keys[chosen], line[chosen], sketch[chosen], letters[chosen])
        chosen = np.repeat(~large & (sizes > 1), sizes)
        if chosen.any():
            kept = sizes[~large & (sizes > 1)]
            line, sketch, letters = line[chosen], sketch[chosen], letters[chosen]
            members, names = _near_sets(np.repeat(np.cumsum(kept), kept), line, sketch.view(np.uint64), letters, similarity)
            yield _near_batch(False, names, line[members], sketch[members], letters[members])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, spilt = np.zeros((3, 0), np.int64), None  # rows of the last key, and a key of which rows have been passed on
        for batch in batches:
            rows = np.concatenate([waiting, np.stack([column.to_numpy() for column in batch.columns])], axis=1)
            if rows.shape[1]:
                last = rows[0, -1] >> LETTERS
                cut = int(np.searchsorted(rows[0], last << LETTERS))
                if cut:
                    yield from split(rows[:, :cut], spilt)
                waiting = rows[:, cut:]
                if waiting.shape[1] > 2 * GROUP or last == spilt:
                    spilt = last
                    yield from split(waiting, spilt)
                    waiting = waiting[:, :0]
        if waiting.shape[1]:
            yield from split(waiting, spilt)

    return find


def _near_in_groups(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The same from (key, [(line, sketch, letters)])."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(1):
                line, sketch, letters = (column.to_numpy() for column in members.values.flatten())
                chosen, names = _near_sets(np.full(len(line), len(line)), line, sketch.view(np.uint64), letters, similarity)
                yield _near_batch(False, names, line[chosen], sketch[chosen], letters[chosen])

    return find


def _laid_out(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, rows: int, first: int, step: int) -> np.ndarray:
    """A column for each line, with its letters from row ``first`` on, upwards or downwards, and zeros elsewhere."""
    laid = np.zeros((rows, len(sizes)), letters.dtype)
    column = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(column)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    laid[first + step * place, column] = letters[np.repeat(starts, sizes) + place]
    return laid


def _few_edits(letters: np.ndarray, short: tuple[np.ndarray, np.ndarray], long: tuple[np.ndarray, np.ndarray], allowed: np.ndarray) -> np.ndarray:
    """For pairs of lines, given as (starts, sizes) in ``letters``, whether at most ``allowed`` edits part them.

    The tables of all pairs are filled together, by diagonals from one side to the other, and only as
    far from the main diagonal as the allowed edits reach.  Lines are filled up with the
    same symbol on both sides, which changes no distance.
    """
    gaps = long[1] - short[1]
    size, aside = int(short[1].max()), (allowed - gaps) // 2
    lowest = -2 * ((int(aside.max()) + 1) // 2)
    cells, last = (int((gaps + aside).max()) - lowest) // 2 + 1, 2 * size + int(gaps.max())
    deepest = (last - lowest) // 2
    left = _laid_out(letters, *short, deepest + cells + 1, deepest - 1, -1)
    right = _laid_out(letters, *long, deepest + cells + int(gaps.max()) + 1 - lowest, 1 - lowest // 2, 1)
    even, odd = np.full((2, cells + 1, len(gaps)), 1 << 14, np.int16)
    even[-lowest // 2] = 0
    few, pairs = np.zeros(len(gaps), bool), np.arange(len(gaps))
    for step in range(1, last + 1):
        own, other = (odd[1:], even) if step & 1 else (even[:-1], odd)
        diagonal = lowest + (step & 1)
        i, j = (step - diagonal) // 2, (step + diagonal) // 2
        aslant = np.minimum(other[:-1], other[1:])
        aslant += 1
        own += left[deepest - i : deepest - i + cells] != right[j - lowest // 2 : j - lowest // 2 + cells]
        np.minimum(own, aslant, out=own)
        if step >= 2 * size:
            ended = np.flatnonzero(gaps == step - 2 * size)
            few[pairs[ended]] = own[(step - 2 * size - diagonal) // 2, ended] <= allowed[ended]
        elif step % 32 == 0:
            open_ = np.minimum(even.min(axis=0), odd.min(axis=0)) <= allowed
            if 4 * np.count_nonzero(open_) < 3 * len(open_):
                left, right, even, odd = (table[:, open_] for table in (left, right, even, odd))
                gaps, allowed, pairs = gaps[open_], allowed[open_], pairs[open_]
                if not len(pairs):
                    break
    return few


def _same_letters(left: np.ndarray, right: np.ndarray) -> int:
    """How many letters two lines of the same length have in common before the first that differs."""
    differs = left != right
    place = int(differs.argmax()) if len(differs) else 0
    return place if len(differs) and differs[place] else len(differs)


def similar_pairs(words: list[str], a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """``similar`` for many pairs of positions in ``words`` at once."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters, starts = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.cumsum(sizes) - sizes
    if len(letters) and letters.max() < 1 << 16:
        letters = letters.astype(np.uint16)
    a, b = np.where(sizes[a] <= sizes[b], a, b), np.where(sizes[a] <= sizes[b], b, a)
    allowed = ((1 - similarity) * sizes[b] + 1e-9).astype(np.int64)
    found = np.zeros(len(a), bool)
    left, right, short, long = starts[a], starts[b], sizes[a], sizes[b]
    waiting = np.flatnonzero(long - short <= allowed)
    # What both lines begin or end with needs no edits.
    for pair in waiting.tolist():
        own, other = letters[left[pair] : left[pair] + short[pair]], letters[right[pair] : right[pair] + long[pair]]
        start = _same_letters(own, other[: len(own)])
        end = _same_letters(own[start:][::-1], other[::-1][: len(own) - start])
        left[pair], right[pair], short[pair], long[pair] = left[pair] + start, right[pair] + start, short[pair] - start - end, long[pair] - start - end
    found[waiting] = long[waiting] <= allowed[waiting]
    # Most similar lines are found with few edits, for which less of a table is filled.
    for most in EDITS:
        waiting = waiting[~found[waiting]]
        now = waiting[long[waiting] - short[waiting] <= most]
        now = now[np.argsort(long[now], kind="stable")]
        first = 0
        while first < len(now):
            reach = min(most, int(allowed[now[first]])) // 2 + 1
            some = now[first : first + max(1, CELLS // reach)]
            found[some] = _few_edits(letters, (left[some], short[some]), (right[some], long[some]), np.minimum(allowed[some], most))
            first += len(some)
        waiting = waiting[allowed[waiting] > most]
    for pair in waiting[~found[waiting]]:
        found[pair] = similar(words[a[pair]], words[b[pair]], similarity)
    return found


def links_within(ends: np.ndarray, sketches: np.ndarray, words: list[str], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in the same group of lines that are alike, and connect the lines as all such pairs would.

    Each line is compared with the one of closest sketch first, then with ever more of the others,
    but never with lines that it is connected with by then.  One edit changes at most RUN runs of letters on either side, so lines with
    more runs apart need no closer look; nor do lines with few words in common, as nearly all lines
    have them that edits of letters find similar.
    """
    letters, runs, distinct = np.fromiter(map(len, words), np.int64, len(words)), _letter_runs(words), [{*own.split()} for own in words]
    a, b = _near_pairs(ends, sketches, letters, similarity)
    order = np.lexsort([np.bitwise_count(sketches[a] ^ sketches[b]), b])
    a, b = a[order], b[order]
    label, left, right, most = np.arange(len(words)), [a[:0]], [b[:0]], 1

    def in_common(i: int, j: int) -> bool:
        own, other = distinct[i], distinct[j]
        return len(own) <= 2 or len(other) <= 2 or len(own & other) >= COMMON * max(len(own), len(other))

    while len(a):
        rank = np.arange(len(b)) - np.searchsorted(b, b)
        now = np.flatnonzero(rank < most)
        for first in range(0, len(now), COMPARED):
            i, j = a[now[first : first + COMPARED]], b[now[first : first + COMPARED]]
            allowed = (1 - similarity) * np.maximum(letters[i], letters[j]) + 1e-6
            near = np.abs(runs[i] - runs[j]).sum(axis=1, dtype=np.int32) <= 2 * RUN * allowed
            i, j = i[near], j[near]
            near = np.fromiter(map(in_common, i.tolist(), j.tolist()), bool, len(i))
            i, j = i[near], j[near]
            near = similar_pairs(words, i, j, similarity)
            left.append(i[near])
            right.append(j[near])
        label = _connected(label, np.concatenate(left), np.concatenate(right))
        apart = (rank >= most) & (label[a] != label[b])
        a, b, most = a[apart], b[apart], 2 * most
    return np.concatenate(left), np.concatenate(right)


def _alike(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From (key, [(line, sketch, letters, words)]): links (a, b) between lines that few edits of letters part."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            members = batch.column(1).flatten()
            line, sketch, letters, words = (members.field(name) for name in ("line", "sketch", "letters", "words"))
            line, sketch, ends = line.to_numpy(), sketch.to_numpy().view(np.uint64), np.cumsum(sizes)
            room = np.cumsum(letters.to_numpy().astype(np.int64) + COLUMNS)[ends - 1]
            group = 0
            while group < len(ends):
                start, before = (ends[group - 1], room[group - 1]) if group else (0, 0)
                last = max(group + 1, int(np.searchsorted(room, before + GROUP_LETTERS, "right")))
                some = slice(start, ends[last - 1])
                a, b = links_within(np.repeat(ends[group:last] - start, sizes[group:last]), sketch[some], words[some].to_pylist(), similarity)
                yield pa.RecordBatch.from_arrays([pa.array(line[some][a]), pa.array(line[some][b])], ["a", "b"])
                group = last

    return find


def _dealt(members: DataFrame) -> DataFrame:
    """The lines that share a key with others, dealt into groups (key, low, high) of bounded size.

    The lines of a large group are dealt into slices, and each two slices make a group, so
    that every two lines still meet.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("n"), F.sum("letters").alias("n_letters")).where("n > 1")
    slices = F.ceil(F.greatest(F.col("n") / GROUP, F.least("n", F.col("n_letters") / GROUP_LETTERS))).cast("int")
    dealt = members.join(sizes.select("key", slices.alias("slices")), "key").withColumn("own", F.pmod(F.xxhash64("line"), "slices").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    return dealt.select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), *(c for c in members.columns if c != "key"))


def _groups(dealt: DataFrame, *columns: str) -> DataFrame:
    """(key, members) of each group of more than one line."""
    return dealt.groupBy("key", "low", "high").agg(F.collect_list(F.struct(*columns)).alias("members")).where(F.size("members") > 1).select("key", "members")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes the lines whose places the last column lists out of the text in the first."""
    for batch in batches:
        texts = []
        for text, places in zip(batch.column(0).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
            if places:
                gone = set(places)
                text = "\n".join(line for place, line in enumerate(text.split("\n")) if place not in gone)
            texts.append(text)
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), *batch.columns[1:-1]], batch.schema.names[:-1])


def _same_lines(texts: DataFrame, similarity: float) -> DataFrame:
    """(node, component) of the lines that few edits connect with others.

    Lines with close sketches under the same key form sets.  Only lines of such sets have
    their words fetched; within a set, every close pair that is not yet connected is compared
    by edits.
    """
    near = "large boolean, key long, line long, sketch long, letters int"
    keyed = texts.mapInArrow(_keyed, "keyed long, line long, sketch long").repartition(F.shiftright("keyed", LETTERS)).sortWithinPartitions("keyed", "line")
    found = keyed.mapInArrow(_near(similarity), near).distinct().checkpoint()
    dealt = _dealt(found.where("large").drop("large"))
    sets = found.where("not large").unionByName(_groups(dealt, "line", "sketch", "letters").mapInArrow(_near_in_groups(similarity), near)).drop("large").distinct().checkpoint()
    words = texts.mapInArrow(_worded(_screen(sets)), "line long, words string").dropDuplicates(["line"])
    members = sets.join(words, "line").groupBy("key").agg(F.collect_list(F.struct("line", "sketch", "letters", "words")).alias("members"))
    same = connected_components(members.mapInArrow(_alike(similarity), "a long, b long"), "a", "b")
    return same.unionByName(same.select(F.col("component").alias("node"), "component")).distinct()


def repeated_lines(documents: DataFrame, *, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """(key, places, n_lines): the places, from 0, of each document's lines that stand elsewhere already.

    Of all lines that are equal or connected by edit similarity (one minus the edits of
    letters over the letters of the longer line), the one in the document
    with the smallest key stays, the first there on a tie.  n_lines counts the lines with
    words; lines without words are never repeated.  Documents without words have no row.
    """
    checkpoint_dir(documents.sparkSession)
    documents = documents.select(F.col(key).alias("document"), F.col(text).alias("text")).where(F.col("document").isNotNull())
    path = scratch_path(documents.sparkSession, f"lines-{uuid4()}")
    documents.mapInArrow(_placed, T.StructType([documents.schema["document"], T.StructField("place", T.IntegerType()), T.StructField("line", T.LongType())])).write.parquet(path)
    lines = documents.sparkSession.read.parquet(path)
    distinct = lines.groupBy("line").agg(F.min(F.struct("document", "place")).alias("first"), F.count("*").alias("n"))
    same = _same_lines(documents.select("text"), similarity)
    labelled = distinct.join(same, distinct["line"] == same["node"], "left").where("n > 1 or component is not null").select("line", "first", F.coalesce("component", "line").alias("component")).checkpoint()
    kept = labelled.groupBy("component").agg(F.min("first").alias("kept"))
    known = labelled.join(kept, "component").select("line", "kept")
    repeated = F.when(F.struct("document", "place") != F.col("kept"), F.col("place"))
    return lines.join(known, "line", "left").groupBy("document").agg(F.collect_list(repeated).alias("places"), F.count("*").alias("n_lines")).withColumnRenamed("document", key)


def without_repeated_lines(documents: DataFrame, *, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """The documents without their repeated lines; those that consist of such lines only are left out.

    All other columns stay as they are, and so do null texts and texts without words.
    Rows with the same key but other texts are documents of their own; those with the same
    text are one document, and all stay or go.
    """
    row = F.when(F.col(key).isNotNull(), F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")))
    rows = documents.select(row.alias("__row"), text)
    repeated = repeated_lines(rows, key="__row", text=text, similarity=similarity).where(F.size("places") > 0)
    others = [column for column in documents.columns if column != text]
    marks = repeated.select(F.col("__row").alias("__key"), F.when(F.size("places") < F.col("n_lines"), F.col("places")).alias("__places"), F.lit(True).alias("__marked"))
    joined = documents.join(marks, row == F.col("__key"), "left").where("__marked is null or __places is not null")
    schema = T.StructType([documents.schema[text], *(documents.schema[column] for column in others)])
    return joined.select(text, *others, "__places").mapInArrow(_without, schema).select(documents.columns)
