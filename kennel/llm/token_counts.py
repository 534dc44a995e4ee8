"""Counts the tokens of each section of a document that is encoded as a whole.

Encoding sections one by one gives other tokens than the model will see.  Here each
document is encoded once; its tokens' places in the text are then matched with the
sections' borders, and a token that crosses a border goes to one section by a rule.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How byte-level BPE vocabularies of this format split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = regex.compile(r"\s{100000}")
RULES = ("start", "end", "largest")


class TokenRanks:
    """The tokens of a byte-level BPE rank file; builds its encoder in each process that uses it."""

    def __init__(self, content: bytes, pattern: str = SPLIT_PATTERN) -> None:
        """``content``: lines of a base64 token and its rank."""
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        self.pattern = pattern
        self.sizes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self.sizes[list(self.ranks.values())] = list(map(len, self.ranks))
        self._encoding = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_encoding": None}

    def token_ends(self, text: str) -> np.ndarray:
        """The byte of the UTF-8 text at which each token ends."""
        if self._encoding is None:
            import tiktoken

            self._encoding = tiktoken.Encoding("ranks", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={})
        if not LONG_SPACE.search(text):
            return np.cumsum(self.sizes[self._encoding.encode_ordinary(text)])
        # The encoder's own splitter gives up on such runs; another splits the text alike.
        pieces = regex.findall(self.pattern, text)
        return np.cumsum(self.sizes[[token for piece in pieces for token in self._encoding._encode_single_piece(piece)]])


def load_token_ranks(path: str) -> TokenRanks:
    """Reads a rank file that the calling process can open."""
    with open(path, "rb") as file:
        return TokenRanks(file.read())


def tokens_by_section(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens belong to each section; both are given by their ascending ends in the same text.

    ``rule`` says where a token goes that crosses borders: to the section of its first
    byte (start), of its last byte (end), or that holds most of it, the first on a tie
    (largest).  An empty section gets none.
    """
    starts = np.concatenate([[0], token_ends])[:-1]
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends - 1, side="right")
    owner = {"start": first, "end": last}.get(rule)
    if owner is None:
        owner = first.copy()
        begins = np.concatenate([[0], section_ends[:-1]])
        for token in np.flatnonzero(first != last):
            sections = np.arange(first[token], last[token] + 1)
            inside = np.minimum(section_ends[sections], token_ends[token]) - np.maximum(begins[sections], starts[token])
            owner[token] = sections[inside.argmax()]
    return np.bincount(owner, minlength=len(section_ends))


def count_section_tokens(documents: DataFrame, sections: Column, ranks: TokenRanks, *, key: str = "doc_id", rule: str = "start") -> DataFrame:
    """(key, section, n_chars, n_tokens): a row for each section of each document row.

    ``sections`` is an array of strings which, joined, are the document: the lines of a
    text with their line ends (``text_lines``), or the fields of a record.  Sections are
    numbered from 0.  The counts of a document's sections add up to its tokens.  A null
    section counts as empty; a null or empty array gives no rows.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, numbers, chars, tokens = [], [], [], []
            for row, parts in enumerate(batch.column(1)):
                if parts := [part or "" for part in parts.as_py() or ()]:
                    ends = np.cumsum([len(part.encode()) for part in parts])
                    keys += [row] * len(parts)
                    numbers += range(len(parts))
                    chars += map(len, parts)
                    tokens += tokens_by_section(shared.value.token_ends("".join(parts)), ends, rule).tolist()
            columns = [batch.column(0).take(pa.array(keys, pa.int64())), pa.array(numbers, pa.int32()), pa.array(chars, pa.int64()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [key, "section", "n_chars", "n_tokens"])

    schema = T.StructType([
        T.StructField(key, documents.schema[key].dataType), T.StructField("section", T.IntegerType()),
        T.StructField("n_chars", T.LongType()), T.StructField("n_tokens", T.LongType()),
    ])
    return documents.select(F.col(key).alias("key"), sections.alias("sections")).mapInArrow(count, schema)


def text_lines(text: str) -> Column:
    """The lines of a text column, each with its line end, for ``count_section_tokens``."""
    return F.split(text, r"(?<=\n)(?!\z)")
