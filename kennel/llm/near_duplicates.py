"""Near-duplicate documents by SimHash fingerprints, compared as bit planes.

Fingerprints that differ in few bits agree in most of their eight bytes.  Each distinct
fingerprint is therefore sent to one group for every choice of bytes that may differ;
within a group only those bytes are compared, for all members at once: one big integer
holds one bit of every member, and carry-save counters add up the differences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.llm.components import connected_components
from kennel.session import checkpoint_dir

HASH_SEED = 42


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The 64-bit SimHash of a UTF-8 text's word shingles; 0 without words.

    A bit is set if more than half of the shingles' hashes, repeats included, have it set.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes)).view(np.uint64)[0])


def fingerprints(documents: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """(key, fingerprint) of each document; the fingerprint is a signed long."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(value.as_py(), shingle) for value in batch.column(1).cast(pa.binary())), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["key", "fingerprint"])

    schema = T.StructType([T.StructField("key", documents.schema[key].dataType), T.StructField("fingerprint", T.LongType())])
    return documents.select(F.col(key).alias("key"), text).mapInArrow(mark, schema)


def close_members(
    marks: list[int], bits: list[int], radius: int, alike: Callable[[int, int], bool] | None = None
) -> Iterator[tuple[int, int]]:
    """Pairs of positions within ``radius`` differing bits that connect the marks as all such pairs would.

    ``bits`` are the places where the marks may differ.  With ``alike``, only pairs of
    positions for which it holds count.
    """
    everyone = (1 << len(marks)) - 1
    planes = [sum(1 << i for i, mark in enumerate(marks) if mark >> bit & 1) for bit in bits]
    waiting = everyone
    while waiting:
        first = waiting.bit_length() - 1
        waiting ^= 1 << first
        reached = [first]
        while reached and waiting:
            member = reached.pop()
            at_least = [waiting] + [0] * (radius + 1)  # who differs in at least so many bits
            for bit, plane in zip(bits, planes):
                differing = plane ^ everyone if marks[member] >> bit & 1 else plane
                for count in range(radius, -1, -1):
                    at_least[count + 1] |= at_least[count] & differing
                if at_least[-1] == waiting:
                    break
            near = waiting & ~at_least[-1]
            while near:
                other = near.bit_length() - 1
                near ^= 1 << other
                if alike is None or alike(member, other):
                    waiting ^= 1 << other
                    reached.append(other)
                    yield member, other


def _linking(radius: int, alike: Callable[[str, str], bool] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for free, marks, nodes, contents in zip(*(column.to_pylist() for column in batch.columns)):
                bits = [bit for bit in range(64) if free >> bit & 1]
                check = alike and (lambda i, j: alike(contents[i], contents[j]))
                pairs += [(nodes[i], nodes[j]) for i, j in close_members(marks, bits, radius, check)]
            a, b = zip(*pairs) if pairs else ((), ())
            kind = batch.schema.field(2).type.value_type
            yield pa.RecordBatch.from_arrays([pa.array(a, kind), pa.array(b, kind)], ["a", "b"])

    return link


def _signed(value: int) -> int:
    return value - (value >> 63 << 64)


def close_links(
    marks: DataFrame, node: str, mark: str, *, radius: int, blocks: int = 8,
    content: str | None = None, alike: Callable[[str, str], bool] | None = None,
) -> DataFrame:
    """Links (a, b) between nodes that connect all nodes whose 64-bit marks differ in at most ``radius`` bits.

    The marks must be distinct but for chance.  Of their ``blocks`` equal parts, all but
    ``radius`` must agree for two marks to meet in a group, once for every choice of those
    parts: more parts give smaller groups but more of them.  With ``alike``, nodes link
    only if it also holds for their values in the column ``content``.
    """
    size = 64 // blocks
    free = [sum(((1 << size) - 1) << size * block for block in chosen) for chosen in combinations(range(blocks), radius)]
    kind = marks.schema[node].dataType
    groups = (
        marks.select(F.col(node).alias("node"), F.col(mark).alias("mark"), (F.col(content) if content else F.lit(None)).alias("content")).where(F.col("node").isNotNull())
        .withColumn("free", F.explode(F.array(*(F.lit(_signed(mask)).cast("long") for mask in free))))
        .groupBy("free", F.col("mark").bitwiseAND(F.bitwise_not("free")).alias("fixed"))
        .agg(F.collect_list("mark").alias("marks"), F.collect_list("node").alias("nodes"), (F.collect_list("content") if content else F.lit(None)).alias("contents"))
        .where(F.size("marks") > 1)
        .select("free", "marks", "nodes", F.col("contents").cast("array<string>"))
    )
    return groups.mapInArrow(_linking(radius, alike), T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))


def near_duplicates(
    documents: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """(key, fingerprint, component_id) of each document.

    Fingerprints link if at most ``radius`` bits differ; component_id is the smallest key
    that links reach, the document's own included.  Texts that are null or without words
    have the fingerprint 0 and link like others.  Rows of equal key are one document;
    other columns play no part.  A group of fingerprints holds at most 2 ** (8 * radius)
    members, however many documents there are.
    """
    checkpoint_dir(documents.sparkSession)
    marked = fingerprints(documents, key, text, shingle).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("key").alias("node"))
    links = close_links(distinct, "node", "fingerprint", radius=radius)
    components = connected_components(links, "a", "b")
    labels = distinct.join(components, distinct["node"] == components["node"], "left").select("fingerprint", F.coalesce("component", distinct["node"]).alias("component_id"))
    return marked.join(labels, "fingerprint").select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(documents: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """The documents with the smallest key of each near-duplicate group, all columns as they are."""
    groups = near_duplicates(documents, key=key, text=text, shingle=shingle, radius=radius)
    extra = groups.where(F.col(key) != F.col("component_id")).select(key)
    return documents.join(extra, key, "left_anti").select(documents.columns)
