"""Near-duplicate documents by b-bit MinHash: candidates from bands, links from whole texts.

Each document is a set of word shingles.  Of the smallest hashes under many permutations
only the low bits are kept, packed into a few longs: differing minima are counted with bit
operations, and the count is corrected for minima whose low bits agree by chance.
Documents with a band of equal minima are candidates; a link needs the whole sets.

A large group of near copies would have far too many pairs.  So all candidates that bands
connect form a group and are first compared with one of them, the hub; that usually joins
most of the group.  Only documents that are then still apart are compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.llm.components import connected_components
from kennel.session import checkpoint_dir, scratch_path

MINIMA = 128
ROWS = 4  # minima in a band; of documents that are 0.8 similar, one pair in 20 million shares no band
LOW_BITS = 4
CELL = 8 << 20  # bytes of text on each side of a cell
FACTORS = np.random.default_rng(7).integers(0, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes | None, size: int) -> set[bytes]:
    """The distinct runs of ``size`` words of a UTF-8 text; all words as one run if there are fewer."""
    words = text.lower().split() if text else []
    if len(words) < size:
        return {b" ".join(words)} if words else set()
    return set(map(b" ".join, zip(*(words[i:] for i in range(size)))))


def _minima(hashes: np.ndarray) -> np.ndarray:
    smallest = np.full(MINIMA, -1, np.int64).view(np.uint64)
    for start in range(0, len(hashes), 4096):
        smallest = np.minimum(smallest, (hashes[start : start + 4096, None] * FACTORS).min(axis=0))
    return smallest


def sketch(runs: set[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """A digest of the whole set, a hash for each band, and the planes of the minima's low bits."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs), np.uint64, len(runs))
    hashes.sort()
    smallest = _minima(hashes)
    bands = np.arange(MINIMA // ROWS, dtype=np.uint64)
    for column in smallest.reshape(-1, ROWS).T:
        bands = (bands ^ column ^ (bands >> np.uint64(31))) * MIX
    mixed = smallest ^ (smallest >> np.uint64(32))
    bits = (mixed >> np.arange(LOW_BITS, dtype=np.uint64)[:, None] & np.uint64(1)).astype(np.uint8)
    return xxhash.xxh3_128_digest(hashes.tobytes()), bands.view(np.int64), np.packbits(bits, axis=1).view(np.int64).ravel()


def estimated_similarity(a: Column, b: Column) -> Column:
    """The similarity of two sets by the planes of their minima's low bits."""
    longs = MINIMA // 64
    differing = F.lit(0)
    for place in range(longs):
        planes = [a[plane * longs + place].bitwiseXOR(b[plane * longs + place]) for plane in range(LOW_BITS)]
        either = planes[0]
        for plane in planes[1:]:
            either = either.bitwiseOR(plane)
        differing = differing + F.bit_count(either)
    return 1 - differing / (MINIMA * (1 - 2**-LOW_BITS))


def _least_estimate(similarity: float) -> float:
    """An estimate that hardly any pair of this similarity falls below: five standard deviations less."""
    chance = 1 - 2**-LOW_BITS
    differing = (1 - similarity) * chance
    return similarity - 5 * sqrt(differing * (1 - differing) / MINIMA) / chance


def _sketches(documents: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """(key, version, n, set, bands, planes) per row; version tells texts of equal key apart."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(2).cast(pa.binary()):
                runs = shingles(value.as_py(), size)
                rows.append((len(runs), *sketch(runs)) if runs else (0, None, None, None))
            n, digests, bands, planes = zip(*rows) if rows else ((), (), (), ())
            columns = [pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(planes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], schema.names)

    longs = T.ArrayType(T.LongType())
    kinds = {"key": documents.schema[key].dataType, "version": T.LongType(), "n": T.LongType(), "set": T.BinaryType(), "bands": longs, "planes": longs}
    schema = T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])
    keyed = documents.where(F.col(key).isNotNull())
    return keyed.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), F.col(text).alias("text")).mapInArrow(mark, schema)


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose whole texts are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, hub = None, set()
        for batch in batches:
            keep = []
            for b, one, other in zip(batch.column(1).to_pylist(), batch.column(2).cast(pa.binary()), batch.column(3).cast(pa.binary())):
                if b != last:
                    last, hub = b, shingles(other.as_py(), size)
                runs = shingles(one.as_py(), size)
                common = len(runs & hub)
                keep.append(100 * common >= percent * (len(runs) + len(hub) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    sides = pairs.join(texts.select(F.col("set").alias("a"), F.col("text").alias("one")), "a").join(texts.select(F.col("set").alias("b"), F.col("text").alias("other")), "b")
    return sides.select("a", "b", "one", "other").mapInArrow(compare, "a binary, b binary")


def _hub_links(grouped: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the sets of each group and the one that gave the group its name."""
    hubs = grouped.where(F.col("set") == F.col("group")).select("group", F.col("planes").alias("hub_planes"))
    near = estimated_similarity(F.col("planes"), F.col("hub_planes")) >= _least_estimate(percent / 100)
    pairs = grouped.where(F.col("set") != F.col("group")).join(hubs, "group").where(near)
    return _confirmed(pairs.select(F.col("set").alias("a"), F.col("group").alias("b")), texts, size, percent)


def _links_of_cell(cell: pa.Table, size: int, percent: int) -> pa.Table:
    """Links between the seekers and the others of a cell that join components not yet joined."""
    sets, texts = cell["set"].to_pylist(), cell["text"].combine_chunks().cast(pa.binary())
    components = np.unique(cell["component"].to_pylist(), return_inverse=True)[1]
    hashes = [np.fromiter(map(xxhash.xxh64_intdigest, shingles(text.as_py(), size)), np.uint64) for text in texts]
    sizes = np.array([len(found) for found in hashes])
    seeking = cell["seeking"].to_numpy()
    others = np.flatnonzero(~seeking)
    owners = np.repeat(others, sizes[others])
    listed = np.concatenate([hashes[i] for i in others]) if len(others) else np.zeros(0, np.uint64)
    order = np.argsort(listed, kind="stable")
    listed, owners = listed[order], owners[order]
    links = []
    for seeker in np.flatnonzero(seeking):
        start, end = np.searchsorted(listed, hashes[seeker]), np.searchsorted(listed, hashes[seeker], "right")
        places = np.repeat(start - np.cumsum(end - start) + (end - start), end - start) + np.arange((end - start).sum())
        common = np.bincount(owners[places], minlength=len(sizes))
        alike = (common > 0) & (100 * common >= percent * (sizes + sizes[seeker] - common))
        for near in np.flatnonzero(alike):
            if components[near] != components[seeker]:
                links.append((sets[seeker], sets[near]))
                components[components == components[near]] = components[seeker]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})


def _remaining_links(grouped: DataFrame, texts: DataFrame, links: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the sets of a group that its hub left apart, from comparing whole texts.

    The largest component of a group needs no comparison within itself: the other sets seek
    links, with it and with each other.  A group is cut into cells of bounded size, one for
    each part of the seekers and each part of the group.
    """
    linked = links.select(F.col("a").alias("set"), F.col("b").alias("component"))
    placed = texts.join(grouped.select("set", "group"), "set").join(linked, "set", "left").withColumn("component", F.coalesce("component", "set"))
    parts = placed.groupBy("group", "component").agg(F.sum(F.octet_length("text")).alias("bytes"))
    groups = parts.groupBy("group").agg(F.max_by("component", F.struct("bytes", "component")).alias("main"), F.max("bytes").alias("most"), F.sum("bytes").alias("all"), F.count("*").alias("parts"))
    cells = groups.where(F.col("parts") > 1).select(
        "group", "main", F.ceil(F.col("all") / CELL).cast("int").alias("columns"), F.ceil((F.col("all") - F.col("most")) / CELL).cast("int").alias("rows")
    )
    part = lambda count: F.pmod(F.xxhash64("set"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    apart = placed.join(cells, "group")
    seekers = apart.where(F.col("component") != F.col("main")).select("group", part("rows").alias("row"), every("columns").alias("column"), "set", "component", "text", F.lit(True).alias("seeking"))
    others = apart.select("group", every("rows").alias("row"), part("columns").alias("column"), "set", "component", "text", F.lit(False).alias("seeking"))
    return seekers.unionByName(others).groupBy("group", "row", "column").applyInArrow(lambda cell: _links_of_cell(cell, size, percent), "a binary, b binary")


def similar_documents(documents: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 4, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id, kept) of each row.

    A document's set holds its distinct runs of ``shingle`` words; letters A to Z count as
    small ones.  Two documents link if their sets have at least ``percent`` percent of their
    union in common; component_id is the smallest key that links reach, and the document with
    that key is kept.  Texts that are null or without words have the empty set and link with
    nothing.  Repeated rows link like other copies; rows without a key are left out; other
    columns play no part.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    marked = _sketches(documents, key, text, shingle).checkpoint()
    sets = marked.where(F.col("n") > 0).groupBy("set").agg(
        F.min(F.struct("key", "version")).alias("source"), F.first("bands").alias("bands"), F.first("planes").alias("planes")
    ).checkpoint()

    banded = sets.select("set", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set").alias("hub"), F.count("*").alias("size")).where(F.col("size") > 1)
    members = banded.join(shared.select("band", "hub"), "band").checkpoint()
    sources = sets.join(members.select("set").distinct(), "set").select("set", "source.*")
    texts_path = scratch_path(spark, f"similar-{uuid4()}")
    versions = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    versions.join(sources, ["key", "version"]).select("set", "text").write.parquet(texts_path)
    texts = spark.read.parquet(texts_path)

    groups = connected_components(members, "set", "hub").select(F.col("node").alias("set"), F.col("component").alias("group"))
    grouped = sets.join(members.select("set").distinct(), "set").join(groups, "set", "left").select("set", "planes", F.coalesce("group", "set").alias("group")).checkpoint()
    links = _hub_links(grouped, texts, shingle, percent).checkpoint()
    links = links.unionByName(_remaining_links(grouped, texts, links, shingle, percent))

    components = connected_components(links, "a", "b").select(F.col("node").alias("set"), "component")
    reached = sets.join(components, "set", "left").select("set", F.coalesce("component", "set").alias("component"), "source.key")
    labels = reached.join(reached.groupBy("component").agg(F.min("key").alias("smallest")), "component").select("set", "smallest")
    found = marked.select("key", "n", "set").join(labels, "set", "left").withColumn("component_id", F.coalesce("smallest", "key"))
    return found.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), "component_id", (F.col("key") == F.col("component_id")).alias("kept"))
