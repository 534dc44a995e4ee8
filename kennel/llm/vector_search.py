"""Exact search for the vectors with the highest inner products.

The vectors are dealt out by length, so that each batch holds vectors of nearly one
length.  What a query has found so far tells how small an angle a vector of that length
must have to matter.  If no angle is small enough, the batch is passed over; otherwise
the coordinates in which the vectors differ most bound each product from above, and only
products that may still matter are computed in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES_TOGETHER = 4096
VECTORS_TOGETHER = 2048
PRODUCTS_TOGETHER = 1 << 18


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), max(width, sizes.max(initial=0))))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


class BestProducts:
    """The best ``k`` products of each query with the vectors shown so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.k = ids, queries, k
        self.lengths = np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def show(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Updates the best products with a batch of vectors of similar length."""
        width = min(vectors.shape[1], self.queries.shape[1])  # what one side lacks counts as zero
        vectors, queries = vectors[:, :width], self.queries[:, :width]
        longest = np.linalg.norm(vectors, axis=1).max(initial=0)
        least = self.scores[:, -1]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosines = np.where(self.lengths * longest > 0, least / (self.lengths * longest), np.where(least > 0, np.inf, -np.inf))
        open_queries = np.flatnonzero(cosines <= 1 + 1e-9)
        wide = cosines[open_queries] < 0.3
        focus = np.argsort(-vectors.var(axis=0), kind="stable")[: max(1, width // 2)]
        together = max(1, PRODUCTS_TOGETHER // max(1, len(ids)))
        for chosen, coordinates in ((open_queries[wide], None), (open_queries[~wide], focus)):
            for first in range(0, len(chosen), together):
                self._compare(chosen[first : first + together], ids, vectors, queries, coordinates)

    def _compare(self, chosen: np.ndarray, ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, focus: np.ndarray | None) -> None:
        """Products of the chosen queries; with ``focus``, those coordinates first and the rest only where it may matter."""
        own = queries[chosen]
        if focus is None:
            products = own @ vectors.T
            least = self.scores[chosen, -1]
            if len(ids) > self.k + 1:  # one of the best may be the query itself
                least = np.maximum(least, np.partition(products, -self.k - 1, axis=1)[:, -self.k - 1])
            query, vector = np.nonzero(products >= least[:, None])
            products = products[query, vector]
        else:
            rest = np.ones(vectors.shape[1], bool)
            rest[focus] = False
            bounds = own[:, focus] @ vectors[:, focus].T + np.outer(np.linalg.norm(own[:, rest], axis=1), np.linalg.norm(vectors[:, rest], axis=1))
            query, vector = np.nonzero(bounds * (1 + 1e-9) + 1e-6 >= self.scores[chosen, -1][:, None])
            products = np.einsum("ij,ij->i", own[query], vectors[vector])
        query, names = chosen[query], ids[vector]
        other = names != self.ids[query]
        query = np.concatenate([query[other], np.repeat(chosen, self.k)])
        products = np.concatenate([products[other], self.scores[chosen].ravel()])
        names = np.concatenate([names[other], self.found[chosen].ravel()])
        order = np.lexsort((names, -products, query))
        query, products, names = query[order], products[order], names[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.k
        self.scores[query[best], rank[best]] = products[best]
        self.found[query[best], rank[best]] = names[best]


def _searching(queries: Broadcast, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = queries.value.combine_chunks()
        best = BestProducts(table["id"].to_numpy(), _matrix(table["vector"].chunk(0), 0), k)
        for whole in batches:
            for first in range(0, len(whole), VECTORS_TOGETHER):
                batch = whole.slice(first, VECTORS_TOGETHER)
                best.show(batch.column(0).to_numpy(), _matrix(batch.column(1), best.queries.shape[1]))
        query, rank = np.nonzero(best.scores > -np.inf)
        columns = [best.ids[query], best.found[query, rank], best.scores[query, rank].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["query_id", "id", "score"])

    return search


def top_products(vectors: DataFrame, is_query: Column, k: int, *, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, key, score): for each query row the ``k`` other vectors of highest inner product.

    Vectors are arrays of whole numbers, keys longs; ties go to the smaller key, and rank
    runs from 1.  Vectors that are null or hold a null or non-finite number take no part;
    of two vectors, what the shorter one lacks counts as zero.  Products are exact below
    2 ** 53.  The queries go out in blocks of bounded size, each of which meets all vectors.
    """
    session = vectors.sparkSession
    rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.transform(vector, lambda x: x.cast("double")).alias("vector"), is_query.alias("is_query"))
    queries = rows.where("is_query").drop("is_query")
    blocks = 1 + queries.count() // QUERIES_TOGETHER
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    by_length = rows.select("id", "vector", squares.alias("length")).repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    found = None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if len(part):
            best = by_length.select("id", "vector").mapInArrow(_searching(session.sparkContext.broadcast(part), k), "query_id long, id long, score long")
            found = best if found is None else found.union(best)
    if found is None:
        found = session.createDataFrame([], "query_id long, id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
