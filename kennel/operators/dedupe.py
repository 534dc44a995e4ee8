"""Deterministic deduplication: one whole survivor row per natural key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def survivor_rows(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, for every value of ``key``, the row with the smallest ``order`` tuple.

    The tuple compares column by column with NULLs first, numbers and dates by
    value and strings in binary order, so the survivor never depends on input
    order or partitioning.  The whole row is kept, never a per-column minimum.

    Plans as a partial aggregate before the shuffle, so a key that holds a large
    share of all rows is reduced to one row per input split before it moves.
    Output columns: ``key`` columns first, then the ``order`` columns that are
    not key columns.
    """
    key = list(key)
    order = list(order)
    rest = [c for c in order if c not in key]
    best = F.min(F.struct(*[F.col(c) for c in order])).alias("_survivor")
    grouped = df.groupBy(*key).agg(best)
    return grouped.select(*key, *[F.col("_survivor")[c].alias(c) for c in rest])
