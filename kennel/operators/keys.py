"""Dense surrogate keys without a single-partition sort.

A global ``row_number()`` funnels every row through one task.  Instead rows are
range-partitioned and sorted, numbered inside each partition, and shifted by
the sizes of the earlier partitions.  The sorted data is checkpointed to the
shared checkpoint folder first: range bounds are sampled from the data, so two
separate evaluations could otherwise disagree on which partition holds a row.

Rows that are exact copies of each other cannot be split by a range
partitioner on their own columns, so ``number_rows`` completes the sort key
with a per-row tie-breaker: a group of copies that holds a third of all rows
is then spread over many partitions like any other data, and the input is
shuffled once, by the sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennel.session import checkpoint_dir, scratch_path

_PART = "_kn_part"
_SEQ = "_kn_seq"
_TIE = "_kn_tie"


def _ordering(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def assign_positions(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the row's 1-based position in ascending ``order`` (NULLs first).

    ``order`` should be unique per row (a natural key, or a tuple completed by a
    copy index); rows that compare equal take consecutive positions in arbitrary
    order and always land in the same range partition.  The result reads
    checkpointed data, with ``name`` as its first column.

    The only values brought to the driver are the row counts of the range
    partitions, one number per partition whatever the data size; they come
    back as a literal array of offsets, so later plans over the result do not
    recount anything.
    """
    checkpoint_dir(df.sparkSession)
    ranged = (
        df.orderBy(*_ordering(order))
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_SEQ, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = dict(ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect())
    parts = max(sizes, default=-1) + 1
    offsets, total = [], 0
    for part in range(parts):
        offsets.append(total)
        total += sizes.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_PART) + 1) if parts else F.lit(0)
    # monotonically_increasing_id holds the partition index in its upper 31
    # bits and the row's index within the partition in the lower 33.
    index = F.col(_SEQ) - F.shiftleft(F.col(_PART).cast("long"), 33)
    numbered = ranged.withColumn(name, (offset + index + F.lit(1)).cast("long"))
    return numbered.select(name, *df.columns)


def with_fixed_tie_breaker(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``, a long unique per row that a re-run task reproduces.

    The rows are written out first.  Rows that arrive from a shuffle come in no fixed
    order, but a task that reads a stretch of a file always finds the same rows in it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"unnumbered-{uuid4()}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path).withColumn(name, F.monotonically_increasing_id())


def number_rows(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Number every row 1..n in ascending ``order`` (NULLs first), copies included.

    Rows equal in ``order`` get consecutive numbers (when ``order`` names every
    column, these are exact copies and which copy takes which number does not
    matter).  A tie-breaker completes the order, so the range partitioner can cut a
    huge group of equal rows.  It is fixed before the sort: otherwise a map task re-run
    after a lost executor could send rows to other range partitions than its first
    attempt did, duplicating or losing rows.  The sort reads its input twice, once to
    sample it, so writing the rows out also saves computing them again.
    """
    numbered = assign_positions(with_fixed_tie_breaker(df, _TIE), [*order, _TIE], name)
    return numbered.select(name, *df.columns)
