"""Picking the few rows that can match a set, without moving the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 26  # bits that stand for the hashes of a set


def likely_among(rows: DataFrame, row_hash: Column, hashes: DataFrame, keep: bool = True) -> DataFrame:
    """The rows whose ``row_hash`` is in the only column of ``hashes``, and a few others; or all but these.

    Each hash sets one of ``SLOTS`` bits, which every task gets in words of 64.  So their
    size is bounded however large the set is, and no row is shuffled.  The same row is
    always judged the same way.
    """
    slot = lambda value: F.pmod(value, F.lit(SLOTS))
    word = lambda value: F.shiftright(slot(value), 6)
    bit = lambda value: F.pmod(value, F.lit(64)).cast("int")
    one = F.col(hashes.columns[0])
    words = hashes.groupBy(word(one).alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(one))).alias("_bits"))
    joined = rows.withColumn("_slot", row_hash).join(F.broadcast(words), word(F.col("_slot")) == F.col("_word"), "left")
    found = F.coalesce(F.getbit("_bits", bit(F.col("_slot"))), F.lit(0)) == int(keep)
    return joined.where(found).select(*rows.columns)
