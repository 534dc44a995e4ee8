"""Formats logged conversations, each once though it was logged after every turn.

Chat logs often hold a snapshot of a conversation for each turn it grew by.  A rolling
hash over the turns of every conversation gives a hash for each of its beginnings; a
conversation whose whole hash is such a beginning of a longer one is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN = "<|{role}|>\n{text}\n"


def _beginnings(turns: DataFrame) -> DataFrame:
    """The turns with their place from 1, and two 64-bit hashes of all turns up to theirs."""
    so_far = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    placed = turns.withColumn("place", F.row_number().over(so_far))
    rolling = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    role, text = F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))
    return placed.select(
        "*",
        F.bit_xor(F.xxhash64("place", role, text)).over(rolling).alias("hash"),
        F.bit_xor(F.xxhash64(text, F.lit("|"), role, "place")).over(rolling).alias("check"),
    )


def format_conversations(
    turns: DataFrame, *, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", template: str = TURN
) -> DataFrame:
    """(key, n_turns, text): the conversations that no longer one begins with, as one text each.

    Of equal conversations the one with the smallest key stays.  Turns are taken by their
    number, those without a number last; a turn that is logged twice counts once.  A null
    role is written ``unknown`` and a null text as nothing.  Rows without a key are left
    out; other columns play no part.
    """
    turns = turns.select(F.col(key).alias("conversation"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    begun = _beginnings(turns.where(F.col("conversation").isNotNull()).distinct())
    ends = begun.groupBy("conversation").agg(F.max(F.struct("place", "hash", "check")).alias("whole")).select("conversation", "whole.*")
    longer = Window.partitionBy("conversation").orderBy("place")
    proper = begun.withColumn("next", F.lead("place").over(longer)).where(F.col("next").isNotNull()).select("place", "hash", "check").distinct()
    first = ends.groupBy("place", "hash", "check").agg(F.min("conversation").alias("conversation"))
    kept = first.join(proper, ["place", "hash", "check"], "left_anti").select("conversation")
    before, between, after = template.replace("{text}", "{role}").split("{role}")
    written = F.concat(F.lit(before), F.coalesce("role", F.lit("unknown")), F.lit(between), F.coalesce("text", F.lit("")), F.lit(after))
    pieces = begun.join(kept, "conversation").groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("place", written.alias("written")))).alias("turns"))
    return pieces.select(F.col("conversation").alias(key), F.size("turns").alias("n_turns"), F.array_join("turns.written", "").alias("text"))
