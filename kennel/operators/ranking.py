"""Flags and group totals that keep every row of the input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennel.functions.columns import null_safe_on


def flag_top_n(df: DataFrame, measure: str, n: int, key: str, flag: str) -> DataFrame:
    """Add ``flag`` = 1 on exactly min(n, rows) rows with the largest ``measure``.

    NULL measures rank last and ties go to the smaller ``key``.  The top rows
    are found with a per-partition top-n merge (no global sort), and the n
    winners — a bounded set — are broadcast back.
    """
    winners = (
        df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last())
        .limit(n)
        .select(key, F.lit(1).alias(flag))
    )
    flagged = df.join(F.broadcast(winners), key, "left")
    return flagged.select(*df.columns, F.coalesce(F.col(flag), F.lit(0)).cast("int").alias(flag))


def flag_extremes(df: DataFrame, flags: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Add 0/1 flags marking rows equal to a global extreme, all ties included.

    ``flags`` holds ``(flag, column, "max" | "min")``.  The extremes come from
    one global aggregate used as scalar subqueries, so nothing is cross-joined
    and no window spans the whole table.  A NULL value gets a NULL flag.
    """
    fns = {"max": F.max, "min": F.min}
    extremes = df.agg(*[fns[how](F.col(col)).alias(f"_kn_x{i}") for i, (_, col, how) in enumerate(flags)])
    out = df
    for i, (flag, col, _) in enumerate(flags):
        limit = extremes.select(f"_kn_x{i}").scalar()
        out = out.withColumn(flag, (F.col(col) == limit).cast("int"))
    return out


def join_group_totals(df: DataFrame, by: Sequence[str], totals: Sequence[Column]) -> DataFrame:
    """Attach group totals to every row, NULL group keys matching each other.

    The totals come from a partial aggregate and are joined back, rather than a
    window over ``by``: a window would put a whole hot group in one task.
    """
    by = list(by)
    grouped = df.groupBy(*by).agg(*totals)
    renamed = grouped.select(*[F.col(c).alias(f"_kn_g_{c}") for c in by], *[c for c in grouped.columns if c not in by])
    left = df.alias("_kn_l")
    cond = None
    for c in by:
        term = F.col(f"_kn_l.{c}").eqNullSafe(F.col(f"_kn_g_{c}"))
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"_kn_g_{c}" for c in by])


__all__ = ["flag_extremes", "flag_top_n", "join_group_totals", "null_safe_on"]
