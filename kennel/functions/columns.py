"""Arithmetic and comparison helpers built only from ``pyspark.sql.functions``.

Money is summed as decimal and turned into double only at the end, so results
do not depend on row order; ratios divide two doubles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_double(col: Column | str) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as doubles; NULL when the denominator is NULL or 0."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """(current - previous) / previous * 100, unrounded; NULL if previous is NULL or 0.

    The difference is taken in the operands' own (decimal) type, then divided
    as doubles.
    """
    cur = F.col(current) if isinstance(current, str) else current
    prev = F.col(previous) if isinstance(previous, str) else previous
    return F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")).otherwise(
        as_double(cur - prev) / as_double(prev) * F.lit(100.0)
    )


def round_half_up(col: Column | str, scale: int) -> Column:
    """Round half away from zero (Spark's ``round``), kept as a named helper."""
    return F.round(F.col(col) if isinstance(col, str) else col, scale)


def null_safe_on(left: DataFrame, right: DataFrame, columns: Iterable[str]) -> Column:
    """Join condition on same-named columns where NULL matches NULL."""
    cond = None
    for name in columns:
        term = left[name].eqNullSafe(right[name])
        cond = term if cond is None else cond & term
    if cond is None:
        raise ValueError("null_safe_on needs at least one column")
    return cond
