"""Column expressions shared by the star, the marts and the loaders."""

from kennel.functions.columns import (
    as_double,
    growth_pct,
    null_safe_on,
    ratio,
    round_half_up,
)

__all__ = ["as_double", "growth_pct", "null_safe_on", "ratio", "round_half_up"]
