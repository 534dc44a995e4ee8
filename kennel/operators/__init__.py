"""Reusable DataFrame operators: survivors, dense keys, flags and statistics."""

from kennel.operators.dedupe import survivor_rows
from kennel.operators.keys import assign_positions, number_rows
from kennel.operators.membership import likely_among
from kennel.operators.ranking import flag_extremes, flag_top_n, join_group_totals

__all__ = [
    "assign_positions",
    "flag_extremes",
    "flag_top_n",
    "join_group_totals",
    "likely_among",
    "number_rows",
    "survivor_rows",
]
