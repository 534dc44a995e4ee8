"""What the marts are made of, kept so that new sales can be added without reading the old ones again.

Two kinds of tables are kept beside the marts.  Totals hold revenue, units and sale rows
per product, customer, store, supplier and product, and month; totals of new rows are
added to them.  Members hold the survivor row of each customer, store, supplier and
product with its key; a new row can take the place of a survivor, never of a key.  All
are as large as the things they describe, not as the sales.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from types import SimpleNamespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.operators import assign_positions, survivor_rows
from kennel.plans.marts import LEVEL_COLUMNS, LEVELS, SalesTotals, StagedTotals
from kennel.schemas import DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE, DIM_SUPPLIER, DimensionSpec

MEMBER_DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE, DIM_SUPPLIER)
TOTALS_TABLE = "mart_totals"


def members_table(spec: DimensionSpec) -> str:
    """Name under which the members of ``spec`` are kept."""
    return f"mart_members_{spec.table}"


@dataclass(frozen=True)
class MartState:
    """Members per dimension table, and the totals of all levels."""

    members: dict[str, DataFrame]
    totals: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {TOTALS_TABLE: self.totals, **{members_table(s): self.members[s.table] for s in MEMBER_DIMENSIONS}}


def _survivors(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    return survivor_rows(rows, list(spec.natural_key), ["id", *spec.attributes]).select("id", *spec.attributes)


def with_keys(survivors: DataFrame, keys: DataFrame | None, spec: DimensionSpec) -> DataFrame:
    """``survivors`` behind their keys: those in ``keys``, and for others the numbers after the largest."""
    natural = list(spec.natural_key)
    if keys is None:
        return assign_positions(survivors, natural, spec.key)
    keys = keys.select(spec.key, *natural)
    known = survivors.join(keys, natural).select(spec.key, *survivors.columns)
    largest = keys.agg(F.coalesce(F.max(spec.key), F.lit(0)).alias("m")).scalar()
    fresh = assign_positions(survivors.join(keys, natural, "left_anti"), natural, spec.key)
    return known.unionByName(fresh.withColumn(spec.key, F.col(spec.key) + largest))


def _level_totals(rows: DataFrame, members: dict[str, DataFrame]) -> DataFrame:
    totals = StagedTotals(rows, SimpleNamespace(**members))
    parts = []
    for name, columns in LEVELS.items():
        keys = [(F.col(c) if c in columns else F.lit(None)).cast("long").alias(c) for c in LEVEL_COLUMNS]
        parts.append(totals.level(name).select(F.lit(name).alias("level"), *keys, "revenue", "quantity", "orders"))
    return reduce(DataFrame.unionByName, parts)


def state_of(rows: DataFrame, keys: dict[str, DataFrame] | None = None) -> MartState:
    """The state of all staged ``rows``; ``keys`` are members whose keys stay as they are."""
    members = {s.table: with_keys(_survivors(rows, s), keys and keys[s.table], s) for s in MEMBER_DIMENSIONS}
    return MartState(members, _level_totals(rows, members))


def extended(state: MartState, rows: DataFrame) -> MartState:
    """``state`` with the staged ``rows`` added; reads nothing but these and the state."""
    members = {}
    for spec in MEMBER_DIMENSIONS:
        known = state.members[spec.table]
        candidates = known.drop(spec.key).unionByName(_survivors(rows, spec))
        members[spec.table] = with_keys(_survivors(candidates, spec), known, spec)
    both = state.totals.unionByName(_level_totals(rows, members))
    types = dict(state.totals.dtypes)
    sums = [F.sum(c).cast(types[c]).alias(c) for c in ("revenue", "quantity", "orders")]
    return MartState(members, both.groupBy("level", *LEVEL_COLUMNS).agg(*sums))


class KeptTotals(SalesTotals):
    """The totals and members of a state, as the marts ask for them."""

    def __init__(self, state: MartState):
        super().__init__(SimpleNamespace(**state.members))
        self.totals = state.totals

    def level(self, name: str) -> DataFrame:
        return self.totals.where(F.col("level") == name).select(*LEVELS[name], "revenue", "quantity", "orders")
