"""Applying a newly staged batch to an existing star without renumbering it.

Known customers, sellers, stores, suppliers and products keep their keys and
attributes; new members get keys after the dimension's largest key, in
natural-key order; the batch's sale rows get sale ids after the largest one.
Only the batch is deduplicated, numbered and joined; the existing tables are
read for their keys and never rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.operators import assign_positions, number_rows
from kennel.plans.star import Star, survivors
from kennel.schemas import DIMENSIONS, FACT_COLUMNS, FACT_ORDER, DimensionSpec


@dataclass(frozen=True)
class StarDelta:
    """The rows a batch adds to each star table."""

    added: dict[str, DataFrame]


def _largest(df: DataFrame, key: str) -> F.Column:
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("m")).scalar()


def _new_members(existing: DataFrame, batch: DataFrame, spec: DimensionSpec) -> DataFrame:
    natural = list(spec.natural_key)
    fresh = survivors(batch, spec).join(existing.select(*natural), natural, "left_anti")
    numbered = assign_positions(fresh, natural, "_kn_pos")
    return numbered.withColumn(spec.key, _largest(existing, spec.key) + F.col("_kn_pos")).select(*spec.columns)


def star_delta(star: Star, batch: DataFrame) -> StarDelta:
    """New dimension members and fact rows that ``batch`` adds to ``star``.

    The batch must be checked for NULL natural keys beforehand (as the full
    build does); rows with a NULL key find no dimension row and would be left out.
    """
    tables = star.tables()
    added = {spec.table: _new_members(tables[spec.table], batch, spec) for spec in DIMENSIONS}
    rows = batch
    for spec in DIMENSIONS:
        keys = tables[spec.table].select(spec.key, *spec.natural_key).unionByName(
            added[spec.table].select(spec.key, *spec.natural_key)
        )
        rows = rows.join(keys, list(spec.natural_key), "inner")
    fact = rows.select(F.col("id").alias("mock_data_id"), *FACT_ORDER[1:])
    numbered = number_rows(fact, FACT_ORDER, "_kn_seq")
    start = _largest(star.fact_sales, "sale_id")
    added["fact_sales"] = numbered.withColumn("sale_id", start + F.col("_kn_seq")).select(*FACT_COLUMNS)
    return StarDelta(added)
