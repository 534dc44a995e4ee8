"""Gives natural keys one spelling, so that none counts as several customers, shops or products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.schemas import DIMENSIONS

KEY_COLUMNS = tuple(column for spec in DIMENSIONS for column in spec.natural_key)


def changed_spellings(staging: DataFrame) -> DataFrame:
    """The spellings that give way to another: ``column_name``, ``spelling``, ``new_spelling``, ``row_count``.

    Outer spaces go first.  Of the spellings of a column that are then equal in lower
    case, the one on most rows stays, the smallest on a tie.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in KEY_COLUMNS]))
    counts = staging.select(values.alias("v")).select("v.*").where("spelling is not null")
    counts = counts.groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("row_count"))
    trimmed = counts.withColumn("trimmed", F.trim("spelling")).withColumn("folded", F.lower("trimmed"))
    kept = trimmed.groupBy("column_name", "folded", "trimmed").agg(F.sum("row_count").alias("n"))
    kept = kept.groupBy("column_name", "folded").agg(F.min(F.struct(-F.col("n"), "trimmed"))["trimmed"].alias("new_spelling"))
    return trimmed.join(kept, ["column_name", "folded"]).where("spelling <> new_spelling").select(
        "column_name", "spelling", "new_spelling", "row_count"
    )


def conform_sale_keys(staging: DataFrame, changes: DataFrame | None = None) -> DataFrame:
    """Every staged row, with its natural keys spelled as ``changes`` says; by default its own ``changed_spellings``."""
    changes = changes or changed_spellings(staging).checkpoint()
    rows = staging
    for column in KEY_COLUMNS:
        new = changes.where(F.col("column_name") == column).select(F.col("spelling").alias("_old"), F.col("new_spelling").alias("_new"))
        rows = rows.join(new, F.col(column) == F.col("_old"), "left")
        rows = rows.withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")
    return rows.select(staging.columns)
