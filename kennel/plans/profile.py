"""What the columns of staging hold: the look at the source that a warehouse design starts from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _rank(column: str, kind: T.DataType) -> Column:
    """A number that orders the values of a number or date column; texts order themselves."""
    if isinstance(kind, T.StringType):
        return F.lit(None).cast("decimal(38,6)")
    return (F.unix_date(column) if isinstance(kind, T.DateType) else F.col(column)).cast("decimal(38,6)")


def profile_staging(staging: DataFrame) -> DataFrame:
    """One row per column: NULLs, empty texts, distinct values, extremes, commonest value and longest text.

    Values are given as text but compared by value, texts in binary order.  The commonest
    value is the smallest of those that most rows hold.  Columns without values have a
    distinct_count and top_count of 0.

    The table is read once.  Each of its splits is reduced to the distinct values of every
    column, with their counts, before anything is shuffled.
    """
    cells = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), _rank(f.name, f.dataType).alias("rank"), F.col(f.name).cast("string").alias("value"))
        for f in staging.schema
    ])
    values = staging.select(F.inline(cells)).groupBy("column_name", "rank", "value").agg(F.count(F.lit(1)).alias("n"))
    present, ordered = F.col("value").isNotNull(), F.struct("rank", "value")
    found = values.groupBy("column_name").agg(
        F.sum(F.when(~present, F.col("n"))).alias("null_count"),
        F.sum(F.when(F.col("value") == "", F.col("n"))).alias("empty_count"),
        F.count("value").alias("distinct_count"),
        F.min(F.when(present, ordered)).alias("least"),
        F.max(F.when(present, ordered)).alias("most"),
        F.min(F.when(present, F.struct((-F.col("n")).alias("n"), "rank", "value"))).alias("top"),
        F.max(F.char_length("value")).alias("length"),
    )
    texts = [(f.name, isinstance(f.dataType, T.StringType)) for f in staging.schema]
    columns = staging.sparkSession.createDataFrame(texts, "column_name string, is_text boolean")
    return columns.join(found, "column_name", "left").select(
        "column_name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("null_count", "empty_count", "distinct_count")],
        F.col("least.value").alias("min_value"),
        F.col("most.value").alias("max_value"),
        F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.n"), F.lit(0)).cast("long").alias("top_count"),
        F.when(F.col("is_text"), F.col("length")).cast("int").alias("max_length"),
    )
