"""Constraint checks on staging and on the built star.

Parquet enforces no keys, so each constraint becomes a Spark aggregate that
reports ``violations`` per rule; a refresh stops when any count is above zero.
Every check is one lazy plan with a fixed number of rows, one per rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.operators import likely_among
from kennel.plans.star import Star, survivors
from kennel.schemas import DIM_STORE, DIM_SUPPLIER, DIMENSIONS, STAGING_NAMES, TEXT_LIMITS

# Staging columns that must never be NULL: the row id and every natural key.
REQUIRED_STAGING = (
    "id",
    "customer_email",
    "seller_email",
    "store_email",
    "supplier_email",
    "product_name",
    "product_category",
    "product_brand",
)

# Surviving dimension attributes that must never be NULL.
REQUIRED_SURVIVORS = ((DIM_STORE, "store_name"), (DIM_SUPPLIER, "supplier_name"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _null_count(column: str) -> F.Column:
    return F.count_if(F.col(column).isNull()).cast("long")


def staged_nulls(staging: DataFrame) -> DataFrame:
    """NULL counts for the required staging columns."""
    return staging.agg(*[_null_count(c).alias(c) for c in REQUIRED_STAGING]).select(
        F.explode(
            F.array(
                *[F.struct(F.lit("sale_records").alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("violations"))
                  for c in REQUIRED_STAGING]
            )
        ).alias("rule")
    ).select("rule.*")


def surviving_nulls(members: dict[str, DataFrame]) -> DataFrame:
    """NULL counts for the names that ``members``, rows per dimension table, must carry."""
    return _union([
        members[spec.table].agg(_null_count(column).alias("violations")).select(
            F.lit(spec.table).alias("table_name"), F.lit(column).alias("column_name"), "violations"
        )
        for spec, column in REQUIRED_SURVIVORS
    ])


def check_not_null(staging: DataFrame) -> DataFrame:
    """NULL counts for the required staging columns and surviving names (ten rules)."""
    members = {spec.table: survivors(staging, spec) for spec, _ in REQUIRED_SURVIVORS}
    return staged_nulls(staging).unionByName(surviving_nulls(members))


def _repeated_values(rows: DataFrame, column: str) -> DataFrame:
    """One row with the number of distinct values of ``column`` that occur in more than one row."""
    counted = rows.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return counted.agg(F.count_if(F.col("_n") > 1).cast("long").alias("violations"))


def _in_crowded_ranges(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose range of 32,768 numbers holds more rows than different numbers.

    Each range is a bitmap, so a number costs a bit in the shuffle instead of a row, and
    where all numbers differ no row is left to compare.
    """
    bucket = F.bitmap_bucket_number(column)
    ranges = rows.groupBy(bucket.alias("_range")).agg(
        F.count(F.lit(1)).alias("_rows"), F.bitmap_construct_agg(F.bitmap_bit_position(column)).alias("_numbers")
    )
    crowded = ranges.where(F.col("_rows") > F.bitmap_count("_numbers")).select("_range")
    return rows.select(column).join(crowded, bucket.eqNullSafe(F.col("_range")), "left_semi")


def check_unique(star: Star) -> DataFrame:
    """For each key and e-mail column: distinct values that occur in more than one row."""
    tables = star.tables()
    frames = []
    for table, key in [*[(spec.table, spec.key) for spec in DIMENSIONS], ("fact_sales", "sale_id")]:
        frames.append((table, key, _repeated_values(_in_crowded_ranges(tables[table], key), key)))
    for spec in DIMENSIONS:
        if len(spec.natural_key) == 1:
            frames.append((spec.table, spec.natural_key[0], _repeated_values(tables[spec.table], spec.natural_key[0])))
    return _union([
        found.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "violations")
        for table, column, found in frames
    ])


def check_foreign_key(star: Star) -> DataFrame:
    """For each fact reference: fact rows whose non-NULL key has no dimension row.

    The fact is first counted per key value, a partial aggregate that shrinks
    each input split to its distinct keys before the shuffle; only those
    (key, rows) pairs meet the dimension in the anti join.
    """
    tables = star.tables()
    frames = []
    for spec in DIMENSIONS:
        keys = (
            star.fact_sales.where(F.col(spec.key).isNotNull())
            .groupBy(spec.key)
            .agg(F.count(F.lit(1)).alias("_rows"))
        )
        orphans = keys.join(tables[spec.table].select(spec.key), spec.key, "left_anti")
        frames.append(
            orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("violations")).select(
                F.lit(spec.key).alias("column_name"), F.lit(spec.table).alias("dimension"), "violations"
            )
        )
    return _union(frames)


def check_domains(staging: DataFrame) -> DataFrame:
    """For each limited text column: values longer than its limit, in characters."""
    counts = staging.agg(
        *[F.count_if(F.char_length(c) > limit).cast("long").alias(c) for c, limit in TEXT_LIMITS.items()]
    )
    rules = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(limit).alias("max_length"), F.col(c).alias("violations"))
            for c, limit in TEXT_LIMITS.items()
        ]
    )
    return counts.select(F.explode(rules).alias("rule")).select("rule.*")


def repeated_sale_rows(staging: DataFrame) -> DataFrame:
    """Staging rows equal in all 50 columns (NULL equal to NULL) that occur twice or more.

    Only hashes are counted for all rows; those with a repeated hash are compared whole.
    """
    row_hash = F.xxhash64(*STAGING_NAMES)
    hashes = staging.groupBy(row_hash.alias("row_hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("row_hash")
    counted = likely_among(staging, row_hash, hashes).groupBy(*STAGING_NAMES).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.where("occurrences > 1").select(*STAGING_NAMES, "occurrences")


def failed_rules(report: DataFrame) -> list[dict]:
    """The rules of a check report with violations above zero (a small driver-side list)."""
    return [row.asDict() for row in report.where("violations > 0").collect()]
