"""The marts as a graph: their rows are nodes, joined where they have sales in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennel.functions import as_double
from kennel.plans.marts import LEVEL_COLUMNS, grouping_number
from kennel.schemas import MARTS

MART_KEYS = {name: key for name, key, _ in MARTS}
# Each relation leads from a row of the first mart to one of the second.
RELATIONS = {
    "BOUGHT": ("marts_customer", "marts_product"),
    "VISITED": ("marts_customer", "marts_store"),
    "SOLD": ("marts_store", "marts_product"),
    "SUPPLIED": ("marts_supplier", "marts_product"),
    "SOLD_IN": ("marts_product", "marts_time"),
    "RATED": ("marts_product", "marts_quality"),
}


def record_key(mart: str) -> Column:
    """The name of a mart row among the rows of all marts: the mart and its key values, joined by colons."""
    return F.concat_ws(":", F.lit(mart), *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in MART_KEYS[mart]])


def relationships(sales: DataFrame) -> DataFrame:
    """(relation, source_key, target_key, order_count, total_qty, total_revenue) of each pair of nodes with sales in common.

    ``sales`` has a row per sale with the key columns of the marts.  It is read once, and
    summed within each split before the sums of all relations are shuffled together.
    """
    ends = {name: tuple(dict.fromkeys(MART_KEYS[source] + MART_KEYS[target])) for name, (source, target) in RELATIONS.items()}
    summed = sales.groupingSets([[*columns] for columns in ends.values()], *LEVEL_COLUMNS).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("sale_quantity").alias("total_qty"),
        as_double(F.sum("sale_total_price")).alias("total_revenue"), F.grouping_id().alias("grouping"),
    )
    pairs = [
        F.when(F.col("grouping") == grouping_number(ends[name]), F.struct(
            F.lit(name).alias("relation"), record_key(source).alias("source_key"), record_key(target).alias("target_key")))
        for name, (source, target) in RELATIONS.items()
    ]
    return summed.select(F.coalesce(*pairs).alias("pair"), "order_count", "total_qty", "total_revenue").select(
        "pair.*", "order_count", "total_qty", "total_revenue")
