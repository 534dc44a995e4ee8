"""Sales by every combination of year, product category, customer country and store country."""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennel.plans.marts import keyed_sales
from kennel.plans.star import checked_countries
from kennel.schemas import DIM_CUSTOMER, DIM_STORE, DIM_SUPPLIER

SIDES = ["year", "product_category", "customer_country", "store_country"]


def _cells(types: dict[str, str]) -> list[Callable[[Column], Column]]:
    """For each subset of the sides, what tells the cell of the cube in which a row counts."""

    def cell_in(subset: tuple[bool, ...]) -> Callable[[Column], Column]:
        name = ",".join(side for side, kept in zip(SIDES, subset) if kept)
        return lambda row: F.struct(
            F.lit(name).alias("grouped_by"),
            *[(row[side] if kept else F.lit(None).cast(types[side])).alias(side) for side, kept in zip(SIDES, subset)],
        )

    return [cell_in(subset) for subset in product((True, False), repeat=len(SIDES))]


def sales_cube(staging: DataFrame) -> DataFrame:
    """Sales, buyers, units and revenue for each subset of the four columns, the empty one included.

    ``grouped_by`` names the columns of the subset; the others are NULL, and so are
    values that are missing.  Countries are those of the customer and store dimensions.
    Fails on rows from which no star can be built.

    Each customer's different combinations are brought together once, so that a customer
    adds one row to each cell there and no row has to be told apart after that.
    """
    sales = keyed_sales(staging).groupBy("customer_email", "store_email", "product_category", F.year("sale_date").alias("year")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sale_quantity").alias("qty"), F.sum("sale_total_price").alias("revenue")
    )
    # No supplier is shown, but a star needs the name of each.
    suppliers = checked_countries(staging, DIM_SUPPLIER).agg(F.count("supplier_country")).scalar()
    placed = sales.where(suppliers >= 0)
    for spec in (DIM_CUSTOMER, DIM_STORE):
        placed = placed.join(checked_countries(staging, spec), list(spec.natural_key))
    sums = [F.sum(c).alias(c) for c in ("orders", "qty", "revenue")]
    cells = _cells(dict(placed.dtypes))
    combinations = placed.groupBy("customer_email").agg(F.collect_set(F.struct(*SIDES)).alias("combinations"))
    bought_in = F.flatten(F.array(*[F.array_distinct(F.transform("combinations", cell)) for cell in cells]))
    buyers = combinations.select(F.explode(bought_in).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("customers"))
    totals = placed.groupBy(*SIDES).agg(*sums).withColumn("row", F.struct(*SIDES))
    totals = totals.select(F.explode(F.array(*[cell(F.col("row")) for cell in cells])).alias("cell"), "orders", "qty", "revenue")
    cube = totals.groupBy("cell").agg(*sums).join(buyers, "cell").select("cell.*", "customers", "orders", "qty", "revenue")
    return cube.select(
        "grouped_by",
        *SIDES,
        F.col("orders").alias("order_count"),
        F.col("customers").alias("customer_count"),
        F.col("qty").cast("long").alias("total_qty"),
        F.col("revenue").cast("double").alias("total_revenue"),
    )
