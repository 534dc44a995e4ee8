"""List prices over time, of which the star keeps only one per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kennel.schemas import DIM_PRODUCT

PRODUCT = list(DIM_PRODUCT.natural_key)


def product_price_history(staging: DataFrame) -> DataFrame:
    """The periods in which each product kept its list price, with the sales of their days.

    The price of a day is the one that most of the product's sales of that day carry, the
    smaller one on a tie.  A period ends the day before the next one begins, the last one
    not at all.  Sales without a date, a price or a full product name are left out.

    Sales are summed per product, day and price first, so the windows see a row per day on
    which a product sold, however many sales it has.
    """
    known = staging.dropna(subset=[*PRODUCT, "sale_date", "product_price"])
    sums = [F.sum("orders").alias("orders"), F.sum("qty").alias("qty"), F.sum("revenue").alias("revenue")]
    prices = known.groupBy(*PRODUCT, "sale_date", "product_price").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sale_quantity").alias("qty"), F.sum("sale_total_price").alias("revenue")
    )
    commonest = F.min(F.struct((-F.col("orders")).alias("less"), F.col("product_price").alias("price")))
    days = prices.groupBy(*PRODUCT, "sale_date").agg(commonest["price"].alias("list_price"), *sums)
    by_day = Window.partitionBy(*PRODUCT).orderBy("sale_date")
    changed = ~F.col("list_price").eqNullSafe(F.lag("list_price").over(by_day))
    numbered = days.withColumn("changed", changed.cast("int")).withColumn("period", F.sum("changed").over(by_day))
    periods = numbered.groupBy(*PRODUCT, "period").agg(F.min("sale_date").alias("valid_from"), F.first("list_price").alias("list_price"), *sums)
    following = F.lead("valid_from").over(Window.partitionBy(*PRODUCT).orderBy("period"))
    return periods.select(
        *PRODUCT,
        "valid_from",
        F.date_sub(following, 1).alias("valid_to"),
        "list_price",
        F.col("orders").alias("order_count"),
        F.col("qty").cast("long").alias("total_qty"),
        F.col("revenue").cast("double").alias("total_revenue"),
    )
