"""Product sales over the product's life: months since release, days before expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.plans.marts import SalesTotals, totals_of
from kennel.plans.star import Star
from kennel.schemas import DIM_PRODUCT


def product_lifecycle_sales(star: Star | SalesTotals) -> DataFrame:
    """Sales of each product per calendar month of its life.

    ``months_since_release`` counts calendar months from the product's release
    date to the sale date (negative for sales dated before the release, NULL
    when either date is missing).  ``min_days_to_expiry`` is the fewest days
    from a sale to the product's expiry date, negative when a sale came after
    it; ``sales_after_expiry`` counts such sales.

    Sales are first totalled per product and sale date, a partial aggregate
    that reduces a best-selling product to one row per date before anything
    is shuffled; only those totals are joined to the products.
    """
    totals = totals_of(star)
    daily = totals.per_member(
        [DIM_PRODUCT],
        F.count(F.lit(1)).alias("orders"),
        F.sum("sale_quantity").alias("qty"),
        F.sum("sale_total_price").alias("revenue"),
        also=["sale_date"],
    )
    products = totals.star.dim_product.select(
        "product_id", "product_name", "product_category", "product_brand",
        "product_release_date", "product_expiry_date",
    )
    sale, release = F.col("sale_date"), F.col("product_release_date")
    months = (F.year(sale) - F.year(release)) * 12 + F.month(sale) - F.month(release)
    days_left = F.datediff(F.col("product_expiry_date"), sale)
    rows = daily.join(products, "product_id").select(
        "product_id", "product_name", "product_category", "product_brand",
        months.cast("int").alias("months_since_release"),
        days_left.alias("days_to_expiry"),
        "orders", "qty", "revenue",
    )
    return rows.groupBy(
        "product_id", "product_name", "product_category", "product_brand", "months_since_release"
    ).agg(
        F.sum("orders").alias("order_count"),
        F.sum("qty").cast("long").alias("total_qty"),
        F.sum("revenue").cast("double").alias("total_revenue"),
        F.min("days_to_expiry").alias("min_days_to_expiry"),
        F.coalesce(F.sum(F.when(F.col("days_to_expiry") < 0, F.col("orders"))), F.lit(0)).alias("sales_after_expiry"),
    )
