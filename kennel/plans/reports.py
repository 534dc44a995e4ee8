"""The eighteen business questions, each answered from one mart.

Each report is a projection or filter of its mart; group-level reports
(categories, countries, locations) aggregate the mart rows again instead of
deduplicating repeated group totals, which gives the same rows for less work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_products(marts_product: DataFrame) -> DataFrame:
    """The ten best-selling products by units sold."""
    return marts_product.where("is_top10_sold = 1").select(
        "product_id", "product_name", "product_category", "product_brand", "total_qty_sold", "total_revenue"
    )


def category_revenue(marts_product: DataFrame) -> DataFrame:
    """Revenue and units per product category."""
    return marts_product.groupBy("product_category").agg(
        F.first("category_total_revenue").alias("category_total_revenue"),
        F.first("category_total_qty_sold").alias("category_total_qty_sold"),
    )


def product_ratings(marts_product: DataFrame) -> DataFrame:
    """Average rating and review count per product."""
    return marts_product.select(
        "product_id", "product_name", "product_category", "product_brand", "avg_rating", "total_reviews"
    )


def top_customers(marts_customer: DataFrame) -> DataFrame:
    """The ten customers with the largest total spend."""
    return marts_customer.where("is_top10_spend = 1").select(
        "customer_id", "customer_first_name", "customer_last_name", "customer_country", "total_spend", "order_count"
    )


def customers_by_country(marts_customer: DataFrame) -> DataFrame:
    """Buying customers and their spend per country."""
    return marts_customer.groupBy("customer_country").agg(
        F.first("country_customer_count").alias("country_customer_count"),
        F.first("country_total_spend").alias("country_total_spend"),
    )


def customer_avg_check(marts_customer: DataFrame) -> DataFrame:
    """Average check per customer."""
    return marts_customer.select(
        "customer_id", "customer_first_name", "customer_last_name", "total_spend", "order_count", "avg_check"
    )


def sales_trends(marts_time: DataFrame) -> DataFrame:
    """Monthly and yearly sales trends, in calendar order with undated sales first."""
    return marts_time.select(
        "year", "month", "month_name", "monthly_revenue", "yearly_revenue", "total_qty", "order_count"
    ).orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())


def period_comparison(marts_time: DataFrame) -> DataFrame:
    """Each month against the previous month present and the same month a year before."""
    return marts_time.select(
        "year",
        "month",
        "monthly_revenue",
        "prev_month_revenue",
        "month_over_month_growth_pct",
        "prev_year_revenue",
        "year_over_year_growth_pct",
    ).orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())


def monthly_order_size(marts_time: DataFrame) -> DataFrame:
    """Average order size, in money, per month."""
    return marts_time.select("year", "month", "month_name", "avg_order_size").orderBy(
        F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()
    )


def top_stores(marts_store: DataFrame) -> DataFrame:
    """The five stores with the most revenue."""
    return marts_store.where("is_top5_revenue = 1").select(
        "store_id", "store_name", "store_city", "store_country", "total_revenue", "order_count"
    )


def sales_by_location(marts_store: DataFrame) -> DataFrame:
    """Sales by store city and country."""
    return marts_store.groupBy("store_city", "store_country").agg(
        F.first("location_total_revenue").alias("location_total_revenue"),
        F.first("location_total_orders").alias("location_total_orders"),
        F.first("country_total_revenue").alias("country_total_revenue"),
        F.first("country_total_orders").alias("country_total_orders"),
    )


def store_avg_check(marts_store: DataFrame) -> DataFrame:
    """Average check per store."""
    return marts_store.select("store_id", "store_name", "total_revenue", "order_count", "avg_check")


def top_suppliers(marts_supplier: DataFrame) -> DataFrame:
    """The five suppliers with the most revenue."""
    return marts_supplier.where("is_top5_revenue = 1").select(
        "supplier_id", "supplier_name", "supplier_country", "total_revenue", "total_qty_sold", "order_count"
    )


def supplier_avg_price(marts_supplier: DataFrame) -> DataFrame:
    """Average list price of the goods each supplier sold, per sale row."""
    return marts_supplier.select("supplier_id", "supplier_name", "avg_product_price")


def sales_by_supplier_country(marts_supplier: DataFrame) -> DataFrame:
    """Sales by supplier country."""
    return marts_supplier.groupBy("supplier_country").agg(
        F.first("country_total_revenue").alias("country_total_revenue"),
        F.first("country_total_orders").alias("country_total_orders"),
        F.first("country_supplier_count").alias("country_supplier_count"),
    )


def rating_extremes(marts_quality: DataFrame) -> DataFrame:
    """The highest- and lowest-rated products, all ties included."""
    return marts_quality.where("is_highest_rating = 1 OR is_lowest_rating = 1").select(
        "product_id", "product_name", "product_rating", "is_highest_rating", "is_lowest_rating"
    )


def rating_sales_correlation(marts_quality: DataFrame) -> DataFrame:
    """The correlation of rating with revenue and with units, as one row.

    The values are global and equal on every mart row; one aggregate returns
    them even when the mart is empty (as NULLs).
    """
    return marts_quality.agg(
        F.max("rating_revenue_correlation").alias("rating_revenue_correlation"),
        F.max("rating_qty_correlation").alias("rating_qty_correlation"),
    )


def most_reviewed(marts_quality: DataFrame) -> DataFrame:
    """The products with the most reviews, all ties included."""
    return marts_quality.where("is_most_reviews = 1").select(
        "product_id", "product_name", "product_category", "product_brand", "total_reviews"
    )
