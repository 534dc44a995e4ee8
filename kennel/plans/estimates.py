"""Sketch-based estimates: distinct customers and check-amount quantiles.

Both aggregates keep a fixed-size sketch per group and merge sketches before
the shuffle, so a store or country holding a large share of all rows costs no
more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 1% keeps the 5% bound at five sigma.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy, well inside 1% of n.
QUANTILE_ACCURACY = 10_000


def approx_customers_by_country(staging: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customer e-mails and exact sale rows per customer country."""
    return staging.groupBy("customer_country").agg(
        F.approx_count_distinct("customer_email", rsd).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("sale_rows"),
    )


def approx_store_check_quantiles(staging: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per store e-mail: amount rows, and approximate median and 90th percentile amount."""
    quantiles = F.percentile_approx("sale_total_price", [0.5, 0.9], accuracy)
    grouped = staging.groupBy("store_email").agg(
        F.count("sale_total_price").alias("amount_rows"), quantiles.alias("_q")
    )
    return grouped.select(
        "store_email",
        "amount_rows",
        F.col("_q")[0].cast("decimal(10,2)").alias("median_amount"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p90_amount"),
    )
