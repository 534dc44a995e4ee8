"""Sketch estimates stay inside their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from kennel.plans import estimates
from kennel.sources.staging import read_staging


def test_distinct_customers_within_five_percent(spark, data_dir):
    staging = read_staging(spark, f"{data_dir}/sf0.01")
    exact = {
        r.customer_country: (r.n, r.rows)
        for r in staging.groupBy("customer_country")
        .agg(F.countDistinct("customer_email").alias("n"), F.count(F.lit(1)).alias("rows"))
        .collect()
    }
    got = estimates.approx_customers_by_country(staging).collect()
    assert {r.customer_country for r in got} == set(exact)
    for r in got:
        n, rows = exact[r.customer_country]
        assert abs(r.approx_customers - n) <= 0.05 * n
        assert r.sale_rows == rows


def test_quantiles_are_amounts_within_one_percent_of_rank(spark, data_dir):
    staging = read_staging(spark, f"{data_dir}/sf0.01")
    amounts: dict = {}
    for r in staging.select("store_email", "sale_total_price").collect():
        amounts.setdefault(r.store_email, [])
        if r.sale_total_price is not None:
            amounts[r.store_email].append(r.sale_total_price)
    for r in estimates.approx_store_check_quantiles(staging).collect():
        values = sorted(amounts[r.store_email])
        n = len(values)
        assert r.amount_rows == n
        for q, got in ((0.5, r.median_amount), (0.9, r.p90_amount)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, got
            assert min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)
