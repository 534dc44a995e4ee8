"""Checks on a deliberately broken star: each one must count its violations exactly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kennel.plans import marts, star as star_plan
from kennel.plans.checks import check_foreign_key, check_unique
from kennel.plans.star import Star, build_star, staged_countries
from kennel.schemas import DIMENSIONS, STAGING_NAMES, STAGING_SCHEMA
from kennel.sources.staging import read_staging


def test_foreign_key_counts_orphan_fact_rows(spark):
    # Customer keys 7 (twice) and 9 (three times) have no dimension row; a NULL key is allowed.
    customers = [1, 2, 2, 7, 7, 9, 9, 9, None]
    fact = spark.createDataFrame(
        [(c, 1, 1, 1, 1) for c in customers],
        "customer_id bigint, seller_id bigint, store_id bigint, supplier_id bigint, product_id bigint",
    )
    dims = {
        spec.table: spark.createDataFrame([(k,) for k in ((1, 2) if spec.table == "dim_customer" else (1,))], f"{spec.key} bigint")
        for spec in DIMENSIONS
    }
    star = Star(fact_sales=fact, resolved=False, **dims)
    got = {r.column_name: (r.dimension, r.violations) for r in check_foreign_key(star).collect()}
    assert got == {
        "customer_id": ("dim_customer", 5),
        "seller_id": ("dim_seller", 0),
        "store_id": ("dim_store", 0),
        "supplier_id": ("dim_supplier", 0),
        "product_id": ("dim_product", 0),
    }


def test_unique_counts_repeated_keys(spark):
    dims = {
        spec.table: spark.createDataFrame([(1, "a"), (2, "a"), (2, "b")], f"{spec.key} bigint, {spec.natural_key[0]} string")
        for spec in DIMENSIONS
    }
    star = Star(fact_sales=spark.createDataFrame([(1,), (5,), (5,), (5,)], "sale_id bigint"), **dims)
    assert [r.violations for r in check_unique(star).collect()] == [1] * 10


def test_unique_counts_missing_negative_and_distant_numbers(spark):
    dims = {
        spec.table: spark.createDataFrame([(None, "a"), (None, None), (-40_000, None)], f"{spec.key} bigint, {spec.natural_key[0]} string")
        for spec in DIMENSIONS
    }
    numbers = spark.range(-70_000, 200_000).unionByName(spark.createDataFrame([(-70_000,), (0,), (0,), (199_999,), (None,)], "id bigint"))
    found = {(r.table_name, r.column_name): r.violations for r in check_unique(Star(fact_sales=numbers.withColumnRenamed("id", "sale_id"), **dims)).collect()}
    assert found.pop(("fact_sales", "sale_id")) == 3
    assert set(found.values()) == {1} and len(found) == 9


@pytest.mark.parametrize("missing", ["customer_email", "store_name"])
def test_a_missing_key_or_name_fails_the_countries(spark, data_dir, missing):
    staging = read_staging(spark, f"{data_dir}/sf0.001")
    with pytest.raises(Exception, match=f"NULL {missing}"):
        staged_countries(staging.withColumn(missing, F.lit(None).cast("string"))).collect()


@pytest.mark.parametrize("missing", ["customer_email", "seller_email", "id"])
@pytest.mark.parametrize("mart", ["marts_product", "marts_time"])
def test_a_missing_key_fails_every_mart_and_the_star(spark, data_dir, mart, missing):
    staging = read_staging(spark, f"{data_dir}/sf0.001")
    first = F.col("id") == staging.agg(F.max("id")).scalar()
    broken = staging.withColumn(missing, F.when(~first, F.col(missing)))
    with pytest.raises(Exception, match="the star cannot be built"):
        marts.MART_BUILDERS[mart](marts.StagedTotals(broken)).collect()
    with pytest.raises(Exception, match="the star cannot be built"):
        build_star(broken).fact_sales.collect()


def test_small_dimensions_are_looked_up_without_shuffling_the_sales(spark, monkeypatch):
    columns = dict.fromkeys(STAGING_NAMES) | {column: "a" for spec in DIMENSIONS for column in spec.natural_key} | {"id": 1}
    sales = spark.createDataFrame([tuple(columns.values())] * 3, STAGING_SCHEMA)
    monkeypatch.setattr(star_plan, "number_rows", lambda rows, order, name: rows.withColumn(name, F.lit(1)))
    fact = star_plan.build_fact(sales, {spec.table: star_plan.build_dimension(sales.fillna("a"), spec) for spec in DIMENSIONS})
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 5 and "SortMergeJoin" not in plan
    assert [tuple(row[spec.key] for spec in DIMENSIONS) for row in fact.collect()] == [(1, 1, 1, 1, 1)] * 3
