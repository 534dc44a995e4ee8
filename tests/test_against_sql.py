"""Every query that plain SQL can state, against DuckDB on the sf0.01 tables."""

from __future__ import annotations

import pytest

from frames import diff_rows, duck_rows
from kennel import jobs
from kennel.plans import checks_sql, marts_sql, star_sql

CASES = {
    "dim_customer": star_sql.DIM_CUSTOMER,
    "dim_seller": star_sql.DIM_SELLER,
    "dim_store": star_sql.DIM_STORE,
    "dim_supplier": star_sql.DIM_SUPPLIER,
    "dim_product": star_sql.DIM_PRODUCT,
    "fact_sales": star_sql.FACT_SALES,
    "v_country": star_sql.V_COUNTRY,
    "sales_detail": star_sql.SALES_DETAIL,
    "marts_product": marts_sql.MARTS_PRODUCT,
    "marts_customer": marts_sql.MARTS_CUSTOMER,
    "marts_time": marts_sql.MARTS_TIME,
    "marts_store": marts_sql.MARTS_STORE,
    "marts_supplier": marts_sql.MARTS_SUPPLIER,
    "marts_quality": marts_sql.MARTS_QUALITY,
    "marts_seller": marts_sql.MARTS_SELLER,
    "bought_together": marts_sql.BOUGHT_TOGETHER,
    "product_price_history": marts_sql.PRODUCT_PRICE_HISTORY,
    "sales_cube": marts_sql.SALES_CUBE,
    "customer_retention": marts_sql.CUSTOMER_RETENTION,
    "top_products": marts_sql.TOP_PRODUCTS,
    "category_revenue": marts_sql.CATEGORY_REVENUE,
    "product_ratings": marts_sql.PRODUCT_RATINGS,
    "top_customers": marts_sql.TOP_CUSTOMERS,
    "customers_by_country": marts_sql.CUSTOMERS_BY_COUNTRY,
    "customer_avg_check": marts_sql.CUSTOMER_AVG_CHECK,
    "sales_trends": marts_sql.SALES_TRENDS,
    "period_comparison": marts_sql.PERIOD_COMPARISON,
    "monthly_order_size": marts_sql.MONTHLY_ORDER_SIZE,
    "top_stores": marts_sql.TOP_STORES,
    "sales_by_location": marts_sql.SALES_BY_LOCATION,
    "store_avg_check": marts_sql.STORE_AVG_CHECK,
    "top_suppliers": marts_sql.TOP_SUPPLIERS,
    "supplier_avg_price": marts_sql.SUPPLIER_AVG_PRICE,
    "sales_by_supplier_country": marts_sql.SALES_BY_SUPPLIER_COUNTRY,
    "rating_extremes": marts_sql.RATING_EXTREMES,
    "rating_sales_correlation": marts_sql.RATING_SALES_CORRELATION,
    "most_reviewed": marts_sql.MOST_REVIEWED,
    "check_not_null": checks_sql.CHECK_NOT_NULL,
    "check_unique": checks_sql.CHECK_UNIQUE,
    "check_foreign_key": checks_sql.CHECK_FOREIGN_KEY,
    "check_domains": checks_sql.CHECK_DOMAINS,
    "repeated_sale_rows": checks_sql.REPEATED_SALE_ROWS,
    "upsert_customer_dimension": checks_sql.UPSERT_CUSTOMER_DIMENSION,
    "customer_pet_profile": marts_sql.CUSTOMER_PET_PROFILE,
    "product_lifecycle_sales": marts_sql.PRODUCT_LIFECYCLE_SALES,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, name):
    source = f"{data_dir}/sf0.01"
    columns, rows = duck_rows(source, CASES[name])
    problems = diff_rows(getattr(jobs, name)(spark, source), columns, rows)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", ["check_not_null", "check_domains", "repeated_sale_rows", "product_price_history"])
def test_staging_queries_on_odd_rows(spark, data_dir, name):
    source = f"{data_dir}/odd"
    columns, rows = duck_rows(source, CASES[name])
    problems = diff_rows(getattr(jobs, name)(spark, source), columns, rows)
    assert not problems, "\n".join(problems)
