"""Reference SQL (DuckDB dialect) for the checks and the customer merge."""

from kennel.plans.star_sql import STAR_VIEWS
from kennel.schemas import STAGING_NAMES, TEXT_LIMITS

CHECK_NOT_NULL = """
WITH store_survivor AS (
  SELECT store_name FROM (
    SELECT store_name, row_number() OVER (
      PARTITION BY store_email
      ORDER BY id NULLS FIRST, store_name NULLS FIRST, store_location NULLS FIRST, store_city NULLS FIRST,
               store_state NULLS FIRST, store_country NULLS FIRST, store_phone NULLS FIRST,
               store_email NULLS FIRST) AS rn
    FROM sale_records) WHERE rn = 1
), supplier_survivor AS (
  SELECT supplier_name FROM (
    SELECT supplier_name, row_number() OVER (
      PARTITION BY supplier_email
      ORDER BY id NULLS FIRST, supplier_name NULLS FIRST, supplier_contact NULLS FIRST,
               supplier_email NULLS FIRST, supplier_phone NULLS FIRST, supplier_address NULLS FIRST,
               supplier_city NULLS FIRST, supplier_country NULLS FIRST) AS rn
    FROM sale_records) WHERE rn = 1
)
SELECT 'sale_records' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM sale_records
UNION ALL SELECT 'sale_records', 'customer_email', count(*) FILTER (WHERE customer_email IS NULL) FROM sale_records
UNION ALL SELECT 'sale_records', 'seller_email', count(*) FILTER (WHERE seller_email IS NULL) FROM sale_records
UNION ALL SELECT 'sale_records', 'store_email', count(*) FILTER (WHERE store_email IS NULL) FROM sale_records
UNION ALL SELECT 'sale_records', 'supplier_email', count(*) FILTER (WHERE supplier_email IS NULL) FROM sale_records
UNION ALL SELECT 'sale_records', 'product_name', count(*) FILTER (WHERE product_name IS NULL) FROM sale_records
UNION ALL SELECT 'sale_records', 'product_category', count(*) FILTER (WHERE product_category IS NULL) FROM sale_records
UNION ALL SELECT 'sale_records', 'product_brand', count(*) FILTER (WHERE product_brand IS NULL) FROM sale_records
UNION ALL SELECT 'dim_store', 'store_name', count(*) FILTER (WHERE store_name IS NULL) FROM store_survivor
UNION ALL SELECT 'dim_supplier', 'supplier_name', count(*) FILTER (WHERE supplier_name IS NULL) FROM supplier_survivor
"""

_UNIQUE_RULES = (
    ("dim_customer", "customer_id"), ("dim_customer", "customer_email"),
    ("dim_seller", "seller_id"), ("dim_seller", "seller_email"),
    ("dim_store", "store_id"), ("dim_store", "store_email"),
    ("dim_supplier", "supplier_id"), ("dim_supplier", "supplier_email"),
    ("dim_product", "product_id"), ("fact_sales", "sale_id"),
)

CHECK_UNIQUE = STAR_VIEWS + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"(SELECT count(*) FROM (SELECT {c} FROM {t} GROUP BY {c} HAVING count(*) > 1)) AS violations"
    for t, c in _UNIQUE_RULES
)

CHECK_FOREIGN_KEY = STAR_VIEWS + "\nUNION ALL\n".join(
    f"SELECT '{k}' AS column_name, '{t}' AS dimension, "
    f"(SELECT count(*) FROM fact_sales f WHERE f.{k} IS NOT NULL AND f.{k} NOT IN (SELECT {k} FROM {t})) AS violations"
    for k, t in (
        ("customer_id", "dim_customer"), ("seller_id", "dim_seller"), ("store_id", "dim_store"),
        ("supplier_id", "dim_supplier"), ("product_id", "dim_product"),
    )
)

CHECK_DOMAINS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({n} AS INTEGER) AS max_length, "
    f"count(*) FILTER (WHERE length({c}) > {n}) AS violations FROM sale_records"
    for c, n in TEXT_LIMITS.items()
)

_ALL = ", ".join(STAGING_NAMES)

REPEATED_SALE_ROWS = f"""
SELECT {_ALL}, count(*) AS occurrences FROM sale_records GROUP BY ALL HAVING count(*) > 1
"""

UPSERT_CUSTOMER_DIMENSION = """
WITH incoming AS (
  SELECT customer_first_name, customer_last_name, customer_age, customer_email, customer_country,
         customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_email
      ORDER BY id NULLS FIRST, customer_first_name NULLS FIRST, customer_last_name NULLS FIRST,
               customer_age NULLS FIRST, customer_email NULLS FIRST, customer_country NULLS FIRST,
               customer_postal_code NULLS FIRST, customer_pet_type NULLS FIRST,
               customer_pet_name NULLS FIRST, customer_pet_breed NULLS FIRST) AS rn
    FROM sale_records) WHERE rn = 1
), top AS (SELECT coalesce(max(customer_id), 0) AS m FROM published_customers)
SELECT p.customer_id, i.customer_first_name, i.customer_last_name, i.customer_age, i.customer_email,
       i.customer_country, i.customer_postal_code, i.customer_pet_type, i.customer_pet_name, i.customer_pet_breed
FROM incoming i JOIN published_customers p ON i.customer_email = p.customer_email
UNION ALL
SELECT p.* FROM published_customers p WHERE p.customer_email NOT IN (SELECT customer_email FROM incoming)
UNION ALL
SELECT CAST((SELECT m FROM top) + row_number() OVER (ORDER BY i.customer_email) AS BIGINT),
       i.customer_first_name, i.customer_last_name, i.customer_age, i.customer_email, i.customer_country,
       i.customer_postal_code, i.customer_pet_type, i.customer_pet_name, i.customer_pet_breed
FROM incoming i WHERE i.customer_email NOT IN (SELECT customer_email FROM published_customers)
"""
