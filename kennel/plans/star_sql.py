"""Reference SQL (DuckDB dialect) for the star, over a view named ``sale_records``.

Each constant states in plain SQL what the Spark builder of the same name
returns; the tests run both and compare.  Window functions over whole tables
are fine here: these are checks on small inputs, not the production plan.
"""

DIM_CUSTOMER = """
SELECT CAST(row_number() OVER (ORDER BY customer_email) AS BIGINT) AS customer_id,
       customer_first_name, customer_last_name, customer_age, customer_email, customer_country,
       customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_email
    ORDER BY id NULLS FIRST, customer_first_name NULLS FIRST, customer_last_name NULLS FIRST,
             customer_age NULLS FIRST, customer_email NULLS FIRST, customer_country NULLS FIRST,
             customer_postal_code NULLS FIRST, customer_pet_type NULLS FIRST,
             customer_pet_name NULLS FIRST, customer_pet_breed NULLS FIRST) AS rn
  FROM sale_records
) WHERE rn = 1
"""

DIM_SELLER = """
SELECT CAST(row_number() OVER (ORDER BY seller_email) AS BIGINT) AS seller_id,
       seller_first_name, seller_last_name, seller_email, seller_country, seller_postal_code
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY seller_email
    ORDER BY id NULLS FIRST, seller_first_name NULLS FIRST, seller_last_name NULLS FIRST,
             seller_email NULLS FIRST, seller_country NULLS FIRST, seller_postal_code NULLS FIRST) AS rn
  FROM sale_records
) WHERE rn = 1
"""

DIM_STORE = """
SELECT CAST(row_number() OVER (ORDER BY store_email) AS BIGINT) AS store_id,
       store_name, store_location, store_city, store_state, store_country, store_phone, store_email
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY store_email
    ORDER BY id NULLS FIRST, store_name NULLS FIRST, store_location NULLS FIRST, store_city NULLS FIRST,
             store_state NULLS FIRST, store_country NULLS FIRST, store_phone NULLS FIRST,
             store_email NULLS FIRST) AS rn
  FROM sale_records
) WHERE rn = 1
"""

DIM_SUPPLIER = """
SELECT CAST(row_number() OVER (ORDER BY supplier_email) AS BIGINT) AS supplier_id,
       supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address,
       supplier_city, supplier_country
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY supplier_email
    ORDER BY id NULLS FIRST, supplier_name NULLS FIRST, supplier_contact NULLS FIRST,
             supplier_email NULLS FIRST, supplier_phone NULLS FIRST, supplier_address NULLS FIRST,
             supplier_city NULLS FIRST, supplier_country NULLS FIRST) AS rn
  FROM sale_records
) WHERE rn = 1
"""

DIM_PRODUCT = """
SELECT CAST(row_number() OVER (ORDER BY product_name, product_category, product_brand) AS BIGINT) AS product_id,
       product_name, product_category, pet_category, product_price, product_quantity, product_weight,
       product_color, product_size, product_brand, product_material, product_description,
       product_rating, product_reviews, product_release_date, product_expiry_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY product_name, product_category, product_brand
    ORDER BY id NULLS FIRST, product_name NULLS FIRST, product_category NULLS FIRST,
             pet_category NULLS FIRST, product_price NULLS FIRST, product_quantity NULLS FIRST,
             product_weight NULLS FIRST, product_color NULLS FIRST, product_size NULLS FIRST,
             product_brand NULLS FIRST, product_material NULLS FIRST, product_description NULLS FIRST,
             product_rating NULLS FIRST, product_reviews NULLS FIRST, product_release_date NULLS FIRST,
             product_expiry_date NULLS FIRST) AS rn
  FROM sale_records
) WHERE rn = 1
"""

STAR_VIEWS = f"""
WITH dim_customer AS ({DIM_CUSTOMER}),
dim_seller AS ({DIM_SELLER}),
dim_store AS ({DIM_STORE}),
dim_supplier AS ({DIM_SUPPLIER}),
dim_product AS ({DIM_PRODUCT}),
fact_rows AS (
  SELECT s.id AS mock_data_id, s.sale_date, c.customer_id, se.seller_id, st.store_id, su.supplier_id,
         p.product_id, s.sale_quantity, s.sale_total_price
  FROM sale_records s
  JOIN dim_customer c ON s.customer_email = c.customer_email
  JOIN dim_seller se ON s.seller_email = se.seller_email
  JOIN dim_store st ON s.store_email = st.store_email
  JOIN dim_supplier su ON s.supplier_email = su.supplier_email
  JOIN dim_product p ON s.product_name = p.product_name AND s.product_category = p.product_category
                    AND s.product_brand = p.product_brand
),
fact_sales AS (
  SELECT CAST(row_number() OVER (
           ORDER BY mock_data_id NULLS FIRST, sale_date NULLS FIRST, customer_id NULLS FIRST,
                    seller_id NULLS FIRST, store_id NULLS FIRST, supplier_id NULLS FIRST,
                    product_id NULLS FIRST, sale_quantity NULLS FIRST, sale_total_price NULLS FIRST)
         AS BIGINT) AS sale_id, *
  FROM fact_rows
),
sales_detail AS (
  SELECT f.sale_id, f.sale_date, f.sale_quantity, f.sale_total_price,
         p.product_id, p.product_name, p.product_category, p.product_brand, p.product_price,
         p.product_rating, p.product_reviews,
         c.customer_id, c.customer_first_name, c.customer_last_name, c.customer_country,
         st.store_id, st.store_name, st.store_city, st.store_country,
         su.supplier_id, su.supplier_name, su.supplier_country
  FROM fact_sales f
  JOIN dim_product p ON f.product_id = p.product_id
  JOIN dim_customer c ON f.customer_id = c.customer_id
  JOIN dim_store st ON f.store_id = st.store_id
  JOIN dim_supplier su ON f.supplier_id = su.supplier_id
)
"""

FACT_SALES = STAR_VIEWS + "SELECT * FROM fact_sales"

SALES_DETAIL = STAR_VIEWS + "SELECT * FROM sales_detail"

V_COUNTRY = STAR_VIEWS + """
SELECT customer_country AS country FROM dim_customer
UNION SELECT seller_country FROM dim_seller
UNION SELECT store_country FROM dim_store
UNION SELECT supplier_country FROM dim_supplier
"""
