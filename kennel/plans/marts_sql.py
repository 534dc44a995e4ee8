"""Reference SQL (DuckDB dialect) for the marts and reports, over ``sale_records``.

Unlike the Spark plans, which aggregate the fact before joining dimensions,
these read the joined ``sales_detail`` row by row, as the marts are defined.
"""

from kennel.plans.star_sql import STAR_VIEWS

_GROWTH = "CASE WHEN {p} IS NULL OR {p} = 0 THEN NULL ELSE CAST({c} - {p} AS DOUBLE) / CAST({p} AS DOUBLE) * 100 END"

MART_VIEWS = STAR_VIEWS + f""",
mp AS (
  SELECT product_id, product_name, product_category, product_brand,
         sum(sale_total_price) AS rev, sum(sale_quantity) AS qty,
         avg(product_rating) AS rating, sum(product_reviews) AS reviews
  FROM sales_detail GROUP BY ALL
),
marts_product AS (
  SELECT product_id, product_name, product_category, product_brand,
         CAST(rev AS DOUBLE) AS total_revenue, CAST(qty AS BIGINT) AS total_qty_sold,
         CAST(rating AS DOUBLE) AS avg_rating, CAST(reviews AS BIGINT) AS total_reviews,
         CAST(sum(rev) OVER (PARTITION BY product_category) AS DOUBLE) AS category_total_revenue,
         CAST(sum(qty) OVER (PARTITION BY product_category) AS BIGINT) AS category_total_qty_sold,
         CAST(CASE WHEN row_number() OVER (ORDER BY qty DESC NULLS LAST, product_id) <= 10 THEN 1 ELSE 0 END AS INTEGER)
           AS is_top10_sold
  FROM mp
),
mc AS (
  SELECT customer_id, customer_first_name, customer_last_name, customer_country,
         sum(sale_total_price) AS spend, count(*) AS orders
  FROM sales_detail GROUP BY ALL
),
marts_customer AS (
  SELECT customer_id, customer_first_name, customer_last_name, customer_country,
         CAST(spend AS DOUBLE) AS total_spend, CAST(orders AS BIGINT) AS order_count,
         CAST(spend AS DOUBLE) / orders AS avg_check,
         CAST(sum(spend) OVER (PARTITION BY customer_country) AS DOUBLE) AS country_total_spend,
         CAST(count(*) OVER (PARTITION BY customer_country) AS BIGINT) AS country_customer_count,
         CAST(CASE WHEN row_number() OVER (ORDER BY spend DESC NULLS LAST, customer_id) <= 10 THEN 1 ELSE 0 END AS INTEGER)
           AS is_top10_spend
  FROM mc
),
mt AS (
  SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
         monthname(min(sale_date)) AS month_name,
         sum(sale_total_price) AS rev, sum(sale_quantity) AS qty, count(*) AS orders
  FROM sales_detail GROUP BY 1, 2
),
mt2 AS (
  SELECT *, sum(rev) OVER (PARTITION BY year) AS yearly,
         lag(rev) OVER (ORDER BY year NULLS FIRST, month NULLS FIRST) AS prev_month,
         lag(rev) OVER (PARTITION BY month ORDER BY year NULLS FIRST) AS prev_year
  FROM mt
),
marts_time AS (
  SELECT year, month, month_name, CAST(rev AS DOUBLE) AS monthly_revenue, CAST(yearly AS DOUBLE) AS yearly_revenue,
         CAST(qty AS BIGINT) AS total_qty, CAST(orders AS BIGINT) AS order_count,
         CAST(rev AS DOUBLE) / orders AS avg_order_size,
         CAST(prev_month AS DOUBLE) AS prev_month_revenue,
         {_GROWTH.format(c="rev", p="prev_month")} AS month_over_month_growth_pct,
         CAST(prev_year AS DOUBLE) AS prev_year_revenue,
         {_GROWTH.format(c="rev", p="prev_year")} AS year_over_year_growth_pct
  FROM mt2
),
ms AS (
  SELECT store_id, store_name, store_city, store_country, sum(sale_total_price) AS rev, count(*) AS orders
  FROM sales_detail GROUP BY ALL
),
marts_store AS (
  SELECT store_id, store_name, store_city, store_country,
         CAST(rev AS DOUBLE) AS total_revenue, CAST(orders AS BIGINT) AS order_count,
         CAST(rev AS DOUBLE) / orders AS avg_check,
         CAST(sum(rev) OVER (PARTITION BY store_city, store_country) AS DOUBLE) AS location_total_revenue,
         CAST(sum(orders) OVER (PARTITION BY store_city, store_country) AS BIGINT) AS location_total_orders,
         CAST(sum(rev) OVER (PARTITION BY store_country) AS DOUBLE) AS country_total_revenue,
         CAST(sum(orders) OVER (PARTITION BY store_country) AS BIGINT) AS country_total_orders,
         CAST(CASE WHEN row_number() OVER (ORDER BY rev DESC NULLS LAST, store_id) <= 5 THEN 1 ELSE 0 END AS INTEGER)
           AS is_top5_revenue
  FROM ms
),
msu AS (
  SELECT supplier_id, supplier_name, supplier_country, sum(sale_total_price) AS rev,
         CAST((2 * CAST(sum(product_price) * 1000000 AS HUGEINT) + count(product_price))
              // (2 * count(product_price)) AS DOUBLE) / 1000000 AS avg_price,
         sum(sale_quantity) AS qty, count(*) AS orders
  FROM sales_detail GROUP BY ALL
),
marts_supplier AS (
  SELECT supplier_id, supplier_name, supplier_country, CAST(rev AS DOUBLE) AS total_revenue,
         avg_price AS avg_product_price, CAST(qty AS BIGINT) AS total_qty_sold, CAST(orders AS BIGINT) AS order_count,
         CAST(sum(rev) OVER (PARTITION BY supplier_country) AS DOUBLE) AS country_total_revenue,
         CAST(sum(orders) OVER (PARTITION BY supplier_country) AS BIGINT) AS country_total_orders,
         CAST(count(*) OVER (PARTITION BY supplier_country) AS BIGINT) AS country_supplier_count,
         CAST(CASE WHEN row_number() OVER (ORDER BY rev DESC NULLS LAST, supplier_id) <= 5 THEN 1 ELSE 0 END AS INTEGER)
           AS is_top5_revenue
  FROM msu
),
mq AS (
  SELECT product_id, product_name, product_category, product_brand, min(product_rating) AS rating,
         sum(product_reviews) AS reviews, sum(sale_total_price) AS rev, sum(sale_quantity) AS qty
  FROM sales_detail GROUP BY product_id, product_name, product_category, product_brand
),
mq_corr AS (
  SELECT round(covar_pop(x, r) / nullif(stddev_pop(x) * stddev_pop(r), 0), 4) AS rev_corr,
         round(covar_pop(x, q) / nullif(stddev_pop(x) * stddev_pop(q), 0), 4) AS qty_corr
  FROM (SELECT coalesce(CAST(rating AS DOUBLE), 0) AS x, coalesce(CAST(rev AS DOUBLE), 0) AS r,
               coalesce(CAST(qty AS DOUBLE), 0) AS q FROM mq)
),
marts_quality AS (
  SELECT product_id, product_name, product_category, product_brand, CAST(rating AS DOUBLE) AS product_rating,
         CAST(reviews AS BIGINT) AS total_reviews, CAST(rev AS DOUBLE) AS total_revenue,
         CAST(qty AS BIGINT) AS total_qty_sold,
         CAST(CASE WHEN rating IS NULL THEN NULL WHEN rating = max(rating) OVER () THEN 1 ELSE 0 END AS INTEGER)
           AS is_highest_rating,
         CAST(CASE WHEN rating IS NULL THEN NULL WHEN rating = min(rating) OVER () THEN 1 ELSE 0 END AS INTEGER)
           AS is_lowest_rating,
         CAST(CASE WHEN reviews IS NULL THEN NULL WHEN reviews = max(reviews) OVER () THEN 1 ELSE 0 END AS INTEGER)
           AS is_most_reviews,
         (SELECT rev_corr FROM mq_corr) AS rating_revenue_correlation,
         (SELECT qty_corr FROM mq_corr) AS rating_qty_correlation
  FROM mq
)
"""

MARTS_PRODUCT = MART_VIEWS + "SELECT * FROM marts_product"
MARTS_CUSTOMER = MART_VIEWS + "SELECT * FROM marts_customer"
MARTS_TIME = MART_VIEWS + "SELECT * FROM marts_time"
MARTS_STORE = MART_VIEWS + "SELECT * FROM marts_store"
MARTS_SUPPLIER = MART_VIEWS + "SELECT * FROM marts_supplier"
MARTS_QUALITY = MART_VIEWS + "SELECT * FROM marts_quality"

TOP_PRODUCTS = MART_VIEWS + """
SELECT product_id, product_name, product_category, product_brand, total_qty_sold, total_revenue
FROM marts_product WHERE is_top10_sold = 1"""

CATEGORY_REVENUE = MART_VIEWS + """
SELECT DISTINCT product_category, category_total_revenue, category_total_qty_sold FROM marts_product"""

PRODUCT_RATINGS = MART_VIEWS + """
SELECT product_id, product_name, product_category, product_brand, avg_rating, total_reviews FROM marts_product"""

TOP_CUSTOMERS = MART_VIEWS + """
SELECT customer_id, customer_first_name, customer_last_name, customer_country, total_spend, order_count
FROM marts_customer WHERE is_top10_spend = 1"""

CUSTOMERS_BY_COUNTRY = MART_VIEWS + """
SELECT DISTINCT customer_country, country_customer_count, country_total_spend FROM marts_customer"""

CUSTOMER_AVG_CHECK = MART_VIEWS + """
SELECT customer_id, customer_first_name, customer_last_name, total_spend, order_count, avg_check FROM marts_customer"""

SALES_TRENDS = MART_VIEWS + """
SELECT year, month, month_name, monthly_revenue, yearly_revenue, total_qty, order_count FROM marts_time"""

PERIOD_COMPARISON = MART_VIEWS + """
SELECT year, month, monthly_revenue, prev_month_revenue, month_over_month_growth_pct, prev_year_revenue,
       year_over_year_growth_pct FROM marts_time"""

MONTHLY_ORDER_SIZE = MART_VIEWS + """
SELECT year, month, month_name, avg_order_size FROM marts_time"""

TOP_STORES = MART_VIEWS + """
SELECT store_id, store_name, store_city, store_country, total_revenue, order_count
FROM marts_store WHERE is_top5_revenue = 1"""

SALES_BY_LOCATION = MART_VIEWS + """
SELECT DISTINCT store_city, store_country, location_total_revenue, location_total_orders, country_total_revenue,
       country_total_orders FROM marts_store"""

STORE_AVG_CHECK = MART_VIEWS + """
SELECT store_id, store_name, total_revenue, order_count, avg_check FROM marts_store"""

TOP_SUPPLIERS = MART_VIEWS + """
SELECT supplier_id, supplier_name, supplier_country, total_revenue, total_qty_sold, order_count
FROM marts_supplier WHERE is_top5_revenue = 1"""

SUPPLIER_AVG_PRICE = MART_VIEWS + """
SELECT supplier_id, supplier_name, avg_product_price FROM marts_supplier"""

SALES_BY_SUPPLIER_COUNTRY = MART_VIEWS + """
SELECT DISTINCT supplier_country, country_total_revenue, country_total_orders, country_supplier_count
FROM marts_supplier"""

RATING_EXTREMES = MART_VIEWS + """
SELECT product_id, product_name, product_rating, is_highest_rating, is_lowest_rating
FROM marts_quality WHERE is_highest_rating = 1 OR is_lowest_rating = 1"""

RATING_SALES_CORRELATION = MART_VIEWS + """
SELECT rev_corr AS rating_revenue_correlation, qty_corr AS rating_qty_correlation FROM mq_corr"""

MOST_REVIEWED = MART_VIEWS + """
SELECT product_id, product_name, product_category, product_brand, total_reviews
FROM marts_quality WHERE is_most_reviews = 1"""

CUSTOMER_PET_PROFILE = STAR_VIEWS + """,
per_customer AS (
  SELECT customer_id, count(*) AS orders, sum(sale_quantity) AS qty, sum(sale_total_price) AS spend
  FROM fact_sales GROUP BY customer_id
)
SELECT c.customer_pet_type, c.customer_pet_breed,
       CAST(count(*) AS BIGINT) AS customer_count,
       CAST(sum(p.orders) AS BIGINT) AS order_count,
       CAST(sum(p.qty) AS BIGINT) AS total_qty,
       CAST(sum(p.spend) AS DOUBLE) AS total_spend,
       CAST(sum(p.spend) AS DOUBLE) / count(*) AS avg_spend_per_customer,
       CAST(sum(p.spend) AS DOUBLE) * 100
         / NULLIF((SELECT CAST(sum(sale_total_price) AS DOUBLE) FROM fact_sales), 0) AS spend_share_pct
FROM per_customer p JOIN dim_customer c USING (customer_id)
GROUP BY c.customer_pet_type, c.customer_pet_breed"""

PRODUCT_LIFECYCLE_SALES = STAR_VIEWS + """
SELECT p.product_id, p.product_name, p.product_category, p.product_brand,
       CAST((year(f.sale_date) - year(p.product_release_date)) * 12
            + month(f.sale_date) - month(p.product_release_date) AS INTEGER) AS months_since_release,
       CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(f.sale_quantity) AS BIGINT) AS total_qty,
       CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue,
       CAST(min(date_diff('day', f.sale_date, p.product_expiry_date)) AS INTEGER) AS min_days_to_expiry,
       CAST(count(*) FILTER (WHERE f.sale_date > p.product_expiry_date) AS BIGINT) AS sales_after_expiry
FROM fact_sales f JOIN dim_product p USING (product_id)
GROUP BY ALL"""

MARTS_SELLER = STAR_VIEWS + """,
per_seller AS (
  SELECT seller_id, d.seller_first_name, d.seller_last_name, d.seller_country,
         sum(sale_total_price) AS rev, sum(sale_quantity) AS qty, count(*) AS n
  FROM sale_records JOIN dim_seller d USING (seller_email) GROUP BY ALL
)
SELECT seller_id, seller_first_name, seller_last_name, seller_country,
       CAST(rev AS DOUBLE) AS total_revenue, CAST(qty AS BIGINT) AS total_qty_sold, n AS order_count,
       CAST(rev AS DOUBLE) / n AS avg_check,
       CAST(sum(rev) OVER (PARTITION BY seller_country) AS DOUBLE) AS country_total_revenue,
       CAST(sum(n) OVER (PARTITION BY seller_country) AS BIGINT) AS country_total_orders,
       count(*) OVER (PARTITION BY seller_country) AS country_seller_count,
       CAST(row_number() OVER (ORDER BY rev DESC NULLS LAST, seller_id) <= 5 AS INTEGER) AS is_top5_revenue
FROM per_seller"""

CUSTOMER_RETENTION = """
WITH sales AS (
  SELECT customer_email, CAST(date_trunc('month', sale_date) AS DATE) AS month, sale_total_price
  FROM sale_records WHERE customer_email IS NOT NULL AND sale_date IS NOT NULL
),
starts AS (SELECT customer_email, min(month) AS cohort_month FROM sales GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM starts GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since_first, cohort_customers,
       count(DISTINCT customer_email) AS active_customers,
       count(DISTINCT customer_email) / cohort_customers AS retention_rate,
       CAST(sum(sale_total_price) AS DOUBLE) AS revenue
FROM sales JOIN starts USING (customer_email) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_customers"""

BOUGHT_TOGETHER = """
WITH bought AS (
  SELECT DISTINCT customer_email, product_name, product_category, product_brand FROM sale_records
  WHERE customer_email IS NOT NULL AND product_name IS NOT NULL AND product_category IS NOT NULL AND product_brand IS NOT NULL
), sizes AS (
  SELECT product_name, product_category, product_brand, count(*) AS customers FROM bought GROUP BY ALL
), pairs AS (
  SELECT a.product_name, a.product_category, a.product_brand, b.product_name AS companion_name,
    b.product_category AS companion_category, b.product_brand AS companion_brand, count(*) AS shared_customers
  FROM bought a JOIN bought b USING (customer_email)
  WHERE (a.product_name, a.product_category, a.product_brand) <> (b.product_name, b.product_category, b.product_brand)
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY product_name, product_category, product_brand
    ORDER BY shared_customers DESC, companion_name, companion_category, companion_brand) AS companion_rank
  FROM pairs
)
SELECT product_name, product_category, product_brand, companion_rank, companion_name, companion_category, companion_brand,
  shared_customers, shared_customers / customers AS customer_share
FROM ranked JOIN sizes USING (product_name, product_category, product_brand)
WHERE companion_rank <= 10
"""

PRODUCT_PRICE_HISTORY = """
WITH sales AS (
  SELECT * FROM sale_records
  WHERE product_name IS NOT NULL AND product_category IS NOT NULL AND product_brand IS NOT NULL
    AND sale_date IS NOT NULL AND product_price IS NOT NULL
),
day_price AS (
  SELECT product_name, product_category, product_brand, sale_date, product_price AS list_price
  FROM sales GROUP BY product_name, product_category, product_brand, sale_date, product_price
  QUALIFY row_number() OVER (PARTITION BY product_name, product_category, product_brand, sale_date
                             ORDER BY count(*) DESC, product_price) = 1
),
starts AS (
  SELECT *, lag(list_price) OVER (PARTITION BY product_name, product_category, product_brand ORDER BY sale_date) AS earlier
  FROM day_price
  QUALIFY earlier IS DISTINCT FROM list_price
),
periods AS (
  SELECT *, lead(sale_date) OVER (PARTITION BY product_name, product_category, product_brand ORDER BY sale_date) AS following
  FROM starts
)
SELECT p.product_name, p.product_category, p.product_brand, p.sale_date AS valid_from,
       CAST(p.following - INTERVAL 1 DAY AS DATE) AS valid_to, p.list_price,
       CAST(count(*) AS BIGINT) AS order_count, CAST(sum(s.sale_quantity) AS BIGINT) AS total_qty,
       CAST(sum(s.sale_total_price) AS DOUBLE) AS total_revenue
FROM periods p JOIN sales s
  ON s.product_name = p.product_name AND s.product_category = p.product_category AND s.product_brand = p.product_brand
 AND s.sale_date >= p.sale_date AND (p.following IS NULL OR s.sale_date < p.following)
GROUP BY ALL"""

SALES_CUBE = STAR_VIEWS + """
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END,
                 CASE WHEN grouping(product_category) = 0 THEN 'product_category' END,
                 CASE WHEN grouping(customer_country) = 0 THEN 'customer_country' END,
                 CASE WHEN grouping(store_country) = 0 THEN 'store_country' END) AS grouped_by,
       CAST(year AS INTEGER) AS year, product_category, customer_country, store_country,
       CAST(count(*) AS BIGINT) AS order_count, CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
       CAST(sum(sale_quantity) AS BIGINT) AS total_qty, CAST(sum(sale_total_price) AS DOUBLE) AS total_revenue
FROM (SELECT *, year(sale_date) AS year FROM sales_detail)
GROUP BY CUBE (year, product_category, customer_country, store_country)"""
