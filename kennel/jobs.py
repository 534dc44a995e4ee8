"""Entry points over a source folder: each takes ``(spark, source)``.

``source`` is a folder holding the stored tables (``sale_records.parquet``,
``sale_csv_records.parquet``, ``published_customers.parquet``).  Every entry
point reads the tables anew and builds only the dimensions and totals that its
result needs.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from kennel.plans import (
    baskets, checks, conform, cube, customers, estimates, forecast, ingest, lifecycle, marts, prices, profile, reports, warehouse,
)
from kennel.plans.star import Star, build_dimension, build_star, sales_detail as _sales_detail, staged_countries
from kennel.schemas import DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, DIM_STORE, DIM_SUPPLIER, MARTS
from kennel.session import scratch_path
from kennel.sources import jdbc
from kennel.sources.staging import read_staging, read_table
from kennel.sources.tables import TableStore, new_run_id

LANDED_RECORDS = "sale_csv_records"
PUBLISHED_CUSTOMERS = "published_customers"


def star(spark: SparkSession, source: str) -> Star:
    """The star built from the staging table of ``source``."""
    return build_star(read_staging(spark, source))


def sales_totals(spark: SparkSession, source: str) -> marts.SalesTotals:
    """What one mart or report needs of ``source``'s sales, computed when it asks for it."""
    return marts.StagedTotals(read_staging(spark, source))


# -- star -------------------------------------------------------------------

def dim_customer(spark: SparkSession, source: str) -> DataFrame:
    return build_dimension(read_staging(spark, source), DIM_CUSTOMER)


def dim_seller(spark: SparkSession, source: str) -> DataFrame:
    return build_dimension(read_staging(spark, source), DIM_SELLER)


def dim_store(spark: SparkSession, source: str) -> DataFrame:
    return build_dimension(read_staging(spark, source), DIM_STORE)


def dim_supplier(spark: SparkSession, source: str) -> DataFrame:
    return build_dimension(read_staging(spark, source), DIM_SUPPLIER)


def dim_product(spark: SparkSession, source: str) -> DataFrame:
    return build_dimension(read_staging(spark, source), DIM_PRODUCT)


def fact_sales(spark: SparkSession, source: str) -> DataFrame:
    return star(spark, source).fact_sales


def v_country(spark: SparkSession, source: str) -> DataFrame:
    return staged_countries(read_staging(spark, source))


def sales_detail(spark: SparkSession, source: str) -> DataFrame:
    return _sales_detail(star(spark, source))


# -- marts ------------------------------------------------------------------

def marts_product(spark: SparkSession, source: str) -> DataFrame:
    return marts.marts_product(sales_totals(spark, source))


def marts_customer(spark: SparkSession, source: str) -> DataFrame:
    return marts.marts_customer(sales_totals(spark, source))


def marts_time(spark: SparkSession, source: str) -> DataFrame:
    return marts.marts_time(sales_totals(spark, source))


def marts_store(spark: SparkSession, source: str) -> DataFrame:
    return marts.marts_store(sales_totals(spark, source))


def marts_supplier(spark: SparkSession, source: str) -> DataFrame:
    return marts.marts_supplier(sales_totals(spark, source))


def marts_quality(spark: SparkSession, source: str) -> DataFrame:
    return marts.marts_quality(sales_totals(spark, source))


def marts_seller(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The seller mart, published in ``target`` in the order of its key."""
    store, run_id = TableStore(spark, target or _target(spark, "sellers")), new_run_id()
    store.write(run_id, "marts_seller", marts.marts_seller(read_staging(spark, source)), ("seller_id",))
    store.commit(run_id)
    return store.read("marts_seller")


# -- reports ----------------------------------------------------------------

def top_products(spark: SparkSession, source: str) -> DataFrame:
    return reports.top_products(marts_product(spark, source))


def category_revenue(spark: SparkSession, source: str) -> DataFrame:
    return reports.category_revenue(marts_product(spark, source))


def product_ratings(spark: SparkSession, source: str) -> DataFrame:
    return reports.product_ratings(marts_product(spark, source))


def top_customers(spark: SparkSession, source: str) -> DataFrame:
    return reports.top_customers(marts_customer(spark, source))


def customers_by_country(spark: SparkSession, source: str) -> DataFrame:
    return reports.customers_by_country(marts_customer(spark, source))


def customer_avg_check(spark: SparkSession, source: str) -> DataFrame:
    return reports.customer_avg_check(marts_customer(spark, source))


def sales_trends(spark: SparkSession, source: str) -> DataFrame:
    return reports.sales_trends(marts_time(spark, source))


def period_comparison(spark: SparkSession, source: str) -> DataFrame:
    return reports.period_comparison(marts_time(spark, source))


def monthly_order_size(spark: SparkSession, source: str) -> DataFrame:
    return reports.monthly_order_size(marts_time(spark, source))


def top_stores(spark: SparkSession, source: str) -> DataFrame:
    return reports.top_stores(marts_store(spark, source))


def sales_by_location(spark: SparkSession, source: str) -> DataFrame:
    return reports.sales_by_location(marts_store(spark, source))


def store_avg_check(spark: SparkSession, source: str) -> DataFrame:
    return reports.store_avg_check(marts_store(spark, source))


def top_suppliers(spark: SparkSession, source: str) -> DataFrame:
    return reports.top_suppliers(marts_supplier(spark, source))


def supplier_avg_price(spark: SparkSession, source: str) -> DataFrame:
    return reports.supplier_avg_price(marts_supplier(spark, source))


def sales_by_supplier_country(spark: SparkSession, source: str) -> DataFrame:
    return reports.sales_by_supplier_country(marts_supplier(spark, source))


def rating_extremes(spark: SparkSession, source: str) -> DataFrame:
    return reports.rating_extremes(marts_quality(spark, source))


def rating_sales_correlation(spark: SparkSession, source: str) -> DataFrame:
    return reports.rating_sales_correlation(marts_quality(spark, source))


def most_reviewed(spark: SparkSession, source: str) -> DataFrame:
    return reports.most_reviewed(marts_quality(spark, source))


# -- checks -----------------------------------------------------------------

def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    return checks.check_not_null(read_staging(spark, source))


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    return checks.check_unique(star(spark, source))


def check_foreign_key(spark: SparkSession, source: str) -> DataFrame:
    return checks.check_foreign_key(star(spark, source))


def check_domains(spark: SparkSession, source: str) -> DataFrame:
    return checks.check_domains(read_staging(spark, source))


def repeated_sale_rows(spark: SparkSession, source: str) -> DataFrame:
    return checks.repeated_sale_rows(read_staging(spark, source))


# -- estimates and customers ------------------------------------------------

def approx_customers_by_country(spark: SparkSession, source: str) -> DataFrame:
    return estimates.approx_customers_by_country(read_staging(spark, source))


def approx_store_check_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return estimates.approx_store_check_quantiles(read_staging(spark, source))


def upsert_customer_dimension(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Merges staging's customers into the dimension last published in ``target``, else that of ``source``."""
    store, run_id = TableStore(spark, target or _target(spark, "customers")), new_run_id()
    known = store.has(PUBLISHED_CUSTOMERS)
    published = store.read(PUBLISHED_CUSTOMERS) if known else read_table(spark, source, PUBLISHED_CUSTOMERS)
    merged = customers.upsert_customer_dimension(published, read_staging(spark, source))
    store.write(run_id, PUBLISHED_CUSTOMERS, merged)
    store.commit(run_id)
    return store.read(PUBLISHED_CUSTOMERS)


def customer_segments(spark: SparkSession, source: str) -> DataFrame:
    return customers.customer_segments(sales_totals(spark, source))


def bought_together(spark: SparkSession, source: str) -> DataFrame:
    return baskets.bought_together(read_staging(spark, source))


def product_price_history(spark: SparkSession, source: str) -> DataFrame:
    return prices.product_price_history(read_staging(spark, source))


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    return cube.sales_cube(read_staging(spark, source))


def profile_staging(spark: SparkSession, source: str) -> DataFrame:
    return profile.profile_staging(read_staging(spark, source))


def customer_retention(spark: SparkSession, source: str) -> DataFrame:
    return customers.customer_retention(read_staging(spark, source))


def conform_sale_keys(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Writes staging with one spelling per key, and the list of changed spellings; returns the former."""
    store, run_id = TableStore(spark, target or _target(spark, "conformed")), new_run_id()
    staging = read_staging(spark, source)
    store.write(run_id, "changed_spellings", conform.changed_spellings(staging))
    changes = store.read_runs("changed_spellings", [run_id])
    store.write(run_id, "sale_records", conform.conform_sale_keys(staging, changes))
    store.commit(run_id)
    return store.read("sale_records")


def customer_pet_profile(spark: SparkSession, source: str) -> DataFrame:
    return customers.customer_pet_profile(sales_totals(spark, source))


def product_lifecycle_sales(spark: SparkSession, source: str) -> DataFrame:
    return lifecycle.product_lifecycle_sales(sales_totals(spark, source))


# -- landed files -----------------------------------------------------------

def _landed(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, LANDED_RECORDS)


def ingest_sale_files(spark: SparkSession, source: str) -> DataFrame:
    return ingest.ingest_sale_files(_landed(spark, source))


def sale_file_rejections(spark: SparkSession, source: str) -> DataFrame:
    return ingest.sale_file_rejections(_landed(spark, source))


def load_audit(spark: SparkSession, source: str) -> DataFrame:
    return ingest.load_audit(_landed(spark, source))


def redelivered_files(spark: SparkSession, source: str) -> DataFrame:
    return ingest.redelivered_files(_landed(spark, source))


def late_sales_by_file(spark: SparkSession, source: str) -> DataFrame:
    return ingest.late_sales_by_file(_landed(spark, source))


# -- publishing jobs --------------------------------------------------------

def _target(spark: SparkSession, what: str) -> str:
    """A fresh folder for one run's published tables, below the shared checkpoint folder."""
    return scratch_path(spark, "published", f"{what}-{new_run_id()}")


def _standing_target(spark: SparkSession, source: str) -> str:
    """The folder where this session keeps the warehouse of ``source`` when no other is named."""
    return scratch_path(spark, "published", "warehouse-of-" + sha256(source.rstrip("/").encode()).hexdigest()[:16])


def build_star_schema(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    return warehouse.build_star_schema(read_staging(spark, source), target or _target(spark, "star"))


def build_marts(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    return warehouse.build_marts(read_staging(spark, source), target or _target(spark, "marts"))


def refresh_warehouse(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Rebuilds the warehouse in ``target`` from ``source``'s staging and all files loaded there since."""
    target = target or _target(spark, "warehouse")
    return warehouse.refresh_warehouse(warehouse.current_staging(read_staging(spark, source), target), target)


def mart_freshness(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """How current each published table is; publishes the warehouse first where there is none yet."""
    target = target or _standing_target(spark, source)
    if not TableStore(spark, target).has("fact_sales"):
        refresh_warehouse(spark, source, target)
    return warehouse.mart_freshness(spark, target)


def append_sale_batch(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    return warehouse.append_sale_batch(read_staging(spark, source), _landed(spark, source), target or _target(spark, "staging"))


def load_and_refresh(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    return warehouse.load_and_refresh(
        read_staging(spark, source), _landed(spark, source), target or _target(spark, "warehouse")
    )


def incremental_star_refresh(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    return warehouse.incremental_star_refresh(
        read_staging(spark, source), _landed(spark, source), target or _target(spark, "warehouse")
    )


def load_csv_folder(spark: SparkSession, source: str, folder: str, target: str | None = None) -> DataFrame:
    """Loads the sale CSV files of ``folder``; their rows behind the name of the file they came from."""
    return warehouse.load_csv_folder(read_staging(spark, source), folder, target or _target(spark, "staging"))


def incremental_mart_refresh(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    return warehouse.incremental_mart_refresh(
        read_staging(spark, source), _landed(spark, source), target or _target(spark, "marts")
    )


def roll_back_refresh(spark: SparkSession, source: str, target: str, run_id: str | None = None) -> DataFrame:
    return warehouse.roll_back_refresh(read_staging(spark, source), target, run_id)


def compact_warehouse(spark: SparkSession, target: str) -> DataFrame:
    return warehouse.compact_warehouse(spark, target)


def withdraw_redelivered_files(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    return warehouse.withdraw_redelivered_files(
        read_staging(spark, source), _landed(spark, source), target or _target(spark, "staging")
    )


def export_mart_documents(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    return warehouse.export_mart_documents(read_staging(spark, source), target or _target(spark, "documents"))


def export_sales_graph(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    return warehouse.export_sales_graph(read_staging(spark, source), target or _target(spark, "graph"))


# -- planning ---------------------------------------------------------------

def monthly_revenue_forecast(spark: SparkSession, source: str) -> DataFrame:
    return forecast.monthly_revenue_forecast(marts_time(spark, source))


# -- relational databases ---------------------------------------------------

def read_staging_parallel(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    split_column: str = "id",
    parts: int = 8,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """The staging table of a relational database, read in ``parts`` parallel ranges.

    Without ``bounds`` the range of ``split_column`` is asked of the database
    first, so the parts split the actual keys evenly.
    """
    lower, upper = bounds or jdbc.split_bounds(spark, url, table, properties, split_column)
    return jdbc.read_staging_jdbc(spark, url, table, properties, split_column, lower, upper, parts)


def publish_marts_to_database(
    spark: SparkSession,
    source: str,
    url: str,
    properties: dict[str, str],
    table_options: str = "",
    sql_types: dict[str, str | None] | None = None,
) -> DataFrame:
    """Publish the six marts of ``source`` into a reporting database; ``mart_name``, ``row_count``.

    ``table_options`` is appended to each CREATE TABLE, with ``{key}`` replaced
    by the mart's sort key (``ENGINE = MergeTree ORDER BY ({key})`` for a
    columnar database); ``sql_types`` replaces the SQL type declared for a
    Spark type.
    """
    totals = marts.SalesTotals(star(spark, source), shared=True)
    built = {name: (marts.MART_BUILDERS[name](totals), key) for name, key, _ in MARTS}
    return jdbc.publish_marts_jdbc(built, url, properties, table_options, sql_types)
