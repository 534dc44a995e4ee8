"""Table specifications: the staging layout, the star and the marts.

Column names, order and types here are the warehouse's published contract.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 2)

# The 50 staging columns, in source-file order, with their types.
STAGING_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("customer_first_name", T.StringType()),
    ("customer_last_name", T.StringType()),
    ("customer_age", T.IntegerType()),
    ("customer_email", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_postal_code", T.StringType()),
    ("customer_pet_type", T.StringType()),
    ("customer_pet_name", T.StringType()),
    ("customer_pet_breed", T.StringType()),
    ("seller_first_name", T.StringType()),
    ("seller_last_name", T.StringType()),
    ("seller_email", T.StringType()),
    ("seller_country", T.StringType()),
    ("seller_postal_code", T.StringType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("product_price", MONEY),
    ("product_quantity", T.IntegerType()),
    ("sale_date", T.DateType()),
    ("sale_customer_id", T.LongType()),
    ("sale_seller_id", T.LongType()),
    ("sale_product_id", T.LongType()),
    ("sale_quantity", T.IntegerType()),
    ("sale_total_price", MONEY),
    ("store_name", T.StringType()),
    ("store_location", T.StringType()),
    ("store_city", T.StringType()),
    ("store_state", T.StringType()),
    ("store_country", T.StringType()),
    ("store_phone", T.StringType()),
    ("store_email", T.StringType()),
    ("pet_category", T.StringType()),
    ("product_weight", MONEY),
    ("product_color", T.StringType()),
    ("product_size", T.StringType()),
    ("product_brand", T.StringType()),
    ("product_material", T.StringType()),
    ("product_description", T.StringType()),
    ("product_rating", RATING),
    ("product_reviews", T.IntegerType()),
    ("product_release_date", T.DateType()),
    ("product_expiry_date", T.DateType()),
    ("supplier_name", T.StringType()),
    ("supplier_contact", T.StringType()),
    ("supplier_email", T.StringType()),
    ("supplier_phone", T.StringType()),
    ("supplier_address", T.StringType()),
    ("supplier_city", T.StringType()),
    ("supplier_country", T.StringType()),
]

STAGING_NAMES: list[str] = [name for name, _ in STAGING_COLUMNS]
STAGING_TYPES: dict[str, T.DataType] = dict(STAGING_COLUMNS)
STAGING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STAGING_COLUMNS])

# Declared length limits of the source's text columns: 60 characters for the
# product name, 50 for every other text column; the description is unbounded.
TEXT_LIMITS: dict[str, int] = {
    name: (60 if name == "product_name" else 50)
    for name, dtype in STAGING_COLUMNS
    if isinstance(dtype, T.StringType) and name != "product_description"
}


@dataclass(frozen=True)
class DimensionSpec:
    """One dimension of the star.

    ``attributes`` are the dimension's columns after the surrogate key, in
    published order; the survivor row is the one with the smallest
    ``(id, *attributes)``.  ``required`` lists attributes whose survivor value
    must not be NULL.
    """

    table: str
    key: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...]
    required: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.attributes]


DIM_CUSTOMER = DimensionSpec(
    "dim_customer",
    "customer_id",
    ("customer_email",),
    (
        "customer_first_name", "customer_last_name", "customer_age", "customer_email",
        "customer_country", "customer_postal_code", "customer_pet_type",
        "customer_pet_name", "customer_pet_breed",
    ),
)
DIM_SELLER = DimensionSpec(
    "dim_seller",
    "seller_id",
    ("seller_email",),
    ("seller_first_name", "seller_last_name", "seller_email", "seller_country", "seller_postal_code"),
)
DIM_STORE = DimensionSpec(
    "dim_store",
    "store_id",
    ("store_email",),
    (
        "store_name", "store_location", "store_city", "store_state", "store_country",
        "store_phone", "store_email",
    ),
    required=("store_name",),
)
DIM_SUPPLIER = DimensionSpec(
    "dim_supplier",
    "supplier_id",
    ("supplier_email",),
    (
        "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
        "supplier_address", "supplier_city", "supplier_country",
    ),
    required=("supplier_name",),
)
DIM_PRODUCT = DimensionSpec(
    "dim_product",
    "product_id",
    ("product_name", "product_category", "product_brand"),
    (
        "product_name", "product_category", "pet_category", "product_price",
        "product_quantity", "product_weight", "product_color", "product_size",
        "product_brand", "product_material", "product_description", "product_rating",
        "product_reviews", "product_release_date", "product_expiry_date",
    ),
)

DIMENSIONS: tuple[DimensionSpec, ...] = (DIM_CUSTOMER, DIM_SELLER, DIM_STORE, DIM_SUPPLIER, DIM_PRODUCT)

FACT_COLUMNS: list[str] = [
    "sale_id", "mock_data_id", "sale_date", "customer_id", "seller_id", "store_id",
    "supplier_id", "product_id", "sale_quantity", "sale_total_price",
]
# sale_id numbers fact rows in this order (NULLs first).
FACT_ORDER: list[str] = FACT_COLUMNS[1:]

STAR_TABLES: tuple[str, ...] = tuple(d.table for d in DIMENSIONS) + ("fact_sales",)

# Published marts: (name, sort key, revenue column).
MARTS: tuple[tuple[str, tuple[str, ...], str], ...] = (
    ("marts_product", ("product_id",), "total_revenue"),
    ("marts_customer", ("customer_id",), "total_spend"),
    ("marts_time", ("year", "month"), "monthly_revenue"),
    ("marts_store", ("store_id",), "total_revenue"),
    ("marts_supplier", ("supplier_id",), "total_revenue"),
    ("marts_quality", ("product_id",), "total_revenue"),
)
