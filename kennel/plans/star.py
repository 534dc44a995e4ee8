"""The star schema: five deduplicated dimensions and the sales fact.

Each dimension keeps one whole survivor row per natural key (the smallest
``(id, attributes...)``, NULLs first) and numbers its keys 1..n in ascending
natural-key order, so the star depends only on the staged rows, never on their
order or partitioning.  The fact keeps every staged row, repeats included, and
replaces the natural keys with the dimensions' surrogate keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennel.operators import assign_positions, number_rows, survivor_rows
from kennel.schemas import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_STORE,
    DIM_SUPPLIER,
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_ORDER,
    DimensionSpec,
)
from kennel.session import scratch_path

# The dimensions in the order in which the fact looks up their keys, usually small ones first.
LOOKUP_ORDER = (DIM_STORE, DIM_SUPPLIER, DIM_PRODUCT, DIM_SELLER, DIM_CUSTOMER)


def required(column: str, where: str) -> Column:
    """``column`` itself, or a query failure when it is NULL."""
    col = F.col(column)
    message = F.lit(f"NULL {column} in {where}: the star cannot be built")
    return F.when(col.isNull(), F.raise_error(message)).otherwise(col).alias(column)


def survivors(staging: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One survivor row per natural key of ``spec``, before keys are given.

    A NULL natural key is kept as its own group here; the checks count it.
    """
    natural = list(spec.natural_key)
    picked = survivor_rows(staging, natural, ["id", *spec.attributes])
    return picked.select(*spec.attributes)


def checked_survivors(staging: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The survivor rows of ``spec``; fails on a NULL natural key or required attribute."""
    guarded = set(spec.natural_key) | set(spec.required)
    return survivors(staging, spec).select(
        *[required(c, spec.table) if c in guarded else F.col(c) for c in spec.attributes]
    )


def build_dimension(staging: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Dimension ``spec`` of the star: survivor attributes and a dense key.

    Fails on a NULL natural key, or on a NULL in a required survivor attribute.
    """
    keyed = assign_positions(checked_survivors(staging, spec), list(spec.natural_key), spec.key)
    return keyed.select(*spec.columns)


def _of_known_size(rows: DataFrame) -> DataFrame:
    """The same rows, written out, so that Spark knows whether they are few enough to broadcast.

    Otherwise it learns that only after it has shuffled the other side of the join too.
    """
    path = scratch_path(rows.sparkSession, f"lookup-{uuid4()}")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def build_fact(staging: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The sales fact: one row per staged row, natural keys replaced by surrogate keys.

    ``sale_id`` numbers rows in ascending ``FACT_ORDER`` (NULLs first).  Each lookup puts a
    number in the place of names, so the rows are narrow when the large dimensions need
    them shuffled.
    """
    natural_columns = [c for spec in DIMENSIONS for c in spec.natural_key]
    rows = staging.select(
        required("id", "fact_sales"),
        "sale_date",
        *[required(c, "fact_sales") for c in natural_columns],
        "sale_quantity",
        "sale_total_price",
    )
    for spec in LOOKUP_ORDER:
        lookup = _of_known_size(dims[spec.table].select(spec.key, *spec.natural_key))
        rows = rows.join(lookup, list(spec.natural_key), "inner").drop(*spec.natural_key)
    fact = rows.select(F.col("id").alias("mock_data_id"), *FACT_ORDER[1:])
    return number_rows(fact, FACT_ORDER, "sale_id").select(*FACT_COLUMNS)


@dataclass(frozen=True)
class Star:
    """The built star.  ``resolved`` is True when every fact key has a dimension row."""

    dim_customer: DataFrame
    dim_seller: DataFrame
    dim_store: DataFrame
    dim_supplier: DataFrame
    dim_product: DataFrame
    fact_sales: DataFrame
    resolved: bool = True

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.dim_customer,
            "dim_seller": self.dim_seller,
            "dim_store": self.dim_store,
            "dim_supplier": self.dim_supplier,
            "dim_product": self.dim_product,
            "fact_sales": self.fact_sales,
        }

    def register(self) -> None:
        """Make the star tables and ``v_country`` addressable by name in SQL."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)
        v_country(self).createOrReplaceTempView("v_country")


def build_star(staging: DataFrame) -> Star:
    """Build the five dimensions and the fact from the staged sale rows."""
    dims = {spec.table: build_dimension(staging, spec) for spec in DIMENSIONS}
    fact = build_fact(staging, dims)
    return Star(fact_sales=fact, resolved=True, **dims)


COUNTRY_COLUMNS = {
    DIM_CUSTOMER: "customer_country", DIM_SELLER: "seller_country", DIM_STORE: "store_country", DIM_SUPPLIER: "supplier_country",
}


def v_country(star: Star) -> DataFrame:
    """Every country a customer, seller, store or supplier carries, once each."""
    return _countries({spec: star.tables()[spec.table] for spec in COUNTRY_COLUMNS})


def staged_countries(staging: DataFrame) -> DataFrame:
    """``v_country`` of the star that ``staging`` gives, without numbering any dimension.

    The country itself carries the checks of its dimension: a check in a column that
    nobody reads would be optimized away.
    """
    return _countries({spec: checked_countries(staging, spec) for spec in COUNTRY_COLUMNS})


def checked_countries(staging: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The natural key and country of each member of ``spec``; fails as the dimension would."""
    country = F.col(COUNTRY_COLUMNS[spec])
    for column in (*spec.natural_key, *spec.required):
        message = F.lit(f"NULL {column} in {spec.table}: the star cannot be built")
        country = F.when(F.col(column).isNull(), F.raise_error(message)).otherwise(country)
    return survivors(staging, spec).select(*spec.natural_key, country.alias(COUNTRY_COLUMNS[spec]))


def _countries(dimensions: dict[DimensionSpec, DataFrame]) -> DataFrame:
    countries = [rows.select(F.col(COUNTRY_COLUMNS[spec]).alias("country")) for spec, rows in dimensions.items()]
    union = countries[0]
    for more in countries[1:]:
        union = union.unionByName(more)
    return union.distinct()


SALES_DETAIL_DIMENSIONS: tuple[tuple[DimensionSpec, tuple[str, ...]], ...] = (
    (DIM_PRODUCT, ("product_name", "product_category", "product_brand", "product_price", "product_rating", "product_reviews")),
    (DIM_CUSTOMER, ("customer_first_name", "customer_last_name", "customer_country")),
    (DIM_STORE, ("store_name", "store_city", "store_country")),
    (DIM_SUPPLIER, ("supplier_name", "supplier_country")),
)


def sales_detail(star: Star) -> DataFrame:
    """Each fact row with its product, customer, store and supplier attributes.

    Inner joins: a fact row whose product, customer, store or supplier key has
    no dimension row is left out.  The seller is not joined.  Customers, the largest
    dimension, come first: their join shuffles the rows before other attributes widen them.
    """
    tables = star.tables()
    out = star.fact_sales.select("sale_id", "sale_date", "sale_quantity", "sale_total_price", "product_id", "customer_id", "store_id", "supplier_id")
    columns = ["sale_id", "sale_date", "sale_quantity", "sale_total_price"]
    for spec, attributes in sorted(SALES_DETAIL_DIMENSIONS, key=lambda joined: joined[0] != DIM_CUSTOMER):
        out = out.join(tables[spec.table].select(spec.key, *attributes), spec.key, "inner")
    for spec, attributes in SALES_DETAIL_DIMENSIONS:
        columns += [spec.key, *attributes]
    return out.select(*columns)


def resolved_fact(star: Star) -> DataFrame:
    """Fact rows that reach every mart: those whose four joined keys resolve.

    On a star from ``build_star`` every key resolves and the fact is returned
    as is, so marts can aggregate the fact before touching any dimension.
    """
    fact = star.fact_sales
    if star.resolved:
        return fact
    for spec, _ in SALES_DETAIL_DIMENSIONS:
        fact = fact.join(star.tables()[spec.table].select(spec.key), spec.key, "left_semi")
    return fact
