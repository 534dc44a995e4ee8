"""The six reporting marts.

Every mart answers questions at the grain of one entity (product, customer,
store, supplier) or one calendar month.  The fact is aggregated to that grain
first and only the small aggregate meets the dimension, so no fact row is
shuffled for a join.  ``SalesTotals`` can compute all grains in one pass over
the fact with grouping sets, which is how ``build_marts`` reads the star once.

Definitions kept on purpose:

* ``total_reviews`` is the product's review count times its number of sale
  rows, and ``avg_rating`` is the product's own rating averaged over its sale
  rows (so it equals that rating);
* ``avg_product_price`` averages the product's list price over sale rows;
* an order is one fact row, also when its amount is NULL;
* month-over-month growth compares with the previous month *present*, and
  year-over-year growth with the same month of the latest earlier year present.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kennel.functions import as_double, growth_pct, ratio
from kennel.operators import flag_extremes, flag_top_n, join_group_totals, pearson_columns
from kennel.plans.star import Star, build_dimension, resolved_fact
from kennel.schemas import DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, DIM_STORE, DIM_SUPPLIER, DIMENSIONS, DimensionSpec
from kennel.session import checkpoint_dir

LEVEL_COLUMNS = ("product_id", "customer_id", "store_id", "supplier_id", "year", "month")
LEVELS: dict[str, tuple[str, ...]] = {
    "product": ("product_id",),
    "customer": ("customer_id",),
    "store": ("store_id",),
    "supplier_product": ("supplier_id", "product_id"),
    "month": ("year", "month"),
}


def grouping_number(level: tuple[str, ...]) -> int:
    # Bit i (from the left) is set when column i is not part of the grouping set.
    n = len(LEVEL_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(LEVEL_COLUMNS) if c not in level)


def _measures() -> list:
    return [
        F.sum("sale_total_price").alias("revenue"),
        F.sum("sale_quantity").alias("quantity"),
        F.count(F.lit(1)).alias("orders"),
    ]


class SalesTotals:
    """Revenue, units and sale rows of the resolved fact at every mart grain.

    With ``shared=True`` all grains come from one grouping-sets aggregate over
    the fact, checkpointed once; its size is that of the entities, not of the
    sales.  Otherwise each grain is its own lazy ``groupBy``.
    """

    def __init__(self, star: Star, shared: bool = False):
        self.star = star
        self.shared = shared

    @cached_property
    def sales(self) -> DataFrame:
        """A row per sale with the keys of its entities and month."""
        fact = resolved_fact(self.star)
        return fact.select(
            *[c for c in LEVEL_COLUMNS if c not in ("year", "month")],
            F.year("sale_date").alias("year"),
            F.month("sale_date").alias("month"),
            "sale_quantity",
            "sale_total_price",
        )

    @cached_property
    def _all_levels(self) -> DataFrame:
        checkpoint_dir(self.sales.sparkSession)
        sets = [list(cols) for cols in LEVELS.values()]
        rolled = self.sales.groupingSets(sets, *LEVEL_COLUMNS).agg(
            *_measures(), F.grouping_id().alias("_kn_level")
        )
        return rolled.checkpoint(eager=True)

    def level(self, name: str) -> DataFrame:
        cols = LEVELS[name]
        if self.shared:
            rows = self._all_levels.where(F.col("_kn_level") == grouping_number(cols))
            return rows.select(*cols, "revenue", "quantity", "orders")
        return self.sales.groupBy(*cols).agg(*_measures())

    def per_member(self, specs: Sequence[DimensionSpec], *measures: Column, also: Sequence[str] = ()) -> DataFrame:
        """``measures`` over the sales of each combination of members of ``specs`` and of the columns ``also``."""
        return resolved_fact(self.star).groupBy(*[spec.key for spec in specs], *also).agg(*measures)


def keyed_sales(staging: DataFrame) -> DataFrame:
    """``staging``, or a query failure on a row that no star can hold: one without id or a natural key.

    The check is a filter, so it runs whichever columns a mart goes on to read.
    """
    keys = ["id", *[c for spec in DIMENSIONS for c in spec.natural_key]]
    missing = reduce(Column.__or__, [F.col(c).isNull() for c in keys])
    failure = F.raise_error(F.lit(f"NULL in one of {', '.join(keys)}: the star cannot be built"))
    return staging.where(F.when(missing, failure.cast("boolean")).otherwise(F.lit(True)))


class StagedDimensions:
    """The dimensions of the star that staged rows give, each built when first asked for."""

    def __init__(self, staging: DataFrame):
        self.staging = staging

    @cached_property
    def dim_product(self) -> DataFrame:
        return build_dimension(self.staging, DIM_PRODUCT)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return build_dimension(self.staging, DIM_CUSTOMER)

    @cached_property
    def dim_store(self) -> DataFrame:
        return build_dimension(self.staging, DIM_STORE)

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return build_dimension(self.staging, DIM_SUPPLIER)


class StagedTotals(SalesTotals):
    """The same totals for a single mart, straight from the staged rows.

    Rows are summed by natural key, and only the sums meet the dimensions the
    mart needs; no fact is built.  A row whose id or any natural key is NULL fails
    the query, as it fails the fact, also where the mart doesn't show that key.
    ``dimensions`` replaces those that the rows themselves give.
    """

    def __init__(self, staging: DataFrame, dimensions=None):
        super().__init__(dimensions or StagedDimensions(staging))
        self.staging = staging

    def level(self, name: str) -> DataFrame:
        if name == "month":
            return keyed_sales(self.staging).groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(*_measures())
        specs = [spec for spec in (DIM_PRODUCT, DIM_CUSTOMER, DIM_STORE, DIM_SUPPLIER) if spec.key in LEVELS[name]]
        return self.per_member(specs, *_measures()).select(*LEVELS[name], "revenue", "quantity", "orders")

    def per_member(self, specs: Sequence[DimensionSpec], *measures: Column, also: Sequence[str] = ()) -> DataFrame:
        natural = [c for spec in specs for c in spec.natural_key]
        totals = keyed_sales(self.staging).groupBy(*natural, *also).agg(*measures)
        for spec in specs:
            keys = getattr(self.star, spec.table).select(spec.key, *spec.natural_key)
            totals = totals.join(keys, list(spec.natural_key))
        return totals.drop(*natural)


def totals_of(star: Star | SalesTotals) -> SalesTotals:
    return star if isinstance(star, SalesTotals) else SalesTotals(star)


def _money(column: str, alias: str | None = None):
    return as_double(column).alias(alias or column)


def marts_product(star: Star | SalesTotals, top_n: int = 10) -> DataFrame:
    """Sales, rating and reviews per product; category totals; top sellers by units."""
    totals = totals_of(star)
    products = totals.star.dim_product.select(
        "product_id", "product_name", "product_category", "product_brand", "product_rating", "product_reviews"
    )
    rows = totals.level("product").join(products, "product_id").select(
        "product_id",
        "product_name",
        "product_category",
        "product_brand",
        F.col("revenue").alias("total_revenue"),
        F.col("quantity").alias("total_qty_sold"),
        as_double("product_rating").alias("avg_rating"),
        (F.col("product_reviews").cast("long") * F.col("orders")).alias("total_reviews"),
    )
    rows = join_group_totals(
        rows,
        ["product_category"],
        [F.sum("total_revenue").alias("category_total_revenue"), F.sum("total_qty_sold").alias("category_total_qty_sold")],
    )
    rows = flag_top_n(rows, "total_qty_sold", top_n, "product_id", "is_top10_sold")
    return rows.select(
        "product_id",
        "product_name",
        "product_category",
        "product_brand",
        _money("total_revenue"),
        F.col("total_qty_sold").cast("long"),
        "avg_rating",
        "total_reviews",
        _money("category_total_revenue"),
        F.col("category_total_qty_sold").cast("long"),
        "is_top10_sold",
    )


def marts_customer(star: Star | SalesTotals, top_n: int = 10) -> DataFrame:
    """Spend, orders and average check per buying customer; country totals; top spenders."""
    totals = totals_of(star)
    customers = totals.star.dim_customer.select(
        "customer_id", "customer_first_name", "customer_last_name", "customer_country"
    )
    rows = totals.level("customer").join(customers, "customer_id").select(
        "customer_id",
        "customer_first_name",
        "customer_last_name",
        "customer_country",
        F.col("revenue").alias("total_spend"),
        F.col("orders").alias("order_count"),
    )
    rows = join_group_totals(
        rows,
        ["customer_country"],
        [F.sum("total_spend").alias("country_total_spend"), F.count(F.lit(1)).alias("country_customer_count")],
    )
    rows = flag_top_n(rows, "total_spend", top_n, "customer_id", "is_top10_spend")
    return rows.select(
        "customer_id",
        "customer_first_name",
        "customer_last_name",
        "customer_country",
        _money("total_spend"),
        F.col("order_count").cast("long"),
        ratio("total_spend", "order_count").alias("avg_check"),
        _money("country_total_spend"),
        F.col("country_customer_count").cast("long"),
        "is_top10_spend",
    )


def marts_time(star: Star | SalesTotals) -> DataFrame:
    """Monthly sales with yearly totals, average order size and period growth.

    One row per (year, month) present, plus one row for undated sales that
    sorts first.  The windows below run over these month rows only.
    """
    totals = totals_of(star)
    months = totals.level("month")
    in_order = Window.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    same_month = Window.partitionBy("month").orderBy(F.col("year").asc_nulls_first())
    rows = months.select(
        "year",
        "month",
        "revenue",
        F.sum("revenue").over(Window.partitionBy("year")).alias("yearly"),
        "quantity",
        "orders",
        F.lag("revenue").over(in_order).alias("prev_month"),
        F.lag("revenue").over(same_month).alias("prev_year"),
    )
    return rows.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM").alias("month_name"),
        _money("revenue", "monthly_revenue"),
        _money("yearly", "yearly_revenue"),
        F.col("quantity").cast("long").alias("total_qty"),
        F.col("orders").cast("long").alias("order_count"),
        ratio("revenue", "orders").alias("avg_order_size"),
        _money("prev_month", "prev_month_revenue"),
        growth_pct("revenue", "prev_month").alias("month_over_month_growth_pct"),
        _money("prev_year", "prev_year_revenue"),
        growth_pct("revenue", "prev_year").alias("year_over_year_growth_pct"),
    )


def marts_store(star: Star | SalesTotals, top_n: int = 5) -> DataFrame:
    """Revenue, orders and average check per store; city and country totals; top earners."""
    totals = totals_of(star)
    stores = totals.star.dim_store.select("store_id", "store_name", "store_city", "store_country")
    rows = totals.level("store").join(stores, "store_id").select(
        "store_id",
        "store_name",
        "store_city",
        "store_country",
        F.col("revenue").alias("total_revenue"),
        F.col("orders").alias("order_count"),
    )
    rows = join_group_totals(
        rows,
        ["store_city", "store_country"],
        [F.sum("total_revenue").alias("location_total_revenue"), F.sum("order_count").alias("location_total_orders")],
    )
    rows = join_group_totals(
        rows,
        ["store_country"],
        [F.sum("total_revenue").alias("country_total_revenue"), F.sum("order_count").alias("country_total_orders")],
    )
    rows = flag_top_n(rows, "total_revenue", top_n, "store_id", "is_top5_revenue")
    return rows.select(
        "store_id",
        "store_name",
        "store_city",
        "store_country",
        _money("total_revenue"),
        F.col("order_count").cast("long"),
        ratio("total_revenue", "order_count").alias("avg_check"),
        _money("location_total_revenue"),
        F.col("location_total_orders").cast("long"),
        _money("country_total_revenue"),
        F.col("country_total_orders").cast("long"),
        "is_top5_revenue",
    )


def marts_seller(staging: DataFrame, top_n: int = 5) -> DataFrame:
    """Revenue, units, orders and average check per seller; country totals; top earners.

    Staged rows are summed by e-mail before they meet the sellers' names and keys.
    """
    sellers = build_dimension(staging, DIM_SELLER).select(
        "seller_id", "seller_email", "seller_first_name", "seller_last_name", "seller_country"
    )
    rows = staging.groupBy("seller_email").agg(*_measures()).join(sellers, "seller_email")
    rows = join_group_totals(
        rows,
        ["seller_country"],
        [
            F.sum("revenue").alias("country_total_revenue"),
            F.sum("orders").alias("country_total_orders"),
            F.count(F.lit(1)).alias("country_seller_count"),
        ],
    )
    rows = flag_top_n(rows, "revenue", top_n, "seller_id", "is_top5_revenue")
    return rows.select(
        "seller_id",
        "seller_first_name",
        "seller_last_name",
        "seller_country",
        _money("revenue", "total_revenue"),
        F.col("quantity").cast("long").alias("total_qty_sold"),
        F.col("orders").cast("long").alias("order_count"),
        ratio("revenue", "orders").alias("avg_check"),
        _money("country_total_revenue"),
        F.col("country_total_orders").cast("long"),
        "country_seller_count",
        "is_top5_revenue",
    ).orderBy("seller_id")


def marts_supplier(star: Star | SalesTotals, top_n: int = 5) -> DataFrame:
    """Revenue, units, orders and average list price per supplier; country totals; top earners.

    The price average is exact: sale rows are counted per (supplier, product),
    weighted by the product's list price, and divided once in decimal with
    half-up rounding to six places.
    """
    totals = totals_of(star)
    prices = totals.star.dim_product.select("product_id", "product_price")
    per_product = totals.level("supplier_product").join(prices, "product_id")
    priced_orders = F.when(F.col("product_price").isNotNull(), F.col("orders"))
    per_supplier = per_product.groupBy("supplier_id").agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("quantity").alias("total_qty_sold"),
        F.sum("orders").alias("order_count"),
        F.sum(F.col("product_price") * F.col("orders")).alias("_price_sum"),
        F.sum(priced_orders).alias("_priced_orders"),
    )
    suppliers = totals.star.dim_supplier.select("supplier_id", "supplier_name", "supplier_country")
    average = F.try_divide(F.col("_price_sum"), F.col("_priced_orders").cast("decimal(20,0)"))
    rows = per_supplier.join(suppliers, "supplier_id").select(
        "supplier_id",
        "supplier_name",
        "supplier_country",
        "total_revenue",
        F.round(average, 6).alias("avg_product_price"),
        "total_qty_sold",
        "order_count",
    )
    rows = join_group_totals(
        rows,
        ["supplier_country"],
        [
            F.sum("total_revenue").alias("country_total_revenue"),
            F.sum("order_count").alias("country_total_orders"),
            F.count(F.lit(1)).alias("country_supplier_count"),
        ],
    )
    rows = flag_top_n(rows, "total_revenue", top_n, "supplier_id", "is_top5_revenue")
    return rows.select(
        "supplier_id",
        "supplier_name",
        "supplier_country",
        _money("total_revenue"),
        _money("avg_product_price"),
        F.col("total_qty_sold").cast("long"),
        F.col("order_count").cast("long"),
        _money("country_total_revenue"),
        F.col("country_total_orders").cast("long"),
        F.col("country_supplier_count").cast("long"),
        "is_top5_revenue",
    )


def marts_quality(star: Star | SalesTotals) -> DataFrame:
    """Per product: rating, reviews, sales, extreme flags and rating-sales correlations.

    Extremes keep all ties; a NULL rating gets NULL flags.  The correlations
    are Pearson's over one point per product, NULLs counted as 0, rounded half
    up to four places, and NULL when undefined.  All global values come from
    one aggregate used as scalar subqueries, not a window over every row.
    """
    totals = totals_of(star)
    products = totals.star.dim_product.select(
        "product_id", "product_name", "product_category", "product_brand", "product_rating", "product_reviews"
    )
    rows = totals.level("product").join(products, "product_id").select(
        "product_id",
        "product_name",
        "product_category",
        "product_brand",
        "product_rating",
        (F.col("product_reviews").cast("long") * F.col("orders")).alias("total_reviews"),
        F.col("revenue").alias("total_revenue"),
        F.col("quantity").cast("long").alias("total_qty_sold"),
    )
    rows = flag_extremes(
        rows,
        [
            ("is_highest_rating", "product_rating", "max"),
            ("is_lowest_rating", "product_rating", "min"),
            ("is_most_reviews", "total_reviews", "max"),
        ],
    )
    correlations = rows.agg(
        pearson_columns("product_rating", "total_revenue").alias("rev"),
        pearson_columns("product_rating", "total_qty_sold").alias("qty"),
    )
    return rows.select(
        "product_id",
        "product_name",
        "product_category",
        "product_brand",
        as_double("product_rating").alias("product_rating"),
        "total_reviews",
        _money("total_revenue"),
        "total_qty_sold",
        "is_highest_rating",
        "is_lowest_rating",
        "is_most_reviews",
        correlations.select("rev").scalar().alias("rating_revenue_correlation"),
        correlations.select("qty").scalar().alias("rating_qty_correlation"),
    )


MART_BUILDERS = {
    "marts_product": marts_product,
    "marts_customer": marts_customer,
    "marts_time": marts_time,
    "marts_store": marts_store,
    "marts_supplier": marts_supplier,
    "marts_quality": marts_quality,
}
