"""Which products the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kennel.operators import assign_positions
from kennel.schemas import DIM_PRODUCT

PRODUCT = list(DIM_PRODUCT.natural_key)
SLICE = 1000  # products of one customer that one side of a join group holds
PAIRS = 1 << 21  # pairs of products that one task counts, about


def _sides(baskets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of the join of products with others of the same customer, from (customer_email, product, n_products, slices).

    Small baskets make many pairs, so the number of pairs decides how many tasks join them, not the size of the baskets.
    """
    pairs = (baskets.agg(F.sum(F.col("n_products") - 1)).first()[0] or 0) // 2
    tasks = max(pairs // PAIRS + 1, int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    some = baskets.select("customer_email", F.pmod(F.xxhash64("product"), "slices").cast("int").alias("slice"), F.col("product").alias("a"))
    every = baskets.select("customer_email", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("product").alias("b"))
    return some.repartition(tasks, "customer_email", "slice"), every.repartition(tasks, "customer_email", "slice")


def bought_together(staging: DataFrame, companions: int = 10) -> DataFrame:
    """For each product the ``companions`` others that most of its customers also bought.

    Ties go to the product that is first by name, category and brand.  Repeated purchases
    count once, and rows without a customer or a full product name don't count.

    A customer of very many products would pair them all in one task.  Such a customer's
    products are therefore dealt into slices, each joined on its own.
    """
    bought = staging.select("customer_email", *PRODUCT).dropna().distinct()
    # Numbers follow the order of the names, so they can stand for them in ties too.
    products = assign_positions(bought.groupBy(*PRODUCT).agg(F.count(F.lit(1)).alias("customers")), PRODUCT, "product")
    baskets = bought.join(products.select("product", *PRODUCT), PRODUCT).select("customer_email", "product")
    sizes = baskets.groupBy("customer_email").agg(F.count(F.lit(1)).alias("n_products")).withColumn("slices", F.ceil(F.col("n_products") / SLICE).cast("int"))
    some, every = _sides(baskets.join(sizes, "customer_email").checkpoint())
    shared = some.join(every, ["customer_email", "slice"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_customers"))
    both_ways = F.explode(F.array(F.struct(F.col("a").alias("product"), F.col("b").alias("other")), F.struct(F.col("b").alias("product"), F.col("a").alias("other"))))
    first = Window.partitionBy("product").orderBy(F.desc("shared_customers"), "other")
    ranked = shared.select(both_ways.alias("pair"), "shared_customers").select("pair.*", "shared_customers")
    ranked = ranked.withColumn("companion_rank", F.row_number().over(first)).where(F.col("companion_rank") <= companions)
    names = products.select(F.col("product").alias("other"), *[F.col(c).alias(c.replace("product", "companion")) for c in PRODUCT])
    return ranked.join(products, "product").join(names, "other").select(
        *PRODUCT, "companion_rank", "companion_name", "companion_category", "companion_brand", "shared_customers",
        (F.col("shared_customers") / F.col("customers")).alias("customer_share"),
    )
