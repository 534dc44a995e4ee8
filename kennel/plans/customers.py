"""Customer jobs: merging staging into a published dimension, and RFM segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kennel.operators import assign_positions
from kennel.plans.marts import SalesTotals, totals_of
from kennel.plans.star import Star, required, survivors
from kennel.schemas import DIM_CUSTOMER
from kennel.session import checkpoint_dir

CUSTOMER_COLUMNS = DIM_CUSTOMER.columns


def upsert_customer_dimension(published: DataFrame, staging: DataFrame) -> DataFrame:
    """Merge the customers of ``staging`` into the ``published`` customer dimension.

    Known e-mails keep their ``customer_id`` and take the staging survivor's
    attributes (no history is kept); e-mails only in ``published`` stay as
    they are; new e-mails get ids after the largest published id, in ascending
    e-mail order.  A NULL e-mail in staging fails the job.
    """
    attributes = list(DIM_CUSTOMER.attributes)
    incoming = survivors(staging, DIM_CUSTOMER).select(
        *[required(c, "upsert_customer_dimension") if c == "customer_email" else F.col(c) for c in attributes]
    )
    old = published.select(*CUSTOMER_COLUMNS)
    known = incoming.join(old.select("customer_id", "customer_email"), "customer_email", "inner")
    untouched = old.join(incoming.select("customer_email"), "customer_email", "left_anti")
    fresh = incoming.join(old.select("customer_email"), "customer_email", "left_anti")
    start = old.agg(F.coalesce(F.max("customer_id"), F.lit(0)).cast("long").alias("m")).scalar()
    numbered = assign_positions(fresh, ["customer_email"], "_kn_pos")
    added = numbered.withColumn("customer_id", start + F.col("_kn_pos"))
    return (
        known.select(*CUSTOMER_COLUMNS)
        .unionByName(untouched.select(*CUSTOMER_COLUMNS))
        .unionByName(added.select(*CUSTOMER_COLUMNS))
    )


# Segment rules on recency (R), frequency (F) and spend (M) scores 1-5, first match wins.
SEGMENT_RULES: tuple[tuple[str, str], ...] = (
    ("champions", "r >= 4 AND f >= 4 AND m >= 4"),
    ("loyal", "f >= 4 AND m >= 3"),
    ("big_spenders", "m >= 5"),
    ("new", "r >= 4 AND f <= 2"),
    ("at_risk", "r <= 2 AND f >= 3"),
    ("hibernating", "r <= 2 AND f <= 2"),
)
DEFAULT_SEGMENT = "regular"


def _score(column: str, cuts: F.Column, higher_is_better: bool = True) -> F.Column:
    """1-5 by position among the four quintile cut points (an array column)."""
    value = F.col(column)
    above = sum((value > cuts[i]).cast("int") for i in range(4))
    score = above + F.lit(1)
    return score if higher_is_better else F.lit(6) - score


def customer_segments(star: Star | SalesTotals, as_of: str | None = None) -> DataFrame:
    """Score every buying customer on recency, frequency and spend, and name a segment.

    Recency is days from the customer's last dated sale to ``as_of`` (default:
    the latest sale date).  Sales are totalled per customer once; quintile cut
    points come from one approximate-percentile aggregate over these totals, applied
    as scalar subqueries, so no window sorts every customer in one task.
    """
    totals = totals_of(star)
    checkpoint_dir(totals.star.dim_customer.sparkSession)
    per_customer = totals.per_member(
        [DIM_CUSTOMER],
        F.max("sale_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("sale_total_price"), F.lit(0)).alias("total_spend"),
    ).checkpoint()
    reference = F.lit(as_of).cast("date") if as_of else per_customer.agg(F.max("last_sale_date")).scalar()
    rows = per_customer.withColumn("recency_days", F.datediff(reference, F.col("last_sale_date")))
    quintiles = [0.2, 0.4, 0.6, 0.8]
    cuts = rows.agg(
        F.percentile_approx("recency_days", quintiles).alias("r"),
        F.percentile_approx("order_count", quintiles).alias("f"),
        F.percentile_approx("total_spend", quintiles).alias("m"),
    )
    scored = rows.select(
        "customer_id",
        "last_sale_date",
        "recency_days",
        "order_count",
        F.col("total_spend").cast("double").alias("total_spend"),
        F.coalesce(_score("recency_days", cuts.select("r").scalar(), higher_is_better=False), F.lit(1)).alias("r"),
        _score("order_count", cuts.select("f").scalar()).alias("f"),
        _score("total_spend", cuts.select("m").scalar()).alias("m"),
    )
    segment = F.lit(DEFAULT_SEGMENT)
    for name, rule in reversed(SEGMENT_RULES):
        segment = F.when(F.expr(rule), F.lit(name)).otherwise(segment)
    customers = totals.star.dim_customer.select("customer_id", "customer_email", "customer_country")
    return scored.join(customers, "customer_id").select(
        "customer_id",
        "customer_email",
        "customer_country",
        "last_sale_date",
        "recency_days",
        "order_count",
        "total_spend",
        F.col("r").cast("int").alias("recency_score"),
        F.col("f").cast("int").alias("frequency_score"),
        F.col("m").cast("int").alias("spend_score"),
        segment.alias("segment"),
    )


def customer_pet_profile(star: Star | SalesTotals) -> DataFrame:
    """Buying customers and their spend per pet type and breed.

    Sales are totalled per customer first (a partial aggregate, so even a
    customer holding a large share of all sales is reduced before the shuffle),
    the much smaller per-customer totals pick up the customer's pet attributes,
    and those are totalled per pet type and breed.  NULL pet attributes form
    their own group.  ``spend_share_pct`` is the group's share of all
    revenue, from one scalar aggregate over the groups.
    """
    totals = totals_of(star)
    per_customer = totals.per_member(
        [DIM_CUSTOMER],
        F.count(F.lit(1)).alias("order_count"),
        F.sum("sale_quantity").alias("total_qty"),
        F.sum("sale_total_price").alias("total_spend"),
    )
    pets = totals.star.dim_customer.select("customer_id", "customer_pet_type", "customer_pet_breed")
    profile = per_customer.join(pets, "customer_id").groupBy("customer_pet_type", "customer_pet_breed").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("order_count").alias("order_count"),
        F.sum("total_qty").cast("long").alias("total_qty"),
        F.sum("total_spend").alias("spend"),
    )
    overall = profile.agg(F.sum("spend").cast("double")).scalar()
    return profile.withColumn("total_spend", F.col("spend").cast("double")).select(
        "customer_pet_type",
        "customer_pet_breed",
        "customer_count",
        "order_count",
        "total_qty",
        "total_spend",
        (F.col("total_spend") / F.col("customer_count")).alias("avg_spend_per_customer"),
        F.when(overall != 0, F.col("total_spend") * 100 / overall).alias("spend_share_pct"),
    )


def customer_retention(staging: DataFrame) -> DataFrame:
    """How many customers of each starting month buy again in each later month.

    A customer starts in the month of their earliest sale; sales without an e-mail or a
    date are left out, and months in which none of a start's customers buy have no row.
    Sales are summed per customer and month first, so no window holds more than one
    customer's months.
    """
    dated = staging.where("customer_email is not null and sale_date is not null")
    months = dated.groupBy("customer_email", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("sale_total_price").alias("revenue")
    )
    started = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_email")))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    active = started.groupBy("cohort_month", since.cast("int").alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("double").alias("revenue")
    )
    # Every customer is active in the month they start in.
    all_active = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", all_active).select(
        "cohort_month",
        "months_since_first",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate"),
        "revenue",
    )
