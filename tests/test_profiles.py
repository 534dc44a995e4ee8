"""Pet profile and product lifecycle on a seven-row staging table checked by hand.

Row 4 repeats row 3 exactly and counts twice.  One customer has no pet type,
one product no release date, one sale no date; one sale comes before its
product's release and one after its expiry.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kennel.plans import baskets
from kennel.plans.customers import customer_pet_profile
from kennel.plans.lifecycle import product_lifecycle_sales
from kennel.plans.star import build_star
from kennel.schemas import STAGING_NAMES, STAGING_SCHEMA

D = Decimal
FOOD = ("Food", "Dog", "A", dt.date(2021, 1, 15), dt.date(2021, 3, 1))
TOY = ("Toy", "Cat", "B", None, dt.date(2022, 1, 1))
# Made-up sales for the test: (id, customer, pet type, pet breed, product, date, quantity, amount).
SALES = [
    (1, "c1", "dog", "Beagle", FOOD, dt.date(2021, 1, 20), 2, D("10.00")),
    (2, "c1", "dog", "Beagle", FOOD, dt.date(2021, 3, 5), 1, D("5.00")),
    (3, "c2", "cat", None, FOOD, dt.date(2020, 12, 31), 3, D("30.00")),
    (3, "c2", "cat", None, FOOD, dt.date(2020, 12, 31), 3, D("30.00")),
    (5, "c3", None, None, TOY, dt.date(2021, 6, 1), 4, D("40.00")),
    (6, "c2", "cat", None, TOY, None, 1, D("7.50")),
    (7, "c4", "dog", "Beagle", TOY, dt.date(2021, 6, 1), 1, D("2.50")),
]


@pytest.fixture(scope="module")
def star(spark):
    rows = []
    for sale_id, customer, pet_type, breed, product, day, qty, amount in SALES:
        name, category, brand, release, expiry = product
        given = dict(
            id=sale_id, customer_email=customer, customer_pet_type=pet_type, customer_pet_breed=breed,
            product_name=name, product_category=category, product_brand=brand,
            product_release_date=release, product_expiry_date=expiry,
            sale_date=day, sale_quantity=qty, sale_total_price=amount,
            seller_email="x", store_email="x", store_name="x", supplier_email="x", supplier_name="x",
        )
        rows.append(tuple(given.get(column) for column in STAGING_NAMES))
    return build_star(spark.createDataFrame(rows, STAGING_SCHEMA))


def test_pet_profile(star):
    got = {(r.customer_pet_type, r.customer_pet_breed): tuple(r)[2:] for r in customer_pet_profile(star).collect()}
    assert got == {
        ("dog", "Beagle"): (2, 3, 4, 17.5, 8.75, 14.0),
        ("cat", None): (1, 3, 7, 67.5, 67.5, 54.0),
        (None, None): (1, 1, 4, 40.0, 40.0, 32.0),
    }


def test_product_lifecycle(star):
    got = {
        (r.product_name, r.months_since_release): (r.order_count, r.total_qty, r.total_revenue, r.min_days_to_expiry, r.sales_after_expiry)
        for r in product_lifecycle_sales(star).collect()
    }
    assert got == {
        ("Food", -1): (2, 6, 60.0, 60, 0),
        ("Food", 0): (1, 2, 10.0, 40, 0),
        ("Food", 2): (1, 1, 5.0, -4, 1),
        ("Toy", None): (3, 6, 50.0, 214, 0),
    }


def test_a_customer_of_many_products_is_joined_in_slices(spark, monkeypatch):
    rows = [(f"c{i % 7}" if i % 3 else "busy", f"p{i % 23:02}", "x", "y") for i in range(400)] + [(None, "p00", "x", "y"), ("c1", "p00", None, "y")]
    sales = spark.createDataFrame(rows, "customer_email string, product_name string, product_category string, product_brand string")
    whole = sorted(map(tuple, baskets.bought_together(sales).collect()))
    buyers = {p: {c for c, q, *rest in rows if q == p and c and None not in rest} for p in {p for _, p, *_ in rows}}
    want = []
    for p in buyers:
        others = sorted((-len(buyers[p] & buyers[q]), q) for q in buyers if q != p and buyers[p] & buyers[q])
        want += [(p, "x", "y", rank, q, "x", "y", -n, -n / len(buyers[p])) for rank, (n, q) in enumerate(others[:10], 1)]
    assert whole == sorted(want)
    monkeypatch.setattr(baskets, "SLICE", 4)
    assert sorted(map(tuple, baskets.bought_together(sales).collect())) == whole


def test_more_pairs_of_products_take_more_tasks(spark, monkeypatch):
    rows = spark.range(60).selectExpr("'busy' as customer_email", "id as product", "60L as n_products", "1 as slices")
    monkeypatch.setattr(baskets, "PAIRS", 5)
    assert [side.rdd.getNumPartitions() for side in baskets._sides(rows)] == [60 * 59 // 2 // 5 + 1] * 2
