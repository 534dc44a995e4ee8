"""A seven-row staging table whose marts can be checked by hand.

Top-N flags use N = 1 so that they discriminate.  Every value below follows
from the mart definitions: Food keeps the attributes of its first row and
counts its 100 reviews twice; the undated sale forms the first month row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kennel.plans import marts
from kennel.plans.star import build_star
from kennel.schemas import STAGING_NAMES, STAGING_SCHEMA

D = Decimal
# Made-up sales for the test: (id, customer, country, store, city, store country, supplier,
# supplier country, product, category, brand, price, rating, reviews, date, quantity, amount).
TINY = [
    (1, "c1", "DE", "t1", "Paris", "FR", "u1", "CN", "Food", "Dog", "A", D("10.00"), D("4.50"), 100, dt.date(2021, 1, 10), 2, D("100.00")),
    (2, "c1", "DE", "t1", "Paris", "FR", "u1", "CN", "Food", "Dog", "A", D("99.00"), D("1.00"), 7, dt.date(2021, 1, 20), 3, D("50.00")),
    (3, "c2", "DE", "t2", "Paris", "US", "u1", "CN", "Toy", "Dog", "B", D("40.00"), D("4.50"), 30, dt.date(2021, 2, 5), 5, D("0.00")),
    (4, "c3", None, "t3", "Lyon", "FR", "u2", "CN", "Cage", "Bird", "C", D("30.00"), D("2.00"), 10, dt.date(2021, 4, 1), 1, D("80.00")),
    (4, "c3", None, "t3", "Lyon", "FR", "u2", "CN", "Cage", "Bird", "C", D("30.00"), D("2.00"), 10, dt.date(2023, 1, 15), 1, D("300.00")),
    (6, "c2", "DE", "t2", "Paris", "US", "u3", "IN", "Bed", "Cat", "D", D("5.00"), None, None, None, 4, D("60.00")),
    (7, "c1", "DE", "t1", "Paris", "FR", "u3", "IN", "Bed", "Cat", "D", D("5.00"), None, None, dt.date(2023, 1, 16), None, None),
]
FIELDS = ("id", "customer_email", "customer_country", "store_email", "store_city", "store_country", "supplier_email",
          "supplier_country", "product_name", "product_category", "product_brand", "product_price", "product_rating",
          "product_reviews", "sale_date", "sale_quantity", "sale_total_price")


@pytest.fixture(scope="module")
def totals(spark):
    rows = []
    for values in TINY:
        given = dict(zip(FIELDS, values))
        given.update(seller_email="x", store_name="x", supplier_name="x")
        rows.append(tuple(given.get(name) for name in STAGING_NAMES))
    staging = spark.createDataFrame(rows, STAGING_SCHEMA)
    return marts.SalesTotals(build_star(staging), shared=True)


def _rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.orderBy(*columns[:2]).collect()]


def test_marts_product(totals):
    cols = ["product_id", "total_revenue", "total_qty_sold", "avg_rating", "total_reviews",
            "category_total_revenue", "category_total_qty_sold", "is_top10_sold"]
    assert _rows(marts.marts_product(totals, top_n=1), cols) == [
        (1, 60.0, 4, None, None, 60.0, 4, 0),
        (2, 380.0, 2, 2.0, 20, 380.0, 2, 0),
        (3, 150.0, 5, 4.5, 200, 150.0, 10, 1),
        (4, 0.0, 5, 4.5, 30, 150.0, 10, 0),
    ]


def test_marts_customer(totals):
    cols = ["customer_id", "total_spend", "order_count", "avg_check", "country_total_spend",
            "country_customer_count", "is_top10_spend"]
    assert _rows(marts.marts_customer(totals, top_n=1), cols) == [
        (1, 150.0, 3, 50.0, 210.0, 2, 0),
        (2, 60.0, 2, 30.0, 210.0, 2, 0),
        (3, 380.0, 2, 190.0, 380.0, 1, 1),
    ]


def test_marts_time(totals):
    cols = ["year", "month", "month_name", "monthly_revenue", "yearly_revenue", "total_qty", "order_count",
            "avg_order_size", "prev_month_revenue", "month_over_month_growth_pct", "prev_year_revenue",
            "year_over_year_growth_pct"]
    rows = [tuple(r[c] for c in cols) for r in marts.marts_time(totals).collect()]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] or 0))
    assert rows == [
        (None, None, None, 60.0, 60.0, 4, 1, 60.0, None, None, None, None),
        (2021, 1, "January", 150.0, 230.0, 5, 2, 75.0, 60.0, 150.0, None, None),
        (2021, 2, "February", 0.0, 230.0, 5, 1, 0.0, 150.0, -100.0, None, None),
        (2021, 4, "April", 80.0, 230.0, 1, 1, 80.0, 0.0, None, None, None),
        (2023, 1, "January", 300.0, 300.0, 1, 2, 150.0, 80.0, 275.0, 150.0, 100.0),
    ]


def test_marts_store(totals):
    cols = ["store_id", "total_revenue", "order_count", "avg_check", "location_total_revenue",
            "location_total_orders", "country_total_revenue", "country_total_orders", "is_top5_revenue"]
    assert _rows(marts.marts_store(totals, top_n=1), cols) == [
        (1, 150.0, 3, 50.0, 150.0, 3, 530.0, 5, 0),
        (2, 60.0, 2, 30.0, 60.0, 2, 60.0, 2, 0),
        (3, 380.0, 2, 190.0, 380.0, 2, 530.0, 5, 1),
    ]


def test_marts_supplier(totals):
    cols = ["supplier_id", "total_revenue", "avg_product_price", "total_qty_sold", "order_count",
            "country_total_revenue", "country_total_orders", "country_supplier_count", "is_top5_revenue"]
    assert _rows(marts.marts_supplier(totals, top_n=1), cols) == [
        (1, 150.0, 20.0, 10, 3, 530.0, 5, 2, 0),
        (2, 380.0, 30.0, 2, 2, 530.0, 5, 2, 1),
        (3, 60.0, 5.0, 4, 2, 60.0, 2, 1, 0),
    ]


def test_marts_quality(totals):
    cols = ["product_id", "product_rating", "total_reviews", "total_revenue", "total_qty_sold",
            "is_highest_rating", "is_lowest_rating", "is_most_reviews", "rating_revenue_correlation",
            "rating_qty_correlation"]
    assert _rows(marts.marts_quality(totals), cols) == [
        (1, None, None, 60.0, 4, None, None, None, -0.1719, 0.5407),
        (2, 2.0, 20, 380.0, 2, 0, 1, 0, -0.1719, 0.5407),
        (3, 4.5, 200, 150.0, 5, 1, 0, 1, -0.1719, 0.5407),
        (4, 4.5, 30, 0.0, 5, 1, 0, 0, -0.1719, 0.5407),
    ]


def test_shared_and_separate_totals_agree(spark, totals):
    separate = marts.SalesTotals(totals.star, shared=False)
    for build in marts.MART_BUILDERS.values():
        assert sorted(map(repr, build(separate).collect())) == sorted(map(repr, build(totals).collect()))
