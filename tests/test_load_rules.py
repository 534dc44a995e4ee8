"""Blank records, files without sales, constant columns and sparse months, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from kennel import jobs
from kennel.plans.forecast import monthly_revenue_forecast
from kennel.plans.ingest import ingest_sale_files, late_sales_by_file, load_audit, sale_file_rejections
from kennel.schemas import STAGING_NAMES

LANDED = "file_name string, arrived_at timestamp, record_no int, record string"
NOON = dt.datetime(2025, 1, 1, 12)


def test_blank_records_reject_their_file_and_header_only_files_count_as_loaded(spark):
    header = ",".join(STAGING_NAMES)
    rows = [("blank.csv", NOON, 0, header), ("blank.csv", NOON, 1, ""), ("empty.csv", NOON, 0, header)]
    records = spark.createDataFrame(rows, LANDED)
    assert [(row["file_name"], row["record_no"]) for row in sale_file_rejections(records).collect()] == [("blank.csv", 1)]
    assert ingest_sale_files(records).count() == 0
    assert {row["file_name"]: row["bad_records"] for row in load_audit(records).collect()} == {"blank.csv": 1, "empty.csv": 0}
    late = late_sales_by_file(records).collect()
    assert [(row["file_name"], row["loaded_rows"], row["late_rows"], row["earliest_sale_date"]) for row in late] == [("empty.csv", 0, 0, None)]


def test_forecast_keeps_sparse_months_and_follows_the_trend(spark):
    months = [(2020 + i // 12, i % 12 + 1, 100.0 + i, 50) for i in range(36)] + [(2031, 5, 7.0, 1), (None, None, 3.0, 2)]
    rows = monthly_revenue_forecast(spark.createDataFrame(months, "year int, month int, monthly_revenue double, order_count long")).collect()
    known = {(row["year"], row["month"]): row["monthly_revenue"] for row in rows if not row["is_forecast"]}
    assert known == {(year, month): revenue for year, month, revenue, _ in months if year}
    coming = [row for row in rows if row["is_forecast"]]
    assert [(row["year"], row["month"]) for row in coming] == [(2023, month) for month in range(1, 13)]
    assert all(110 < row["forecast_revenue"] < 165 for row in coming)


def test_single_marts_build_no_fact(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    for query in (jobs.sales_trends, jobs.v_country):
        plan = query(spark, source)._jdf.queryExecution().toString()
        assert "sale_id" not in plan and "Scan ExistingRDD" not in plan
