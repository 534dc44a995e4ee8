"""Loading landed CSV records: Spark against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from csv_reference import load
from kennel.plans import ingest
from kennel.plans.warehouse import append_sale_batch, load_csv_folder
from kennel.schemas import STAGING_NAMES
from kennel.sources.landed import parse_records, read_csv_folder

HEADER = ",".join(STAGING_NAMES)


def _good_fields(**overrides):
    # Made-up values for the test, one per staging column.
    values = {name: "" for name in STAGING_NAMES}
    values.update(
        id="1", customer_email="a@x.test", seller_email="s@x.test", store_email="t@x.test",
        supplier_email="u@x.test", product_name="Bowl", product_category="Food", product_brand="B",
        store_name="Shop", supplier_name="Supp", product_price="12.505", sale_quantity="2",
        sale_total_price="25.01", sale_date="2024-05-04", product_rating="4.50",
    )
    values.update(overrides)
    return values


def _record(values, quoted=()):
    out = []
    for name in STAGING_NAMES:
        v = values[name]
        out.append('"' + v.replace('"', '""') + '"' if name in quoted else v)
    return ",".join(out)


def _landed(spark, files):
    rows = []
    for i, (name, records) in enumerate(files):
        arrived = dt.datetime(2025, 1, 1 + i, 12, 0, 0)
        rows.append((name, arrived, 0, HEADER))
        rows += [(name, arrived, n + 1, r) for n, r in enumerate(records)]
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, record_no int, record string")


def test_sample_files_match_reference(spark, data_dir):
    path = f"{data_dir}/sf0.01/sale_csv_records.parquet"
    table = pq.read_table(path).to_pylist()
    want_rows, want_bad = load((r["file_name"], r["record_no"], r["record"]) for r in table)
    records = spark.read.parquet(path)
    got_rows = [tuple(r) for r in ingest.ingest_sale_files(records).collect()]
    assert Counter(got_rows) == Counter(want_rows)
    got_bad = {(r.file_name, r.record_no) for r in ingest.sale_file_rejections(records).collect()}
    assert got_bad == want_bad


def test_quoting_empty_and_null_fields(spark):
    text = 'He said "hi", then\nleft \\ Zoë'
    values = _good_fields(product_description=text, customer_pet_name="", store_state="")
    record = _record(values, quoted=("product_description", "customer_pet_name"))
    landed = _landed(spark, [("a (1).csv", [record])])
    [row] = ingest.ingest_sale_files(landed).collect()
    assert row.product_description == text
    assert row.customer_pet_name == ""
    assert row.store_state is None
    assert row.product_price == Decimal("12.51")
    assert row.sale_date == dt.date(2024, 5, 4)


@pytest.mark.parametrize(
    "overrides",
    [
        {"sale_date": "2024-02-30"},
        {"sale_date": "13/45/2024"},
        {"product_price": "N/A"},
        {"sale_total_price": "1,299.00"},
        {"sale_quantity": "two"},
        {"product_rating": "10.50"},
    ],
)
def test_one_bad_record_rejects_the_whole_file(spark, overrides):
    good = _record(_good_fields())
    bad = _record(_good_fields(**overrides), quoted=("sale_total_price",) if "sale_total_price" in overrides else ())
    landed = _landed(spark, [("bad.csv", [good, bad]), ("good.csv", [good])])
    assert ingest.ingest_sale_files(landed).count() == 1
    rejected = ingest.sale_file_rejections(landed).collect()
    assert [(r.file_name, r.record_no) for r in rejected] == [("bad.csv", 2)]
    audit = {r.file_name: (r.data_records, r.bad_records, r.loaded_rows) for r in ingest.load_audit(landed).collect()}
    assert audit == {"bad.csv": (2, 1, 0), "good.csv": (1, 0, 1)}


def test_wrong_field_count_is_bad(spark):
    good = _record(_good_fields())
    landed = _landed(spark, [("short.csv", [good, good.rsplit(",", 1)[0]]), ("long.csv", [good + ",extra"])])
    assert ingest.ingest_sale_files(landed).count() == 0
    assert ingest.sale_file_rejections(landed).count() == 2


def test_us_dates_and_empty_numbers(spark):
    values = _good_fields(sale_date="5/4/2021", product_reviews="", customer_age="")
    landed = _landed(spark, [("us.csv", [_record(values, quoted=("product_reviews",))])])
    [row] = ingest.ingest_sale_files(landed).collect()
    assert row.sale_date == dt.date(2021, 5, 4)
    assert row.product_reviews is None and row.customer_age is None


def test_redelivered_copy_points_at_the_original(spark):
    a = _record(_good_fields())
    b = _record(_good_fields(id="2"))
    landed = _landed(spark, [("x.csv", [a, b]), ("x (1).csv", [a, b]), ("y.csv", [b, a]), ("z.csv", [a])])
    got = {(r.file_name, r.original_file_name) for r in ingest.redelivered_files(landed).collect()}
    assert got == {("x (1).csv", "x.csv")}


def test_late_sales_by_file_counts_days_before_arrival(spark):
    rows = [_record(_good_fields(sale_date=d)) for d in ("2024-12-01", "2024-12-02", "2024-12-31", "")]
    landed = _landed(spark, [("late.csv", rows)])
    [r] = ingest.late_sales_by_file(landed, 30).collect()
    # Arrival is 2025-01-01: 2024-12-01 is 31 days before, 2024-12-02 exactly 30.
    assert (r.loaded_rows, r.late_rows, r.undated_rows, r.earliest_sale_date) == (4, 1, 1, dt.date(2024, 12, 1))


def test_append_keeps_every_row(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    staging = spark.read.parquet(f"{source}/sale_records.parquet")
    records = spark.read.parquet(f"{source}/sale_csv_records.parquet")
    appended = append_sale_batch(staging, records, scratch)
    assert appended.count() == staging.count() + ingest.ingest_sale_files(records).count()
    assert appended.where(F.col("id").isNull()).count() == staging.where(F.col("id").isNull()).count()


def test_csv_files_round_trip(spark, data_dir, scratch):
    import csv

    staging = spark.read.parquet(f"{data_dir}/sf0.001/sale_records.parquet").select(*STAGING_NAMES)
    rows = staging.collect()
    os.makedirs(f"{scratch}/csv")
    # NULL is an unquoted empty field; every other value is quoted, so empty
    # strings, commas and line breaks survive.
    for part in range(3):
        with open(f"{scratch}/csv/part-{part}.csv", "w", newline="") as out:
            writer = csv.writer(out, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
            writer.writerow(STAGING_NAMES)
            for row in rows[part::3]:
                writer.writerow([None if v is None else str(v) for v in row])
    back = parse_records(read_csv_folder(spark, f"{scratch}/csv"))
    assert back.where("reason IS NOT NULL").count() == 0
    assert back.select("file_name").distinct().count() == 3
    got = Counter(map(repr, back.select(*STAGING_NAMES).collect()))
    assert got == Counter(map(repr, rows))


def _split(text: str) -> list:
    """Records of a CSV file read character by character; None for one whose quoted field never closes."""
    records, start, inside, at_field_start, i = [], 0, False, True, 0
    while i < len(text):
        c = text[i]
        if inside:
            if c == '"' and text[i + 1 : i + 2] == '"':
                i += 1
            elif c == '"':
                inside = False
        elif c == "\n":
            records.append(text[start:i])
            start, at_field_start = i + 1, True
            i += 1
            continue
        elif c == '"' and at_field_start:
            inside = True
        at_field_start = not inside and c == ","
        i += 1
    return records + ([None if inside else text[start:]] if start < len(text) else [])


@pytest.mark.parametrize("block", ["40b", "64m"])
def test_records_of_csv_files_end_outside_quotes(spark, scratch, block):
    # Made-up files, each a case of its own; small blocks cut them in many places.
    files = {
        "sales (1).csv": 'h1,h2\n1,"two\nlines, one ""word"""\n2,"a\n\nb",c\n' * 9,
        "blank line.csv": "h\n\n1\n \n2\n",
        "no%20end.csv": 'h\n1,"open\n' + "2,x\n" * 40,
        "mark in text.csv": 'h\n5" pipe,1\n6,"x"\n7" pipe, "a" ,\n8\n',
        "last line.csv": 'h\n1,"é\r\n"\n2',
        "header+1.csv": "h\n",
    }
    folder = f"{scratch}/csv"
    os.makedirs(folder)
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        found = {(r.file_name, r.record_no): r.record for r in read_csv_folder(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == {(name, i): record for name, text in files.items() for i, record in enumerate(_split(text))}


def test_looking_for_bad_records_parses_each_record_once(spark):
    rows = [("f", 0, HEADER), ("f", 1, _record(_good_fields())), ("f", 2, _record(_good_fields(id="x", sale_date="soon"))), ("f", 3, " ")]
    records = spark.createDataFrame(rows, "file_name string, record_no int, record string").withColumn("arrived_at", F.lit(None).cast("timestamp"))
    bad = parse_records(records).where("reason is not null").select("record_no", "reason")
    assert bad._jdf.queryExecution().optimizedPlan().toString().count("from_csv(") == 1
    assert dict(map(tuple, bad.collect())) == {
        2: "id is not a valid bigint; sale_date is not a valid date", 3: "the record does not hold 50 well-quoted fields",
    }
