"""The profile of staging against a plain count of the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from kennel.plans.profile import profile_staging
from kennel.schemas import STAGING_SCHEMA
from kennel.sources.staging import read_staging


def plain_profile(rows, schema):
    for field in schema:
        held = [row[field.name] for row in rows]
        values = Counter(value for value in held if value is not None)
        is_text = field.dataType.typeName() == "string"
        # UTF-8 keeps the order of code points, and so does Python.
        top = min(values, key=lambda value: (-values[value], value), default=None)
        ends = (min(values, default=None), max(values, default=None), top)
        yield (
            field.name, held.count(None), values.get("", 0) if is_text else 0, len(values),
            *[None if value is None else str(value) for value in ends],
            values[top] if values else 0, max(map(len, values), default=None) if is_text else None,
        )


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_profile_equals_a_plain_count(spark, data_dir, folder):
    staging = read_staging(spark, f"{data_dir}/{folder}")
    assert {tuple(row) for row in profile_staging(staging).collect()} == {*plain_profile(staging.collect(), staging.schema)}


def test_values_compare_by_value_and_empty_tables_keep_their_columns(spark):
    rows = [(9, Decimal("-12.50"), dt.date(999, 1, 1), "é"), (10, Decimal("3.00"), dt.date(2020, 1, 1), ""), (-1, None, None, "Z")]
    staging = spark.createDataFrame(rows, "n int, price decimal(10,2), day date, name string")
    found = {row.column_name: (row.min_value, row.max_value, row.max_length) for row in profile_staging(staging).collect()}
    assert found == {"n": ("-1", "10", None), "price": ("-12.50", "3.00", None), "day": ("0999-01-01", "2020-01-01", None), "name": ("", "é", 1)}
    empty = profile_staging(spark.createDataFrame([], STAGING_SCHEMA)).collect()
    assert {tuple(row)[1:] for row in empty} == {(0, 0, 0, None, None, None, 0, None)} and len(empty) == 50
