"""One spelling per natural key, on rows made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from kennel.plans.conform import KEY_COLUMNS, changed_spellings, conform_sale_keys


def test_rarer_spellings_and_outer_spaces_give_way(spark):
    names = ["Bowl", "Bowl ", "bowl", "BOWL", "Été", "été", "Ete", "  ", None]
    rows = spark.createDataFrame([(i, name) for i, name in enumerate(names)], "id int, product_name string")
    for column in KEY_COLUMNS:
        if column != "product_name":
            rows = rows.withColumn(column, F.lit("same"))
    once = conform_sale_keys(rows)
    assert once.columns == rows.columns
    found = [row["product_name"] for row in once.orderBy("id").collect()]
    # Of the two spellings with an accent, the smaller in binary order stays.
    assert found == ["Bowl"] * 4 + ["Été"] * 2 + ["Ete", "", None]
    assert sorted(map(repr, conform_sale_keys(once).collect())) == sorted(map(repr, once.collect()))
    changed = changed_spellings(rows).where("column_name = 'product_name'")
    assert {(r.spelling, r.new_spelling, r.row_count) for r in changed.collect()} == {
        ("Bowl ", "Bowl", 1), ("bowl", "Bowl", 1), ("BOWL", "Bowl", 1), ("été", "Été", 1), ("  ", "", 1),
    }
