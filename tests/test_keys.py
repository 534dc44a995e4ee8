"""Dense keys and survivors: exact, independent of partitioning, safe under skew."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from kennel.operators import assign_positions, number_rows, survivor_rows
from kennel.operators.keys import with_fixed_tie_breaker


def test_positions_follow_the_order_for_any_partitioning(spark):
    keys = [f"k{random.Random(7).randrange(10**6)}-{i}" for i in range(3000)]
    expected = {k: i + 1 for i, k in enumerate(sorted(keys))}
    for parts in (1, 5, 23):
        df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
        got = {r.k: r.pos for r in assign_positions(df, ["k"], "pos").collect()}
        assert got == expected


def test_nulls_come_first(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "k string")
    got = [(r.pos, r.k) for r in assign_positions(df, ["k"], "pos").orderBy("pos").collect()]
    assert got == [(1, None), (2, "a"), (3, "b")]


def test_hot_copies_are_numbered_densely(spark):
    # One row repeated 5,000 times (a third of the input) next to distinct rows.
    rows = [(7, "hot")] * 5000 + [(i, f"r{i}") for i in range(10000)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(9)
    numbered = number_rows(df, ["a", "b"], "n")
    got = numbered.collect()
    assert sorted(r.n for r in got) == list(range(1, len(rows) + 1))
    expected_order = sorted(rows)
    by_number = [(r.a, r.b) for r in sorted(got, key=lambda r: r.n)]
    assert by_number == expected_order


def test_a_hot_group_of_copies_is_split_over_partitions(spark):
    rows = [(7, "hot")] * 6000 + [(i, f"r{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(6)
    # Keep AQE from merging the small sorted partitions, so the split shows.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_rows(df, ["a", "b"], "n")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    hot_parts = numbered.where(F.col("b") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    assert hot_parts > 1
    assert numbered.where(F.col("b") == "hot").agg(F.min("n"), F.max("n")).first() == (8, 6007)


def test_survivor_is_a_whole_row_not_column_minima(spark):
    rows = [("e", 2, "a", "z"), ("e", 1, "b", "y"), ("e", 1, "b", None), ("f", 5, None, "q")]
    df = spark.createDataFrame(rows, "k string, id int, x string, y string")
    got = {r.k: (r.id, r.x, r.y) for r in survivor_rows(df, ["k"], ["id", "x", "y"]).collect()}
    assert got == {"e": (1, "b", None), "f": (5, None, "q")}


def test_survivors_do_not_depend_on_row_order(spark):
    rows = [("e", i % 3, f"v{i}") for i in range(200)]
    a = spark.createDataFrame(rows, "k string, id int, v string")
    b = spark.createDataFrame(list(reversed(rows)), "k string, id int, v string").repartition(7)

    def pick(df):
        return survivor_rows(df, ["k"], ["id", "v"]).collect()

    assert pick(a) == pick(b)
    assert pick(a)[0].v == "v0"


def test_keys_are_unique_on_a_larger_input(spark):
    df = spark.range(200_000).select((F.col("id") * 7919 % 200_003).alias("k"))
    numbered = assign_positions(df.repartition(16), ["k"], "pos")
    stats = numbered.agg(F.countDistinct("pos").alias("d"), F.min("pos").alias("lo"), F.max("pos").alias("hi")).first()
    assert (stats.d, stats.lo, stats.hi) == (200_000, 1, 200_000)


def test_tie_breakers_stay_when_rows_are_computed_again(spark):
    # Each evaluation of the input gives other rows, as a re-run shuffle read gives another order.
    def drawn(batches):
        for batch in batches:
            yield batch.assign(drawn=np.random.default_rng().random(len(batch)))

    rows = spark.range(0, 1000, 1, 4).mapInPandas(drawn, "id long, drawn double")
    assert rows.collect() != rows.collect()
    fixed = with_fixed_tie_breaker(rows, "tie")
    first = fixed.collect()
    assert first == fixed.collect()
    assert len({row.tie for row in first}) == 1000
