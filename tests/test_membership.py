"""Rows are picked by a set of hashes without being shuffled."""

from __future__ import annotations

from pyspark.sql import functions as F

from kennel.operators import likely_among, membership
from kennel.plans.checks import repeated_sale_rows
from kennel.sources.staging import read_staging


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_picks_all_members_and_splits_rows_once(spark, monkeypatch):
    monkeypatch.setattr(membership, "SLOTS", 1 << 12)
    rows = spark.range(5000).withColumn("text", F.when(F.col("id") % 7 > 0, F.col("id").cast("string")))
    row_hash = F.xxhash64("id", "text")
    wanted = rows.where("id % 50 = 0").select(row_hash.alias("h"))
    picked = {row.id for row in likely_among(rows, row_hash, wanted).collect()}
    left = {row.id for row in likely_among(rows, row_hash, wanted, keep=False).collect()}
    assert picked >= set(range(0, 5000, 50)) and len(picked) < 400
    assert not picked & left and picked | left == set(range(5000))
    assert likely_among(rows, row_hash, wanted.limit(0), keep=False).count() == 5000


def test_only_hashes_of_unrepeated_sales_are_shuffled(spark, data_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(repeated_sale_rows(read_staging(spark, f"{data_dir}/sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
