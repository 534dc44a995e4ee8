"""Stream jobs over a landing folder: same rows as the batch load, exactly once across restarts."""

from __future__ import annotations

import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from kennel.plans.ingest import ingest_sale_files
from kennel.streaming import landed


def _land(spark, records, names, landing):
    for name in names:
        records.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(landing)


def _files(records):
    order = records.groupBy("file_name").agg(F.min("arrived_at").alias("a")).orderBy("a", "file_name")
    return [r.file_name for r in order.collect()]


def test_restarts_neither_drop_nor_repeat_files(spark, data_dir, scratch):
    records = spark.read.parquet(f"{data_dir}/sf0.01/sale_csv_records.parquet")
    names = _files(records)
    landing, output, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp"
    _land(spark, records, names[:3], landing)
    landed.run_to_end(landed.start_ingest(spark, landing, output, checkpoint, files_per_trigger=1))
    # Forget the last committed batch, as if the job had stopped before committing it.
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    _land(spark, records, names[3:], landing)
    landed.run_to_end(landed.start_ingest(spark, landing, output, checkpoint, files_per_trigger=1))
    got = Counter(tuple(r) for r in landed.read_ingested(spark, output).collect())
    want = Counter(tuple(r) for r in ingest_sale_files(records).collect())
    assert got == want


def test_totals_streams_match_batch_totals(spark, data_dir, scratch):
    records = spark.read.parquet(f"{data_dir}/sf0.001/sale_csv_records.parquet")
    landing, output = f"{scratch}/landing", f"{scratch}/out"
    _land(spark, records, _files(records), landing)
    landed.run_to_end(landed.start_ingest(spark, landing, output, f"{scratch}/cp-ingest", files_per_trigger=2))
    rows = ingest_sale_files(records).withColumn("arrived_at", F.lit(None).cast("timestamp"))

    landed.run_to_end(landed.start_monthly_revenue(spark, output, f"{scratch}/monthly", f"{scratch}/cp-m"))
    want = landed._monthly_result(landed.monthly_totals(rows))
    assert sorted(map(repr, landed.read_snapshot(spark, f"{scratch}/monthly").collect())) == sorted(map(repr, want.collect()))

    landed.run_to_end(landed.start_top_products(spark, output, f"{scratch}/top", f"{scratch}/cp-t"))
    top = [tuple(r) for r in landed.read_snapshot(spark, f"{scratch}/top").orderBy("sales_rank").collect()]
    expected = [tuple(r) for r in landed.top_products(landed.product_totals(rows)).orderBy("sales_rank").collect()]
    assert top == expected and [r[0] for r in top] == list(range(1, len(top) + 1))

    landed.run_to_end(landed.start_store_revenue(spark, output, f"{scratch}/stores", f"{scratch}/cp-s"))
    stores = {r.store_email: (r.total_revenue, r.order_count) for r in landed.read_snapshot(spark, f"{scratch}/stores").collect()}
    batch = {r.store_email: (r.total_revenue, r.order_count) for r in landed._store_result(landed.store_totals(rows)).collect()}
    assert stores == batch
