"""Structured Streaming over landed sale files.

The landing folder receives Parquet files with the records of landed CSV files
(``file_name``, ``arrived_at``, ``record_no``, ``record``).  All records of a CSV file
are in one Parquet file, which may hold several that landed together.  Spark's file
source hands out whole files, oldest first, so every CSV file is judged whole inside
one micro-batch.

Two kinds of query run over it:

* ``start_ingest`` parses each micro-batch by the batch load's rules and adds the
  accepted rows and the rejected records to the output's tables.  They show up
  only when the batch is committed, and a batch run again after a restart is
  skipped if it was.  So no file is counted twice, and the source's offsets in
  the checkpoint make sure none is left out.  An output belongs to one checkpoint.
* ``start_monthly_revenue``, ``start_store_revenue`` and ``start_top_products``
  follow the output's commits, total the newly accepted rows alone and merge
  them into the totals so far.  Late sales simply update their own month.  Each
  update is published as a new version, so readers always find a whole one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kennel.plans.ingest import accepted_rows
from kennel.schemas import STAGING_NAMES
from kennel.sources.landed import parse_records
from kennel.sources.tables import COMMIT_SCHEMA, COMMITS, TableStore, new_run_id

LANDED_SCHEMA = "file_name string, arrived_at timestamp, record_no int, record string"
ACCEPTED = "accepted"
REJECTED = "rejected"
TOTALS = "totals"
RESULT = "result"
# Files may be copied in with old modification times; none is too old to load.
ANY_AGE = "36500d"
# Size of the landed files that one micro-batch takes in, unless their number is given.
BYTES_PER_TRIGGER = 1 << 30
# Ingested batches that one update of the totals takes in; the next update takes the next ones.
COMMITS_PER_TRIGGER = 1000


def landed_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of whole files, oldest first.

    A micro-batch takes the files that have landed since the one before, up to a size: a
    file that lands alone is loaded at once, and thousands that wait take few batches.
    """
    limit = ("maxBytesPerTrigger", BYTES_PER_TRIGGER) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return (
        spark.readStream.schema(LANDED_SCHEMA)
        .option(*limit)
        .option("latestFirst", "false")
        .option("maxFileAge", ANY_AGE)
        .parquet(landing)
        .select("file_name", "arrived_at", "record_no", "record")
    )


def _once(root: str, write: Callable[[TableStore, str, DataFrame], None]) -> Callable[[DataFrame, int], None]:
    """Runs ``write`` for each micro-batch and commits it, unless that batch was committed before."""

    def run(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, root)
        prefix = f"batch-{batch_id}-"
        if not store.has_run(prefix):
            run_id = new_run_id(prefix)
            write(store, run_id, batch)
            store.commit(run_id)

    return run


def _write_batch(store: TableStore, run_id: str, batch: DataFrame) -> None:
    parsed = parse_records(batch).persist()
    try:
        bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "record_no", "arrived_at", "reason")
        store.write(run_id, REJECTED, bad, mode="append")
        store.write(run_id, ACCEPTED, accepted_rows(parsed).select(*STAGING_NAMES, "file_name", "arrived_at"), mode="append")
    finally:
        parsed.unpersist()


def _started(rows: DataFrame, write, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def start_ingest(
    spark: SparkSession, landing: str, output: str, checkpoint: str, available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start loading landed files into ``output`` (accepted rows and rejected records)."""
    return _started(landed_stream(spark, landing, files_per_trigger), _once(output, _write_batch), checkpoint, available_now)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """The staging rows ingested so far (50 typed columns)."""
    return TableStore(spark, output).read(ACCEPTED).select(*STAGING_NAMES)


def read_rejected(spark: SparkSession, output: str) -> DataFrame:
    """The rejected records set aside so far, with their reasons."""
    return TableStore(spark, output).read(REJECTED)


def read_snapshot(spark: SparkSession, result: str) -> DataFrame:
    """The latest result written by a totals stream."""
    return TableStore(spark, result).read(RESULT)


@dataclass(frozen=True)
class RunningTotals:
    """Totals per key that new rows can be merged into: how to total rows, and to merge each column of totals."""

    total: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    merge: dict[str, Callable[[str], Column]]
    finish: Callable[[DataFrame], DataFrame]

    def merged(self, earlier: DataFrame, fresh: DataFrame) -> DataFrame:
        types = dict(earlier.dtypes)
        columns = [merge(name).cast(types[name]).alias(name) for name, merge in self.merge.items()]
        return earlier.unionByName(fresh).groupBy(*self.keys).agg(*columns)


def _start_totals(
    spark: SparkSession, output: str, totals: RunningTotals, result: str, checkpoint: str, available_now: bool
) -> StreamingQuery:
    def update(store: TableStore, run_id: str, commits: DataFrame) -> None:
        runs = [row.run_id for row in commits.where(F.col("table_name") == ACCEPTED).select("run_id").collect()]
        now = totals.total(TableStore(store.spark, output).read_runs(ACCEPTED, runs))
        if store.has(TOTALS):
            now = totals.merged(store.read(TOTALS), now)
        store.write(run_id, TOTALS, now)
        store.write(run_id, RESULT, totals.finish(store.read_runs(TOTALS, [run_id])))

    commits = (
        spark.readStream.schema(COMMIT_SCHEMA)
        .option("maxFileAge", ANY_AGE)
        .option("maxFilesPerTrigger", COMMITS_PER_TRIGGER)
        .parquet(f"{output.rstrip('/')}/{COMMITS}")
    )
    return _started(commits, _once(result, update), checkpoint, available_now)


def monthly_totals(accepted: DataFrame) -> DataFrame:
    """Revenue, units and sale rows per calendar month of ``sale_date`` (undated as NULL)."""
    return accepted.groupBy(
        F.year("sale_date").cast("int").alias("year"), F.month("sale_date").cast("int").alias("month")
    ).agg(
        F.sum("sale_total_price").alias("revenue"),
        F.sum("sale_quantity").alias("total_qty"),
        F.count(F.lit(1)).alias("order_count"),
    )


def _monthly_result(totals: DataFrame) -> DataFrame:
    return totals.select(
        "year", "month", F.col("revenue").cast("double").alias("monthly_revenue"),
        F.col("total_qty").cast("long"), F.col("order_count").cast("long"),
    )


def store_totals(accepted: DataFrame) -> DataFrame:
    """Revenue, sale rows and latest arrival per store e-mail."""
    return accepted.groupBy("store_email").agg(
        F.sum("sale_total_price").alias("revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.max("arrived_at").alias("last_arrival"),
    )


def _store_result(totals: DataFrame) -> DataFrame:
    return totals.select(
        "store_email", F.col("revenue").cast("double").alias("total_revenue"),
        F.col("order_count").cast("long"), "last_arrival",
    )


PRODUCT_KEY = ("product_name", "product_category", "product_brand")


def product_totals(accepted: DataFrame) -> DataFrame:
    """Units sold per product; rows with a NULL key part are ignored."""
    keyed = accepted.where(F.col("product_name").isNotNull() & F.col("product_category").isNotNull() & F.col("product_brand").isNotNull())
    return keyed.groupBy(*PRODUCT_KEY).agg(F.sum("sale_quantity").alias("total_qty_sold"))


def top_products(totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most units (NULLs last, ties by key), ranked 1..n.

    The ranking window runs over the ``n`` winners only.
    """
    order = [F.col("total_qty_sold").desc_nulls_last(), *[F.col(c).asc() for c in PRODUCT_KEY]]
    winners = totals.orderBy(*order).limit(n)
    ranked = winners.withColumn("sales_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("sales_rank", *PRODUCT_KEY, F.col("total_qty_sold").cast("long"))


def start_monthly_revenue(spark, output, result, checkpoint, available_now=True) -> StreamingQuery:
    """Keep monthly revenue, units and sale rows of the ingested rows current in ``result``."""
    merge = {"revenue": F.sum, "total_qty": F.sum, "order_count": F.sum}
    totals = RunningTotals(monthly_totals, ("year", "month"), merge, _monthly_result)
    return _start_totals(spark, output, totals, result, checkpoint, available_now)


def start_store_revenue(spark, output, result, checkpoint, available_now=True) -> StreamingQuery:
    """Keep revenue, sale rows and latest arrival per store current in ``result``."""
    merge = {"revenue": F.sum, "order_count": F.sum, "last_arrival": F.max}
    totals = RunningTotals(store_totals, ("store_email",), merge, _store_result)
    return _start_totals(spark, output, totals, result, checkpoint, available_now)


def start_top_products(spark, output, result, checkpoint, available_now=True, n: int = 10) -> StreamingQuery:
    """Keep the ``n`` best-selling products by units current in ``result``."""
    totals = RunningTotals(product_totals, PRODUCT_KEY, {"total_qty_sold": F.sum}, lambda found: top_products(found, n))
    return _start_totals(spark, output, totals, result, checkpoint, available_now)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure, if any."""
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise failure
