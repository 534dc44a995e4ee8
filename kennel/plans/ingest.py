"""Loading landed sale files into staging, file by file.

A file loads whole or not at all: one bad record rejects the file, and its
records are kept in a quarantine list with the reason.  Verdicts are computed
with a per-file aggregate joined back to the records (not a window over each
file), so one huge file cannot end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.schemas import STAGING_NAMES
from kennel.session import checkpoint_dir
from kennel.sources.landed import parse_records

DEFAULT_LATENESS_DAYS = 30


def _verdicts(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("data_records"),
        F.count("reason").alias("bad_records"),
    )


def parsed_once(records: DataFrame) -> DataFrame:
    """Parse the landed records once and cut lineage there (checkpoint folder)."""
    checkpoint_dir(records.sparkSession)
    return parse_records(records).checkpoint(eager=True)


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Parsed records of files without any bad record, with their file columns."""
    good_files = _verdicts(parsed).where("bad_records = 0").select("file_name")
    return parsed.join(good_files, "file_name", "left_semi")


def ingest_sale_files(records: DataFrame) -> DataFrame:
    """Typed staging rows of every accepted landed file (50 columns, repeats kept)."""
    return accepted_rows(parsed_once(records)).select(*STAGING_NAMES)


def sale_file_rejections(records: DataFrame) -> DataFrame:
    """Every bad data record of the landed files, with its file and the reason."""
    return parse_records(records).where(F.col("reason").isNotNull()).select(
        "file_name", F.col("record_no").cast("int"), "arrived_at", "reason"
    )


def load_audit(records: DataFrame) -> DataFrame:
    """Per landed file: data records, bad records and rows loaded (all or none)."""
    return audit_files(records, parse_records(records))


def audit_files(records: DataFrame, parsed: DataFrame) -> DataFrame:
    """``load_audit`` for records that were parsed before."""
    verdicts = _verdicts(parsed)
    # Files holding only a header still get a row.
    files = records.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    audit = files.join(verdicts.drop("arrived_at"), "file_name", "left")
    data = F.coalesce(F.col("data_records"), F.lit(0)).cast("long")
    bad = F.coalesce(F.col("bad_records"), F.lit(0)).cast("long")
    return audit.select(
        "file_name",
        "arrived_at",
        data.alias("data_records"),
        bad.alias("bad_records"),
        F.when(bad == 0, data).otherwise(F.lit(0).cast("long")).alias("loaded_rows"),
    )


def redelivered_files(records: DataFrame) -> DataFrame:
    """Files whose records repeat an earlier file's records exactly.

    Each file gets a fingerprint (record count and two independent sums of
    record hashes); the earliest file of each fingerprint, by ``arrived_at``
    then name, is the original of the others.  Every (copy, original) pair
    is then verified record by record, so a hash collision can never report
    a false copy.  Nothing is paired beyond one original per file.
    """
    h1 = F.xxhash64("record_no", "record").cast("decimal(38,0)")
    h2 = F.xxhash64("record", "record_no", F.lit("kennel")).cast("decimal(38,0)")
    prints = records.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n"),
        F.sum(h1).alias("h1"),
        F.sum(h2).alias("h2"),
    )
    firsts = prints.groupBy("n", "h1", "h2").agg(F.min(F.struct("arrived_at", "file_name")).alias("first"))
    candidates = prints.join(firsts, ["n", "h1", "h2"]).where(F.col("first.file_name") != F.col("file_name")).select(
        "file_name", "arrived_at", "n", F.col("first.file_name").alias("original_file_name")
    )
    copy = records.select("file_name", "record_no", "record")
    original = records.select(
        F.col("file_name").alias("original_file_name"), "record_no", F.col("record").alias("original_record")
    )
    matched = (
        candidates.join(copy, "file_name")
        .join(original, ["original_file_name", "record_no"])
        .where(F.col("record") == F.col("original_record"))
        .groupBy("file_name", "arrived_at", "original_file_name", "n")
        .agg(F.count(F.lit(1)).alias("same"))
    )
    return matched.where("same = n").select("file_name", "arrived_at", "original_file_name")


def _utc_date(ts: str) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def late_sales_by_file(records: DataFrame, lateness_days: int = DEFAULT_LATENESS_DAYS) -> DataFrame:
    """Per accepted file: rows, rows dated more than ``lateness_days`` before arrival, undated rows."""
    parsed = parse_records(records)
    late = F.datediff(_utc_date("arrived_at"), F.col("sale_date")) > lateness_days
    counted = parsed.groupBy("file_name").agg(
        F.count("reason").alias("bad_records"),
        F.count(F.lit(1)).alias("loaded_rows"),
        F.count_if(late).cast("long").alias("late_rows"),
        F.count_if(F.col("sale_date").isNull()).cast("long").alias("undated_rows"),
        F.min("sale_date").alias("earliest_sale_date"),
    )
    # Files holding only a header are accepted too.
    files = records.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    accepted = files.join(counted, "file_name", "left").where("bad_records is null or bad_records = 0").drop("bad_records")
    return accepted.fillna(0, ["loaded_rows", "late_rows", "undated_rows"])
