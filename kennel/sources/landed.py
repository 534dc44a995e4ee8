"""Parsing landed CSV records into typed staging rows.

Landed files arrive as one row per CSV record: ``file_name``, ``arrived_at``,
``record_no`` (0 is the header) and ``record``, the record text.  Records are
parsed with Spark's CSV reader (``from_csv``) against an explicit schema of 50
text fields, then typed with ``try_cast`` so a field that does not fit its type
shows up as NULL next to a non-empty text, which marks the record as bad.

Load rules:

* fields bind by position; a record with other than 50 fields, or with broken
  quoting, is bad;
* an unquoted empty field is NULL, a quoted empty field (``""``) is the empty
  string; quoted fields keep commas, line breaks and doubled quotes;
* text is kept exactly as written (no trimming, no case folding);
* dates are ``yyyy-MM-dd`` or ``M/d/yyyy``; numbers use a dot as decimal mark;
  money rounds half up to two decimals; a value beyond its precision (a rating
  of 10.50) is bad; an empty field of a non-text column is NULL, not bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.schemas import STAGING_COLUMNS, STAGING_NAMES

_CORRUPT = "_kn_corrupt"
_BLANK = "_kn_blank"
_RAW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in STAGING_NAMES]
    + [T.StructField(_CORRUPT, T.StringType(), True)]
)
# A NULL marker that never occurs in the files, so only a truly empty
# unquoted field reads as NULL and a quoted "" stays an empty string.
_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0001",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
}
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")

LANDED_COLUMNS = ("file_name", "arrived_at", "record_no")


def _typed(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return raw
    text = F.when(raw != "", raw)
    if isinstance(dtype, T.DateType):
        return F.coalesce(*[F.try_to_date(text, fmt) for fmt in DATE_FORMATS])
    return text.try_cast(dtype)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the data records (``record_no > 0``) of landed files.

    Returns ``file_name``, ``arrived_at``, ``record_no``, the 50 typed staging
    columns and ``reason``: NULL for a good record, else a short description.
    """
    data = records.where(F.col("record_no") > 0)
    blank = F.col("record").isNull() | (F.trim("record") == "")
    raw = F.when(~blank, F.from_csv(F.col("record"), _RAW_SCHEMA.simpleString(), _CSV_OPTIONS))
    # A filter on plain fields of a struct would be moved below this step and parse the record anew for each field.
    return type_fields(data.select(*LANDED_COLUMNS, blank.alias(_BLANK), F.inline(F.array(raw))), LANDED_COLUMNS)


def type_fields(parsed: DataFrame, keep) -> DataFrame:
    """Type the 50 text fields and explain bad records.

    ``parsed`` holds the staging columns as text, the reader's corrupt-record column and
    whether the record is blank; ``keep`` columns are passed through in front.
    """
    typed = []
    problems = []
    for name, dtype in STAGING_COLUMNS:
        raw = F.col(name)
        value = _typed(raw, dtype)
        typed.append(value.alias(name))
        if not isinstance(dtype, T.StringType):
            problems.append(F.when((raw != "") & value.isNull(), F.lit(f"{name} is not a valid {dtype.simpleString()}")))
    shape = F.when(F.col(_BLANK) | F.col(_CORRUPT).isNotNull(), F.lit("the record does not hold 50 well-quoted fields"))
    # Skips NULLs; unlike a filter over an array it is compiled, and so uses the values typed above.
    reason = F.nullif(F.concat_ws("; ", shape, *problems), F.lit(""))
    return parsed.select(*keep, *typed, reason.alias("reason"))


# A quoted field where a field may start, up to its closing quote (group 2) or the end of the line.
_QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+("|\z)'


def _ends_open(line: Column) -> Column:
    """Whether ``line``, begun outside quotes, ends inside a quoted field."""
    return F.array_contains(F.regexp_extract_all(line, F.lit(_QUOTED_FIELD), F.lit(2)), "").cast("int")


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The records of every file in ``folder``, as landed records.

    Returns ``file_name`` as the file is named, ``arrived_at`` (its modification time),
    ``record_no`` (0 is the header) and ``record``, its text without the closing line
    feed.  Blank lines outside quotes are records of their own; a record whose quoted
    field never closes is NULL, and the rest of its file belongs to it.

    Files are read line by line and large ones in blocks by several tasks.  Whether a line
    starts inside quotes depends on all lines before it, so every line is summed up as what
    it does to that state: keep it, flip it, or set it.  These effects add up within each
    block, then over the blocks of a file, one row each.
    """
    where = ["file_path", "block"]
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("file_path"),
        # The reader gives names in URL form, in which a plus sign stands for itself.
        F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),
        "value",
        _ends_open(F.col("value")).alias("from_outside"),
        _ends_open(F.concat(F.lit('"'), "value")).alias("from_inside"),
    )
    so_far = Window.partitionBy(*where).orderBy("line_no")
    flips = F.sum(F.when(F.col("from_outside") > F.col("from_inside"), 1).otherwise(0)).over(so_far)
    # The state set by a line, with the flips up to that line taken out again.
    base = F.when(F.col("from_outside") == F.col("from_inside"), (F.col("from_outside") + F.col("flips")) % 2)
    lines = lines.withColumn("flips", flips).withColumn("base", F.last(base, ignorenulls=True).over(so_far))
    after = (F.coalesce("base", "block_open") + F.col("flips")) % 2

    blocks = lines.groupBy(*where).agg(F.max_by(F.struct("flips", "base"), "line_no").alias("end")).select(*where, "end.*")
    in_file = Window.partitionBy("file_path").orderBy("block")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("total", F.sum("flips").over(in_file))
    set_to = F.when(F.col("base").isNotNull(), (F.col("base") + F.col("flips") + F.col("total")) % 2)
    state = (F.coalesce(F.last(set_to, ignorenulls=True).over(earlier), F.lit(0)) + F.coalesce(F.sum("flips").over(earlier), F.lit(0))) % 2
    opened = lines.join(blocks.select(*where, state.alias("block_open")), where).withColumn("after", after)
    before = F.coalesce(F.lag("after").over(so_far), "block_open")
    opened = opened.withColumn("starts", 1 - before)
    counted = opened.withColumn("nth", F.sum("starts").over(so_far))
    totals = counted.groupBy(*where).agg(F.max("nth").alias("starts"), F.max_by("after", "line_no").alias("open_end"))
    last_block = Window.partitionBy("file_path").orderBy(F.col("block").desc())
    whole = Window.partitionBy("file_path")
    totals = totals.select(
        *where,
        F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("offset"),
        F.sum("starts").over(whole).alias("records"),
        F.first("open_end").over(last_block).alias("unclosed"),
    )
    numbered = counted.join(totals, where).withColumn("record_no", F.col("offset") + F.col("nth") - 1)
    # A field left open would gather the rest of its file in one row; only its first line is kept.
    endless = (F.col("unclosed") == 1) & (F.col("record_no") == F.col("records") - 1)
    return (
        numbered.where(~endless | (F.col("starts") == 1))
        .withColumn("value", F.when(~endless, F.col("value")))
        .groupBy("file_path", "file_name", "arrived_at", F.col("record_no").cast("int").alias("record_no"))
        .agg(F.sort_array(F.collect_list(F.struct("block", "line_no", "value"))).alias("lines"))
        .select(
            "file_name", "arrived_at", "record_no",
            F.when(F.col("lines")[0]["value"].isNotNull(), F.array_join("lines.value", "\n")).alias("record"),
        )
    )
