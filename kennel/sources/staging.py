"""Reading the staging table and the other stored tables.

A *source* is a folder holding one Parquet dataset per table
(``<source>/sale_records.parquet`` and so on); every reader takes it as an
argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.schemas import STAGING_COLUMNS

STAGING_TABLE = "sale_records"


def table_location(source: str, name: str) -> str:
    """Path of table ``name`` inside the source folder ``source``."""
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one stored table of a source folder."""
    return spark.read.parquet(table_location(source, name))


def conform_staging(df: DataFrame) -> DataFrame:
    """Select the 50 staging columns in file order, cast to the staging types.

    A column the input lacks is an error, never a silent NULL column.
    """
    missing = [name for name, _ in STAGING_COLUMNS if name not in df.columns]
    if missing:
        raise ValueError(f"staging input lacks columns: {missing}")
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in STAGING_COLUMNS])


def read_staging(spark: SparkSession, source: str) -> DataFrame:
    """The staging table of ``source`` with the declared 50-column schema."""
    return conform_staging(read_table(spark, source, STAGING_TABLE))
