"""Readers and writers at the edges of the warehouse: Parquet, CSV and JDBC."""

from kennel.sources.staging import conform_staging, read_staging, read_table

__all__ = ["conform_staging", "read_staging", "read_table"]
