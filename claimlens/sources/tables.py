"""Reading the input tables.

Inputs are Parquet tables in one folder, one file or folder per table named
``<table>.parquet``.  Reads are lazy: Spark prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
