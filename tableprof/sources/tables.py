"""Reading the Parquet tables a profiling deployment keeps.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy Parquet scan; Spark prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(data_dir, name))
