"""Scans of stored tables.

Every table is one Parquet dataset below a root folder, named after the
table. Reading through the DataFrame API lets Catalyst prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored below ``root``."""
    return spark.read.parquet(table_path(root, name))
