"""Streaming reads of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet folder (new files are new data) or a single Parquet file."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path) or "://" in path and not path.endswith(".parquet"):
        return reader.parquet(path)
    parent = os.path.dirname(path.rstrip("/"))
    return reader.option("basePath", parent).parquet(path + "*")
