"""The serving table of latest features: one row per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velopanel.plans.features import SERVING_COLUMNS
from velopanel.sources.keyed import read_keyed, upsert


def upsert_serving(spark: SparkSession, fresh: DataFrame, path: str) -> None:
    """Merge fresh rows into the table at ``path``; rows of other stations stay."""
    upsert(spark, fresh.select(*SERVING_COLUMNS), path, ["station_id"])


def read_serving(spark: SparkSession, path: str) -> DataFrame:
    return read_keyed(spark, path).select(*SERVING_COLUMNS)
