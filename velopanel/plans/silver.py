"""Silver: typed station snapshots with UTC calendar columns.

One row per bronze row: no filter and no deduplication, so repeated polls
stay repeated (they leave sums unchanged but weigh more in means).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velopanel.functions import calendar as cal

SILVER_COLUMNS = [
    "station_id", "bikes_available", "docks_available", "is_installed", "is_renting",
    "is_returning", "status_timestamp", "status_date", "status_hour", "day_of_week_num",
]


def silver_station_status(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast counts and flags to int, drop the ``num_`` prefix, add calendar columns.

    ``keep`` names bronze columns (such as ``system_id``) carried along after
    the silver columns, for plans that group by them.
    """
    seconds = F.col("last_updated")
    date = cal.utc_date(seconds)
    return bronze.select(
        F.col("station_id").cast("string").alias("station_id"),
        F.col("num_bikes_available").cast("int").alias("bikes_available"),
        F.col("num_docks_available").cast("int").alias("docks_available"),
        F.col("is_installed").cast("int").alias("is_installed"),
        F.col("is_renting").cast("int").alias("is_renting"),
        F.col("is_returning").cast("int").alias("is_returning"),
        cal.epoch_to_timestamp(seconds).alias("status_timestamp"),
        date.alias("status_date"),
        cal.utc_hour(seconds).alias("status_hour"),
        cal.day_of_week(date).alias("day_of_week_num"),
        *[F.col(c) for c in keep],
    )
