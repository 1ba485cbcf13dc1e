"""Surrogate keys and the snapshot arithmetic of the gold facts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from velopanel.functions.calendar import utc_text


def snapshot_key(station_id: Column, seconds: Column) -> Column:
    """Lower-case hex MD5 of the station id followed by its UTC time text.

    ``concat`` (not ``concat_ws``) keeps the key NULL when either part is NULL.
    """
    return F.md5(F.concat(station_id, utc_text(seconds)))


def total_capacity(bikes: Column, docks: Column) -> Column:
    """Bikes plus free docks; NULL if either is NULL."""
    return bikes + docks


def availability_ratio(bikes: Column, capacity: Column) -> Column:
    """Bikes over capacity: 0 at zero capacity, NULL when capacity is NULL."""
    return F.when(capacity == 0, F.lit(0.0)).otherwise(bikes.cast("double") / capacity.cast("double"))


def floored_drop(previous: Column, current: Column) -> Column:
    """max(previous - current, 0), with a NULL difference giving 0."""
    return F.coalesce(F.greatest(previous - current, F.lit(0)), F.lit(0)).cast("int")
