"""Nearest non-NULL value before or after each row of a per-key sequence.

Like ``last``/``first`` with ``ignorenulls`` over a per-key window, but the
window runs per key and UTC day; values are carried across days through a
per-(key, day) summary, so no task holds more than one day of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velopanel.operators.sequence import CHUNK, with_chunk


def nearest_value(df: DataFrame, key: str, ts: str, value: Column, direction: str, out: str) -> DataFrame:
    """Add ``out``: the nearest non-NULL ``value`` strictly before/after each row in ``ts`` order.

    ``direction`` is 'before' or 'after'. Rows with equal ``ts`` must be
    pre-aggregated to one row per (key, ts).
    """
    before = direction == "before"
    d = with_chunk(df.withColumn("__val", value), F.floor(F.unix_seconds(F.col(ts)) / 86400))
    if before:
        w = Window.partitionBy(key, CHUNK).orderBy(F.col(ts).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
        inner = F.last("__val", ignorenulls=True).over(w)
    else:
        w = Window.partitionBy(key, CHUNK).orderBy(F.col(ts).asc_nulls_last()).rowsBetween(1, Window.unboundedFollowing)
        inner = F.first("__val", ignorenulls=True).over(w)
    d = d.withColumn("__inner", inner)

    pick = F.max_by if before else F.min_by
    summary = d.groupBy(key, CHUNK).agg(pick(F.col("__val"), F.when(F.col("__val").isNotNull(), F.col(ts))).alias("__edge"))
    if before:
        wc = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
        across = F.last("__edge", ignorenulls=True).over(wc)
    else:
        wc = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(1, Window.unboundedFollowing)
        across = F.first("__edge", ignorenulls=True).over(wc)
    summary = summary.select(key, CHUNK, across.alias("__across"))
    joined = d.join(summary, [key, CHUNK], "left")
    return joined.withColumn(out, F.coalesce(F.col("__inner"), F.col("__across"))).drop("__val", "__inner", "__across", CHUNK)
