"""Latest row per key, as a map-side combined aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_struct(cols: Sequence[str], nulls_last: bool = True) -> Column:
    """A struct comparing like ``ORDER BY c1, c2 ... ASC`` (NULLs last by default)."""
    parts: list[Column] = []
    for c in cols:
        if nulls_last:
            parts.append(F.col(c).isNull())
        parts.append(F.col(c))
    return F.struct(*parts)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row that is last in ``order``.

    ``max_by`` keeps one candidate per key in each task before the shuffle, so
    a key with many rows costs no more than a key with one.
    """
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(v) for v in values]), order_struct(order)).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{v}").alias(v) for v in values])


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row that is first in ``order`` (NULLs last)."""
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(v) for v in values]), order_struct(order)).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{v}").alias(v) for v in values])
