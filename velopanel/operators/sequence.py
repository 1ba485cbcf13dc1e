"""Neighbours in a per-key ordered sequence, safe for hot keys.

``lag``/``lead`` over ``Window.partitionBy(key)`` sends a key's whole history
to one task. Here the history is cut into chunks (for example UTC days): the
window runs per (key, chunk), and a border row stands for the neighbour outside
the chunk. Border rows come from a small per-chunk summary, which is itself
ordered per key. The summary has one row per key and chunk and is built with a
map-side combined ``max_by``/``min_by`` aggregate, so no task ever holds more
than one chunk of one key.

Rows are shuffled once, by chunk and a part of the keys. A task thus holds few
chunks, and a table stored by chunk can be written without another shuffle.

The chunk must not decrease along the order; rows whose chunk is NULL are
placed in a last chunk of their own, as NULL times sort last.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "day_number"
#: Tasks that may share the rows of one chunk.
CHUNK_PARTS = 32
LAST_CHUNK = 2**62
#: Rows that a task gets to sort or group, on average.
ROWS_A_TASK = 100_000


def tasks_for(rows: DataFrame) -> int:
    """How many tasks to deal ``rows`` to, so that the memory of a task doesn't grow with the table.

    Snapshots shrink to a few bytes each when they are shuffled. Tasks sized by
    those bytes would get millions of rows. Counting a stored table is cheap.
    """
    return max(math.ceil(rows.count() / ROWS_A_TASK), 1)


def _order_key(order: Sequence[str]) -> Column:
    """A struct that compares like ``ORDER BY c1 ASC NULLS LAST, c2 ...``."""
    parts: list[Column] = []
    for name in order:
        parts += [F.col(name).isNull(), F.col(name)]
    return F.struct(*parts)


def with_chunk(df: DataFrame, chunk: Column) -> DataFrame:
    return df.withColumn(CHUNK, F.coalesce(chunk.cast("long"), F.lit(LAST_CHUNK)))


def chunk_borders(
    df: DataFrame, key: str | Sequence[str], chunk: Column, order: Sequence[str], values: Sequence[str], direction: str = "previous"
) -> DataFrame:
    """The values of the last row of each chunk of a key, or of the first one where neighbours lie ahead."""
    keys = [key] if isinstance(key, str) else list(key)
    pick = F.max_by if direction == "previous" else F.min_by
    picked = with_chunk(df, chunk).groupBy(*keys, CHUNK).agg(pick(F.struct(*values), _order_key(order)).alias("__border"))
    return picked.select(*keys, CHUNK, *[F.col("__border")[v].alias(v) for v in values])


def neighbour_values(
    df: DataFrame,
    key: str | Sequence[str],
    chunk: Column,
    order: Sequence[str],
    values: Sequence[str],
    direction: str = "previous",
    prefix: str | None = None,
    borders: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``<prefix><value>`` holding each value of the neighbouring row.

    The neighbour is the row just before (``direction='previous'``) or just
    after (``'next'``) in the order ``order`` (ascending, NULLs last) among the
    rows of the same ``key``. Rows with no neighbour get NULL. The result
    equals ``lag``/``lead`` over ``Window.partitionBy(key).orderBy(order)``.

    ``borders`` is a stored result of ``chunk_borders`` over all rows. With it,
    ``df`` may hold some chunks only, if it holds them whole. ``tasks`` is the
    number of tasks to deal the rows to, where Spark shouldn't choose it.
    """
    keys = [key] if isinstance(key, str) else list(key)
    forward = direction == "previous"
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    prefix = prefix if prefix is not None else ("prev_" if forward else "next_")
    sort = [F.col(c).asc_nulls_last() for c in order]
    shift = F.lag if forward else F.lead

    if borders is None:
        borders = chunk_borders(df, keys, chunk, order, values, direction)
    across = shift(F.struct(*values)).over(Window.partitionBy(*keys).orderBy(CHUNK))
    borders = borders.select(*keys, CHUNK, across.alias("__across")).filter("__across is not null")
    borders = borders.select(*keys, CHUNK, *[F.col("__across")[v].alias(v) for v in values], F.lit(True).alias("__border"))

    rows = with_chunk(df, chunk).withColumn("__border", F.lit(False)).unionByName(borders, allowMissingColumns=True)
    part = F.pmod(F.xxhash64(*keys), F.lit(CHUNK_PARTS))
    rows = rows.withColumn("__part", part).repartition(*([tasks] if tasks else []), CHUNK, "__part")
    outside = F.col("__border").desc() if forward else F.col("__border").asc()
    w = Window.partitionBy(CHUNK, "__part", *keys).orderBy(outside, *sort)
    rows = rows.withColumns({prefix + v: shift(F.col(v)).over(w) for v in values})
    return rows.filter(~F.col("__border")).drop(CHUNK, "__border", "__part")


def day_chunk(ts: Column) -> Column:
    """UTC day number of an instant, the usual chunk for snapshot sequences."""
    return F.floor(F.unix_seconds(ts) / 86400)
