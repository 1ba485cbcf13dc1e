"""Tables with one row per key, replaced version by version.

An update writes a whole new version beside the last one and counts only once
it is complete, so a failed or repeated update never costs a stored row, and
readers never see half of one. A missing table is told apart from a failed
read, which raises.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MADE: set[str] = set()


def _files(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``; storage errors are raised."""
    where, files = _files(spark, path)
    return bool(files.exists(where))


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Number of each version and whether it is complete."""
    where, files = _files(spark, path)
    if not files.exists(where):
        return {}
    names = [s.getPath().getName() for s in files.listStatus(where)]
    numbers = [int(n.removeprefix("version")) for n in names if n.startswith("version")]
    return {n: exists(spark, f"{path}/version{n}/_SUCCESS") for n in numbers}


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The last complete version."""
    complete = [n for n, done in _versions(spark, path).items() if done]
    return spark.read.parquet(f"{path}/version{max(complete)}")


def upsert(spark: SparkSession, updates: DataFrame, path: str, keys: list[str],
           combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
    """Merge ``updates`` into the keyed table at ``path``.

    ``combine(old, new)`` merges stored and new rows, also when nothing is
    stored yet; by default the new row of a key wins. Repeating an update gives
    the same table. Versions that this process wrote are removed once two newer
    ones are complete; others stay.
    """
    versions = _versions(spark, path)
    if any(versions.values()):
        old = read_keyed(spark, path).select(*updates.columns)
    else:
        old = spark.createDataFrame([], updates.schema)
    if combine is None:
        merged = old.join(updates.select(*keys), keys, "left_anti").select(*updates.columns).unionByName(updates)
    else:
        merged = combine(old, updates)
    target = f"{path}/version{max(versions, default=0) + 1}"
    merged.write.parquet(target)
    _MADE.add(target)
    for number in sorted(n for n, done in versions.items() if done)[:-1]:
        if (stale := f"{path}/version{number}") in _MADE:
            where, files = _files(spark, stale)
            files.delete(where, True)
            _MADE.discard(stale)
