"""Raw payload archive: append-only, one folder per source, feed and UTC fetch hour.

Every fetched body is stored verbatim (UTF-8 string column) with its record
id, endpoint, fetch time and logical ``raw_path``
(``source/feed/YYYY/MM/DD/HH/payload_YYYYMMDDTHHMMSSZ.json``). It lies below the
folders of that path, level by level, named ``source=``, ``feed=``, ``year=``,
``month=``, ``day=`` and ``hour=``. Writes append
new files and never replace archived ones, so two fetches sharing a
``raw_path`` are both kept.

Rows are dealt out by folder before a write, so each folder gets one file per
write. Reading a range of hours opens only the
folders in that range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velopanel.functions import calendar as cal
from velopanel.functions import feeds

FOLDERS = ["source", "feed", "year", "month", "day", "hour"]
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("system_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("raw_path", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("fetch_hour", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("feed", T.StringType()),
    *[T.StructField(name, T.StringType()) for name in FOLDERS[2:]],
])


def hour_text(ts: Column) -> Column:
    """UTC hour of an instant as ``YYYY-MM-DD HH``; the text sorts by time."""
    return F.substring(cal.utc_text(F.unix_seconds(ts)), 1, 13)


def archive_rows(payloads_with_source: DataFrame) -> DataFrame:
    """Archive layout of fetched payloads that carry their system ``source`` code."""
    folders = F.split(hour_text(F.col("fetched_at")), "[- ]")
    return payloads_with_source.select(
        "record_id", "system_id", "endpoint", "fetched_at",
        feeds.archive_path(F.col("source"), F.col("endpoint"), F.col("fetched_at")).alias("raw_path"),
        "payload", cal.ts_hour_start(F.col("fetched_at")).alias("fetch_hour"),
        "source", feeds.feed_name(F.col("endpoint")).alias("feed"),
        *[folders[i].alias(name) for i, name in enumerate(FOLDERS[2:])],
    )


def write_archive(rows: DataFrame, root: str) -> None:
    """Append archive rows below ``root``; existing files are never touched."""
    # A given number of partitions keeps the many small folders spread over all tasks.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartition(tasks, *FOLDERS)
    dealt.write.mode("append").partitionBy(*FOLDERS).option("compression", "zstd").parquet(root)


def read_archive(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Archived payloads whose folder hour lies in [start, end), read with folder pruning.

    Returns source, feed, raw_path, fetch_hour and payload plus the stored
    record id, endpoint and fetch time.
    """
    df = spark.read.schema(ARCHIVE_SCHEMA).parquet(root)
    folder_hour = F.concat("year", F.lit("-"), "month", F.lit("-"), "day", F.lit(" "), "hour")
    if start is not None:
        start_ts = F.lit(start).cast("timestamp")
        df = df.filter((folder_hour >= hour_text(start_ts)) & (F.col("fetch_hour") >= start_ts))
    if end is not None:
        end_ts = F.lit(end).cast("timestamp")
        df = df.filter((folder_hour <= hour_text(end_ts)) & (F.col("fetch_hour") < end_ts))
    return df


def replay_records(archive: DataFrame) -> DataFrame:
    """Ingestion records rebuilt from archive rows."""
    return archive.select("source", "feed", "raw_path", "fetch_hour", "payload")


def replay_as_payloads(archive: DataFrame) -> DataFrame:
    """Archive rows in the shape of fetched payloads, ready for the bronze loaders."""
    return archive.select("record_id", "system_id", "endpoint", "fetched_at", "payload")
