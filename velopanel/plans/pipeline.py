"""Table-writing jobs: full gold rebuild, the scheduled batch run, merges and the watermark.

Tables live below a warehouse folder, one Parquet dataset per table. Facts
and marts are partitioned by ``date_key`` so later refreshes can replace only
the dates they touch. Silver is written once and read back by every gold
model instead of being recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velopanel.functions import calendar as cal
from velopanel.operators.latest import earliest_per_key
from velopanel.operators.sequence import CHUNK, tasks_for
from velopanel.plans import gold, silver, stations
from velopanel.sources import archive, payloads
from velopanel.sources.keyed import exists, read_keyed, upsert

FULL_BATCH = "full"  # silver partition written by a full rebuild; refreshes add one per batch
SILVER_PARTITIONS = ("status_date", "load_batch")


@dataclass(frozen=True)
class Warehouse:
    """Paths of the tables below one warehouse folder."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"


def by_date(rows: DataFrame, date: str) -> DataFrame:
    """Rows brought together by date, for a table that is stored by it.

    What is derived from them afterwards, such as fact ids, isn't shuffled.
    """
    return rows.hint("rebalance", date)


def silver_by_date(bronze: DataFrame) -> DataFrame:
    """Silver rows brought together by their date."""
    dated = bronze.select(*payloads.BRONZE_COLUMNS, cal.utc_date(F.col("last_updated")).alias("loaded_date"))
    return silver.silver_station_status(by_date(dated, "loaded_date"))


def availability_by_date(stored: DataFrame) -> DataFrame:
    """The availability fact of stored silver rows, brought together by date; only what it needs is shuffled."""
    rows = stored.filter("is_installed = 1").select("station_id", "bikes_available", "docks_available", "status_timestamp", "status_date")
    hour = cal.utc_hour(F.unix_seconds("status_timestamp"))
    return gold.fact_station_availability(by_date(rows, "status_date").withColumns({"is_installed": F.lit(1), "status_hour": hour}))


def write_table(df: DataFrame, path: str, partition_by: str | Sequence[str] | None = None, mode: str = "overwrite",
                keep_others: bool = False, together: bool = False) -> None:
    """Write a table in full (or append); with ``keep_others``, replace only the partitions written.

    A partitioned write is rebalanced on the first partition column: without
    it every task writes one file per partition value it holds, so files grow
    as tasks times dates. Rebalancing gives each value its own tasks, which
    adaptive execution splits when a value is large and merges when small,
    so files stay near the advisory size whatever the cluster width. Rows that
    are ``together`` already are written as they lie.
    """
    columns = [partition_by] if isinstance(partition_by, str) else list(partition_by or ())
    if columns and not together:
        df = by_date(df, columns[0])
    w = df.write.mode(mode).option("compression", "zstd")
    w = w.option("partitionOverwriteMode", "dynamic" if keep_others else "static")
    if columns:
        w = w.partitionBy(*columns)
    w.parquet(path)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written table with the schema and column order of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def gold_rebuild(spark: SparkSession, bronze: DataFrame, wh: Warehouse) -> DataFrame:
    """Rebuild silver, both dimensions, both facts and both marts in full; return the training mart.

    Each table is replaced completely, so a second run over the same bronze
    leaves the same tables.
    """
    s = silver_by_date(bronze)
    write_table(s.withColumn("load_batch", F.lit(FULL_BATCH)), wh.path("silver_station_status"), SILVER_PARTITIONS, together=True)
    s = read_back(spark, wh.path("silver_station_status"), s)

    dt, dh = gold.dim_time(s), gold.dim_hour(s)
    write_table(dt, wh.path("dim_time"))
    write_table(dh, wh.path("dim_hour"))
    dt, dh = read_back(spark, wh.path("dim_time"), dt), read_back(spark, wh.path("dim_hour"), dh)

    ends = gold.station_day_ends(gold.operational(s))
    write_table(ends, wh.path("station_day_ends"), CHUNK)
    fa = availability_by_date(s)
    fp = gold.proxy_rows(gold.operational(s), day_ends=read_back(spark, wh.path("station_day_ends"), ends), tasks=tasks_for(s))
    write_table(fa, wh.path("fact_station_availability"), "date_key", together=True)
    write_table(fp, wh.path("fact_station_hourly_target_proxy"), "date_key", together=True)
    fa = read_back(spark, wh.path("fact_station_availability"), fa)
    fp = read_back(spark, wh.path("fact_station_hourly_target_proxy"), fp)

    mh = gold.mart_hourly_demand_from_dims(fa, dt, dh)
    mt = gold.mart_training_from_dims(fp, dt, dh)
    write_table(mh, wh.path("mart_hourly_demand_proxy"), "date_key")
    write_table(mt, wh.path("mart_station_hourly_target_training"), "date_key")
    return read_back(spark, wh.path("mart_station_hourly_target_training"), mt)


def ingest_feed_records(payloads_df: DataFrame, systems: DataFrame, archive_root: str) -> DataFrame:
    """Archive every fetched payload and return one lineage record per fetch.

    The archive is written first; records are derived from what was written,
    so a recomputed partition never fetches or writes twice.
    """
    rows = archive.archive_rows(payloads.with_source_code(payloads_df, systems))
    archive.write_archive(rows, archive_root)
    return lineage_records(rows)


def lineage_records(archive_rows_df: DataFrame) -> DataFrame:
    v = F.try_parse_json(F.col("payload"))
    return archive_rows_df.select(
        "record_id", "endpoint", "source", "feed", "raw_path", payloads.ingested_at(v).alias("ingested_at")
    )


def unreadable_payloads(payloads_df: DataFrame) -> int:
    """Number of payloads, of any endpoint, whose body is not a JSON object."""
    return payloads_df.filter(~F.coalesce(F.schema_of_variant(F.try_parse_json("payload")).startswith("OBJECT"), F.lit(False))).count()


def append_load(spark: SparkSession, rows: DataFrame, path: str, load_id: int) -> None:
    """Append the rows of one load, unless the table has them from an earlier try."""
    if exists(spark, f"{path}/_SUCCESS"):
        stored = spark.read.schema("load_id long").parquet(path)
        if not stored.filter(F.col("load_id") == load_id).isEmpty():
            return
    write_table(rows, path, mode="append")


def load_bronze(spark: SparkSession, payloads_df: DataFrame, wh: Warehouse, load_id: int) -> DataFrame:
    """Append the parent and child bronze tables of one load; return the child rows loaded.

    The two tables are linked by ``payload_id``. A station field that the typed
    columns don't cover becomes a nullable text column of the child table, from
    the load that first has it on. A load that runs again adds nothing.
    """
    status = payloads.status_payloads(payloads_df)
    link = payloads.payload_id(F.col("record_id"), F.lit(load_id)).alias("payload_id")
    load = F.lit(load_id).cast("long").alias("load_id")
    env = payloads.envelope(status).select(
        link, "record_id", "endpoint", "fetched_at", "last_updated", "ttl", "station_count", load
    )
    append_load(spark, env, wh.path("bronze_status_parent"), load_id)
    typed = payloads.bronze_load_status(status).columns
    extra = payloads.extra_station_fields(status, (*typed, "payload_id", "load_id"))
    child = payloads.bronze_load_status(status, extra).select(link, "*", load)
    append_load(spark, child, wh.path("bronze_status_stations"), load_id)
    return read_status_stations(spark, wh).filter(F.col("load_id") == load_id)


def read_status_stations(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The child bronze table with the columns of all its loads."""
    return spark.read.option("mergeSchema", "true").parquet(wh.path("bronze_status_stations"))


def load_station_information(spark: SparkSession, payloads_df: DataFrame, wh: Warehouse) -> DataFrame:
    """Append station metadata to its bronze table; return all rows of that table.

    Payloads whose record id is already stored are skipped, so a load can be retried.
    """
    rows, path = payloads.station_information_load(payloads_df), wh.path("bronze_station_information")
    if exists(spark, f"{path}/_SUCCESS"):
        rows = rows.join(read_back(spark, path, rows).select("record_id").distinct(), "record_id", "left_anti")
    write_table(rows, path, mode="append")
    return read_back(spark, path, rows)


def refresh_station_dimension(spark: SparkSession, payloads_df: DataFrame, wh: Warehouse) -> DataFrame:
    """Merge new station metadata into the stored, versioned station dimension and read it back.

    Versions of the stations in ``payloads_df`` are built again from all their
    stored observations, so a late observation can split an older version;
    other stations keep theirs.
    """
    stored = load_station_information(spark, payloads_df, wh)
    seen = stored.join(payloads_df.select("record_id"), "record_id", "left_semi").select("station_id").distinct()
    history = stored.join(seen, "station_id", "left_semi")
    upsert(spark, stations.station_information_scd2(history), wh.path("dim_station"), ["station_id"])
    return read_keyed(spark, wh.path("dim_station")).select(*stations.SCD2_COLUMNS)


BRONZE_VIEW = "bronze_station_status"


def publish_bronze_view(spark: SparkSession, wh: Warehouse, name: str = BRONZE_VIEW) -> DataFrame:
    """Publish the flat bronze model as a session view over the stored child table.

    Nothing is stored: the view is a projection of the seven flat columns,
    read again on every use. Each child row already carries its payload's
    ``last_updated`` from the load, so no join back to the parent is needed.
    """
    flat = spark.read.parquet(wh.path("bronze_status_stations")).select(*payloads.BRONZE_COLUMNS)
    flat.createOrReplaceTempView(name)
    return spark.table(name)


def batch_refresh_end_to_end(spark: SparkSession, payloads_df: DataFrame, systems: DataFrame,
                             existing_bronze: DataFrame, wh: Warehouse, load_id: int = 1) -> DataFrame:
    """One scheduled run: archive, load status rows into bronze (no deduplication), rebuild gold.

    Loading reads the payloads several times. The archive has a small file for
    every source, feed and hour, so they are read from it once and kept together.
    """
    bad = unreadable_payloads(payloads_df)
    if bad:
        raise ValueError(f"{bad} payloads are not JSON objects; nothing was loaded")
    ingest_feed_records(payloads_df, systems, wh.path("raw_archive"))
    archived = archive.replay_as_payloads(archive.read_archive(spark, wh.path("raw_archive")))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    load_bronze(spark, payloads.status_payloads(archived).repartition(tasks, "record_id").checkpoint(), wh, load_id)
    bronze = existing_bronze.select(*payloads.BRONZE_COLUMNS).unionByName(publish_bronze_view(spark, wh))
    return gold_rebuild(spark, bronze, wh)


def watermark_new_rows(incoming: DataFrame, loaded: DataFrame) -> DataFrame:
    """Incoming rows strictly newer than the largest loaded ``last_updated``.

    The mark is one scalar aggregate; the filter then runs as a pushed-down
    comparison with a literal.
    """
    mark = loaded.agg(F.max("last_updated")).first()[0]
    rows = incoming.filter(F.col("last_updated").isNotNull())
    return rows if mark is None else rows.filter(F.col("last_updated") > F.lit(mark))


def new_bronze_rows(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows whose (station_id, last_updated) is absent from bronze, one per new key.

    Existing keys are read only inside the batch's time range, a filter that
    reaches the Parquet scan, before the anti-join.
    """
    timed = batch.filter(F.col("last_updated").isNotNull())
    one = earliest_per_key(timed, ["station_id", "last_updated"], ["record_id", "position"],
                           [c for c in payloads.BRONZE_COLUMNS if c not in ("station_id", "last_updated")])
    lo, hi = timed.agg(F.min("last_updated"), F.max("last_updated")).first()
    if lo is None:
        return one.select(*payloads.BRONZE_COLUMNS).filter(F.lit(False))
    present = existing.filter(F.col("last_updated").between(lo, hi)).select("station_id", "last_updated").distinct()
    return one.join(present, ["station_id", "last_updated"], "left_anti").select(*payloads.BRONZE_COLUMNS)


def merge_into_bronze(existing: DataFrame, batch: DataFrame, added_path: str) -> DataFrame:
    """Append the batch's new keys to the table at ``added_path``; return all rows of that table.

    Keys count as present in ``existing`` and in the table itself, so a batch
    that is merged again, or retried after a failure, adds nothing.
    """
    spark = existing.sparkSession
    known = existing.select(*payloads.BRONZE_COLUMNS)
    schema = known.schema
    if exists(spark, f"{added_path}/_SUCCESS"):
        known = known.unionByName(spark.read.schema(schema).parquet(added_path))
    write_table(new_bronze_rows(known, batch), added_path, mode="append")
    return spark.read.schema(schema).parquet(added_path)


def bronze_idempotent_merge(existing: DataFrame, batch: DataFrame, added_path: str) -> DataFrame:
    """Existing bronze rows followed by those added at ``added_path``; reloading adds nothing."""
    added = merge_into_bronze(existing, batch, added_path)
    return existing.select(*payloads.BRONZE_COLUMNS).unionByName(added)
