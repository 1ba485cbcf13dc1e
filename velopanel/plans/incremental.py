"""Incremental refresh of silver, facts and marts for a new bronze batch.

The result equals a full rebuild over the old bronze plus the batch, late rows
included. Only the dates that the batch touches are read and written, and the
dates of the snapshots that follow on them:

* silver is stored by date and batch, so a repeated batch replaces its own rows;
* ``station_day_ends`` keeps the counts of each station's last operational
  snapshot of every day, one row a station and day. A day's proxies need the
  snapshots of that day and the last day end before it, however old;
* a new last snapshot of a day changes the proxies of the station's next day,
  which the day ends name; that date is rewritten as well;
* marts are recomputed for every date whose facts changed.

Facts derive from silver and day ends, and those from silver, so a restart after
a stop reaches the same tables, and a batch split into smaller ones does too.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velopanel.operators.sequence import CHUNK, LAST_CHUNK, day_chunk, tasks_for, with_chunk
from velopanel.plans import gold
from velopanel.plans.pipeline import SILVER_PARTITIONS, Warehouse, availability_by_date, read_back, silver_by_date, write_table


def on_days(date: Column, days: Iterable[int]) -> Column:
    """Whether a date is one of the numbered UTC days; as a literal list, it prunes partitions."""
    days = list(days)
    dated = [F.date_from_unix_date(F.lit(d)) for d in sorted(days) if d != LAST_CHUNK]
    found = date.isin(*dated) if dated else F.lit(False)
    return found | date.isNull() if LAST_CHUNK in days else found


def _add_missing(spark: SparkSession, rows: DataFrame, path: str, key: str) -> DataFrame:
    """Append the dimension rows whose key isn't stored yet; return the table."""
    stored = read_back(spark, path, rows).select(F.col(key).alias("stored_key"))
    write_table(rows.join(stored, F.col(key).eqNullSafe(F.col("stored_key")), "left_anti"), path, mode="append")
    return read_back(spark, path, rows)


def _following_days(ends: DataFrame, changed: DataFrame) -> set[int]:
    """The days on which stations go on after their ``changed`` days."""
    days = ends.select("station_id", CHUNK).join(changed.select("station_id").distinct(), "station_id", "left_semi")
    following = F.lead(CHUNK).over(Window.partitionBy("station_id").orderBy(CHUNK))
    after = days.withColumn("following", following).join(changed, ["station_id", CHUNK], "left_semi")
    return {r.following for r in after.select("following").filter("following is not null").distinct().collect()}


def refresh_facts(spark: SparkSession, wh: Warehouse, batch_bronze: DataFrame, batch_id: str) -> tuple[set[int], set[int]]:
    """Apply one bronze batch to all tables of a previous rebuild.

    Returns the numbers of the UTC days whose availability, and whose proxies,
    were rewritten. Their lists are bounded by the calendar, not by the data.
    """
    rows = silver_by_date(batch_bronze)
    path = wh.path("silver_station_status")
    write_table(rows.withColumn("load_batch", F.lit(str(batch_id))), path, SILVER_PARTITIONS, keep_others=True, together=True)
    stored = spark.read.schema(rows.schema.add("load_batch", "string")).parquet(path)
    new = stored.filter(F.col("load_batch") == str(batch_id)).select(*rows.columns)
    stored = stored.select(*rows.columns)

    dt = _add_missing(spark, gold.dim_time(new), wh.path("dim_time"), "date_key")
    dh = _add_missing(spark, gold.dim_hour(new), wh.path("dim_hour"), "hour_key")

    def days_of(snapshots: DataFrame) -> DataFrame:
        return with_chunk(snapshots, day_chunk(F.col("status_timestamp")))

    installed = {r[0] for r in days_of(new.filter("is_installed = 1")).select(CHUNK).distinct().collect()}
    if installed:
        fa = availability_by_date(stored.filter(on_days(F.col("status_date"), installed)))
        write_table(fa, wh.path("fact_station_availability"), "date_key", keep_others=True, together=True)
        fa = read_back(spark, wh.path("fact_station_availability"), fa).filter(on_days(F.col("date_key"), installed))
        mart = gold.mart_hourly_demand_from_dims(fa, dt, dh)
        write_table(mart, wh.path("mart_hourly_demand_proxy"), "date_key", keep_others=True)

    changed = days_of(gold.operational(new)).select("station_id", CHUNK).distinct().checkpoint()
    moved = {r[0] for r in changed.select(CHUNK).distinct().collect()}
    if moved:
        ends = gold.station_day_ends(gold.operational(stored.filter(on_days(F.col("status_date"), moved))))
        write_table(ends, wh.path("station_day_ends"), CHUNK, keep_others=True)
        ends = read_back(spark, wh.path("station_day_ends"), ends)
        moved |= _following_days(ends, changed)
        rows = stored.filter(on_days(F.col("status_date"), moved))
        fp = gold.proxy_rows(gold.operational(rows), day_ends=ends, tasks=tasks_for(rows))
        write_table(fp, wh.path("fact_station_hourly_target_proxy"), "date_key", keep_others=True, together=True)
        fp = read_back(spark, wh.path("fact_station_hourly_target_proxy"), fp).filter(on_days(F.col("date_key"), moved))
        mart = gold.mart_training_from_dims(fp, dt, dh)
        write_table(mart, wh.path("mart_station_hourly_target_training"), "date_key", keep_others=True)
    return installed, moved


def incremental_gold_refresh(spark: SparkSession, wh: Warehouse, batch_bronze: DataFrame, batch_id: str) -> DataFrame:
    """Apply one bronze batch to the tables of a previous rebuild; return the training mart."""
    refresh_facts(spark, wh, batch_bronze, batch_id)
    return spark.read.parquet(wh.path("mart_station_hourly_target_training")).select(*gold.TRAINING_MART_COLUMNS)
