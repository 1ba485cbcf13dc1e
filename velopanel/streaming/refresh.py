"""The micro-batch run: new payloads to bronze, gold and the serving table, every few minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velopanel.plans import features, gold
from velopanel.plans.incremental import on_days, refresh_facts
from velopanel.plans.pipeline import Warehouse, gold_rebuild, new_bronze_rows, write_table
from velopanel.sources import payloads
from velopanel.sources.keyed import exists, read_keyed, upsert
from velopanel.streaming.jobs import run_batches
from velopanel.streaming.sources import stream_parquet

TRIGGER = "10 minutes"


def start_warehouse(spark: SparkSession, bronze: DataFrame, wh: Warehouse) -> None:
    """Build all tables from stored bronze rows, unless a finished run has done so."""
    if exists(spark, wh.path("station_features")):
        return
    gold_rebuild(spark, bronze, wh)
    facts = (spark.read.parquet(wh.path(t)) for t in ("fact_station_availability", "fact_station_hourly_target_proxy"))
    upsert(spark, features.latest_of_both_views(*facts), wh.path("station_features"), ["station_id"], features.later_of_both_views)


def add_to_bronze(spark: SparkSession, bronze: DataFrame, rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store the rows of a batch whose snapshots are new, below a folder of the batch's own; return them.

    Only earlier batches count as stored, so a batch that runs again after a
    stop finds the same new rows and replaces its folder.
    """
    known = bronze.select(*payloads.BRONZE_COLUMNS)
    if exists(spark, path):
        schema = known.schema.add("batch", "long")
        earlier = spark.read.schema(schema).parquet(path).filter(F.col("batch") < batch_id)
        known = known.unionByName(earlier.drop("batch"))
    write_table(new_bronze_rows(known, rows), f"{path}/batch={batch_id}")
    return spark.read.schema(known.schema).parquet(f"{path}/batch={batch_id}")


def refresh_batch(spark: SparkSession, bronze: DataFrame, batch: DataFrame, wh: Warehouse, batch_id: int) -> None:
    """Merge a batch of payloads into bronze, refresh gold and the features of the stations it changes.

    Every table is written under the batch's id or derived from such tables, so
    a replay of the batch changes nothing.
    """
    new = add_to_bronze(spark, bronze, payloads.bronze_load_status(batch), wh.path("bronze_added"), batch_id)
    installed, moved = refresh_facts(spark, wh, new, f"stream{batch_id}")
    availability, targets = (
        spark.read.parquet(wh.path(table)).filter(on_days(F.col("date_key"), days))
        for table, days in (("fact_station_availability", installed), ("fact_station_hourly_target_proxy", moved))
    )
    fresh = features.latest_of_both_views(availability, targets)
    upsert(spark, fresh, wh.path("station_features"), ["station_id"], features.later_of_both_views)


def micro_batch_refresh(
    spark: SparkSession, payload_path: str, bronze: DataFrame, wh: Warehouse, available_now: bool = True,
    trigger: str = TRIGGER, max_files: int | None = None,
) -> DataFrame:
    """Run the micro-batches over a folder of fetched payloads; return the serving table.

    ``bronze`` holds the rows loaded before the stream began. The stream keeps
    its place in the warehouse, so a run after a stop goes on where the last one
    ended. With ``available_now`` it ends once it has read what is there.
    """
    start_warehouse(spark, bronze, wh)
    run_batches(
        stream_parquet(spark, payload_path, max_files), wh.path("_stream"), available_now, trigger, "append",
        lambda batch, batch_id: refresh_batch(spark, bronze, batch, wh, batch_id),
    )
    return read_keyed(spark, wh.path("station_features"))
