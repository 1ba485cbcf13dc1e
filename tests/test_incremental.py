"""Incremental refresh leaves the same tables as a full rebuild, however the batch is split or retried."""

import os

import pytest
from pyspark.sql import functions as F

from compare import norm_rows, spark_rows
from velopanel.plans import incremental, pipeline
from velopanel.session import new_run_dir
from velopanel.sources import payloads
from velopanel.sources.tables import read_table

TABLES = [
    "silver_station_status", "dim_time", "dim_hour", "fact_station_availability",
    "fact_station_hourly_target_proxy", "mart_hourly_demand_proxy", "mart_station_hourly_target_training",
]


def _tables(spark, wh):
    out = {}
    for t in TABLES:
        df = spark.read.parquet(wh.path(t))
        df = df.drop("load_batch").select(*sorted(c for c in df.columns if c != "load_batch"))
        out[t] = norm_rows(spark_rows(df))
    return out


def _inputs(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.exists(os.path.join(root, "feed_payloads.parquet")):
        pytest.skip(f"no tables at {root}")
    snapshots = read_table(spark, root, "station_snapshots")
    batch = payloads.flat_bronze(payloads.bronze_load_status(read_table(spark, root, "feed_payloads"))).checkpoint()
    return snapshots, batch


def _warehouse(spark, name):
    return pipeline.Warehouse(new_run_dir(spark, name))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_equals_rebuild_split_and_retried(spark, scale):
    snapshots, batch = _inputs(spark, scale)

    full = _warehouse(spark, "full")
    union = snapshots.select(*payloads.BRONZE_COLUMNS).unionByName(batch)
    pipeline.gold_rebuild(spark, union, full)
    expected = _tables(spark, full)

    whole = _warehouse(spark, "whole")
    pipeline.gold_rebuild(spark, snapshots, whole)
    incremental.incremental_gold_refresh(spark, whole, batch, "1")
    assert _tables(spark, whole) == expected

    # A retry of the same batch overwrites its own silver partition and leaves every table as it was.
    incremental.incremental_gold_refresh(spark, whole, batch, "1")
    assert _tables(spark, whole) == expected

    # The later half first, so the earlier half arrives late and changes its successors' proxies.
    split = _warehouse(spark, "split")
    pipeline.gold_rebuild(spark, snapshots, split)
    cut = batch.agg(F.percentile_approx("last_updated", 0.5)).first()[0]
    late_first = batch.filter(F.col("last_updated").isNull() | (F.col("last_updated") >= cut))
    early = batch.filter(F.col("last_updated") < cut)
    incremental.incremental_gold_refresh(spark, split, late_first, "a")
    incremental.incremental_gold_refresh(spark, split, early, "b")
    assert _tables(spark, split) == expected


def _files(spark, wh, table):
    """Data files of a table by date folder."""
    found = {}
    for path in spark.read.parquet(wh.path(table)).inputFiles():
        folder = next(part for part in path.split("/") if "date" in part and "=" in part)
        found.setdefault(folder.split("=")[1], set()).add(path)
    return found


def test_refresh_leaves_other_dates_alone(spark):
    """A late row changes its own date and the date of the station's next snapshot."""
    day = 86400
    start = 20_000 * day  # 2024-10-04
    schema = "last_updated long, station_id string, num_bikes_available long, num_docks_available long, is_installed int, is_renting int, is_returning int"
    rows = [(start + d * day + 3600 * h, s, 10 - d, d, 1, 1, 1) for d in (0, 1, 2, 5, 6) for h in (8, 20) for s in ("a", "b")]
    rows += [(None, "a", 3, 3, 1, 1, 1), (start + 3 * day, "idle", 0, 0, 0, 0, 0)]
    late = [(start + 2 * day + 3600 * 22, "a", 2, 8, 1, 1, 1)]
    bronze, batch = spark.createDataFrame(rows, schema), spark.createDataFrame(late, schema)
    wh, whole = _warehouse(spark, "dates"), _warehouse(spark, "dates_whole")
    pipeline.gold_rebuild(spark, bronze, wh)
    before = {t: _files(spark, wh, t) for t in TABLES if t.startswith(("fact", "mart"))}
    installed, moved = incremental.refresh_facts(spark, wh, batch, "late")
    assert (installed, moved) == ({20_002}, {20_002, 20_005})
    for table, files in before.items():
        after = _files(spark, wh, table)
        changed = {date for date in after if after[date] != files[date]}
        both = table in ("fact_station_hourly_target_proxy", "mart_station_hourly_target_training")
        assert changed == ({"2024-10-06", "2024-10-09"} if both else {"2024-10-06"})
    pipeline.gold_rebuild(spark, bronze.unionByName(batch), whole)
    assert _tables(spark, wh) == _tables(spark, whole)


def test_only_touched_dates_are_scanned(spark):
    wh = _warehouse(spark, "pruned")
    schema = "last_updated long, station_id string, num_bikes_available long, num_docks_available long, is_installed int, is_renting int, is_returning int"
    pipeline.gold_rebuild(spark, spark.createDataFrame([(d * 86400, "a", d, 1, 1, 1, 1) for d in range(1, 9)], schema), wh)
    rows = spark.read.parquet(wh.path("silver_station_status"))
    picked = rows.filter(incremental.on_days(F.col("status_date"), {3, 4}))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "PartitionFilters" in line)
    assert "status_date" in scan.split("PartitionFilters: [")[1].split("]")[0] and picked.count() == 2
