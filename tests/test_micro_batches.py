"""Micro-batches give the same tables however they are cut, stopped and run again."""

import os

import pytest
from pyspark.sql import functions as F

from compare import norm_rows, spark_rows
from velopanel.plans import features, gold, pipeline, silver
from velopanel.session import new_run_dir
from velopanel.sources import payloads
from velopanel.sources.tables import read_table
from velopanel.streaming import refresh


def _expected(spark, snapshots, feed):
    """Both views over the merged bronze table, latest row first."""
    merged = pipeline.bronze_idempotent_merge(snapshots, payloads.bronze_load_status(feed), new_run_dir(spark, "merged"))
    rows = silver.silver_station_status(merged)
    ordered = [F.col(c).desc_nulls_first() for c in gold.SNAPSHOT_ORDER]
    latest = {}
    for view, values in ((gold.fact_station_availability(rows), features.AVAILABILITY_VALUES),
                         (gold.fact_station_hourly_target_proxy(rows), features.TARGET_VALUES)):
        timed = view.filter("status_timestamp is not null").orderBy("station_id", *ordered, F.expr(
            "station_id" if values[0] == "bikes_available" else "demand_departures_proxy + supply_arrivals_proxy"))
        for r in timed.collect():
            latest.setdefault(r.station_id, {}).setdefault(values[0], (r.status_timestamp, *(r[v] for v in values)))
    none = (None,) * 4
    return norm_rows([(s, *v.get("bikes_available", none), *v.get("demand_departures_proxy", none)) for s, v in latest.items()])


class Stopped(Exception):
    pass


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_batches_stops_and_replays(spark, scale, monkeypatch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    snapshots, feed = read_table(spark, root, "station_snapshots"), read_table(spark, root, "feed_payloads")
    feed = payloads.status_payloads(feed)
    expected = _expected(spark, snapshots, feed)

    folder, wh = new_run_dir(spark, "feed"), pipeline.Warehouse(new_run_dir(spark, "stream"))
    ids = [r.record_id for r in feed.select("record_id").orderBy("record_id").collect()]
    cut = ids[len(ids) // 2]
    feed.filter(F.col("record_id") < cut).coalesce(1).write.parquet(folder)

    # The first run stops between the refresh of gold and that of the serving table.
    latest = features.latest_of_both_views
    calls = []

    def stops_once(*facts):
        calls.append(1)
        if len(calls) == 2:
            raise Stopped
        return latest(*facts)

    monkeypatch.setattr(features, "latest_of_both_views", stops_once)
    with pytest.raises(Exception, match="Stopped"):
        refresh.micro_batch_refresh(spark, folder, snapshots, wh)
    refresh.micro_batch_refresh(spark, folder, snapshots, wh)
    feed.filter(F.col("record_id") >= cut).coalesce(1).write.mode("append").parquet(folder)
    got = refresh.micro_batch_refresh(spark, folder, snapshots, wh)
    assert norm_rows(spark_rows(got)) == expected

    # The last batch once more, as after a stop before its end was noted.
    refresh.refresh_batch(spark, snapshots, feed.filter(F.col("record_id") >= cut), wh, 1)
    again = refresh.micro_batch_refresh(spark, folder, snapshots, wh)
    assert norm_rows(spark_rows(again)) == expected
    added = spark.read.parquet(wh.path("bronze_added"))
    assert added.count() == added.select("station_id", "last_updated").distinct().count()
