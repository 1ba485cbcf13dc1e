"""Keyed tables survive failed reads, broken updates and repeated ones; jobs built on them can be rerun."""

import os

import pytest

from velopanel import jobs
from velopanel.plans import pipeline
from velopanel.session import new_run_dir
from velopanel.sources import keyed


def rows(spark, ids, value):
    return spark.createDataFrame([(i, value) for i in ids], "id long, value string")


def stored(spark, path):
    return {r.id: r.value for r in keyed.read_keyed(spark, path).collect()}


def test_new_rows_win_and_others_stay(spark):
    path = new_run_dir(spark, "keyed")
    for _ in range(2):
        keyed.upsert(spark, rows(spark, range(200), "old"), path, ["id"])
    keyed.upsert(spark, rows(spark, range(5), "new"), path, ["id"])
    assert stored(spark, path) == {i: "new" if i < 5 else "old" for i in range(200)}


def test_a_failed_read_raises_and_costs_nothing(spark, monkeypatch):
    path = new_run_dir(spark, "keyed")
    keyed.upsert(spark, rows(spark, range(200), "old"), path, ["id"])

    def broken(*_):
        raise OSError("storage is away")

    with monkeypatch.context() as m:
        m.setattr(keyed, "read_keyed", broken)
        with pytest.raises(OSError):
            keyed.upsert(spark, rows(spark, range(5), "new"), path, ["id"])
    assert len(stored(spark, path)) == 200


def test_an_update_that_stops_halfway_is_not_seen(spark):
    path = new_run_dir(spark, "keyed")
    keyed.upsert(spark, rows(spark, range(20), "old"), path, ["id"])
    rows(spark, range(3), "half").write.parquet(f"{path}/version2")
    os.remove(f"{path}/version2/_SUCCESS")
    assert len(stored(spark, path)) == 20
    keyed.upsert(spark, rows(spark, [3], "new"), path, ["id"])
    assert stored(spark, path) == {i: "new" if i == 3 else "old" for i in range(20)}


def test_merging_a_batch_twice_adds_nothing(spark, small_root):
    path = new_run_dir(spark, "merge")
    existing, batch = jobs._snapshots(spark, small_root), jobs._status_batch(spark, small_root)
    once = pipeline.bronze_idempotent_merge(existing, batch, path).count()
    assert once > existing.count()
    assert pipeline.bronze_idempotent_merge(existing, batch, path).count() == once


def test_serving_table_kept_from_run_to_run(spark, small_root):
    path = new_run_dir(spark, "serving")
    early = {r.station_id for r in jobs.feature_materialize_latest(spark, small_root, end="2025-04-01", table=path).collect()}
    both = jobs.feature_materialize_latest(spark, small_root, start="2025-04-30", table=path)
    assert early < {r.station_id for r in both.collect()} or early == {r.station_id for r in both.collect()}
    late = {r.station_id: r for r in jobs.feature_materialize_latest(spark, small_root, start="2025-04-30").collect()}
    assert all(late.get(r.station_id, r) == r for r in both.collect())
