"""Archive folders, bronze tables and the station dimension over several loads; all payloads are made up."""

import json
import os
from datetime import datetime

import pytest

from velopanel.plans import pipeline
from velopanel.session import new_run_dir
from velopanel.sources import archive

SCHEMA = "record_id long, system_id long, endpoint string, fetched_at timestamp, payload string"


@pytest.fixture
def warehouse(spark):
    return pipeline.Warehouse(new_run_dir(spark, "stored_tables"))


def fetched(spark, endpoint, *bodies):
    """Payloads from (record id, epoch seconds, stations)."""
    rows = [(i, 1, endpoint, datetime(2025, 3, 1), json.dumps({"last_updated": t, "data": {"stations": s}})) for i, t, s in bodies]
    return spark.createDataFrame(rows, SCHEMA)


def test_new_station_field_becomes_a_column(spark, warehouse):
    old = fetched(spark, "station_status.json", (1, 100, [{"station_id": "a", "num_bikes_available": 3}]))
    station = {"station_id": 7, "colour": "red", "types": [{"id": 1}], "Colour": "blue", "docks.free": None}
    new = fetched(spark, "station_status.json", (2, 200, [station]), (3, 300, []))
    assert "colour" not in [c.lower() for c in pipeline.load_bronze(spark, old, warehouse, 1).columns]
    loaded = pipeline.load_bronze(spark, new, warehouse, 2).collect()
    assert [(r.station_id, r.types, r["docks.free"]) for r in loaded] == [("7", '[{"id":1}]', None)]
    rows = {r.station_id: r for r in pipeline.read_status_stations(spark, warehouse).collect()}
    assert rows["a"].types is None and rows["a"].num_bikes_available == 3
    parents = spark.read.parquet(warehouse.path("bronze_status_parent")).collect()
    assert len(parents) == 3 and {r.payload_id for r in rows.values()} < {r.payload_id for r in parents}


def information(spark, *seen):
    return fetched(spark, "station_information.json",
                   *((i, t, [{"station_id": s, "name": "Quay", "capacity": c}]) for i, t, s, c in seen))


def versions(rows):
    return sorted((r.station_id, int(r.valid_from.timestamp()), r.valid_to and int(r.valid_to.timestamp()), r.capacity, r.is_current)
                  for r in rows.collect())


def test_late_observation_splits_a_version(spark, warehouse):
    first = information(spark, (1, 100, "a", 10), (2, 300, "a", 10), (3, 100, "b", 5))
    late = information(spark, (4, 200, "a", 20))
    found = versions(pipeline.refresh_station_dimension(spark, first, warehouse))
    assert found == [("a", 100, None, 10, True), ("b", 100, None, 5, True)]
    want = [("a", 100, 200, 10, False), ("a", 200, 300, 20, False), ("a", 300, None, 10, True), ("b", 100, None, 5, True)]
    for _ in range(2):  # merging the same payloads again changes nothing
        assert versions(pipeline.refresh_station_dimension(spark, late, warehouse)) == want
    assert spark.read.parquet(warehouse.path("bronze_station_information")).count() == 4


def test_archive_folders_by_source_feed_and_hour(spark, warehouse):
    times = [datetime(2025, 3, 1, 22, 5), datetime(2025, 3, 1, 23, 59, 59), datetime(2025, 3, 2, 0, 0), datetime(2025, 3, 2, 0, 0)]
    rows = [(i, i % 2, "en/station_status.json", t, f' {{"n": {i}, "ü": 1}}') for i, t in enumerate(times)]
    systems = spark.createDataFrame([(0, "north"), (1, "south")], "system_id long, system_code string")
    root = warehouse.path("raw_archive")
    pipeline.ingest_feed_records(spark.createDataFrame(rows, SCHEMA), systems, root)
    for r in archive.read_archive(spark, root).select("raw_path", "_metadata.file_path").collect():
        folders = [name.split("=")[1] for name in r.file_path.split("/") if "=" in name]
        assert "/".join(folders) == os.path.dirname(r.raw_path)
    read = archive.read_archive(spark, root, "2025-03-01 23:00:00", "2025-03-02 01:00:00")
    assert {(r.record_id, r.payload) for r in read.collect()} == {(i, rows[i][4]) for i in (1, 2, 3)}
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "hour" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert archive.read_archive(spark, root).count() == 4
