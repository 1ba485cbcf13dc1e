"""A scheduled run loads all feeds or none, and fetches no feed twice."""

import json

import pytest
from pyspark.sql import functions as F

from velopanel.plans import ingestion
from velopanel.plans.pipeline import Warehouse
from velopanel.session import new_run_dir
from velopanel.sources.keyed import exists

SYSTEMS = "system_id long, system_code string, base_url string, endpoints array<string>, is_active boolean"
BRONZE = (
    "last_updated long, station_id string, num_bikes_available long, num_docks_available long, "
    "is_installed int, is_renting int, is_returning int"
)


def answer(log, broken):
    """Answers of invented feeds; each request leaves a line in ``log``."""

    def transport(request, timeout):
        with open(log, "a") as lines:
            lines.write(f"{request['url']}\n")
        if request["url"] in broken:
            raise OSError("no answer")
        if request["endpoint"].endswith("information.json"):
            return json.dumps({"last_updated": 1, "data": {"stations": [{"station_id": "a", "capacity": 9}]}})
        flags = {"is_installed": 1, "is_renting": True, "is_returning": 1}
        stations = [{"station_id": s, "num_bikes_available": 2, "num_docks_available": 3, **flags} for s in "ab"]
        return json.dumps({"last_updated": "2025-03-01T10:00:00Z", "data": {"stations": stations}})

    return transport


def test_all_or_nothing_and_nothing_twice(spark, tmp_path):
    systems = spark.createDataFrame(
        [(1, "one", "https://one.example/", ["station_status.json", "/station_information.json", "gbfs.json"], True),
         (2, "two", "https://two.example", ["en/station_status.json", "en/station_status.json"], True),
         (3, "off", "https://off.example", ["station_status.json"], False)], SYSTEMS)
    bronze = spark.createDataFrame([(1740820000, "a", 5, 0, 1, 1, 1)], BRONZE)
    requests, wh, log = ingestion.station_requests(systems), Warehouse(new_run_dir(spark, "scheduled")), tmp_path / "log"
    bad = "https://two.example/en/station_status.json"

    def run(run_id, broken=()):
        return ingestion.scheduled_run(spark, requests, systems, bronze, wh, run_id, answer(log, broken), sleep=lambda s: None)

    with pytest.raises(ingestion.FeedsMissing):
        run(1, {bad})
    assert log.read_text().count(bad) == 3 and log.read_text().count("\n") == 5
    assert not any(exists(spark, wh.path(t)) for t in ("raw_archive", "bronze_status_stations", "silver_station_status"))

    for _ in range(2):  # the second time, all is done
        got = {(r.system_id, r.endpoint): r for r in run(1).collect()}
        assert log.read_text().count("\n") == 6
        assert {k: r.loaded_rows for k, r in got.items()} == {
            (1, "station_status.json"): 2, (1, "/station_information.json"): 0, (2, "en/station_status.json"): 2}
        assert spark.read.parquet(wh.path("raw_archive")).count() == 3
        assert spark.read.parquet(wh.path("silver_station_status")).count() == 5
    status = got[2, "en/station_status.json"]
    assert status.url == bad and status.ingested_at == "2025-03-01T10:00:00Z"
    assert status.raw_path.startswith("two/en_station_status/2") and status.raw_path.endswith("Z.json")

    run(2).collect()  # the next run appends the same poll again
    assert spark.read.parquet(wh.path("silver_station_status")).count() == 9
    mart = spark.read.parquet(wh.path("mart_station_hourly_target_training"))
    assert mart.filter("station_id = 'a'").agg(F.sum("target_demand_proxy")).first()[0] == 3
