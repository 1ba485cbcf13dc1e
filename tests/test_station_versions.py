"""Trips and capacities joined with the station versions, one station at a time in plain Python."""

from collections import defaultdict

import pytest

from compare import duckdb_rows
from velopanel import jobs
from velopanel.plans import sql


@pytest.fixture(scope="module")
def versions(spark, small_root):
    found = defaultdict(list)
    for r in jobs.station_information_scd2(spark, small_root).collect():
        found[r.station_id].append(r)
    return {station: sorted(rows, key=lambda r: r.valid_from) for station, rows in found.items()}


def test_trips_with_the_version_at_their_start(spark, small_root, versions):
    found = jobs.trips_with_station_info(spark, small_root).collect()
    assert len(found) == len({r.trip_id for r in found}) == duckdb_rows(small_root, "select count(distinct trip_id) from trips")[0][0]
    for r in found:
        known = versions.get(r.station_id, [])
        at = [v for v in known if v.valid_from <= r.started_at][-1:] or known[:1]
        want = (at[0].name, at[0].capacity, at[0].valid_from) if at else (None, None, None)
        assert (r.station_name, r.capacity, r.version_from) == want


def test_capacity_against_the_current_version(spark, small_root, versions):
    seen = defaultdict(list)
    for station, total in duckdb_rows(small_root, f"select station_id, total_capacity from ({sql.FACT_STATION_AVAILABILITY})"):
        if total is not None:
            seen[station].append(total)
    want = {}
    for station in seen.keys() & versions.keys():
        declared = versions[station][-1].capacity
        want[station] = (declared, max(seen[station]), len(seen[station]), sum(declared is not None and t > declared for t in seen[station]))
    found = {r[0]: tuple(r[1:]) for r in jobs.capacity_vs_declared(spark, small_root).collect()}
    assert found == want and found
