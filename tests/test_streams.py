"""Streams over several files, each read after a restart, against plain Python over all rows."""

import json
import random
from collections import defaultdict
from datetime import datetime, timezone
from pathlib import Path

import pytest

from velopanel.session import new_run_dir
from velopanel.streaming import jobs

START = 1740787200  # 2025-03-01


def at(seconds):
    return datetime.fromtimestamp(seconds, timezone.utc)


def run_over(spark, stream, rows, schema, files):
    """Stop the stream after each file and start it again with the next; returns its output folder."""
    table, out = new_run_dir(spark, "input"), new_run_dir(spark, "output")
    for part in range(files):
        spark.createDataFrame(rows[part::files], schema).coalesce(1).write.mode("append").parquet(table)
        stream(spark, table, out)
    return out


def test_alerts_with_a_late_row(spark):
    """Empty from 100 on, full at 300, and a late row at 200 that ends the first spell."""
    schema = "last_updated long, station_id string, num_bikes_available long, num_docks_available long, is_installed int"
    rows = [(100, "a", 0, 9, 1), (250, "a", 0, 9, 1), (200, "a", 3, 6, 1), (100, "b", 4, 4, 1), (300, "a", 9, 0, 1)]
    out = run_over(spark, jobs.station_alerts, rows, schema, 3)
    found = sorted((r.station_id, int(r.alert_time.timestamp()), r.state) for r in jobs.alerts_so_far(spark, out).collect())
    assert found == [("a", 100, "empty"), ("a", 250, "empty"), ("a", 300, "full")]


@pytest.mark.parametrize("files", [1, 4])
def test_alerts_match_one_pass_over_all_rows(spark, files):
    rng = random.Random(3)
    schema = "last_updated long, station_id string, num_bikes_available long, num_docks_available long, is_installed int"
    rows = [(START + 7000 * i, s, rng.choice([0, 0, 2, None]), rng.choice([0, 3, 3]), rng.choice([1, 1, 1, 0]))
            for i in range(60) for s in "ab"] + [(None, "a", 0, 5, 1)]
    rng.shuffle(rows)
    expected, last = set(), {}
    for t, station, bikes, docks, installed in sorted((r for r in rows if r[0] and r[4]), key=lambda r: r[0]):
        known = bikes is not None and docks is not None
        state = "empty" if known and bikes == 0 < docks else "full" if known and docks == 0 < bikes else "ok"
        if state not in ("ok", last.get(station)):
            expected.add((station, at(t).timestamp(), state, bikes, docks))
        last[station] = state
    out = run_over(spark, jobs.station_alerts, rows, schema, files)
    found = [(r[0], r[1].timestamp(), *r[2:]) for r in jobs.alerts_so_far(spark, out).collect()]
    assert len(found) == len(expected) and set(found) == expected


@pytest.mark.parametrize("files", [1, 3])
def test_trips_are_counted_once(spark, files):
    rng = random.Random(4)
    trips = [(i, rng.choice("ab"), at(START + rng.randrange(3 * 86400)), rng.choice(["member", "casual", None])) for i in range(80)]
    rows = trips + rng.sample(trips, 30)
    rng.shuffle(rows)
    expected = defaultdict(lambda: [0, 0, 0])
    for _, station, started, rider in trips:
        counts = expected[station, started.replace(minute=0, second=0).timestamp()]
        counts[0] += 1
        counts[1] += rider == "member"
        counts[2] += rider == "casual"
    out = run_over(spark, jobs.trip_counts, rows, "trip_id long, station_id string, started_at timestamp, rider_type string", files)
    found = spark.read.parquet(f"{out}/counts").collect()
    assert len(found) == len(expected)
    assert {(r.station_id, r.hour_start.timestamp()): [r.trips_started, r.member_trips, r.casual_trips] for r in found} == expected


def test_a_batch_leaves_other_dates_alone(spark):
    schema = "trip_id long, station_id string, started_at timestamp, rider_type string"
    table, out = new_run_dir(spark, "trips"), new_run_dir(spark, "counts")
    files = []
    for trip, day in ((1, 0), (2, 1), (1, 0)):
        spark.createDataFrame([(trip, "a", at(START + day * 86400), None)], schema).coalesce(1).write.mode("append").parquet(table)
        jobs.trip_counts(spark, table, out)
        files.append({p.parent.name: p.name for p in Path(f"{out}/counts").glob("date_key=*/*.parquet")})
    assert files[0]["date_key=2025-03-01"] == files[1]["date_key=2025-03-01"] != files[2]["date_key=2025-03-01"]
    assert files[1]["date_key=2025-03-02"] == files[2]["date_key=2025-03-02"]
    assert [r.trips_started for r in spark.read.parquet(f"{out}/counts").collect()] == [1, 1]


@pytest.mark.parametrize("files", [1, 3])
def test_payload_copies_and_lags(spark, files):
    """Invented feed bodies, some fetched again hours later, some without a report time."""
    rng = random.Random(5)
    rows, groups, lags = [], defaultdict(list), defaultdict(list)
    for i in range(60):
        fetched, system, version = START + 600 * i + rng.randrange(600), rng.choice([1, 2]), rng.randrange(4)
        reported = START - 60 * version if version else None
        body = json.dumps({"last_updated": reported, "data": {"stations": []}} if reported else {"data": {"stations": []}})
        rows.append((i, system, "station_status.json", at(fetched), body))
        groups[system, body].append((fetched, i))
        lags[system, fetched // 3600 * 3600].append(fetched - reported if reported else None)
    rng.shuffle(rows)
    schema = "record_id long, system_id long, endpoint string, fetched_at timestamp, payload string"
    out = run_over(spark, jobs.dedup_payloads, rows, schema, files)
    found = jobs.distinct_payloads(spark, out).collect()
    assert sorted((r.record_id, r.copies_seen) for r in found) == sorted((min(g)[1], len(g)) for g in groups.values())

    out = run_over(spark, jobs.feed_freshness, rows, schema, files)
    found = {(r.system_id, r.fetch_hour.timestamp()): tuple(r[2:]) for r in jobs.freshness_by_hour(spark, out).collect()}
    for key, all_lags in lags.items():
        timed = [x for x in all_lags if x is not None]
        mean = pytest.approx(sum(timed) / len(timed)) if timed else None
        assert found.pop(key) == (len(all_lags), len(timed), mean, max(timed, default=None))
    assert not found
