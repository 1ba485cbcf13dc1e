"""The hourly stream against applying the loads one by one, over several files and a restart."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from velopanel.session import new_run_dir
from velopanel.streaming import jobs

SCHEMA = (
    "last_updated long, station_id string, num_bikes_available long, num_docks_available long, is_installed int, "
    "is_renting int, is_returning int, load_id long, loaded_at timestamp"
)
START = 1740787200  # 2025-03-01


def loads_of(rng, number):
    """Invented loads, each about an hour after the last; some rows are many hours old."""
    for load in range(number):
        now = START + load * 3600
        times = [now - rng.choice([0, 600, 5 * 3600, 7 * 3600, 9 * 3600]) for _ in range(6)] + [None]
        at = datetime.fromtimestamp(now, timezone.utc)
        yield [(t, rng.choice("abc"), rng.randint(0, 5), rng.randint(0, 5), rng.choice([1, 1, 0]), 1, 1, load, at) for t in times]


def one_by_one(loads):
    """(active stations, mean ratio) and late rows of each hour."""
    seen, stations, ratios, dropped = None, defaultdict(set), defaultdict(list), Counter()
    for rows in loads:
        for t, station, bikes, docks, installed, *_ in (r for r in rows if r[0] is not None):
            hour = t // 3600
            if seen is not None and (hour + 1) * 3600 <= seen - 6 * 3600:
                dropped[hour] += 1
            elif installed:
                stations[hour].add(station)
                ratios[hour] += [bikes / (bikes + docks)] if bikes + docks else []
        seen = max([t for t, *_ in rows if t is not None] + [seen or 0])
    return {h: (len(s), sum(ratios[h]) / len(ratios[h]) if ratios[h] else None, dropped[h]) for h, s in stations.items()}


@pytest.mark.parametrize("files", [1, 4])
def test_hours_are_written_once(spark, files):
    loads = list(loads_of(random.Random(5), 24))
    folder, out = new_run_dir(spark, "loads"), new_run_dir(spark, "hours")
    size = len(loads) // files
    for start in range(0, len(loads), size):  # the stream stops after each file and goes on with the next
        rows = [r for load in loads[start : start + size] for r in load]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        jobs.hourly_availability(spark, folder, out)
    hour = (F.unix_date("date_key") * 24 + F.col("hour_key")).alias("hour")
    got = jobs.hourly_availability_result(spark, out).select(hour, "active_station_count", "avg_bike_availability_ratio", "dropped_rows")
    found = {r.hour: tuple(r[1:]) for r in got.collect()}
    assert got.count() == len(found)
    assert found == {h: (n, ratio if ratio is None else pytest.approx(ratio, rel=1e-5), late) for h, (n, ratio, late) in one_by_one(loads).items()}
    written = [r.hour for r in spark.read.parquet(f"{out}/hours").select(hour).collect()]
    newest = max(r[0] for load in loads for r in load if r[0])
    final = {h for h in found if (h + 1) * 3600 <= newest - 6 * 3600}
    assert len(written) == len(set(written)) and set(written) == final
