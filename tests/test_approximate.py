"""Approximate summaries against exact values, within the errors they promise."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from compare import duckdb_rows
from velopanel import jobs
from velopanel.plans import sql


def within_ranks(values, found, share):
    """Whether ``found`` is one of the sorted values, at most 1 % of all ranks from ``share``."""
    low, high, n = bisect_left(values, found), bisect_right(values, found), len(values)
    return low < high and low <= share * n + max(0.01 * n, 1) and high >= share * n - max(0.01 * n, 1)


def test_active_stations(spark, mid_root):
    exact = duckdb_rows(mid_root, f"select date_key, hour_key, active_station_count from ({sql.MART_HOURLY_DEMAND_PROXY})")
    exact = {(d, int(h)): n for d, h, n in exact}
    found = {(r.date_key, r.hour_key): r.approx_active_stations for r in jobs.approx_active_stations(spark, mid_root).collect()}
    assert found.keys() == exact.keys()
    assert all(found[k] == n if n < 100 else abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_ratio_quantiles(spark, mid_root):
    ratios = defaultdict(list)
    rows = duckdb_rows(mid_root, f"select station_id, bike_availability_ratio from ({sql.FACT_STATION_AVAILABILITY}) order by 2")
    for station, ratio in rows:
        if ratio is not None:
            ratios[station].append(ratio)
    found = {r.station_id: r for r in jobs.approx_ratio_quantiles(spark, mid_root).collect()}
    assert found.keys() == ratios.keys()
    for station, values in ratios.items():
        r = found[station]
        assert r.n == len(values) and within_ranks(values, r.p50, 0.5) and within_ranks(values, r.p90, 0.9)


def test_trip_durations(spark, mid_root):
    durations = defaultdict(list)
    for system, _, seconds in duckdb_rows(mid_root, """
        select distinct system_id, trip_id, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 as s from trips
        where ended_at >= started_at order by s"""):
        durations[system].append(seconds)
    found = {r.system_id: r for r in jobs.approx_trip_duration_quantiles(spark, mid_root).collect()}
    assert found.keys() == durations.keys()
    for system, values in durations.items():
        r = found[system]
        assert (r.n, r.min_seconds, r.max_seconds) == (len(values), values[0], values[-1])
        assert all(within_ranks(values, v, share) for v, share in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)))
