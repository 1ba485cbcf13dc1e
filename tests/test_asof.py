"""The as-of join agrees with a brute-force scan of every candidate row."""

import datetime as dt
import random

import pytest

from velopanel.operators.asof import FeatureView, point_in_time

BASE = dt.datetime(2024, 3, 1)
DAY = 86400


def _time(rng):
    if rng.random() < 0.08:
        return None
    return BASE + dt.timedelta(seconds=rng.randrange(0, 9 * DAY, 1800))


def _brute(left, rows, ttl):
    """Latest row per request: time <= t, within the TTL, ties by value with NULLs last."""
    out = {}
    for rid, key, t in left:
        best = None
        if t is not None:
            for k, ts, v in rows:
                if k != key or ts is None or ts > t:
                    continue
                if ttl is not None and ts < t - dt.timedelta(seconds=ttl):
                    continue
                rank = (ts, v is None, v if v is not None else 0)
                if best is None or rank > best[0]:
                    best = (rank, v)
        out[rid] = None if best is None else best[1]
    return out


@pytest.mark.parametrize("ttl", [None, 2 * DAY])
@pytest.mark.parametrize("seed", [1, 2])
def test_point_in_time_matches_brute_force(spark, seed, ttl):
    rng = random.Random(seed)
    keys = ["a", "b", "c", None]
    rows = [(rng.choice(keys), _time(rng), rng.choice([None, 1, 2, 3, 4])) for _ in range(160)]
    rows += rows[:10]  # repeated rows
    left = [(i, rng.choice(keys + ["z"]), _time(rng)) for i in range(120)]
    view_df = spark.createDataFrame(rows, "station_id string, event_timestamp timestamp, v int")
    left_df = spark.createDataFrame(left, "request_id int, station_id string, event_timestamp timestamp")
    out = point_in_time(left_df, [FeatureView("x", view_df, ["v"], tie_break=["v"])], ttl_seconds=ttl)
    got = {r.request_id: r.v for r in out.collect()}
    assert out.count() == len(left)
    # A NULL key joins nothing, as in an equi-join.
    expected = _brute([(i, k, t) if k is not None else (i, "__none__", t) for i, k, t in left], rows, ttl)
    assert got == expected
