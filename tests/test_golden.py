"""A ten-row snapshot table whose facts, dimensions and marts are worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from velopanel.plans import features, gold, silver

BRONZE = T.StructType([
    T.StructField("last_updated", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("num_bikes_available", T.LongType()),
    T.StructField("num_docks_available", T.LongType()),
    T.StructField("is_installed", T.IntegerType()),
    T.StructField("is_renting", T.IntegerType()),
    T.StructField("is_returning", T.IntegerType()),
])

# 2024-01-07 is a Sunday; times are UTC.
ROWS = [
    (1704606600, "A", 10, 5, 1, 1, 1),   # first snapshot, 05:50
    (1704607200, "A", 7, 8, 1, 1, 1),    # crosses an hour
    (1704608400, "A", 2, 13, 1, 0, 1),   # not renting: availability only
    (1704609600, "A", 9, 6, 1, 1, 1),    # compared with row 2
    (1704747600, "A", 4, 11, 1, 1, 1),   # next day, last peak hour
    (1704607200, "B", 0, 0, 1, 1, 1),    # zero capacity
    (1704608400, "B", None, 4, 1, 1, 1),  # NULL current count
    (1704609600, "B", 3, 1, 1, 1, 1),    # NULL previous count
    (1704609600, "B", 3, 1, 1, 1, 1),    # duplicate
    (1704751200, "C", 5, 5, 0, 1, 1),    # not installed: dimensions only
]


@pytest.fixture(scope="module")
def silver_df(spark):
    return silver.silver_station_status(spark.createDataFrame(ROWS, BRONZE))


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_dimensions(silver_df):
    assert sorted(map(tuple, gold.dim_time(silver_df).collect())) == [
        (dt.date(2024, 1, 7), 0, "Sunday", 1, 2024), (dt.date(2024, 1, 8), 1, "Monday", 1, 2024)]
    assert sorted(map(tuple, gold.dim_hour(silver_df).collect())) == [
        (5, "off_peak"), (6, "morning_peak"), (21, "evening_peak"), (22, "off_peak")]


def test_availability_fact(silver_df):
    rows = gold.fact_station_availability(silver_df).collect()
    assert len(rows) == 9
    first = [r for r in rows if r.station_id == "A" and r.bikes_available == 10][0]
    assert first.availability_fact_id == "237a623d316865c587dde4722fece38d"
    zero = [r for r in rows if r.station_id == "B" and r.bikes_available == 0][0]
    assert zero.total_capacity == 0 and zero.bike_availability_ratio == 0.0
    null = [r for r in rows if r.bikes_available is None][0]
    assert null.total_capacity is None and null.bike_availability_ratio is None


def test_proxy_fact(silver_df):
    rows = gold.fact_station_hourly_target_proxy(silver_df).collect()
    got = sorted((r.station_id, r.status_timestamp, r.prev_bikes_available, r.prev_docks_available,
                  r.demand_departures_proxy, r.supply_arrivals_proxy, r.net_demand_pressure_proxy) for r in rows)
    assert got == sorted([
        ("A", ts("2024-01-07 05:50:00"), 10, 5, 0, 0, 0),
        ("A", ts("2024-01-07 06:00:00"), 10, 5, 3, 0, 3),
        ("A", ts("2024-01-07 06:40:00"), 7, 8, 0, 2, -2),
        ("A", ts("2024-01-08 21:00:00"), 9, 6, 5, 0, 5),
        ("B", ts("2024-01-07 06:00:00"), 0, 0, 0, 0, 0),
        ("B", ts("2024-01-07 06:20:00"), 0, 0, 0, 0, 0),
        ("B", ts("2024-01-07 06:40:00"), 3, 4, 0, 3, -3),
        ("B", ts("2024-01-07 06:40:00"), 3, 1, 0, 0, 0),
    ])


def test_hourly_mart(silver_df):
    m = gold.mart_hourly_demand_proxy(gold.fact_station_availability(silver_df)).collect()
    got = {(r.date_key, r.hour_key): (r.day_name, r.demand_window, r.active_station_count, r.avg_bike_availability_ratio) for r in m}
    assert set(got) == {(dt.date(2024, 1, 7), 5), (dt.date(2024, 1, 7), 6), (dt.date(2024, 1, 8), 21)}
    assert got[(dt.date(2024, 1, 7), 5)][:3] == ("Sunday", "off_peak", 1)
    assert got[(dt.date(2024, 1, 7), 6)][:3] == ("Sunday", "morning_peak", 2)
    assert got[(dt.date(2024, 1, 7), 6)][3] == pytest.approx(0.45)
    assert got[(dt.date(2024, 1, 8), 21)][3] == pytest.approx(4 / 15)


def test_training_mart(silver_df):
    m = gold.mart_station_hourly_target_training(gold.fact_station_hourly_target_proxy(silver_df)).collect()
    got = {(r.station_id, r.date_key, r.hour_key): r for r in m}
    assert len(got) == 4
    a6 = got[("A", dt.date(2024, 1, 7), 6)]
    assert (a6.day_of_week, a6.day_name, a6.demand_window) == (0, "Sunday", "morning_peak")
    assert (a6.avg_bikes_available, a6.avg_docks_available, a6.target_demand_proxy, a6.target_supply_proxy) == (8, 7, 3, 2)
    assert a6.avg_net_demand_pressure_proxy == pytest.approx(0.5)
    b6 = got[("B", dt.date(2024, 1, 7), 6)]
    assert (b6.avg_bikes_available, b6.avg_docks_available, b6.target_demand_proxy, b6.target_supply_proxy) == (2, 1.5, 0, 3)
    assert b6.avg_net_demand_pressure_proxy == pytest.approx(-0.75)
    a21 = got[("A", dt.date(2024, 1, 8), 21)]
    assert (a21.day_of_week, a21.demand_window, a21.target_demand_proxy) == (1, "evening_peak", 5)


def test_marts_match_dimension_joins(silver_df):
    fp, fa = gold.fact_station_hourly_target_proxy(silver_df), gold.fact_station_availability(silver_df)
    dt_df, dh_df = gold.dim_time(silver_df), gold.dim_hour(silver_df)
    assert sorted(gold.mart_station_hourly_target_training(fp).collect()) == sorted(gold.mart_training_from_dims(fp, dt_df, dh_df).collect())
    assert sorted(gold.mart_hourly_demand_proxy(fa).collect()) == sorted(gold.mart_hourly_demand_from_dims(fa, dt_df, dh_df).collect())


def test_point_in_time_boundaries(spark, silver_df):
    req = spark.createDataFrame([
        (1, "A", ts("2024-01-07 05:49:59")),  # nothing from the future
        (2, "A", ts("2024-01-07 06:00:00")),  # an equal time matches
        (3, "A", ts("2024-01-07 06:30:00")),  # the views match different rows
        (4, "B", ts("2024-01-07 06:30:00")),  # a real NULL is not filled from an older row
        (5, "A", ts("2024-02-07 21:00:00")),  # exactly at the TTL
        (6, "A", ts("2024-02-07 21:00:01")),  # expired
        (7, "C", ts("2024-01-08 23:00:00")),  # no feature rows
    ], "request_id long, station_id string, event_timestamp timestamp")
    out = features.feature_point_in_time(req, gold.fact_station_availability(silver_df), gold.fact_station_hourly_target_proxy(silver_df))
    got = {r.request_id: (r.bikes_available, r.demand_departures_proxy) for r in out.collect()}
    assert got == {1: (None, None), 2: (7, 3), 3: (2, 3), 4: (None, 0), 5: (4, 5), 6: (None, None), 7: (None, None)}
