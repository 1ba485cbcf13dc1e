"""What one task holds doesn't grow with the tables, and shared work is done once."""

import datetime as dt

from pyspark.sql import functions as F

from velopanel import jobs
from velopanel.operators import sequence
from velopanel.plans import gold, operations

UTC = dt.timezone.utc


def at(day, hour, minute=0):
    return dt.datetime(2025, 3, day, hour, minute, tzinfo=UTC)


def plan_of(df):
    return df._jdf.queryExecution().toString()


def test_day_ends_are_found_without_sorting(spark):
    rows = [  # made up for the test: the last of each day, then ties by bikes and docks with NULLs last
        ("a", at(1, 8), 5, 5), ("a", at(1, 23), 3, 7), ("a", at(1, 23), 3, 8), ("a", at(1, 23), 2, 9),
        ("a", at(2, 0), 1, 1), ("b", at(1, 5), 4, None), ("b", at(1, 5), 4, 9), ("b", at(1, 5), -4, 20),
        ("c", None, 1, 2), ("c", None, None, 1),
    ]
    ops = spark.createDataFrame(rows, "station_id string, status_timestamp timestamp, bikes_available int, docks_available int")
    ends = gold.station_day_ends(ops)
    first = (at(1, 0) - dt.datetime(1970, 1, 1, tzinfo=UTC)).days
    assert {tuple(r) for r in ends.collect()} == {
        ("a", first, 3, 8), ("a", first + 1, 1, 1), ("b", first, 4, None), ("c", sequence.LAST_CHUNK, None, 1),
    }
    assert "SortAggregate" not in plan_of(ends)


def test_empty_time_with_several_rows_at_one_time(spark):
    rows = [  # made up for the test: at 22:00 the last row in order says that the station has bikes
        ("a", at(1, 22), 0, 9), ("a", at(1, 22), 1, 8), ("a", at(1, 23), 0, 9), ("a", at(2, 1), 5, 0), ("a", at(2, 2), 5, 0),
    ]
    fact = spark.createDataFrame(rows, "station_id string, status_timestamp timestamp, bikes_available int, docks_available int")
    found = operations.station_empty_full_time(fact)
    assert {tuple(r) for r in found.collect()} == {
        ("a", dt.date(2025, 3, 1), 7200, 3600, 0), ("a", dt.date(2025, 3, 2), 7200, 3600, 3600),
    }
    assert "SortAggregate" not in plan_of(found)


def test_tasks_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(sequence, "ROWS_A_TASK", 100)
    rows = spark.range(5000).select(
        F.lit(1).cast("long").alias("system_id"), (F.col("id") % 50).cast("string").alias("station_id"),
        (F.col("id") * 600).alias("last_updated"),
    )
    assert sequence.tasks_for(rows) == 50
    assert "50), REPARTITION_BY_NUM" in plan_of(operations.station_daily_coverage(rows))


def test_both_demand_models_share_their_features(spark, small_root, monkeypatch):
    made, point_in_time = [], jobs.models.features.feature_point_in_time
    monkeypatch.setattr(jobs.models.features, "feature_point_in_time", lambda *a, **k: made.append(1) or point_in_time(*a, **k))
    fitted = []

    def fit(hours, folder, label="target_demand_proxy"):
        fitted.append(label)
        return hours.select("station_id", "date_key", "hour_key", F.col(label).alias("actual"), F.lit(0.0).alias("predicted")), None

    monkeypatch.setattr(jobs.models, "fit_demand_model", fit)
    found = jobs.trip_demand_forecast_train(spark, small_root)
    assert fitted == ["trips_started", "target_demand_proxy"] and len(made) == 1
    assert found.count() == jobs.mart_station_hourly_target_training(spark, small_root).count()


def test_last_rows_of_every_hour(spark):
    rows = [  # made up for the test: two hours, ties by bikes and docks with NULLs last, and a copy
        ("a", 0, 9, 1), ("a", 3599, 5, 5), ("a", 3599, 4, 9), ("a", 3600, 3, 7), ("a", 3600, 3, 7), ("b", 10, 4, 9), ("b", 10, 4, None),
        ("c", None, 1, 1), ("d", 5, 3_000_000, 1), ("d", 6, 1, 1),
    ]
    bronze = spark.createDataFrame(rows, "station_id string, last_updated long, num_bikes_available long, num_docks_available long")
    s = jobs.silver.silver_station_status(bronze.withColumns({f"is_{c}": F.lit(1) for c in ("installed", "renting", "returning")}))
    fp, fa = gold.fact_station_hourly_target_proxy(s), gold.fact_station_availability(s)
    hours, ends = gold.proxy_hours(fp), gold.availability_hour_ends(fa)
    seen = [F.unix_seconds("status_timestamp"), "bikes_available", "docks_available"]
    last = {("a", 3599, 5, 5), ("a", 3600, 3, 7), ("b", 10, 4, None), ("d", 6, 1, 1)}
    assert {tuple(r) for r in ends.select("station_id", *seen).collect()} == last and ends.count() == 4
    proxies = {tuple(r) for r in gold.proxy_hour_ends(hours).select("station_id", *seen, *gold.PROXY_VALUES[3:]).collect()}
    assert proxies == {("a", 3599, 5, 5, 0, 4, -4), ("a", 3600, 3, 7, 0, 0, 0), ("b", 10, 4, None, 0, 0, 0), ("d", 6, 1, 1, 2_999_999, 0, 2_999_999)}
    mart = gold.mart_station_hourly_target_training(fp)
    assert sorted(gold.training_mart_of(hours).collect(), key=str) == sorted(mart.collect(), key=str)
    assert "SortAggregate" not in plan_of(hours) + plan_of(ends)


def test_models_get_one_row_a_station_and_hour(spark, small_root, monkeypatch):
    given = []
    monkeypatch.setattr(jobs.models, "train_demand_model", lambda spark, mart, *facts: given.extend(facts[:2]) or (mart, None))
    jobs.demand_forecast_train(spark, small_root)
    for fact in given:
        hours = fact.select("station_id", F.floor(F.unix_seconds("status_timestamp") / 3600))
        assert 0 < hours.count() == hours.distinct().count()


def test_batch_run_opens_the_archive_once(spark, small_root, monkeypatch):
    plans, load = [], jobs.pipeline.load_bronze
    monkeypatch.setattr(jobs.pipeline, "load_bronze", lambda s, rows, *a: plans.append(plan_of(rows)) or load(s, rows, *a))
    jobs.batch_refresh_end_to_end(spark, small_root)
    assert len(plans) == 1 and "FileScan" not in plans[0]
