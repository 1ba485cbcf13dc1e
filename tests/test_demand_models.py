"""Demand models on held-out days."""

import os

from pyspark.sql import functions as F

from velopanel import jobs
from velopanel.session import new_run_dir

KEY = ["station_id", "date_key", "hour_key"]


def test_trip_model_next_to_the_proxy_model(spark, small_root):
    folder = new_run_dir(spark, "trip_model")
    found = jobs.trip_demand_forecast_train(spark, small_root, folder)
    assert found.filter("predicted < 0").count() == 0 and found.count() == found.select(*KEY).distinct().count()
    days = jobs.mart_station_hourly_target_training(spark, small_root).select("date_key").distinct().orderBy(F.desc("date_key"))
    assert {r[0] for r in found.select("date_key").distinct().collect()} == {r[0] for r in days.limit(7).collect()}

    own = spark.read.parquet(os.path.join(folder, "metrics")).first()
    both = spark.read.parquet(os.path.join(folder, "against_proxy_model")).first()
    assert own.test_mae <= own.baseline_mae
    assert both.test_rows == own.test_rows == found.count() and abs(both.test_mae - own.test_mae) < 1e-9
    assert both.test_mae <= both.other_mae
