"""Issued forecasts: every station and hour once, also when the job runs again."""

from pyspark.sql import functions as F

from velopanel import jobs
from velopanel.session import new_run_dir
from velopanel.sources.tables import read_table


def test_one_issue_for_the_same_snapshots(spark, small_root):
    stored, model = f"{new_run_dir(spark, 'issues')}/issued", new_run_dir(spark, "kept_model")
    fa, fp = jobs._fact_av(spark, small_root), jobs._fact_px(spark, small_root)
    jobs.models.train_demand_model(spark, jobs.gold.mart_station_hourly_target_training(fp), fa, fp, model)
    first = jobs.demand_forecast_publish(spark, small_root, model, stored).collect()
    again = jobs.demand_forecast_publish(spark, small_root, model, stored).collect()
    assert sorted(first) == sorted(again) and spark.read.parquet(stored).count() == len(first)

    latest = read_table(spark, small_root, "station_snapshots").agg(F.max("last_updated")).first()[0]
    issue = (latest // 3600 + 1) * 3600
    known = fa.filter(F.unix_seconds("status_timestamp") >= issue - 30 * 86400).select("station_id").distinct().collect()
    rows = spark.createDataFrame(first).select("*", F.unix_seconds("hour_start").alias("h"), F.unix_seconds("generated_at").alias("g"))
    rows = rows.collect()
    assert {(r.station_id, r.h) for r in rows} == {(s.station_id, issue + 3600 * h) for s in known for h in range(24)}
    assert len(rows) == 24 * len(known) and {r.g for r in rows} == {issue}
    assert all(r.predicted_departures >= 0 for r in rows)
    old = {r.forecast_id for r in read_table(spark, small_root, "forecasts").select("forecast_id").collect()}
    assert len({r.forecast_id for r in rows} | old) == len(rows) + len(old)
