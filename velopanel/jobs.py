"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads whole input tables from ``root`` (one Parquet dataset per table),
runs one plan and returns its DataFrame. Jobs that write tables put them in a
fresh folder below the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velopanel.plans import features, forecasts, gold, incremental, models, operations, pipeline, silver, stations, training, trips
from velopanel.sources import archive
from velopanel.session import new_run_dir
from velopanel.sources import serving
from velopanel.sources.keyed import read_keyed
from velopanel.sources import payloads
from velopanel.sources.tables import read_table, table_path
from velopanel.streaming import jobs as streams
from velopanel.streaming import refresh


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_station_status(read_table(spark, root, "station_snapshots"))


def silver_station_status(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root)


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    return gold.dim_time(_silver(spark, root))


def dim_hour(spark: SparkSession, root: str) -> DataFrame:
    return gold.dim_hour(_silver(spark, root))


def fact_station_availability(spark: SparkSession, root: str) -> DataFrame:
    return gold.fact_station_availability(_silver(spark, root))


def fact_station_hourly_target_proxy(spark: SparkSession, root: str) -> DataFrame:
    return gold.fact_station_hourly_target_proxy(_silver(spark, root))


def mart_hourly_demand_proxy(spark: SparkSession, root: str) -> DataFrame:
    return gold.mart_hourly_demand_proxy(gold.fact_station_availability(_silver(spark, root)))


def mart_station_hourly_target_training(spark: SparkSession, root: str) -> DataFrame:
    return gold.mart_station_hourly_target_training(gold.fact_station_hourly_target_proxy(_silver(spark, root)))


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_payloads")


def _systems(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_systems")


def bronze_parent_rows(spark: SparkSession, root: str) -> DataFrame:
    return payloads.bronze_parent_rows(_payloads(spark, root), _systems(spark, root))


def bronze_load_status(spark: SparkSession, root: str) -> DataFrame:
    """Append status payloads to the bronze tables; return the typed station rows of the load."""
    loaded = pipeline.load_bronze(spark, _payloads(spark, root), _warehouse(spark, "bronze_load_status"), 1)
    return loaded.select("record_id", "position", "last_updated", "ttl", *payloads.STATUS_FIELDS)


def bronze_schema_infer(spark: SparkSession, root: str) -> DataFrame:
    return payloads.bronze_schema_infer(_payloads(spark, root))


def payload_profile(spark: SparkSession, root: str) -> DataFrame:
    return payloads.payload_profile(_payloads(spark, root))


def station_information_load(spark: SparkSession, root: str) -> DataFrame:
    """Append station metadata to its bronze table and return that table."""
    return pipeline.load_station_information(spark, _payloads(spark, root), _warehouse(spark, "station_information"))


def endpoint_urls(spark: SparkSession, root: str) -> DataFrame:
    return payloads.endpoint_urls(_systems(spark, root))


def _fact_av(spark: SparkSession, root: str) -> DataFrame:
    return gold.fact_station_availability(_silver(spark, root))


def _fact_px(spark: SparkSession, root: str) -> DataFrame:
    return gold.fact_station_hourly_target_proxy(_silver(spark, root))


def _training_mart(spark: SparkSession, root: str) -> DataFrame:
    return gold.mart_station_hourly_target_training(_fact_px(spark, root))


def station_hourly_features(spark: SparkSession, root: str) -> DataFrame:
    return features.station_hourly_features(_fact_av(spark, root))


def station_hourly_targets(spark: SparkSession, root: str) -> DataFrame:
    return features.station_hourly_targets(_fact_px(spark, root))


def feature_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    silver_df = _silver(spark, root)
    return features.feature_point_in_time(
        read_table(spark, root, "feature_requests"),
        gold.fact_station_availability(silver_df), gold.fact_station_hourly_target_proxy(silver_df),
    )


def feature_materialize_latest(spark: SparkSession, root: str, start=None, end=None, table: str | None = None) -> DataFrame:
    """Merge the latest features in [start, end) into the serving table and read it back.

    ``table`` is the folder of a serving table kept from run to run; by default
    a new one is made.
    """
    path = table or new_run_dir(spark, "feature_materialize_latest") + "/serving"
    serving.upsert_serving(spark, features.materialize_latest(_fact_av(spark, root), start, end), path)
    return serving.read_serving(spark, path)


def feature_lookup(spark: SparkSession, root: str) -> DataFrame:
    return features.feature_lookup(read_table(spark, root, "feature_requests"), features.materialize_latest(_fact_av(spark, root)))


def feature_aligned_windows(spark: SparkSession, root: str, width: str = "1 hour") -> DataFrame:
    return features.feature_aligned_windows(_fact_av(spark, root), width)


def feature_view_freshness(spark: SparkSession, root: str) -> DataFrame:
    return features.feature_view_freshness(station_hourly_features(spark, root), station_hourly_targets(spark, root),
                                           payloads.status_payloads(_payloads(spark, root)))


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_snapshots")


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trips")


def _silver_with_system(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_station_status(_snapshots(spark, root), keep=["system_id"])


def _versions(spark: SparkSession, root: str) -> DataFrame:
    """The stored station dimension after merging all metadata payloads."""
    return pipeline.refresh_station_dimension(spark, _payloads(spark, root), _warehouse(spark, "station_dimension"))


def station_outage_episodes(spark: SparkSession, root: str) -> DataFrame:
    return operations.station_outage_episodes(_silver(spark, root))


def station_empty_full_time(spark: SparkSession, root: str) -> DataFrame:
    return operations.station_empty_full_time(_fact_av(spark, root))


def station_daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    return operations.station_daily_coverage(_snapshots(spark, root))


def duplicate_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    return operations.duplicate_snapshot_report(_snapshots(spark, root))


def late_load_report(spark: SparkSession, root: str, late_hours: float = 2) -> DataFrame:
    return operations.late_load_report(_snapshots(spark, root), late_hours)


def station_availability_profile(spark: SparkSession, root: str) -> DataFrame:
    return operations.station_availability_profile(_fact_av(spark, root))


def station_od_daily_flows(spark: SparkSession, root: str) -> DataFrame:
    return trips.station_od_daily_flows(_trips(spark, root))


def poll_gap_report(spark: SparkSession, root: str, max_gap_seconds: int = 3 * 3600) -> DataFrame:
    return operations.poll_gap_report(_snapshots(spark, root), max_gap_seconds)


def approx_active_stations(spark: SparkSession, root: str) -> DataFrame:
    return operations.approx_active_stations(_fact_av(spark, root))


def approx_ratio_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return operations.approx_ratio_quantiles(_fact_av(spark, root))


def table_checks(spark: SparkSession, root: str) -> DataFrame:
    s = _silver(spark, root)
    fp = gold.fact_station_hourly_target_proxy(s)
    return operations.table_checks(s, gold.dim_time(s), gold.dim_hour(s), gold.fact_station_availability(s), fp,
                                   gold.mart_station_hourly_target_training(fp))


def trip_data_quality(spark: SparkSession, root: str) -> DataFrame:
    return trips.trip_data_quality(_trips(spark, root), _snapshots(spark, root))


def station_trip_balance(spark: SparkSession, root: str) -> DataFrame:
    return trips.station_trip_balance(_trips(spark, root))


def station_rebalancing_estimate(spark: SparkSession, root: str) -> DataFrame:
    return trips.station_rebalancing_estimate(_fact_px(spark, root), _trips(spark, root))


def station_activity_top_k(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return trips.station_activity_top_k(_trips(spark, root), k)


def approx_trip_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return trips.approx_trip_duration_quantiles(_trips(spark, root))


def trip_target_training(spark: SparkSession, root: str) -> DataFrame:
    return trips.trip_target_training(_training_mart(spark, root), _trips(spark, root))


def proxy_vs_trips_error(spark: SparkSession, root: str) -> DataFrame:
    return trips.proxy_vs_trips_error(trip_target_training(spark, root), _snapshots(spark, root))


def system_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    fp = gold.fact_station_hourly_target_proxy(_silver_with_system(spark, root), keep=["system_id"])
    return trips.system_daily_summary(_snapshots(spark, root), fp, _trips(spark, root))


def forecast_latest_issue(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.forecast_latest_issue(read_table(spark, root, "forecasts"))


def shadow_validation(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.shadow_validation(read_table(spark, root, "forecasts"), _trips(spark, root))


def station_information_scd2(spark: SparkSession, root: str) -> DataFrame:
    return _versions(spark, root)


def capacity_vs_declared(spark: SparkSession, root: str) -> DataFrame:
    return stations.capacity_vs_declared(_versions(spark, root), _fact_av(spark, root))


def trips_with_station_info(spark: SparkSession, root: str) -> DataFrame:
    return stations.trips_with_station_info(_trips(spark, root), _versions(spark, root))


def mart_hourly_by_system(spark: SparkSession, root: str) -> DataFrame:
    fa = gold.fact_station_availability(_silver_with_system(spark, root), keep=["system_id"])
    return gold.mart_hourly_by_system(fa)


def mart_local_time_training(spark: SparkSession, root: str) -> DataFrame:
    fp = gold.fact_station_hourly_target_proxy(_silver_with_system(spark, root), keep=["system_id"])
    return gold.mart_local_time_training(fp, _systems(spark, root))


def hourly_lag_features(spark: SparkSession, root: str) -> DataFrame:
    return training.hourly_lag_features(_training_mart(spark, root))


def rolling_station_features(spark: SparkSession, root: str) -> DataFrame:
    return training.rolling_station_features(_training_mart(spark, root))


def feed_endpoint_coverage(spark: SparkSession, root: str) -> DataFrame:
    return training.feed_endpoint_coverage(_systems(spark, root), _payloads(spark, root))


def _warehouse(spark: SparkSession, job: str) -> pipeline.Warehouse:
    return pipeline.Warehouse(new_run_dir(spark, job))


def _status_batch(spark: SparkSession, root: str) -> DataFrame:
    return payloads.bronze_load_status(_payloads(spark, root))


def gold_rebuild(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.gold_rebuild(spark, _snapshots(spark, root), _warehouse(spark, "gold_rebuild"))


def ingest_feed_records(spark: SparkSession, root: str) -> DataFrame:
    wh = _warehouse(spark, "ingest_feed_records")
    pipeline.ingest_feed_records(_payloads(spark, root), _systems(spark, root), wh.path("raw_archive"))
    return pipeline.lineage_records(archive.read_archive(spark, wh.path("raw_archive")))


def raw_archive_replay(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    wh = _warehouse(spark, "raw_archive_replay")
    pipeline.ingest_feed_records(_payloads(spark, root), _systems(spark, root), wh.path("raw_archive"))
    return archive.replay_records(archive.read_archive(spark, wh.path("raw_archive"), start, end))


def batch_refresh_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.batch_refresh_end_to_end(
        spark, _payloads(spark, root), _systems(spark, root), _snapshots(spark, root), _warehouse(spark, "batch_refresh")
    )


def watermark_new_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = pipeline.watermark_new_rows(_status_batch(spark, root), _snapshots(spark, root))
    return rows.select("record_id", "position", *payloads.BRONZE_COLUMNS)


def bronze_idempotent_merge(spark: SparkSession, root: str) -> DataFrame:
    wh = _warehouse(spark, "bronze_merge")
    return pipeline.bronze_idempotent_merge(_snapshots(spark, root), _status_batch(spark, root), wh.path("bronze_added"))


def incremental_gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    wh = _warehouse(spark, "incremental_refresh")
    pipeline.gold_rebuild(spark, _snapshots(spark, root), wh)
    batch = payloads.flat_bronze(_status_batch(spark, root))
    return incremental.incremental_gold_refresh(spark, wh, batch, "1")


def backfill_from_archive(spark: SparkSession, root: str) -> DataFrame:
    wh = _warehouse(spark, "backfill")
    existing = _snapshots(spark, root)
    pipeline.gold_rebuild(spark, existing, wh)
    pipeline.ingest_feed_records(_payloads(spark, root), _systems(spark, root), wh.path("raw_archive"))
    replayed = archive.replay_as_payloads(archive.read_archive(spark, wh.path("raw_archive")))
    added = pipeline.merge_into_bronze(existing, payloads.bronze_load_status(replayed), wh.path("bronze_added"))
    return incremental.incremental_gold_refresh(spark, wh, added, "backfill")


def _forecast_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The training mart, and the last rows of each station and hour of both facts; stored, as each is read several times."""
    wh = _warehouse(spark, "forecast_inputs")
    ends, hours = gold.availability_hour_ends(_fact_av(spark, root)), gold.proxy_hours(_fact_px(spark, root))
    for name, df in (("availability_hour_ends", ends), ("proxy_hours", hours)):
        pipeline.write_table(df, wh.path(name))
    ends, hours = (pipeline.read_back(spark, wh.path(name), df) for name, df in (("availability_hour_ends", ends), ("proxy_hours", hours)))
    return gold.training_mart_of(hours), ends, gold.proxy_hour_ends(hours)


def demand_forecast_train(spark: SparkSession, root: str) -> DataFrame:
    preds, _ = models.train_demand_model(spark, *_forecast_inputs(spark, root), new_run_dir(spark, "demand_model"))
    return preds


def _demand_model(spark: SparkSession, mart: DataFrame, ends_av: DataFrame, ends_px: DataFrame) -> str:
    """The folder of a model trained on ``_forecast_inputs``."""
    model_dir = new_run_dir(spark, "demand_model")
    models.train_demand_model(spark, mart, ends_av, ends_px, model_dir)
    return model_dir


def demand_forecast_score(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Score the feature requests with the model saved in ``model_dir``; without one, train it first."""
    model_dir = model_dir or _demand_model(spark, *_forecast_inputs(spark, root))
    return models.score_requests(spark, read_table(spark, root, "feature_requests"), _fact_av(spark, root), _fact_px(spark, root), model_dir)


def demand_forecast_publish(spark: SparkSession, root: str, model_dir: str | None = None, issued: str | None = None) -> DataFrame:
    """Issue forecasts for the next 24 hours with a saved model, and append them to the table at ``issued``."""
    mart, fa, fp = _forecast_inputs(spark, root)
    latest = _snapshots(spark, root).agg(F.timestamp_seconds(F.max("last_updated"))).first()[0]
    return models.publish_forecasts(
        spark, read_table(spark, root, "forecasts"), fa, fp, latest, model_dir or _demand_model(spark, mart, fa, fp),
        issued or f"{new_run_dir(spark, 'forecasts')}/issued",
    )


def trip_demand_forecast_train(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Train on observed trips; ``model_dir`` also gets the test error next to that of a proxy-trained model."""
    mart, fa, fp = _forecast_inputs(spark, root)
    model_dir = model_dir or new_run_dir(spark, "trip_demand_model")
    mart = trips.trip_target_training(mart, _trips(spark, root))
    hours = models.training_hours(mart, fa, fp, ["trips_started", "target_demand_proxy"])
    preds, _ = models.fit_demand_model(hours, model_dir, "trips_started")
    by_proxy, _ = models.fit_demand_model(hours, new_run_dir(spark, "demand_model"))
    models.compare_test_errors(preds, by_proxy, f"{model_dir}/against_proxy_model")
    return preds


def station_profile_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    return models.station_profile_clusters(_training_mart(spark, root), k)


def _stream_run(spark: SparkSession, job: str) -> str:
    return new_run_dir(spark, job)


def stream_ingest_silver(spark: SparkSession, root: str) -> DataFrame:
    out = _stream_run(spark, "stream_ingest_silver")
    streams.ingest_silver(spark, table_path(root, "feed_payloads"), out)
    return spark.read.parquet(f"{out}/silver").drop("batch")


def micro_batch_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stream fetched payloads into bronze, gold and the serving table of both feature views."""
    return refresh.micro_batch_refresh(spark, table_path(root, "feed_payloads"), _snapshots(spark, root),
                                       _warehouse(spark, "micro_batch"))


def stream_dedup_payloads(spark: SparkSession, root: str) -> DataFrame:
    out = _stream_run(spark, "stream_dedup_payloads")
    streams.dedup_payloads(spark, table_path(root, "feed_payloads"), out)
    return streams.distinct_payloads(spark, out)


def stream_feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    out = _stream_run(spark, "stream_feed_freshness")
    streams.feed_freshness(spark, table_path(root, "feed_payloads"), out)
    return streams.freshness_by_hour(spark, out)


def stream_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    out = _stream_run(spark, "stream_trip_counts")
    streams.trip_counts(spark, table_path(root, "trips"), out)
    return spark.read.parquet(f"{out}/counts").drop("date_key")


def stream_feature_serving(spark: SparkSession, root: str) -> DataFrame:
    out = _stream_run(spark, "stream_feature_serving")
    streams.feature_serving(spark, table_path(root, "station_snapshots"), out)
    return read_keyed(spark, f"{out}/table").select(*features.SERVING_COLUMNS)


def stream_hourly_availability(spark: SparkSession, root: str) -> DataFrame:
    out = _stream_run(spark, "stream_hourly_availability")
    streams.hourly_availability(spark, table_path(root, "station_snapshots"), out)
    return streams.hourly_availability_result(spark, out)


def stream_station_alerts(spark: SparkSession, root: str) -> DataFrame:
    out = _stream_run(spark, "stream_station_alerts")
    streams.station_alerts(spark, table_path(root, "station_snapshots"), out)
    return streams.alerts_so_far(spark, out)
