"""Structured Streaming jobs over feed payloads, snapshots and trips.

Each job reads its input as a file stream, keeps its progress in a
checkpoint folder and writes to tables below an output folder, so a restart
resumes with no loss and no repeat. Jobs run with a processing-time trigger
in production (default 5 minutes); ``available_now=True`` processes what is
there and stops, for backfills and tests. The final tables do not depend on
how the input is cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velopanel.functions import calendar as cal
from velopanel.operators.latest import latest_per_key
from velopanel.plans import features, gold, silver, training
from velopanel.sources import payloads
from velopanel.sources.keyed import exists, upsert
from velopanel.streaming.sources import stream_parquet

DEFAULT_TRIGGER = "5 minutes"


def run_batches(stream, checkpoint: str, available_now: bool, trigger: str, output_mode: str = "update", batch_fn=None):
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    q = w.foreachBatch(batch_fn).start()
    if available_now:
        q.awaitTermination()
    return q


def ingest_silver(spark: SparkSession, payload_path: str, out: str, available_now: bool = True,
                  trigger: str = DEFAULT_TRIGGER, max_files: int | None = None):
    """New payloads to bronze and silver in micro-batches.

    Each batch writes its rows into a folder named after the batch id with
    overwrite, so a batch replayed after a failure replaces its own output.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        rows = payloads.bronze_load_status(df).checkpoint()
        rows.write.mode("overwrite").parquet(f"{out}/bronze/batch={batch_id}")
        s = silver.silver_station_status(rows, keep=["record_id", "position"])
        s.select("record_id", "position", *silver.SILVER_COLUMNS).write.mode("overwrite").parquet(f"{out}/silver/batch={batch_id}")

    return run_batches(stream_parquet(spark, payload_path, max_files), f"{out}/_checkpoint", available_now, trigger,
                "append", batch)


def _add_by_date(rows: DataFrame, path: str, batch_id: int) -> list:
    """Store a batch's rows below their ``date_key`` and the batch id; returns the dates, NULL included.

    A replay of the batch replaces its own files.
    """
    dates = [r.date_key for r in rows.select("date_key").distinct().collect()]
    rows.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "date_key").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("date_key", "batch_id").parquet(path)
    return dates


def _rows_of_dates(spark: SparkSession, path: str, dates: list, schema: str) -> DataFrame:
    """All stored rows of some dates; folders of other dates are not even listed."""
    folders = [f"{path}/date_key={'__HIVE_DEFAULT_PARTITION__' if d is None else d}" for d in dates]
    return spark.read.schema(f"{schema}, date_key date, batch_id long").option("basePath", path).parquet(*folders)


def _replace_dates(rows: DataFrame, path: str) -> None:
    rows.hint("rebalance", "date_key").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("date_key").parquet(path)


def dedup_payloads(spark: SparkSession, payload_path: str, out: str, available_now: bool = True,
                   trigger: str = DEFAULT_TRIGGER, max_files: int | None = None):
    """Reduce each batch to one row per identical (system, endpoint, body), known by a SHA-256 of the body.

    Copies may lie any time apart, so nothing can be forgotten; instead of a
    state that grows with every body, each batch stores its own earliest
    fetches and counts, and ``distinct_payloads`` merges them.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        copies = df.groupBy("system_id", "endpoint", F.sha2(F.col("payload"), 256).alias("body_sha256")).agg(
            F.min(F.struct("fetched_at", "record_id")).alias("first"), F.count(F.lit(1)).alias("copies_seen"))
        copies.write.mode("overwrite").parquet(f"{out}/copies/batch_id={batch_id}")

    return run_batches(stream_parquet(spark, payload_path, max_files), f"{out}/_checkpoint", available_now, trigger,
                       "append", batch)


def distinct_payloads(spark: SparkSession, out: str) -> DataFrame:
    """One row per distinct payload so far: its earliest fetch and how often it came."""
    copies = spark.read.parquet(f"{out}/copies").groupBy("system_id", "endpoint", "body_sha256").agg(
        F.min("first").alias("first"), F.sum("copies_seen").alias("copies_seen"))
    return copies.select("first.record_id", "system_id", "endpoint", "first.fetched_at", "copies_seen")


def feed_freshness(spark: SparkSession, payload_path: str, out: str, available_now: bool = True,
                   trigger: str = DEFAULT_TRIGGER, max_files: int | None = None):
    """Fetch counts and fetch-to-report lag per system and fetch hour of each batch, for ``freshness_by_hour``."""
    def batch(df: DataFrame, batch_id: int) -> None:
        training.feed_freshness(df).write.mode("overwrite").parquet(f"{out}/lags/batch_id={batch_id}")

    return run_batches(stream_parquet(spark, payload_path, max_files), f"{out}/_checkpoint", available_now, trigger,
                       "append", batch)


def freshness_by_hour(spark: SparkSession, out: str) -> DataFrame:
    """Fetches, timed fetches and lags per system and fetch hour over all batches so far."""
    return spark.read.parquet(f"{out}/lags").groupBy("system_id", "fetch_hour").agg(
        F.sum("fetches").alias("fetches"),
        F.sum("timed").alias("timed"),
        F.try_divide(F.sum(F.col("mean_lag_seconds") * F.col("timed")), F.sum("timed")).alias("mean_lag_seconds"),
        F.max("max_lag_seconds").alias("max_lag_seconds"),
    )


_TRIP = "station_id string, hour_start timestamp, trip_id long, member boolean, casual boolean"


def trip_counts(spark: SparkSession, trips_path: str, out: str, available_now: bool = True,
                trigger: str = DEFAULT_TRIGGER, max_files: int | None = None):
    """Trips started per station and UTC hour, each trip counted once however late its copy comes.

    Copies of a trip share its start, so the ids seen are kept by start date. A
    batch reads those of its own dates and counts these dates again; its cost
    follows the batch, not the history. ``{out}/counts`` holds the result.
    """
    trip = ["station_id", "hour_start", "trip_id"]
    flags = [F.max("member").alias("member"), F.max("casual").alias("casual")]

    def batch(df: DataFrame, batch_id: int) -> None:
        started = df.filter("trip_id is not null").select(
            "station_id", cal.ts_hour_start(F.col("started_at")).alias("hour_start"), "trip_id",
            F.coalesce(F.col("rider_type") == "member", F.lit(False)).alias("member"),
            F.coalesce(F.col("rider_type") == "casual", F.lit(False)).alias("casual"),
            cal.ts_date(F.col("started_at")).alias("date_key"))
        dates = _add_by_date(started.groupBy("date_key", *trip).agg(*flags), f"{out}/seen", batch_id)
        if dates:
            seen = _rows_of_dates(spark, f"{out}/seen", dates, _TRIP).groupBy("date_key", *trip).agg(*flags)
            _replace_dates(seen.groupBy("date_key", "station_id", "hour_start").agg(
                F.count("*").alias("trips_started"), F.count_if("member").alias("member_trips"),
                F.count_if("casual").alias("casual_trips")), f"{out}/counts")

    return run_batches(stream_parquet(spark, trips_path, max_files), f"{out}/_checkpoint", available_now, trigger,
                       "append", batch)


def feature_serving(spark: SparkSession, snapshots_path: str, out: str, available_now: bool = True,
                    trigger: str = DEFAULT_TRIGGER, max_files: int | None = None):
    """Keep the serving table of latest availability features current.

    A batch's latest row per station is merged with the stored one by time,
    then bikes, then docks (NULLs last), so a late row never replaces a later one.
    """
    order = ["event_timestamp", "bikes_available", "docks_available"]

    def later(old: DataFrame, new: DataFrame) -> DataFrame:
        return latest_per_key(old.unionByName(new), ["station_id"], order, features.SERVING_COLUMNS[1:])

    def batch(df: DataFrame, batch_id: int) -> None:
        fresh = features.materialize_latest(gold.fact_station_availability(silver.silver_station_status(df)))
        upsert(spark, fresh, f"{out}/table", ["station_id"], combine=later)

    return run_batches(stream_parquet(spark, snapshots_path, max_files), f"{out}/_checkpoint", available_now, trigger,
                "append", batch)


WATERMARK_DELAY_SECONDS = 6 * 3600


def _hour_end(seconds: Column) -> Column:
    return (F.floor(seconds / 3600) + 1) * 3600


def _hourly_rows(partials: DataFrame) -> DataFrame:
    """Hourly mart rows from sums per station and hour."""
    hours = partials.groupBy("date_key", "hour_key").agg(
        F.count_distinct("station_id").alias("active_station_count"),
        F.try_divide(F.sum("ratio_sum"), F.sum("ratios")).alias("avg_bike_availability_ratio"),
    )
    return hours.select("date_key", "hour_key", cal.demand_window(F.col("hour_key")).alias("demand_window"),
                        "active_station_count", "avg_bike_availability_ratio")


def _partials(spark: SparkSession, out: str, after: int | None, until: int | None = None) -> DataFrame:
    """Stored sums of the hours that end after one time and no later than another, in epoch seconds.

    Only the dates of those hours are read.
    """
    rows = spark.read.schema(_PARTIAL).parquet(f"{out}/partials")
    end = F.unix_seconds(cal.hour_start_of(F.col("date_key"), F.col("hour_key"))) + 3600
    if after is not None:
        rows = rows.filter((F.col("date_key") >= cal.utc_date(F.lit(after - 3600))) & (end > after))
    if until is not None:
        rows = rows.filter((F.col("date_key") <= cal.utc_date(F.lit(until))) & (end <= until))
    return rows


_PARTIAL = "station_id string, hour_key int, ratios long, ratio_sum double, date_key date, batch_id long"


def _watermark(spark: SparkSession, out: str, delay_seconds: int, before_batch: int | None = None) -> int | None:
    """The largest time that finished batches have seen, less the delay."""
    if not exists(spark, f"{out}/progress"):
        return None
    seen = spark.read.schema("max_seen long, batch_id long").parquet(f"{out}/progress")
    if before_batch is not None:
        seen = seen.filter(F.col("batch_id") < before_batch)
    largest = seen.agg(F.max("max_seen")).first()[0]
    return None if largest is None else largest - delay_seconds


def hourly_availability(spark: SparkSession, snapshots_path: str, out: str, available_now: bool = True,
                        trigger: str = DEFAULT_TRIGGER, max_files: int | None = None,
                        delay_seconds: int = WATERMARK_DELAY_SECONDS):
    """Streaming hourly mart that writes each hour once, when no more rows can reach it.

    The watermark is the largest ``last_updated`` seen, less ``delay_seconds``.
    Loads are applied one at a time in ``loaded_at`` order, also when a
    micro-batch carries several: a load's rows are late when their hour ends
    at or before the watermark left by earlier loads. Other installed rows add
    to sums per station and hour, stored by date. A batch whose watermark passes
    an hour's end writes that hour's row to ``hours``. All output of a batch
    lies below its own id, so a replay after a stop replaces it.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        before = _watermark(spark, out, delay_seconds, batch_id)
        loads = df.groupBy("load_id").agg(F.max("loaded_at").alias("at"), F.max("last_updated").alias("max_lu"))
        earlier = F.max("max_lu").over(Window.orderBy("at", "load_id").rowsBetween(Window.unboundedPreceding, -1))
        mark = F.greatest(earlier - delay_seconds, F.lit(before).cast("long"))
        loads = loads.select("load_id", "max_lu", mark.alias("mark")).checkpoint()
        rows = df.filter("last_updated is not null").join(loads.select("load_id", "mark"), "load_id")
        late = F.coalesce(_hour_end(F.col("last_updated")) <= F.col("mark"), F.lit(False))
        admitted = gold.fact_station_availability(silver.silver_station_status(rows.filter(~late)))
        partial = admitted.groupBy("date_key", "hour_key", "station_id").agg(
            F.count("bike_availability_ratio").alias("ratios"), F.sum("bike_availability_ratio").alias("ratio_sum")
        )
        partial.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("date_key", "batch_id").parquet(f"{out}/partials")
        seconds = F.col("last_updated")
        dropped = rows.filter(late).groupBy(
            cal.utc_date(seconds).alias("date_key"), cal.utc_hour(seconds).cast("int").alias("hour_key")
        ).agg(F.count("*").alias("dropped_rows"))
        dropped.write.mode("overwrite").parquet(f"{out}/dropped/batch_id={batch_id}")

        newest = loads.agg(F.max("max_lu").alias("max_seen"))
        largest = newest.first().max_seen
        marks = [m for m in (before, None if largest is None else largest - delay_seconds) if m is not None]
        if marks and max(marks) != before:
            closed = _hourly_rows(_partials(spark, out, before, max(marks)))
            closed.write.mode("overwrite").parquet(f"{out}/hours/batch_id={batch_id}")
        newest.write.mode("overwrite").parquet(f"{out}/progress/batch_id={batch_id}")

    return run_batches(stream_parquet(spark, snapshots_path, max_files), f"{out}/_checkpoint", available_now, trigger,
                       "append", batch)


def hourly_availability_result(spark: SparkSession, out: str, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """The hours written so far, those still open, and how many late rows each has lost."""
    hours = _hourly_rows(_partials(spark, out, _watermark(spark, out, delay_seconds)))
    if exists(spark, f"{out}/hours"):
        hours = spark.read.schema(hours.schema).parquet(f"{out}/hours").select(*hours.columns).union(hours)
    dropped = spark.read.schema("date_key date, hour_key int, dropped_rows long").parquet(f"{out}/dropped")
    dropped = dropped.groupBy("date_key", "hour_key").agg(F.sum("dropped_rows").alias("dropped_rows"))
    return hours.join(dropped, ["date_key", "hour_key"], "left").fillna(0, ["dropped_rows"])


_SNAPSHOT = "station_id string, ts timestamp, bikes long, docks long"


def _alert_state(b: Column, d: Column) -> Column:
    return (F.when((b == 0) & (d > 0), F.lit("empty")).when((d == 0) & (b > 0), F.lit("full")).otherwise(F.lit("ok")))


def station_alerts(spark: SparkSession, snapshots_path: str, out: str, available_now: bool = True,
                   trigger: str = DEFAULT_TRIGGER, max_files: int | None = None):
    """Follow when stations run out of bikes or free docks, late rows in their time place.

    Installed timed rows are stored by date. A batch reads the dates it has rows
    of, and replaces their ``changes``: the rows whose state differs from the
    one before, and the first row of each station's day with the state that
    the day ends in. ``alerts_so_far`` joins the days, so a late row costs its
    own date only.
    """
    day = Window.partitionBy("date_key", "station_id")
    in_order = day.orderBy("ts", F.col("bikes").asc_nulls_last(), F.col("docks").asc_nulls_last())

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.filter((F.col("is_installed") == 1) & F.col("last_updated").isNotNull()).select(
            "station_id", F.timestamp_seconds("last_updated").alias("ts"), F.col("num_bikes_available").cast("long").alias("bikes"),
            F.col("num_docks_available").cast("long").alias("docks"), cal.utc_date(F.col("last_updated")).alias("date_key"))
        dates = _add_by_date(rows, f"{out}/rows", batch_id)
        if dates:
            stored = _rows_of_dates(spark, f"{out}/rows", dates, _SNAPSHOT).drop("batch_id")
            stored = stored.withColumn("state", _alert_state(F.col("bikes"), F.col("docks")))
            stored = stored.withColumn("before", F.lag("state").over(in_order)).withColumn(
                "at_end", F.last("state").over(in_order.rowsBetween(0, Window.unboundedFollowing)))
            _replace_dates(stored.filter("before is null or before != state"), f"{out}/changes")

    return run_batches(stream_parquet(spark, snapshots_path, max_files), f"{out}/_checkpoint", available_now, trigger,
                       "append", batch)


def alerts_so_far(spark: SparkSession, out: str) -> DataFrame:
    """One row each time a station became empty or full, over all batches so far.

    Only the first rows of station-days are ordered over a station's whole history.
    """
    changes = spark.read.parquet(f"{out}/changes")
    over_days = F.lag("at_end").over(Window.partitionBy("station_id").orderBy("date_key"))
    opening = changes.filter("before is null").withColumn("before", over_days)
    changes = changes.filter("before is not null").unionByName(opening)
    alerts = changes.filter("state != 'ok' and not before <=> state")
    return alerts.groupBy("station_id", F.col("ts").alias("alert_time"), "state").agg(
        F.min(F.struct("bikes", "docks")).alias("first")
    ).select("station_id", "alert_time", "state", F.col("first.bikes").alias("bikes_available"),
             F.col("first.docks").alias("docks_available"))
