"""Trip-based plans: quality, station balance, activity, durations and observed targets.

Trips exported twice are identical rows with the same ``trip_id``; plans that
count trips count distinct ``trip_id`` or drop copies first, with a map-side
partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velopanel.functions import calendar as cal
from velopanel.operators.sequence import day_chunk, neighbour_values


def distinct_trips(trips: DataFrame) -> DataFrame:
    return trips.dropDuplicates(["trip_id"])


def trip_data_quality(trips: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per system: rows, distinct trips, copies, open, negative-duration and unknown-start trips."""
    known = snapshots.select("station_id").distinct().withColumn("__known", F.lit(True))
    flagged = trips.join(known, "station_id", "left")
    return flagged.groupBy("system_id").agg(
        F.count(F.lit(1)).alias("trip_rows"),
        F.count_distinct("trip_id").alias("distinct_trips"),
        F.count_distinct(F.when(F.col("ended_at").isNull(), F.col("trip_id"))).alias("open_trips"),
        F.count_distinct(F.when(F.col("ended_at") < F.col("started_at"), F.col("trip_id"))).alias("negative_duration"),
        F.count_distinct(F.when(F.col("__known").isNull(), F.col("trip_id"))).alias("unknown_start"),
    ).select(
        "system_id", "trip_rows", "distinct_trips", (F.col("trip_rows") - F.col("distinct_trips")).alias("duplicate_rows"),
        "open_trips", "negative_duration", "unknown_start",
    )


def station_trip_balance(trips: DataFrame) -> DataFrame:
    """Departures minus returns per station and UTC day."""
    t = distinct_trips(trips)
    dep = t.groupBy("station_id", cal.ts_date(F.col("started_at")).alias("date_key")).agg(F.count(F.lit(1)).alias("departures"))
    ret = t.filter(F.col("ended_at").isNotNull() & F.col("end_station_id").isNotNull()).groupBy(
        F.col("end_station_id").alias("station_id"), cal.ts_date(F.col("ended_at")).alias("date_key")
    ).agg(F.count(F.lit(1)).alias("returns"))
    j = dep.join(ret, ["station_id", "date_key"], "full")
    d, r = F.coalesce(F.col("departures"), F.lit(0)), F.coalesce(F.col("returns"), F.lit(0))
    return j.select("station_id", "date_key", d.alias("departures"), r.alias("returns"), (d - r).alias("net_outflow"))


def station_activity_top_k(trips: DataFrame, k: int = 5) -> DataFrame:
    """The k stations with most trips started per system and UTC day."""
    counts = trips.groupBy("system_id", cal.ts_date(F.col("started_at")).alias("date_key"), "station_id").agg(
        F.count_distinct("trip_id").alias("trips_started")
    )
    w = Window.partitionBy("system_id", "date_key").orderBy(F.col("trips_started").desc(), F.col("station_id").asc())
    ranked = counts.withColumn("station_rank", F.row_number().over(w)).filter(F.col("station_rank") <= k)
    return ranked.select("system_id", "date_key", F.col("station_rank").cast("int"), "station_id", "trips_started")


def approx_trip_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 and exact min and max trip duration per system."""
    t = distinct_trips(trips).filter(F.col("ended_at").isNotNull() & (F.col("ended_at") >= F.col("started_at")))
    dur = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6
    q = t.withColumn("d", dur).groupBy("system_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("d").alias("min_seconds"),
        F.percentile_approx("d", [0.5, 0.9, 0.99], 10000).alias("q"), F.max("d").alias("max_seconds"),
    )
    return q.select("system_id", "n", "min_seconds", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"), "max_seconds")


def trips_started_per_hour(trips: DataFrame) -> DataFrame:
    """Distinct trips started per station and UTC hour start."""
    return trips.groupBy("station_id", cal.ts_hour_start(F.col("started_at")).alias("hour_start")).agg(
        F.count_distinct("trip_id").alias("trips_started")
    )


def trip_target_training(mart: DataFrame, trips: DataFrame) -> DataFrame:
    """The training mart with observed trips started in each station-hour (0 when none)."""
    counts = trips_started_per_hour(trips)
    keyed = mart.withColumn("hour_start", cal.hour_start_of(F.col("date_key"), F.col("hour_key")))
    j = keyed.join(counts, ["station_id", "hour_start"], "left")
    return j.select(*mart.columns, F.coalesce(F.col("trips_started"), F.lit(0)).cast("long").alias("trips_started"))


def station_systems(snapshots: DataFrame) -> DataFrame:
    """station_id -> system_id (a station belongs to one system)."""
    return snapshots.groupBy("station_id").agg(F.min("system_id").alias("system_id"))


def proxy_vs_trips_error(trip_training: DataFrame, snapshots: DataFrame) -> DataFrame:
    """How the departure proxy tracks observed trips, per system."""
    j = trip_training.join(station_systems(snapshots), "station_id", "left")
    diff = F.col("target_demand_proxy") - F.col("trips_started")
    return j.groupBy("system_id").agg(
        F.count(F.lit(1)).alias("station_hours"),
        F.sum("target_demand_proxy").cast("long").alias("proxy_total"),
        F.sum("trips_started").cast("long").alias("trips_total"),
        F.avg(F.abs(diff)).alias("mae"),
        F.avg(diff).alias("bias"),
    )


def system_daily_summary(snapshots: DataFrame, fact_px_with_system: DataFrame, trips: DataFrame) -> DataFrame:
    """Daily operating summary per system from snapshots, proxies and trips."""
    timed = snapshots.filter(F.col("last_updated").isNotNull()).withColumn("date_key", cal.utc_date(F.col("last_updated")))
    snaps = timed.groupBy("system_id", "date_key").agg(
        F.count_distinct("station_id").alias("stations"), F.count(F.lit(1)).alias("snapshots")
    )
    proxies = fact_px_with_system.filter(F.col("date_key").isNotNull()).groupBy("system_id", "date_key").agg(
        F.sum("demand_departures_proxy").cast("long").alias("proxy_departures")
    )
    tr = trips.groupBy("system_id", cal.ts_date(F.col("started_at")).alias("date_key")).agg(
        F.count_distinct("trip_id").alias("trips"),
        F.count_distinct(F.when(F.col("ended_at").isNull(), F.col("trip_id"))).alias("open_trips"),
    )
    j = snaps.join(tr, ["system_id", "date_key"], "full").join(proxies, ["system_id", "date_key"], "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
              for c in ("stations", "snapshots", "proxy_departures", "trips", "open_trips")]
    return j.select("system_id", "date_key", *counts)


def station_od_daily_flows(trips: DataFrame) -> DataFrame:
    """Trips from station to station per UTC day, with the mean duration of plausible ones.

    Exports repeat trips; copies are dropped by their id first.
    """
    once = trips.select("trip_id", "station_id", "end_station_id", "started_at", "ended_at").dropDuplicates(["trip_id"])
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6
    timed = F.when(seconds >= 0, seconds)
    return once.groupBy(
        F.col("station_id").alias("start_station_id"), "end_station_id",
        cal.utc_date(F.unix_seconds("started_at")).alias("date_key"),
    ).agg(F.count(F.lit(1)).alias("trips"), F.count(timed).alias("timed_trips"), F.avg(timed).alias("mean_duration_seconds"))


def station_rebalancing_estimate(fact_proxy: DataFrame, trips: DataFrame) -> DataFrame:
    """Bikes that were added to and removed from each station per UTC day by other means than trips.

    Trips and snapshots form one sequence per station, a trip at a snapshot's
    time before it. A snapshot's level is its bikes plus all departures and
    minus all returns up to then, so the level only changes when someone moves
    bikes. Flows add up within a station and day first and then over the days,
    so no task holds a station's whole history and no trip is matched with an
    interval. An interval belongs to the date on which it ends.
    """
    counted = fact_proxy.filter("status_timestamp is not null and bikes_available is not null")
    counted = counted.groupBy("station_id", F.col("status_timestamp").alias("time")).agg(F.max("bikes_available").alias("bikes"))
    known = distinct_trips(trips)
    flows = [
        known.select(F.col(station).alias("station_id"), F.col(time).alias("time"), F.lit(None).cast("int").alias("bikes"), F.lit(flow).alias("flow"))
        for station, time, flow in (("station_id", "started_at", 1), ("end_station_id", "ended_at", -1))
    ]
    events = flows[0].union(flows[1]).filter("station_id is not null and time is not null")
    events = events.union(counted.select("station_id", "time", "bikes", F.lit(0))).withColumn("day", day_chunk(F.col("time")))

    so_far = Window.partitionBy("station_id", "day").orderBy("time", F.col("bikes").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier_days = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("station_id", "day").agg(F.sum("flow").alias("flow"))
    days = days.select("station_id", "day", F.coalesce(F.sum("flow").over(earlier_days), F.lit(0)).alias("before"))
    levels = events.withColumn("flow", F.sum("flow").over(so_far)).filter("bikes is not null").join(days, ["station_id", "day"])
    levels = levels.select("station_id", "time", (F.col("bikes") + F.col("flow") + F.col("before")).alias("level"))

    moved = F.col("level") - F.col("prev_level")
    steps = neighbour_values(levels, "station_id", day_chunk(F.col("time")), ["time"], ["level"]).filter("prev_level is not null")
    return steps.groupBy("station_id", cal.ts_date(F.col("time")).alias("date_key")).agg(
        F.count("*").alias("intervals"),
        F.sum(F.greatest(moved, F.lit(0))).alias("bikes_added"),
        F.sum(F.greatest(-moved, F.lit(0))).alias("bikes_removed"),
    )
