"""Feature views over the gold facts and the jobs that serve them.

Two views share the entity key ``station_id``:

* availability: bikes and docks (bigint) and the ratio (float) of each
  installed snapshot;
* targets: the three proxies (bigint) of each operational snapshot.

Both keep snapshot grain. Rows at the same time resolve to the one whose fact
row is last by bikes then docks, ascending with NULLs last; the views keep
those two counts as hidden tie-breakers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velopanel.operators.asof import FeatureView, point_in_time
from velopanel.operators.latest import latest_per_key

TTL_SECONDS = 30 * 86400  # both views keep features for 30 days
AVAILABILITY_VALUES = ["bikes_available", "docks_available", "bike_availability_ratio"]
TARGET_VALUES = ["demand_departures_proxy", "supply_arrivals_proxy", "net_demand_pressure_proxy"]
TIES = ["__tie_bikes", "__tie_docks"]
# Identical target rows at one time differ only in their proxies: the copy that
# comes last in snapshot order follows an identical row, so its proxies are the
# smallest. Ordering by the negated proxies makes that copy the last one.
TARGET_TIES = [*TIES, "__tie_departures", "__tie_arrivals"]
SERVING_COLUMNS = ["station_id", "event_timestamp", *AVAILABILITY_VALUES]


def availability_rows(fact_availability: DataFrame) -> DataFrame:
    """Availability view rows with their tie-breakers."""
    return fact_availability.select(
        "station_id",
        F.col("status_timestamp").alias("event_timestamp"),
        F.col("bikes_available").cast("long").alias("bikes_available"),
        F.col("docks_available").cast("long").alias("docks_available"),
        F.col("bike_availability_ratio").cast("float").alias("bike_availability_ratio"),
        F.col("bikes_available").alias(TIES[0]),
        F.col("docks_available").alias(TIES[1]),
    )


def target_rows(fact_proxy: DataFrame) -> DataFrame:
    """Target view rows with their tie-breakers."""
    return fact_proxy.select(
        "station_id",
        F.col("status_timestamp").alias("event_timestamp"),
        *[F.col(c).cast("long").alias(c) for c in TARGET_VALUES],
        F.col("bikes_available").alias(TIES[0]),
        F.col("docks_available").alias(TIES[1]),
        (-F.col("demand_departures_proxy")).alias(TARGET_TIES[2]),
        (-F.col("supply_arrivals_proxy")).alias(TARGET_TIES[3]),
    )


def station_hourly_features(fact_availability: DataFrame) -> DataFrame:
    return availability_rows(fact_availability).drop(*TIES)


def station_hourly_targets(fact_proxy: DataFrame) -> DataFrame:
    return target_rows(fact_proxy).drop(*TARGET_TIES)


def feature_point_in_time(requests: DataFrame, fact_availability: DataFrame, fact_proxy: DataFrame,
                          ttl_seconds: int = TTL_SECONDS, matched: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """For each entity row, the latest availability and target features known at its time.

    ``keep`` names further columns of ``requests`` to carry along.

    With ``matched``, columns ``availability_matched`` and ``targets_matched``
    are true where a feature row was found, even if its values are NULL.
    """
    availability, targets = availability_rows(fact_availability), target_rows(fact_proxy)
    flags = [["availability_matched"], ["targets_matched"]] if matched else [[], []]
    views = [
        FeatureView("availability", availability.withColumns({f: F.lit(True) for f in flags[0]}),
                    AVAILABILITY_VALUES + flags[0], tie_break=TIES),
        FeatureView("targets", targets.withColumns({f: F.lit(True) for f in flags[1]}),
                    TARGET_VALUES + flags[1], tie_break=TARGET_TIES),
    ]
    entities = requests.select("request_id", "station_id", "event_timestamp", *keep)
    return point_in_time(entities, views, ttl_seconds=ttl_seconds)


def materialize_latest(fact_availability: DataFrame, start=None, end=None) -> DataFrame:
    """Serving rows: latest availability features per station with time in [start, end)."""
    rows = availability_rows(fact_availability).filter(F.col("event_timestamp").isNotNull())
    if start is not None:
        rows = rows.filter(F.col("event_timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.filter(F.col("event_timestamp") < F.lit(end).cast("timestamp"))
    return latest_per_key(rows, ["station_id"], ["event_timestamp", *TIES], SERVING_COLUMNS[1:])


def latest_of_both_views(fact_availability: DataFrame, fact_proxy: DataFrame) -> DataFrame:
    """Each station's latest availability and target features, with the time of each."""
    views = []
    for rows, ties, values, time in (
        (availability_rows(fact_availability), TIES, AVAILABILITY_VALUES, "availability_time"),
        (target_rows(fact_proxy), TARGET_TIES, TARGET_VALUES, "target_time"),
    ):
        timed = rows.filter(F.col("event_timestamp").isNotNull())
        latest = latest_per_key(timed, ["station_id"], ["event_timestamp", *ties], ["event_timestamp", *values])
        views.append(latest.withColumnRenamed("event_timestamp", time))
    return views[0].join(views[1], "station_id", "full")


def later_of_both_views(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Serving rows after a refresh; at equal times the fresh features win, as a late snapshot may have changed them."""
    both = stored.select("station_id", F.struct(*stored.columns).alias("stored")).join(
        fresh.select("station_id", F.struct(*fresh.columns).alias("fresh")), "station_id", "full"
    )
    columns = ["station_id"]
    for time, values in (("availability_time", AVAILABILITY_VALUES), ("target_time", TARGET_VALUES)):
        old, new = F.col(f"stored.{time}"), F.col(f"fresh.{time}")
        newer = new.isNotNull() & (old.isNull() | (new >= old))
        columns += [F.when(newer, F.col(f"fresh.{c}")).otherwise(F.col(f"stored.{c}")).alias(c) for c in (time, *values)]
    return both.select(*columns)


def feature_lookup(requests: DataFrame, serving: DataFrame) -> DataFrame:
    """Current features for each distinct requested station; unknown ones get NULLs."""
    keys = requests.select("station_id").distinct()
    return keys.join(serving, "station_id", "left").select(*SERVING_COLUMNS)


def feature_aligned_windows(fact_availability: DataFrame, width: str = "1 hour") -> DataFrame:
    """Latest availability features per station in each window aligned to the epoch."""
    rows = availability_rows(fact_availability).filter(F.col("event_timestamp").isNotNull())
    rows = rows.withColumn("window_end", F.window("event_timestamp", width).end)
    latest = latest_per_key(rows, ["station_id", "window_end"], ["event_timestamp", *TIES], SERVING_COLUMNS[1:])
    return latest.select("station_id", "window_end", *SERVING_COLUMNS[1:])


def feature_view_freshness(availability: DataFrame, targets: DataFrame, status_fetches: DataFrame,
                           ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Newest event, rows within the TTL and lag behind the newest status fetch, for each view.

    One scalar aggregate finds the newest fetch; each view is then aggregated
    once. A view without rows, or no fetch at all, still gives a row.
    """
    fetch = F.lit(status_fetches.agg(F.max("fetched_at")).first()[0]).cast("timestamp")
    micros = lambda t: F.unix_micros(t)
    age = micros(fetch) - micros(F.col("event_timestamp"))
    views = {"station_hourly_features": availability, "station_hourly_targets": targets}
    rows = [
        view.agg(
            F.lit(name).alias("feature_view"), F.max("event_timestamp").alias("newest_event"), fetch.alias("newest_fetch"),
            F.count_if(age.between(0, ttl_seconds * 1_000_000)).alias("rows_in_ttl"),
            ((micros(fetch) - micros(F.max("event_timestamp"))) / 1e6).alias("lag_seconds"),
        )
        for name, view in views.items()
    ]
    return rows[0].unionByName(rows[1])
