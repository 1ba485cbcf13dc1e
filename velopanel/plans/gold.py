"""Gold: calendar dimensions, the two snapshot facts and the two hourly marts.

Dimensions hold only values observed in silver. Facts keep snapshot grain.
Marts group facts by station and/or UTC date and hour.

The marts take calendar attributes from their keys. This equals an inner join
with ``dim_time`` and ``dim_hour``: every fact date and hour comes from silver,
so it is in the dimensions, and the join only drops NULL keys. Computing the
attributes in place saves a second scan of silver and two joins;
``attach_dimensions`` performs the join for stored dimension tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velopanel.functions import calendar as cal
from velopanel.functions import keys
from velopanel.operators.sequence import CHUNK, day_chunk, neighbour_values, with_chunk

TRAINING_MART_COLUMNS = [
    "station_id", "date_key", "hour_key", "day_of_week", "day_name", "demand_window",
    "avg_bikes_available", "avg_docks_available", "target_demand_proxy", "target_supply_proxy",
    "avg_net_demand_pressure_proxy",
]

HOURLY_MART_COLUMNS = [
    "date_key", "hour_key", "day_name", "demand_window", "active_station_count", "avg_bike_availability_ratio",
]


def dim_time(silver: DataFrame) -> DataFrame:
    """One row per observed ``status_date`` (a NULL date included)."""
    d = silver.select(F.col("status_date").alias("date_key")).distinct()
    return d.select(
        "date_key",
        cal.day_of_week(F.col("date_key")).alias("day_of_week"),
        cal.day_name(F.col("date_key")).alias("day_name"),
        F.month("date_key").cast("long").alias("month"),
        F.year("date_key").cast("long").alias("year"),
    )


def dim_hour(silver: DataFrame) -> DataFrame:
    """One row per observed ``status_hour`` with its demand window."""
    h = silver.select(F.col("status_hour").alias("hour_key")).distinct()
    return h.select("hour_key", cal.demand_window(F.col("hour_key")).alias("demand_window"))


def _fact_keys(silver: DataFrame) -> list:
    seconds = F.unix_seconds(F.col("status_timestamp"))
    return [
        keys.snapshot_key(F.col("station_id"), seconds),
        F.col("station_id"),
        F.col("status_date").alias("date_key"),
        F.col("status_hour").cast("int").alias("hour_key"),
        F.col("status_timestamp"),
    ]


def fact_station_availability(silver: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Capacity and bike availability ratio of every installed snapshot.

    ``keep`` names extra silver columns carried along at the end.
    """
    installed = silver.filter(F.col("is_installed") == 1)
    cap = keys.total_capacity(F.col("bikes_available"), F.col("docks_available"))
    k = _fact_keys(installed)
    return installed.select(
        k[0].alias("availability_fact_id"), *k[1:],
        F.col("bikes_available"), F.col("docks_available"),
        cap.cast("int").alias("total_capacity"),
        keys.availability_ratio(F.col("bikes_available"), cap).alias("bike_availability_ratio"),
        *[F.col(c) for c in keep],
    )


def operational(silver: DataFrame) -> DataFrame:
    """Snapshots that are installed, renting and returning (NULL drops)."""
    return silver.filter((F.col("is_installed") == 1) & (F.col("is_renting") == 1) & (F.col("is_returning") == 1))


SNAPSHOT_ORDER = ["status_timestamp", "bikes_available", "docks_available"]


COUNTS = ["bikes_available", "docks_available"]


COUNT_BITS = 22


def place_in_day() -> Column:
    """A snapshot's time, bikes and docks as one number that grows in snapshot order within a UTC day.

    With it, the last snapshot is found by hashing. Sorting would hold or spill
    all that a task reads. Times are whole seconds; of two snapshots at one time,
    counts from two million on are taken as equal.
    """
    seconds = F.coalesce(F.pmod(F.unix_seconds("status_timestamp"), F.lit(86_400)), F.lit(0))
    half, last = 2 ** (COUNT_BITS - 1), 2**COUNT_BITS - 1  # NULLs last
    bikes, docks = (F.when(F.col(c).isNull(), last).otherwise(
        F.least(F.greatest(F.col(c).cast("long") + half, F.lit(0)), F.lit(last - 1))) for c in COUNTS)
    return (seconds * 2**COUNT_BITS + bikes) * 2**COUNT_BITS + docks


def station_day_ends(ops: DataFrame) -> DataFrame:
    """The counts of each station's last operational snapshot of each UTC day.

    Snapshots without a time form a last day of their own.
    """
    rows = with_chunk(ops, day_chunk(F.col("status_timestamp"))).select("station_id", CHUNK, *COUNTS, place_in_day().alias("place"))
    return rows.groupBy("station_id", CHUNK).agg(*[F.max_by(c, "place").alias(c) for c in COUNTS])


AVAILABILITY_VALUES = ["status_timestamp", *COUNTS, "bike_availability_ratio"]
PROXY_VALUES = ["status_timestamp", *COUNTS, "demand_departures_proxy", "supply_arrivals_proxy", "net_demand_pressure_proxy"]


def availability_hour_ends(fact_availability: DataFrame) -> DataFrame:
    """The last row of each station and UTC hour, without id and calendar columns.

    Whoever asks on a full hour what was known last needs no other rows.
    """
    rows = fact_availability.filter("date_key is not null").withColumn("place", place_in_day())
    last = [F.max_by(c, "place").alias(c) for c in AVAILABILITY_VALUES]
    return rows.groupBy("station_id", "date_key", "hour_key").agg(*last).select("station_id", *AVAILABILITY_VALUES)


def proxy_hours(fact_proxy: DataFrame) -> DataFrame:
    """What the training mart has of each station-hour, and the hour's last fact row as columns named ``last_``.

    Both come from one pass over the fact. Of equal snapshots the last one has
    proxies of 0, as it follows its equal.
    """
    still = (F.col("demand_departures_proxy") == 0) & (F.col("supply_arrivals_proxy") == 0)
    rows = fact_proxy.withColumn("place", place_in_day() * 2 + still.cast("int"))
    return training_aggregate(rows, more=[F.max_by(c, "place").alias(f"last_{c}") for c in PROXY_VALUES])


def proxy_hour_ends(hours: DataFrame) -> DataFrame:
    """The last proxy fact row of each station and UTC hour, from ``proxy_hours``."""
    return hours.select("station_id", *[F.col(f"last_{c}").alias(c) for c in PROXY_VALUES])


def with_previous_counts(rows: DataFrame, day_ends: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Add the station's previous bikes and docks in snapshot order.

    Order: time ascending, NULL times last, ties by bikes then docks, NULLs
    last. The sequence never resets across gaps. Given the stored ``day_ends``
    of all snapshots, ``rows`` may be those of some days only.
    """
    return neighbour_values(
        rows, "station_id", day_chunk(F.col("status_timestamp")), SNAPSHOT_ORDER,
        COUNTS, direction="previous", prefix="lag_", tasks=tasks,
        borders=station_day_ends(rows) if day_ends is None else day_ends,
    )


def fact_station_hourly_target_proxy(silver: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Departure and arrival proxies from consecutive operational snapshots.

    ``keep`` names extra silver columns carried along at the end.
    """
    return proxy_rows(operational(silver), keep)


def proxy_rows(ops: DataFrame, keep: Sequence[str] = (), day_ends: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Proxy fact rows of already filtered operational snapshots."""
    seq = with_previous_counts(ops, day_ends, tasks)
    prev_b = F.coalesce(F.col("lag_bikes_available"), F.col("bikes_available"))
    prev_d = F.coalesce(F.col("lag_docks_available"), F.col("docks_available"))
    dep = keys.floored_drop(prev_b, F.col("bikes_available"))
    arr = keys.floored_drop(prev_d, F.col("docks_available"))
    k = _fact_keys(seq)
    return seq.select(
        k[0].alias("target_proxy_fact_id"), *k[1:],
        F.col("bikes_available"), F.col("docks_available"),
        prev_b.cast("int").alias("prev_bikes_available"),
        prev_d.cast("int").alias("prev_docks_available"),
        dep.alias("demand_departures_proxy"),
        arr.alias("supply_arrivals_proxy"),
        (dep - arr).cast("int").alias("net_demand_pressure_proxy"),
        *[F.col(c) for c in keep],
    )


def _calendar_of_keys(date_key: str = "date_key", hour_key: str = "hour_key") -> dict:
    return {
        "day_of_week": cal.day_of_week(F.col(date_key)),
        "day_name": cal.day_name(F.col(date_key)),
        "demand_window": cal.demand_window(F.col(hour_key)),
    }


def attach_dimensions(fact: DataFrame, dim_time_df: DataFrame, dim_hour_df: DataFrame) -> DataFrame:
    """Inner-join a fact to both dimensions on ``date_key`` and ``hour_key``.

    Dimensions have one row per observed date or hour, so they stay small
    (bounded by the calendar) and are broadcast. The fact keeps its int hour key.
    """
    dt = F.broadcast(dim_time_df.select("date_key", "day_of_week", "day_name"))
    dh = F.broadcast(dim_hour_df.select(F.col("hour_key").cast("int").alias("hour_key"), "demand_window"))
    return fact.join(dt, "date_key").join(dh, "hour_key")


def hourly_demand_aggregate(fact_availability: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = list(by or [])
    keyed = fact_availability.filter(F.col("date_key").isNotNull() & F.col("hour_key").isNotNull())
    return keyed.groupBy(*by, "date_key", "hour_key").agg(
        F.count_distinct("station_id").alias("active_station_count"),
        F.avg("bike_availability_ratio").alias("avg_bike_availability_ratio"),
    )


def mart_hourly_demand_proxy(fact_availability: DataFrame) -> DataFrame:
    """Network-wide active station count and mean availability ratio per UTC date and hour."""
    agg = hourly_demand_aggregate(fact_availability)
    cal_cols = _calendar_of_keys()
    return agg.select(
        "date_key", "hour_key", cal_cols["day_name"].alias("day_name"), cal_cols["demand_window"].alias("demand_window"),
        "active_station_count", "avg_bike_availability_ratio",
    )


def training_aggregate(fact_proxy: DataFrame, by: list[str] | None = None, more: Sequence[Column] = ()) -> DataFrame:
    keyed = fact_proxy.filter(F.col("date_key").isNotNull() & F.col("hour_key").isNotNull())
    return keyed.groupBy(*(by or ["station_id", "date_key", "hour_key"])).agg(
        F.avg("bikes_available").alias("avg_bikes_available"),
        F.avg("docks_available").alias("avg_docks_available"),
        F.sum("demand_departures_proxy").cast("long").alias("target_demand_proxy"),
        F.sum("supply_arrivals_proxy").cast("long").alias("target_supply_proxy"),
        F.avg("net_demand_pressure_proxy").alias("avg_net_demand_pressure_proxy"), *more,
    )


def mart_station_hourly_target_training(fact_proxy: DataFrame) -> DataFrame:
    """Station-hour training table: mean counts and summed proxies per station, date and hour."""
    return training_mart_of(training_aggregate(fact_proxy))


def training_mart_of(hours: DataFrame) -> DataFrame:
    """The training mart from its aggregated station-hours."""
    cal_cols = _calendar_of_keys()
    return hours.select(
        "station_id", "date_key", "hour_key",
        *[cal_cols[c].alias(c) for c in ("day_of_week", "day_name", "demand_window")],
        "avg_bikes_available", "avg_docks_available", "target_demand_proxy", "target_supply_proxy",
        "avg_net_demand_pressure_proxy",
    )


def mart_hourly_demand_from_dims(fact_availability: DataFrame, dim_time_df: DataFrame, dim_hour_df: DataFrame) -> DataFrame:
    """The hourly mart built by joining stored dimensions."""
    agg = hourly_demand_aggregate(fact_availability)
    return attach_dimensions(agg, dim_time_df, dim_hour_df).select(*HOURLY_MART_COLUMNS)


def mart_training_from_dims(fact_proxy: DataFrame, dim_time_df: DataFrame, dim_hour_df: DataFrame) -> DataFrame:
    """The training mart built by joining stored dimensions."""
    agg = training_aggregate(fact_proxy)
    return attach_dimensions(agg, dim_time_df, dim_hour_df).select(*TRAINING_MART_COLUMNS)


def mart_hourly_by_system(fact_availability_with_system: DataFrame) -> DataFrame:
    """Active stations and mean ratio per system, UTC date and hour."""
    agg = hourly_demand_aggregate(fact_availability_with_system, by=["system_id"])
    return agg.select(
        "system_id", "date_key", "hour_key", cal.demand_window(F.col("hour_key")).alias("demand_window"),
        "active_station_count", "avg_bike_availability_ratio",
    )


def mart_local_time_training(fact_proxy_with_system: DataFrame, systems: DataFrame) -> DataFrame:
    """The training mart on each system's local calendar (IANA zone, daylight saving included).

    The systems registry is broadcast: it has one row per bike-share system.
    Proxies depend on instants only, so they are those of the UTC fact.
    """
    zones = F.broadcast(systems.select("system_id", "timezone"))
    rows = fact_proxy_with_system.filter(F.col("status_timestamp").isNotNull()).join(zones, "system_id")
    local_date, local_hour = cal.local_parts(F.unix_seconds(F.col("status_timestamp")), F.col("timezone"))
    rows = rows.withColumn("local_date", local_date).withColumn("local_hour", local_hour.cast("int"))
    agg = training_aggregate(rows, by=["system_id", "timezone", "station_id", "local_date", "local_hour"])
    return agg.select(
        "system_id", "timezone", "station_id", "local_date", "local_hour",
        cal.day_of_week(F.col("local_date")).alias("day_of_week"),
        cal.day_name(F.col("local_date")).alias("day_name"),
        cal.demand_window(F.col("local_hour")).alias("demand_window"),
        "avg_bikes_available", "avg_docks_available", "target_demand_proxy", "target_supply_proxy",
        "avg_net_demand_pressure_proxy",
    )
