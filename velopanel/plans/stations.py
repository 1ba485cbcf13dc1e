"""Station metadata: versioned dimension, declared capacity checks, trip enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velopanel.operators.asof import FeatureView, point_in_time
from velopanel.operators.latest import earliest_per_key, latest_per_key
from velopanel.operators.sequence import day_chunk, neighbour_values

ATTRIBUTES = ["name", "address", "lat", "lon", "capacity"]
SCD2_COLUMNS = ["station_id", "valid_from", "valid_to", "is_current", *ATTRIBUTES]


def observations(information: DataFrame) -> DataFrame:
    """One observation per (station_id, last_updated): the one with the highest record_id."""
    timed = information.filter(F.col("last_updated").isNotNull() & F.col("station_id").isNotNull())
    obs = latest_per_key(timed, ["station_id", "last_updated"], ["record_id", "position"], ATTRIBUTES)
    return obs.withColumn("observed_at", F.timestamp_seconds("last_updated")).drop("last_updated")


def versions_from_observations(obs: DataFrame) -> DataFrame:
    """Collapse time-ordered observations into versions with validity ranges."""
    seq = neighbour_values(
        obs.withColumn("__seen", F.lit(True)), "station_id", day_chunk(F.col("observed_at")), ["observed_at"],
        [*ATTRIBUTES, "__seen"], direction="previous", prefix="prev_",
    )
    same = F.col("prev___seen").isNotNull()
    for a in ATTRIBUTES:
        same = same & F.col(a).eqNullSafe(F.col(f"prev_{a}"))
    starts = seq.filter(~same).select("station_id", F.col("observed_at").alias("valid_from"), *ATTRIBUTES)
    nxt = neighbour_values(starts, "station_id", day_chunk(F.col("valid_from")), ["valid_from"], ["valid_from"],
                           direction="next", prefix="next_")
    return nxt.select(
        "station_id", "valid_from", F.col("next_valid_from").alias("valid_to"),
        F.col("next_valid_from").isNull().alias("is_current"), *ATTRIBUTES,
    )


def station_information_scd2(information: DataFrame) -> DataFrame:
    """Versioned station dimension from station-information rows."""
    return versions_from_observations(observations(information))


def capacity_vs_declared(versions: DataFrame, fact_availability: DataFrame) -> DataFrame:
    """Declared capacity of each station's current version against capacities seen in snapshots."""
    declared = versions.filter(F.col("is_current")).select("station_id", F.col("capacity").alias("declared_capacity"))
    seen = fact_availability.filter(F.col("total_capacity").isNotNull()).select("station_id", "total_capacity")
    j = seen.join(declared, "station_id")
    return j.groupBy("station_id", "declared_capacity").agg(
        F.max("total_capacity").alias("max_observed"),
        F.count(F.lit(1)).alias("snapshots"),
        F.count(F.when(F.col("total_capacity") > F.col("declared_capacity"), 1)).alias("over_declared"),
    ).select("station_id", "declared_capacity", F.col("max_observed").cast("int"), "snapshots", "over_declared")


def trips_with_station_info(trips: DataFrame, versions: DataFrame) -> DataFrame:
    """Each distinct trip with the start station's version valid at its start time.

    The version valid at ``started_at`` is the latest one starting at or
    before it (versions tile time); trips before every version take the
    earliest one.
    """
    t = trips.dropDuplicates(["trip_id"]).select("trip_id", "station_id", F.col("started_at").alias("event_timestamp"))
    v = versions.select("station_id", F.col("valid_from").alias("event_timestamp"),
                        F.col("name").alias("station_name"), "capacity", F.col("valid_from").alias("version_from"))
    matched = point_in_time(t, [FeatureView("version", v, ["station_name", "capacity", "version_from"])], ttl_seconds=None)
    first = earliest_per_key(v, ["station_id"], ["version_from"], ["station_name", "capacity", "version_from"])
    first = first.select("station_id", *[F.col(c).alias(f"first_{c}") for c in ("station_name", "capacity", "version_from")])
    j = matched.join(first, "station_id", "left")
    hit = F.col("version_from").isNotNull()
    return j.select(
        "trip_id", "station_id", F.col("event_timestamp").alias("started_at"),
        *[F.when(hit, F.col(c)).otherwise(F.col(f"first_{c}")).alias(c) for c in ("station_name", "capacity", "version_from")],
    )
