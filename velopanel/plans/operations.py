"""Operational reports over snapshots: outages, empty/full time, coverage, duplicates, loads, gaps.

Where nearly every row has a key of its own, rows are brought together by key
before they are grouped: grouping them where they are read would hold a whole
file's keys in memory and save no shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velopanel.functions import calendar as cal
from velopanel.operators.nearest import nearest_value
from velopanel.operators.sequence import CHUNK, day_chunk, neighbour_values, tasks_for, with_chunk


def _not_one(c: str):
    return F.coalesce(F.col(c) != 1, F.lit(True))


def station_outage_episodes(silver: DataFrame) -> DataFrame:
    """Maximal runs of non-operational snapshot times per station.

    All down times of one run share the same next up time, which therefore
    names the episode; no running counter over a station's history is needed.
    """
    timed = silver.filter(F.col("status_timestamp").isNotNull())
    down_row = _not_one("is_installed") | _not_one("is_renting") | _not_one("is_returning")
    states = timed.groupBy("station_id", "status_timestamp").agg(
        F.max(down_row.cast("int")).alias("down"),
        F.max(_not_one("is_installed").cast("int")).alias("uninstalled"),
    )
    with_next_up = nearest_value(
        states, "station_id", "status_timestamp",
        F.when(F.col("down") == 0, F.col("status_timestamp")), "after", "next_up",
    )
    downs = with_next_up.filter(F.col("down") == 1)
    return downs.groupBy("station_id", "next_up").agg(
        F.min("status_timestamp").alias("started_at"),
        F.count(F.lit(1)).alias("down_snapshots"),
        (F.max("uninstalled") == 1).alias("uninstalled"),
    ).select("station_id", "started_at", F.col("next_up").alias("ended_at"), "down_snapshots", "uninstalled")


def station_empty_full_time(fact_availability: DataFrame) -> DataFrame:
    """Seconds per station and UTC day spent empty, full and observed.

    A state lasts until the station's next row. Of rows at one time only the
    last lasts at all, so the others need no removing first.
    """
    counts = ["bikes_available", "docks_available"]
    rows = fact_availability.filter(F.col("status_timestamp").isNotNull()).select("station_id", "status_timestamp", *counts)
    day = day_chunk(F.col("status_timestamp"))
    starts = with_chunk(rows, day).groupBy("station_id", CHUNK).agg(F.min("status_timestamp").alias("status_timestamp"))
    seq = neighbour_values(rows, "station_id", day, ["status_timestamp", *counts], ["status_timestamp"],
                           direction="next", prefix="next_", borders=starts, tasks=tasks_for(rows))
    empty = (F.col("bikes_available") == 0) & (F.col("docks_available") > 0)
    full = (F.col("docks_available") == 0) & (F.col("bikes_available") > 0)
    spans = seq.filter(F.col("next_status_timestamp") > F.col("status_timestamp")).select(
        "station_id", F.when(empty, 1).otherwise(0).alias("empty"), F.when(full, 1).otherwise(0).alias("full"),
        F.unix_seconds("status_timestamp").alias("t0"), F.unix_seconds("next_status_timestamp").alias("t1"),
    )
    days = spans.select(
        "*", F.explode(F.sequence(F.floor(F.col("t0") / 86400), F.floor((F.col("t1") - 1) / 86400))).alias("day")
    )
    seg = days.select(
        "station_id", "empty", "full", F.date_from_unix_date(F.col("day").cast("int")).alias("date_key"),
        (F.least(F.col("t1"), (F.col("day") + 1) * 86400) - F.greatest(F.col("t0"), F.col("day") * 86400)).alias("secs"),
    ).filter(F.col("secs") > 0)
    return seg.groupBy("station_id", "date_key").agg(
        F.sum("secs").cast("long").alias("observed_seconds"),
        F.sum(F.col("secs") * F.col("empty")).cast("long").alias("empty_seconds"),
        F.sum(F.col("secs") * F.col("full")).cast("long").alias("full_seconds"),
    )


def station_daily_coverage(snapshots: DataFrame) -> DataFrame:
    """How many of its system's polls on each UTC day include the station."""
    timed = snapshots.filter(F.col("last_updated").isNotNull()).withColumn("date_key", cal.utc_date(F.col("last_updated")))
    system_polls = timed.groupBy("system_id", "date_key").agg(F.count_distinct("last_updated").alias("system_polls"))
    by_station = timed.select("station_id", "date_key", "system_id", "last_updated")
    by_station = by_station.repartition(tasks_for(snapshots), "station_id", "date_key")
    station_polls = by_station.groupBy("station_id", "date_key").agg(
        F.first("system_id").alias("system_id"), F.count_distinct("last_updated").alias("station_polls")
    )
    j = station_polls.join(system_polls, ["system_id", "date_key"], "left")
    return j.select(
        "station_id", "date_key", "system_id", "system_polls", "station_polls",
        (F.col("system_polls") - F.col("station_polls")).alias("missing_polls"),
    )


VALUE_COLUMNS = ["num_bikes_available", "num_docks_available", "is_installed", "is_renting", "is_returning"]


def duplicate_snapshot_report(snapshots: DataFrame) -> DataFrame:
    """Repeated (station_id, last_updated) keys per system and how many disagree."""
    key = ["system_id", "station_id", "last_updated"]
    timed = snapshots.filter(F.col("last_updated").isNotNull()).select(*key, *VALUE_COLUMNS).repartition(*key)
    versions = timed.groupBy(*key, *VALUE_COLUMNS).agg(F.count("*").alias("n"))
    per_key = versions.groupBy(*key).agg(F.sum("n").alias("n"), F.count("*").alias("versions"))
    return per_key.groupBy("system_id").agg(
        F.sum("n").cast("long").alias("snapshot_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count(F.when(F.col("n") > 1, 1)).alias("repeated_keys"),
        F.count(F.when(F.col("versions") > 1, 1)).alias("conflicting_keys"),
    ).withColumn("extra_rows", F.col("snapshot_rows") - F.col("distinct_keys"))


def late_load_report(snapshots: DataFrame, late_hours: float = 2) -> DataFrame:
    """Per bronze load: size, snapshot time range, late rows and rows without time."""
    late = F.col("last_updated") * 1_000_000 < F.unix_micros(F.col("loaded_at")) - F.lit(int(late_hours * 3600 * 1_000_000))
    return snapshots.groupBy("load_id").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("row_count"),
        F.timestamp_seconds(F.min("last_updated")).alias("min_snapshot"),
        F.timestamp_seconds(F.max("last_updated")).alias("max_snapshot"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.count(F.when(F.col("last_updated").isNull(), 1)).alias("null_time_rows"),
    )


def poll_gap_report(snapshots: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Intervals longer than ``max_gap_seconds`` between a system's consecutive poll times."""
    polls = snapshots.filter(F.col("last_updated").isNotNull()).select("system_id", "last_updated").distinct()
    polls = polls.withColumn("ts", F.timestamp_seconds("last_updated"))
    seq = neighbour_values(polls, "system_id", day_chunk(F.col("ts")), ["last_updated"], ["last_updated"],
                           direction="previous", prefix="prev_")
    gaps = seq.filter(F.col("last_updated") - F.col("prev_last_updated") > max_gap_seconds)
    return gaps.select(
        "system_id",
        F.timestamp_seconds("prev_last_updated").alias("gap_start"),
        F.timestamp_seconds("last_updated").alias("gap_end"),
        (F.col("last_updated") - F.col("prev_last_updated")).alias("gap_seconds"),
    )


def approx_active_stations(fact_availability: DataFrame) -> DataFrame:
    """Mergeable HLL estimate of distinct stations per UTC date and hour.

    DataSketches HLL keeps small groups as an exact list of hashes, so the
    estimate is exact for small counts and within about 0.8% (lgK 14) above.
    """
    keyed = fact_availability.filter(F.col("date_key").isNotNull() & F.col("hour_key").isNotNull())
    return keyed.groupBy("date_key", "hour_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("station_id", 14)).alias("approx_active_stations"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def approx_ratio_quantiles(fact_availability: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of the availability ratio per station."""
    rows = fact_availability.filter(F.col("bike_availability_ratio").isNotNull())
    q = rows.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("bike_availability_ratio", [0.5, 0.9], 10000).alias("q"),
    )
    return q.select("station_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def _violations(table: DataFrame, keys: list[str], grain: str, conditions: dict[str, Column],
                counted: Column | None = None) -> DataFrame:
    """One row per check of a table, from one pass over it.

    ``grain`` counts the rows beyond the first of each key, where ``counted``
    holds for the key; each condition counts the rows that meet it.
    """
    by_key = table.groupBy(*keys).agg(F.count("*").alias("rows"), *[F.count_if(c).alias(name) for name, c in conditions.items()])
    repeats = F.sum(F.when(F.lit(True) if counted is None else counted, F.col("rows") - 1))
    totals = by_key.agg(repeats.alias(grain), *[F.sum(name).alias(name) for name in conditions])
    found = [F.struct(F.lit(n).alias("check_name"), F.coalesce(n, F.lit(0)).alias("violations")) for n in (grain, *conditions)]
    return totals.select(F.inline(F.array(*found)))


def table_checks(silver: DataFrame, dim_time_df: DataFrame, dim_hour_df: DataFrame,
                 fact_av: DataFrame, fact_px: DataFrame, mart: DataFrame) -> DataFrame:
    """Violations of the documented grains and dimension keys, one row per check, also when there are none.

    Snapshots without a time break no grain. A fact row without a date or hour,
    or with one that its dimension lacks, is an orphan. The proxy fact has no
    grain of its own: repeated snapshots stay in it.
    """
    dates = F.broadcast(dim_time_df.filter("date_key is not null").select("date_key", F.lit(True).alias("known_date")))
    hours = dim_hour_df.filter("hour_key is not null").select(F.col("hour_key").cast("int"), F.lit(True).alias("known_hour"))

    def dated(fact: DataFrame) -> DataFrame:
        return fact.join(dates, "date_key", "left").join(F.broadcast(hours), "hour_key", "left")

    def orphans(prefix: str) -> dict[str, Column]:
        return {f"{prefix}_orphan_{part}": F.isnull(f"known_{part}") for part in ("date", "hour")}

    snapshot, timed = ["station_id", "status_timestamp"], F.col("status_timestamp").isNotNull()
    target = dated(fact_px).agg(*[F.count_if(c).alias(name) for name, c in orphans("target").items()])
    found = [F.struct(F.lit(n).alias("check_name"), F.col(n).alias("violations")) for n in target.columns]
    return (
        _violations(silver, snapshot, "silver_grain", {"silver_null_time": ~timed}, timed)
        .union(_violations(dated(fact_av), snapshot, "availability_grain", orphans("availability"), timed))
        .union(target.select(F.inline(F.array(*found))))
        .union(_violations(mart, ["station_id", "date_key", "hour_key"], "training_mart_grain", {}))
    )


def station_availability_profile(fact_availability: DataFrame) -> DataFrame:
    """Mean ratio and share of empty and full snapshots per station, weekday and UTC hour."""
    timed = fact_availability.filter(F.col("status_timestamp").isNotNull())
    rated = F.col("bike_availability_ratio").isNotNull()
    share = lambda test: F.avg(F.when(rated, test.cast("double")))
    return timed.groupBy("station_id", cal.day_of_week(F.col("date_key")).alias("day_of_week"), "hour_key").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg("bike_availability_ratio").alias("avg_bike_availability_ratio"),
        share((F.col("bikes_available") == 0) & (F.col("docks_available") > 0)).alias("empty_share"),
        share((F.col("docks_available") == 0) & (F.col("bikes_available") > 0)).alias("full_share"),
    )
