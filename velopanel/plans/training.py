"""Time-series features over the station-hour training mart.

The mart has station-hour grain, so a station contributes at most 24 rows a
day; the per-station windows below are bounded by the calendar, not by the
number of polls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velopanel.functions import calendar as cal

LAGS_HOURS = (1, 24, 168)


def _hour_number(mart: DataFrame) -> DataFrame:
    return mart.withColumn("__h", F.unix_date("date_key").cast("long") * 24 + F.col("hour_key").cast("long"))


def hourly_lag_features(mart: DataFrame, lags=LAGS_HOURS) -> DataFrame:
    """Each row's departure target 1, 24 and 168 hours earlier (NULL when that hour has no row).

    Every row is emitted at its own hour and shifted forward by each lag (an
    ``explode``, so the mart is computed once); one aggregation per (station,
    hour) then collects the current value and the lagged ones. The three lags
    cost one shuffle and no join.
    """
    base = _hour_number(mart)
    shifts = F.array(*[F.struct(F.lit(k).alias("lag"), (F.col("__h") + k).alias("h")) for k in (0, *lags)])
    u = base.select("station_id", "date_key", "hour_key", "target_demand_proxy", F.explode(shifts).alias("s"))
    here = F.col("s.lag") == 0
    agg = u.groupBy("station_id", F.col("s.h").alias("__h")).agg(
        F.max(F.when(here, 1)).alias("__present"),
        F.max(F.when(here, F.col("date_key"))).alias("date_key"),
        F.max(F.when(here, F.col("hour_key"))).alias("hour_key"),
        F.max(F.when(here, F.col("target_demand_proxy"))).alias("target_demand_proxy"),
        *[F.max(F.when(F.col("s.lag") == k, F.col("target_demand_proxy"))).alias(f"lag_{k}h") for k in lags],
    )
    return agg.filter(F.col("__present") == 1).select(
        "station_id", "date_key", "hour_key", "target_demand_proxy", *[F.col(f"lag_{k}h").cast("long") for k in lags]
    )


def rolling_station_features(mart: DataFrame, hours: int = 168) -> DataFrame:
    """Trailing means of departure and arrival targets over the previous ``hours`` hours (excluding the row)."""
    m = _hour_number(mart)
    w = Window.partitionBy("station_id").orderBy("__h").rangeBetween(-hours, -1)
    return m.select(
        "station_id", "date_key", "hour_key",
        F.count(F.lit(1)).over(w).alias("prior_hours"),
        F.avg("target_demand_proxy").over(w).alias("mean_demand_7d"),
        F.avg("target_supply_proxy").over(w).alias("mean_supply_7d"),
    )


def feed_endpoint_coverage(systems: DataFrame, payloads: DataFrame) -> DataFrame:
    """Declared endpoints against delivered payloads per system and endpoint."""
    declared = systems.select("system_id", F.explode(F.array_distinct("endpoints")).alias("endpoint")).withColumn("declared", F.lit(True))
    seen = payloads.groupBy("system_id", "endpoint").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct(F.sha2(F.col("payload"), 256)).alias("distinct_bodies"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    j = declared.join(seen, ["system_id", "endpoint"], "full")
    return j.select(
        "system_id", "endpoint", F.coalesce(F.col("declared"), F.lit(False)).alias("declared"),
        F.coalesce(F.col("fetches"), F.lit(0)).alias("fetches"),
        F.coalesce(F.col("distinct_bodies"), F.lit(0)).alias("distinct_bodies"),
        "first_fetched", "last_fetched",
    )


def feed_freshness(payloads: DataFrame) -> DataFrame:
    """Per system and UTC fetch hour: fetches, timed fetches and the fetch-to-report lag."""
    from velopanel.functions import feeds

    status = payloads.filter(F.col("endpoint").endswith(feeds.STATUS_SUFFIX))
    seconds = feeds.reported_seconds(feeds.parsed(F.col("payload")))
    lag = (F.unix_micros("fetched_at") - seconds * 1_000_000) / 1e6
    rows = status.select("system_id", cal.ts_hour_start(F.col("fetched_at")).alias("fetch_hour"), lag.alias("lag"))
    return rows.groupBy("system_id", "fetch_hour").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count("lag").alias("timed"),
        F.avg("lag").alias("mean_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )
