"""Forecast bookkeeping: latest issue per key and shadow scoring against trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velopanel.plans.trips import trips_started_per_hour


def forecast_latest_issue(forecasts: DataFrame) -> DataFrame:
    """Per (model, station, hour): the latest issued row (ties by largest id) and the issue count."""
    g = forecasts.groupBy("model_name", "station_id", "hour_start").agg(
        F.max_by(F.struct("forecast_id", "predicted_departures", "generated_at"), F.struct("generated_at", "forecast_id")).alias("r"),
        F.count(F.lit(1)).alias("issues"),
    )
    return g.select("model_name", "station_id", "hour_start", "r.forecast_id", "r.predicted_departures", "r.generated_at", "issues")


def score_against_trips(predictions: DataFrame, trips: DataFrame, model_col: str = "model_name") -> DataFrame:
    """MAE, RMSE and bias of departure predictions against distinct trips started per hour."""
    actual = trips_started_per_hour(trips)
    j = predictions.join(actual, ["station_id", "hour_start"], "left").withColumn(
        "actual", F.coalesce(F.col("trips_started"), F.lit(0)).cast("long")
    )
    err = F.col("predicted_departures") - F.col("actual")
    return j.groupBy(model_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
        F.sum("actual").cast("long").alias("actual_total"),
    )


def shadow_validation(forecasts: DataFrame, trips: DataFrame) -> DataFrame:
    """Score each candidate model's latest non-NULL forecasts against observed trips."""
    latest = forecast_latest_issue(forecasts).filter(F.col("predicted_departures").isNotNull())
    return score_against_trips(latest.select("model_name", "station_id", "hour_start", "predicted_departures"), trips)
