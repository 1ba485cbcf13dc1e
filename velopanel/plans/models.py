"""Demand models on Spark ML: station-hour departure forecasts and station profiles.

Forecast features are known before the forecast hour starts, so the same
model serves training rows and live requests:

* calendar of the hour (hour of day, weekday, peak window flags);
* the station's mean of the label at that hour of day and overall: over earlier
  hours for a training row, over the training period for a forecast (these
  encodings of ``station_id`` are saved with the model);
* the latest availability and target features at or before the hour start,
  from the point-in-time join (30-day TTL).

Gradient-boosted trees with absolute loss estimate the conditional median,
which suits the many zero-departure hours. Training is seeded, so the same
input gives the same predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velopanel.functions import calendar as cal
from velopanel.plans import features
from velopanel.sources.keyed import exists

HOLDOUT_DAYS = 7
PIT_FEATURES = ["bikes_available", "docks_available", "bike_availability_ratio",
                "demand_departures_proxy", "supply_arrivals_proxy", "net_demand_pressure_proxy"]
FEATURES = ["hour_key", "day_of_week", "is_morning_peak", "is_evening_peak", "station_hour_mean", "station_mean",
            *[f"pit_{c}" for c in PIT_FEATURES], "has_features"]


def split_by_last_dates(mart: DataFrame, days: int = HOLDOUT_DAYS) -> tuple[DataFrame, DataFrame, object]:
    """(train, test, first test date): the last ``days`` observed dates are held out."""
    keyed = mart.filter(F.col("date_key").isNotNull())
    last = keyed.select("date_key").distinct().orderBy(F.col("date_key").desc()).limit(days).agg(F.min("date_key")).first()[0]
    return keyed.filter(F.col("date_key") < F.lit(last)), keyed.filter(F.col("date_key") >= F.lit(last)), last


def encodings(train: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Training-period label means per (station, hour of day) and per station."""
    by_hour = train.groupBy("station_id", "hour_key").agg(F.avg(label).alias("station_hour_mean"))
    by_station = train.groupBy("station_id").agg(F.avg(label).alias("station_mean"))
    return by_hour, by_station


def _calendar_features(df: DataFrame, hour_start: str) -> DataFrame:
    sec = F.unix_seconds(F.col(hour_start))
    hour = cal.utc_hour(sec).cast("int")
    date = cal.utc_date(sec)
    return df.select(
        "*", hour.alias("hour_key"), cal.day_of_week(date).cast("int").alias("day_of_week"),
        hour.between(6, 10).cast("int").alias("is_morning_peak"), hour.between(17, 21).cast("int").alias("is_evening_peak"),
    )


def known_features(entities: DataFrame, fact_av: DataFrame, fact_px: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Calendar and latest features of entity rows, as known at their ``event_timestamp``; ``keep`` is carried along.

    ``entities`` have ``request_id``, ``station_id``, ``event_timestamp`` and ``hour_start``.
    """
    pit = features.feature_point_in_time(entities, fact_av, fact_px, matched=True, keep=["hour_start", *keep])
    has = F.col("availability_matched").isNotNull() | F.col("targets_matched").isNotNull()
    return _calendar_features(pit, "hour_start").select(
        "request_id", "station_id", "hour_start", *keep, *FEATURES[:4],
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"pit_{c}") for c in PIT_FEATURES],
        has.cast("int").alias("has_features"),
    )


def with_means(rows: DataFrame, by_hour: DataFrame, by_station: DataFrame) -> DataFrame:
    """Add the station's saved label means, 0 where it has none."""
    rows = rows.join(by_hour, ["station_id", "hour_key"], "left").join(by_station, "station_id", "left")
    return rows.fillna(0.0, ["station_hour_mean", "station_mean"])


def training_hours(mart: DataFrame, fact_av: DataFrame, fact_px: DataFrame, labels: Sequence[str]) -> DataFrame:
    """The mart's station-hours with ``labels`` and what was known a second before each; stored for any number of models.

    Of the facts, the last rows of each station and hour are enough.
    """
    start = cal.hour_start_of(F.col("date_key"), F.col("hour_key"))
    entities = mart.dropna(subset=["station_id", "date_key", "hour_key"]).select(
        F.monotonically_increasing_id().alias("request_id"), "station_id", "date_key", start.alias("hour_start"),
        (start - F.expr("INTERVAL 1 SECOND")).alias("event_timestamp"), *labels,
    )
    return known_features(entities, fact_av, fact_px, ["date_key", *labels]).checkpoint()


def train_demand_model(spark: SparkSession, mart: DataFrame, fact_av: DataFrame, fact_px: DataFrame, model_dir: str,
                       label: str = "target_demand_proxy", seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Train and test a model on the mart's station-hours, as ``fit_demand_model`` does."""
    return fit_demand_model(training_hours(mart, fact_av, fact_px, [label]), model_dir, label, seed)


def fit_demand_model(hours: DataFrame, model_dir: str, label: str = "target_demand_proxy",
                     seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Train on all but the last 7 observed dates and forecast those; save model and encodings.

    Returns (predictions, metrics). Predictions have station_id, date_key,
    hour_key, actual and predicted (>= 0); metrics compare the test mean
    absolute error with the per-(station, hour of day) training-mean baseline.
    """
    hours = hours.withColumn("label", F.col(label).cast("double"))
    train, _, first_test = split_by_last_dates(hours)
    by_hour, by_station = (means.checkpoint() for means in encodings(train, "label"))
    by_day = Window.partitionBy("station_id", "hour_key").orderBy("date_key").rowsBetween(Window.unboundedPreceding, -1)
    by_time = Window.partitionBy("station_id").orderBy("date_key", "hour_key").rowsBetween(Window.unboundedPreceding, -1)
    earlier = {"station_hour_mean": F.avg("label").over(by_day), "station_mean": F.avg("label").over(by_time)}
    in_training = F.col("date_key") < F.lit(first_test)
    rows = with_means(hours.withColumns({f"earlier_{c}": e for c, e in earlier.items()}), by_hour, by_station).withColumns(
        {c: F.when(in_training, F.coalesce(f"earlier_{c}", F.lit(0.0))).otherwise(F.col(c)) for c in earlier}
    ).checkpoint()
    train_rows, test_rows = rows.filter(in_training), rows.filter(~in_training)

    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTRegressor(labelCol="label", featuresCol="features", lossType="absolute", maxIter=40, maxDepth=5,
                       stepSize=0.1, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(train_rows)
    model.write().overwrite().save(f"{model_dir}/model")
    by_hour.write.mode("overwrite").parquet(f"{model_dir}/station_hour_means")
    by_station.write.mode("overwrite").parquet(f"{model_dir}/station_means")

    scored = model.transform(test_rows).select(
        "station_id", "date_key", "hour_key", F.col("label").cast("long").alias("actual"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted"), F.col("station_hour_mean").alias("baseline"),
    ).checkpoint()
    metrics = scored.agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("test_mae"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("test_rows"),
    )
    metrics.write.mode("overwrite").parquet(f"{model_dir}/metrics")
    return scored.drop("baseline"), metrics


def compare_test_errors(own: DataFrame, other: DataFrame, path: str) -> DataFrame:
    """Store the mean absolute error of two sets of test predictions, both against the ``actual`` of ``own``.

    One row: ``test_mae``, ``other_mae`` and ``test_rows``, over the station-hours that both predict.
    """
    key = ["station_id", "date_key", "hour_key"]
    both = own.join(other.select(*key, F.col("predicted").alias("other")), key)
    errors = both.agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("test_mae"),
        F.avg(F.abs(F.col("other") - F.col("actual"))).alias("other_mae"),
        F.count(F.lit(1)).alias("test_rows"),
    )
    errors.write.mode("overwrite").parquet(path)
    return own.sparkSession.read.parquet(path)


def score_hours(spark: SparkSession, wanted: DataFrame, fact_av: DataFrame, fact_px: DataFrame, model_dir: str) -> DataFrame:
    """The saved model's ``prediction`` for stations and hours, from what was known at each row's ``event_timestamp``."""
    model = PipelineModel.load(f"{model_dir}/model")
    by_hour = spark.read.parquet(f"{model_dir}/station_hour_means")
    by_station = spark.read.parquet(f"{model_dir}/station_means")
    return model.transform(with_means(known_features(wanted, fact_av, fact_px), by_hour, by_station))


def score_requests(spark: SparkSession, requests: DataFrame, fact_av: DataFrame, fact_px: DataFrame, model_dir: str) -> DataFrame:
    """Departure forecast for the hour starting at each request's time truncated to the hour."""
    wanted = requests.select("request_id", "station_id", "event_timestamp",
                             cal.ts_hour_start(F.col("event_timestamp")).alias("hour_start"))
    return score_hours(spark, wanted, fact_av, fact_px, model_dir).select(
        "request_id", "station_id", "hour_start",
        F.when(F.col("has_features") == 1, F.greatest(F.col("prediction"), F.lit(0.0))).alias("predicted_departures"),
    )


FORECAST_HOURS = 24
PUBLISHED_MODEL = "proxy_v1"


def publish_forecasts(spark: SparkSession, forecasts: DataFrame, fact_av: DataFrame, fact_px: DataFrame, latest, model_dir: str,
                      issued_path: str) -> DataFrame:
    """Forecast the departures of every station for the next 24 hours and append them to the stored issues.

    The issue starts at the first UTC hour after ``latest``, the time of the
    newest snapshot, and covers the stations that had availability features
    within the TTL before it. Earlier issues are ``forecasts`` and what
    ``issued_path`` holds; they stay as they are, and an issue that is there
    already isn't made again. Returns the rows of this issue. Of the facts, the
    last rows of each station and hour are enough.
    """
    schema = forecasts.schema
    start = F.lit(latest).cast("timestamp")
    issue = spark.range(1).select((cal.ts_hour_start(start) + F.expr("INTERVAL 1 HOUR")).alias("t")).first().t
    known = forecasts
    if exists(spark, f"{issued_path}/_SUCCESS"):
        known = known.union(spark.read.schema(schema).parquet(issued_path))
        this = spark.read.schema(schema).parquet(issued_path).filter(F.col("generated_at") == F.lit(issue))
        if not this.isEmpty():
            return this
    first_id = (known.agg(F.max("forecast_id")).first()[0] or 0) + 1

    issued = F.lit(issue).cast("timestamp")
    time = F.col("status_timestamp")
    recent = fact_av.filter((time < issued) & (time >= issued - F.expr(f"INTERVAL {features.TTL_SECONDS} SECONDS")))
    numbered = F.row_number().over(Window.orderBy("station_id")) - 1  # one row a station
    stations = recent.filter("station_id is not null").select("station_id").distinct().withColumn("place", numbered)
    hours = F.explode(F.sequence(F.lit(0), F.lit(FORECAST_HOURS - 1))).alias("ahead")
    wanted = stations.select("*", hours).select(
        (F.col("place") * FORECAST_HOURS + F.col("ahead") + first_id).cast("long").alias("request_id"), "station_id",
        issued.alias("event_timestamp"), F.timestamp_seconds(F.unix_seconds(issued) + F.col("ahead") * 3600).alias("hour_start"),
    ).checkpoint()
    scored = score_hours(spark, wanted, fact_av, fact_px, model_dir)
    rows = scored.select(
        F.col("request_id").alias("forecast_id"), F.lit(PUBLISHED_MODEL).alias("model_name"), "station_id", "hour_start",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_departures"), issued.alias("generated_at"),
    )
    rows.select(*schema.names).write.mode("append").parquet(issued_path)
    return spark.read.schema(schema).parquet(issued_path).filter(F.col("generated_at") == issued)


def station_profile_clusters(mart: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Cluster stations by their mean departure target at each of the 24 UTC hours."""
    prof = mart.filter(F.col("hour_key").isNotNull()).groupBy("station_id").pivot("hour_key", list(range(24))).agg(
        F.avg("target_demand_proxy")
    ).fillna(0.0)
    cols = [str(h) for h in range(24)]
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(prof)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    out = model.transform(vec)
    return out.select("station_id", F.col("cluster").cast("int"), F.array(*[F.col(c).cast("double") for c in cols]).alias("hourly_profile"))
