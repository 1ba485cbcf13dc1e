"""One scheduled run from the feeds to gold, in two phases: fetch everything, then load it.

Responses are stored below the run's id before anything reads them. Loading
starts once every request has been answered, so one failed feed leaves archive,
bronze and gold as they were. A run that is started again fetches what is still
missing, and skips the steps that it has finished.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velopanel.plans import pipeline
from velopanel.plans.pipeline import Warehouse
from velopanel.sources import archive, fetch, payloads
from velopanel.sources.keyed import exists

STATION_FEEDS = ("station_information.json", "station_status.json")


class FeedsMissing(RuntimeError):
    """Some requests stayed without an answer, so nothing was loaded."""


def station_requests(systems: DataFrame) -> DataFrame:
    """Requests for the station endpoints of all feeds that are still polled."""
    urls = fetch.active_requests(payloads.endpoint_urls(systems))
    wanted = [F.col("endpoint").endswith(name) for name in STATION_FEEDS]
    return urls.filter(wanted[0] | wanted[1])


def fetch_once(
    spark: SparkSession, requests: DataFrame, path: str, transport: fetch.Transport = fetch.http_transport, **limits
) -> DataFrame:
    """Fetch the requests that have no stored answer yet; return all answers stored at ``path``.

    Raises ``FeedsMissing`` if any request is left without one.
    """
    todo, like = requests, fetch.RESPONSE_SCHEMA
    if exists(spark, path):
        todo = fetch.missing_requests(requests, spark.read.schema(like).parquet(path))
    if not todo.isEmpty():
        fetch.fetch_feeds(todo, transport, **limits).write.mode("append").parquet(path)
    responses = spark.read.schema(like).parquet(path)
    missing = fetch.missing_requests(requests, responses).count()
    if missing:
        raise FeedsMissing(f"{missing} feed requests failed; nothing is loaded")
    return responses.filter("status = 'ok'")


def record_id(run_id: int) -> Column:
    """An id for each response, the same whenever the run is repeated."""
    return F.xxhash64(F.lit(run_id), "system_id", "endpoint")


def archive_new(spark: SparkSession, rows: DataFrame, root: str) -> None:
    """Archive the payloads that aren't in the archive's folders of those hours yet."""
    if exists(spark, root):
        hours = rows.agg(F.min("fetch_hour"), F.max("fetch_hour") + F.expr("INTERVAL 1 HOUR")).first()
        rows = rows.join(archive.read_archive(spark, root, *hours).select("record_id"), "record_id", "left_anti").select(*rows.columns)
    archive.write_archive(rows, root)


def scheduled_run(
    spark: SparkSession, requests: DataFrame, systems: DataFrame, bronze: DataFrame, wh: Warehouse, run_id: int,
    transport: fetch.Transport = fetch.http_transport, **limits,
) -> DataFrame:
    """Fetch, archive, load and rebuild; return one row per request with what became of it.

    ``requests`` has ``system_id``, ``endpoint`` and ``url``; ``bronze`` holds the
    flat rows loaded outside this warehouse. ``limits`` (timeout, attempts,
    sleep, partitions) go to the fetcher. Status rows are appended as fetched,
    also those of a poll that bronze already has.
    """
    fetched = fetch_once(spark, requests, wh.path(f"responses/run={run_id}"), transport, **limits)
    answers = fetched.select(record_id(run_id).alias("record_id"), "system_id", "endpoint", "url", "fetched_at", "payload")
    rows = archive.archive_rows(payloads.with_source_code(answers, systems))
    archive_new(spark, rows, wh.path("raw_archive"))

    loaded = pipeline.load_bronze(spark, answers, wh, run_id)
    pipeline.gold_rebuild(spark, bronze.select(*payloads.BRONZE_COLUMNS).unionByName(pipeline.publish_bronze_view(spark, wh)), wh)

    counts = loaded.groupBy("record_id").agg(F.count("*").alias("loaded_rows"))
    lineage = pipeline.lineage_records(rows).select("record_id", "raw_path", "ingested_at")
    done = answers.select("record_id", "system_id", "endpoint", "url").join(lineage, "record_id").join(counts, "record_id", "left")
    return done.select("system_id", "endpoint", "url", "raw_path", "ingested_at", F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"))
