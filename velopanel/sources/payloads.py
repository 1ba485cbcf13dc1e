"""From fetched feed payloads to bronze tables.

Status payloads become a parent table (one row per payload with its envelope)
and a child table (one row per payload and station, linked by ``payload_id``).
Flattening them gives the flat bronze rows the silver model reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velopanel.functions import feeds

BRONZE_COLUMNS = [
    "last_updated", "station_id", "num_bikes_available", "num_docks_available",
    "is_installed", "is_renting", "is_returning",
]

# Station fields typed by the loader; any other field is kept as found.
STATUS_FIELDS = {
    "station_id": "string",
    "num_bikes_available": "bigint",
    "num_docks_available": "bigint",
    "is_installed": "int",
    "is_renting": "int",
    "is_returning": "int",
    "num_bikes_disabled": "bigint",
}


def with_source_code(payloads: DataFrame, systems: DataFrame) -> DataFrame:
    """Attach each payload's ``system_code`` as ``source``.

    The systems registry holds one row per bike-share system (tens of rows,
    independent of the data volume), so it is broadcast.
    """
    codes = F.broadcast(systems.select("system_id", F.col("system_code").alias("source")))
    return payloads.join(codes, "system_id", "left")


def envelope(payloads: DataFrame) -> DataFrame:
    """Parse each body once and add its envelope fields."""
    v = feeds.parsed(F.col("payload"))
    return payloads.withColumn("_v", v).select(
        "*",
        feeds.reported_seconds(F.col("_v")).alias("last_updated"),
        feeds.field(F.col("_v"), "$.ttl", "bigint").alias("ttl"),
        feeds.station_count(F.col("_v")).alias("station_count"),
    )


def status_payloads(payloads: DataFrame) -> DataFrame:
    return payloads.filter(F.col("endpoint").endswith(feeds.STATUS_SUFFIX))


def payload_id(record_id, load_id=None):
    """Parent id: a hash of the record id (and the load), so repeated bodies stay distinct."""
    parts = [F.lit("payload"), record_id.cast("string")]
    if load_id is not None:
        parts.append(load_id.cast("string"))
    return F.sha2(F.concat_ws("|", *parts), 256)


def bronze_parent_rows(payloads: DataFrame, systems: DataFrame) -> DataFrame:
    """One row per station-status payload with its envelope fields."""
    env = envelope(with_source_code(status_payloads(payloads), systems))
    return env.select(
        "record_id", "endpoint",
        feeds.archive_path(F.col("source"), F.col("endpoint"), F.col("fetched_at")).alias("raw_path"),
        "last_updated", "ttl", "station_count",
    )


def station_rows(payloads: DataFrame) -> DataFrame:
    """Explode ``data.stations``: one row per payload and station, with ``position``.

    Returns record_id, last_updated, ttl, position and the station variant ``_st``.
    """
    env = envelope(payloads)
    return env.select(
        "record_id", "last_updated", "ttl",
        F.posexplode(feeds.stations(F.col("_v"))).alias("position", "_st"),
    ).withColumn("position", F.col("position").cast("int"))


def bronze_load_status(payloads: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per status payload and station, with the payload's time.

    ``extra`` names further station fields to keep as text columns; objects and
    lists become JSON.
    """
    rows = station_rows(status_payloads(payloads))
    st = F.col("_st")
    fields = F.try_variant_get(st, "$", "map<string,variant>")
    return rows.select(
        "record_id", "position", "last_updated", "ttl",
        *[feeds.field(st, f"$.{name}", t).alias(name) for name, t in STATUS_FIELDS.items()],
        *[variant_text(F.try_element_at(fields, F.lit(name))).alias(name) for name in extra],
    )


def variant_text(value: Column) -> Column:
    """A JSON text as it is, any other value as JSON; null for a JSON null."""
    plain = F.try_variant_get(value, "$", "string")
    return F.when(feeds.json_kind(value).isin("object", "array"), F.to_json(value)).otherwise(plain)


def flat_bronze(load_status: DataFrame) -> DataFrame:
    """The seven flat bronze columns read by silver."""
    return load_status.select(*BRONZE_COLUMNS)


def extra_station_fields(payloads: DataFrame, taken: tuple[str, ...]) -> tuple[str, ...]:
    """Names of station fields in status payloads beyond the ``taken`` columns.

    Column names ignore case, so of names that differ in case alone one is kept.
    """
    fields = F.try_variant_get(F.col("_st"), "$", "map<string,variant>")
    names = station_rows(status_payloads(payloads)).select(F.explode(F.map_keys(fields)).alias("name"))
    names = names.filter(~F.lower("name").isin([t.lower() for t in taken]) & (F.trim("name") != ""))
    return tuple(sorted(r.name for r in names.groupBy(F.lower("name")).agg(F.min("name").alias("name")).collect()))


def bronze_schema_infer(payloads: DataFrame) -> DataFrame:
    """Every station field seen in status payloads: how often, its JSON kinds, first time."""
    rows = station_rows(status_payloads(payloads))
    entries = rows.select(
        "last_updated",
        F.explode(F.try_variant_get(F.col("_st"), "$", "map<string,variant>")).alias("field", "value"),
    )
    kind = feeds.json_kind(F.col("value"))
    return entries.groupBy("field").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(kind != "null", 1)).alias("non_null"),
        F.array_sort(F.collect_set(F.when(kind != "null", kind))).alias("kinds"),
        F.min("last_updated").alias("first_seen"),
    )


def payload_profile(payloads: DataFrame) -> DataFrame:
    """Envelope description of every fetched payload."""
    v = F.col("_v")
    obj = feeds.is_object(v)
    lu = F.try_variant_get(v, "$.last_updated", "variant")
    lu_kind = F.schema_of_variant(lu)
    time_kind = (
        F.when(~obj, F.lit("other"))
        .when(lu.isNull(), F.lit("absent"))
        .when(lu_kind == "VOID", F.lit("null"))
        .when(lu_kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit("integer"))
        .when(lu_kind == "STRING", F.lit("text"))
        .otherwise(F.lit("other"))
    )
    data = F.try_variant_get(v, "$.data", "variant")
    st = feeds.stations(v)
    data_kind = (
        F.when(~obj, F.lit("other"))
        .when(data.isNull(), F.lit("absent"))
        .when(F.schema_of_variant(data) == "VOID", F.lit("null"))
        .when(F.coalesce(F.size(st), F.lit(0)) == 0, F.lit("empty"))
        .otherwise(F.lit("stations"))
    )
    seconds = F.when(time_kind.isin("integer", "text"), feeds.reported_seconds(v))
    lag = F.floor((F.unix_micros(F.col("fetched_at")) - seconds * 1_000_000) / 1_000_000)
    return payloads.withColumn("_v", feeds.parsed(F.col("payload"))).select(
        "record_id", "system_id", "endpoint",
        obj.alias("parsed"), time_kind.alias("time_kind"), data_kind.alias("data_kind"),
        F.when(obj, F.coalesce(F.size(st), F.lit(0))).otherwise(F.lit(0)).cast("int").alias("station_count"),
        F.when(obj, lag).cast("long").alias("lag_seconds"),
    )


def station_information_load(payloads: DataFrame) -> DataFrame:
    """Station metadata rows from station-information payloads."""
    info = payloads.filter(F.col("endpoint").endswith(feeds.INFORMATION_SUFFIX))
    rows = station_rows(info)
    st = F.col("_st")
    return rows.select(
        "record_id", "position", "last_updated",
        feeds.field(st, "$.station_id", "string").alias("station_id"),
        feeds.field(st, "$.name", "string").alias("name"),
        feeds.field(st, "$.address", "string").alias("address"),
        feeds.field(st, "$.lat", "double").alias("lat"),
        feeds.field(st, "$.lon", "double").alias("lon"),
        feeds.field(st, "$.capacity", "bigint").alias("capacity"),
        feeds.field(st, "$.rental_methods", "array<string>").alias("rental_methods"),
    )


def endpoint_urls(systems: DataFrame) -> DataFrame:
    """Request table: one row per system and distinct declared endpoint, with its URL."""
    ex = systems.select("system_id", "base_url", "is_active", F.explode(F.array_distinct("endpoints")).alias("endpoint"))
    return ex.select("system_id", "endpoint", feeds.endpoint_url(F.col("base_url"), F.col("endpoint")).alias("url"), "is_active")


def ingested_at(v) -> F.Column:
    """``last_updated`` as text: integer digits or the string as given; '' if absent or not an object."""
    node = F.try_variant_get(v, "$.last_updated", "variant")
    return F.when(~feeds.is_object(v) | node.isNull(), F.lit("")).otherwise(F.try_variant_get(node, "$", "string"))
