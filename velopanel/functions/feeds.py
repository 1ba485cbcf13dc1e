"""Column expressions for feed payloads, endpoints and archive paths.

Payload bodies are parsed once into ``VariantType`` with ``try_parse_json``;
fields are then read with ``try_variant_get``, which accepts the mixed JSON
kinds the feeds send (numbers or text ids, 0/1 or true/false flags).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from velopanel.functions import calendar as cal

# Endpoint suffixes selecting status and information payloads (case-sensitive).
STATUS_SUFFIX = "station_status.json"
INFORMATION_SUFFIX = "station_information.json"


def parsed(body: Column) -> Column:
    """The body as a variant; NULL when it is not valid JSON."""
    return F.try_parse_json(body)


def field(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def json_kind(v: Column) -> Column:
    """JSON kind of a variant value: integer, number, string, boolean, array, object or null."""
    s = F.schema_of_variant(v)
    return (
        F.when(s.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit("integer"))
        .when(s.startswith("DECIMAL") | s.isin("FLOAT", "DOUBLE"), F.lit("number"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s == "VOID", F.lit("null"))
        .otherwise(F.lit("other"))
    )


def iso_text_seconds(text: Column) -> Column:
    """Epoch seconds of ISO-8601 text; text without a zone is read as UTC."""
    text = F.when(text.rlike(r"^\d{4}-\d\d-\d\d$"), F.concat(text, F.lit("T00:00:00Z"))).otherwise(text)
    zoned = F.when(text.rlike(r"(Z|[+-]\d\d(:?\d\d)?)$"), text).otherwise(F.concat(text, F.lit("+00:00")))
    return F.unix_seconds(F.try_to_timestamp(zoned))


def reported_seconds(v: Column) -> Column:
    """Payload ``last_updated`` as epoch seconds.

    An integer is taken as is, digit-only text as a number (never as a year),
    other text as ISO-8601 in UTC; absent or null gives NULL.
    """
    node = F.try_variant_get(v, "$.last_updated", "variant")
    kind = F.schema_of_variant(node)
    text = F.try_variant_get(node, "$", "string")
    return (
        F.when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | kind.startswith("DECIMAL"), F.try_variant_get(node, "$", "bigint"))
        .when((kind == "STRING") & text.rlike(r"^\s*-?\d+\s*$"), F.trim(text).cast("long"))
        .when(kind == "STRING", iso_text_seconds(F.trim(text)))
    )


def stations(v: Column) -> Column:
    """``data.stations`` as an array of variants; NULL when missing or not a list."""
    return F.try_variant_get(v, "$.data.stations", "array<variant>")


def station_count(v: Column) -> Column:
    return F.coalesce(F.size(stations(v)), F.lit(0)).cast("int")


def feed_name(endpoint: Column) -> Column:
    """Endpoint with every '/' replaced by '_' and every '.json' removed."""
    return F.replace(F.replace(endpoint, F.lit("/"), F.lit("_")), F.lit(".json"), F.lit(""))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_parts(ts: Column) -> dict[str, Column]:
    """Zero-padded UTC year, month, day, hour, minute and second of an instant."""
    sec = F.unix_seconds(ts)
    day = cal.utc_date(sec)
    day_seconds = F.pmod(sec, F.lit(86400))
    return {
        "year": F.lpad(F.year(day).cast("string"), 4, "0"),
        "month": _two(F.month(day)),
        "day": _two(F.dayofmonth(day)),
        "hour": _two(F.floor(day_seconds / 3600)),
        "minute": _two(F.floor(F.pmod(day_seconds, F.lit(3600)) / 60)),
        "second": _two(F.pmod(day_seconds, F.lit(60))),
    }


def archive_path(source: Column, endpoint: Column, fetched_at: Column) -> Column:
    """``source/feed/YYYY/MM/DD/HH/payload_YYYYMMDDTHHMMSSZ.json`` from the UTC fetch time."""
    p = utc_parts(fetched_at)
    stamp = F.concat(p["year"], p["month"], p["day"], F.lit("T"), p["hour"], p["minute"], p["second"], F.lit("Z"))
    return F.concat_ws(
        "/", source, feed_name(endpoint), p["year"], p["month"], p["day"], p["hour"],
        F.concat(F.lit("payload_"), stamp, F.lit(".json")),
    )


def endpoint_url(base_url: Column, endpoint: Column) -> Column:
    """Base URL and endpoint joined with exactly one '/'."""
    return F.concat(F.regexp_replace(base_url, r"/+$", ""), F.lit("/"), F.regexp_replace(endpoint, r"^/+", ""))
