"""Calendar columns computed from epoch seconds.

All parts are derived arithmetically from epoch seconds, so they are UTC
whatever ``spark.sql.session.timeZone`` says, and stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

# Demand windows: hours 6-10 are the morning peak and 17-21 the evening peak,
# both bounds included; every other hour (NULL too) is off peak.
MORNING_PEAK = (6, 10)
EVENING_PEAK = (17, 21)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to an instant (``TimestampType``); NULL stays NULL."""
    return F.timestamp_seconds(seconds)


def utc_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_hour(seconds: Column) -> Column:
    """UTC hour 0-23 of epoch seconds, as bigint."""
    return F.pmod(F.floor(seconds / SECONDS_PER_HOUR), F.lit(24)).cast("long")


def day_of_week(date: Column) -> Column:
    """Sunday 0, Monday 1 ... Saturday 6, as bigint."""
    return (F.dayofweek(date) - 1).cast("long")


def day_name(date: Column) -> Column:
    """Full English weekday name ('Sunday', 'Monday', ...)."""
    return F.date_format(date, "EEEE")


def demand_window(hour: Column) -> Column:
    """Demand window label of an hour of day."""
    return (
        F.when(hour.between(*MORNING_PEAK), F.lit("morning_peak"))
        .when(hour.between(*EVENING_PEAK), F.lit("evening_peak"))
        .otherwise(F.lit("off_peak"))
    )


def utc_text(seconds: Column) -> Column:
    """Epoch seconds as 'YYYY-MM-DD HH:MM:SS+00' in UTC; NULL stays NULL."""
    day_seconds = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    hh = F.lpad(F.floor(day_seconds / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor(F.pmod(day_seconds, F.lit(3600)) / 60).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(day_seconds, F.lit(60)).cast("string"), 2, "0")
    return F.concat(utc_date(seconds).cast("string"), F.lit(" "), hh, F.lit(":"), mm, F.lit(":"), ss, F.lit("+00"))


def hour_start(seconds: Column) -> Column:
    """Instant of the start of the UTC hour holding epoch seconds."""
    return F.timestamp_seconds(F.floor(seconds / SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def hour_start_of(date: Column, hour: Column) -> Column:
    """Instant of UTC ``date`` at ``hour``:00, zone-free."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY + hour.cast("long") * SECONDS_PER_HOUR)


def ts_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return utc_date(F.unix_seconds(ts))


def ts_hour_start(ts: Column) -> Column:
    """Start of the UTC hour of an instant (sub-second parts dropped)."""
    return hour_start(F.floor(F.unix_micros(ts) / 1_000_000))


def local_parts(seconds: Column, zone: Column) -> tuple[Column, Column]:
    """(date, hour) of epoch seconds on the wall clock of IANA ``zone``.

    The UTC wall clock is built from the seconds as a zone-free timestamp and
    then moved to the zone, so the result does not depend on the session zone
    and follows daylight-saving rules.
    """
    day = utc_date(seconds)
    day_seconds = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    utc_wall = F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(day_seconds / 3600).cast("int"),
        F.floor(F.pmod(day_seconds, F.lit(3600)) / 60).cast("int"),
        F.pmod(day_seconds, F.lit(60)).cast("decimal(16,6)"),
    )
    local_wall = F.convert_timezone(F.lit("UTC"), zone, utc_wall)
    return F.to_date(local_wall), F.hour(local_wall)
