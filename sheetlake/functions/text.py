"""Text forms of typed values that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def utc_text(ts: Column) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` in UTC, plus ``.fraction`` without trailing zeros."""
    micros = F.unix_micros(ts)
    seconds = F.floor(micros / _MICROS_PER_SECOND)
    fraction = (micros - seconds * _MICROS_PER_SECOND).cast("long")
    days = F.floor(seconds / _SECONDS_PER_DAY)
    of_day = (seconds - days * _SECONDS_PER_DAY).cast("long")
    clock = F.format_string(
        "%s %02d:%02d:%02d",
        F.date_from_unix_date(days.cast("int")).cast("string"),
        (of_day / 3600).cast("int"),
        ((of_day % 3600) / 60).cast("int"),
        (of_day % 60).cast("int"),
    )
    tail = F.when(fraction != 0, F.concat(F.lit("."), F.regexp_replace(F.lpad(fraction.cast("string"), 6, "0"), "0+$", "")))
    return F.when(ts.isNotNull(), F.concat(clock, F.coalesce(tail, F.lit(""))))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (_MICROS_PER_SECOND * _SECONDS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The start of the UTC hour holding an instant."""
    hour_micros = _MICROS_PER_SECOND * 3600
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour_micros) * hour_micros)
