"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placelens.functions.text import col_of

_SECONDS_PER_DAY = 86400


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / (_SECONDS_PER_DAY * 1_000_000)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_datetime_text(s: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` read as a UTC instant; NULL otherwise."""
    m = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?$"
    ok = s.rlike(m)
    day = F.try_to_date(F.regexp_extract(s, m, 1), "yyyy-MM-dd")
    has_clock = F.regexp_extract(s, m, 2) != ""
    h = F.regexp_extract(s, m, 2).try_cast("int")
    mi = F.regexp_extract(s, m, 3).try_cast("int")
    sec = F.regexp_extract(s, m, 4).try_cast("int")
    clock_ok = h.between(0, 23) & mi.between(0, 59) & sec.between(0, 59)
    clock = F.when(has_clock, F.when(clock_ok, h * 3600 + mi * 60 + sec)).otherwise(F.lit(0))
    seconds = F.unix_date(day).cast("long") * _SECONDS_PER_DAY + clock
    return F.when(ok, F.timestamp_seconds(seconds))


def parse_document_time(value: Column | str) -> Column:
    """Search-index dates: ``yyyy-MM-dd HH:mm:ss`` (UTC), ``yyyy-MM-dd`` (UTC
    midnight), or all digits as epoch milliseconds; anything else NULL."""
    s = col_of(value)
    millis = F.when(s.rlike(r"^[0-9]{1,15}$"), F.timestamp_millis(s.try_cast("long")))
    return F.coalesce(utc_datetime_text(s), millis)


#: Seconds from 1970 that a timestamp can hold, either way.
_MOST_SECONDS = 9_223_372_036_854


def seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a timestamp; NULL where a timestamp can't hold them."""
    return F.when(seconds.between(-_MOST_SECONDS, _MOST_SECONDS), F.timestamp_seconds(seconds))
