"""Date and time column expressions.

All parsing is lenient in the SQL sense: text that does not match yields NULL
instead of failing the job, so a single bad record never stops a batch.  None
of these depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of the local wall-clock times sent by the weather service: the hour
# may have one or two digits ("2026-03-02 5:01").
LOCAL_TIME_FORMAT = "yyyy-MM-dd H:mm"

# Month/day/year text of the booking exports, padding optional ("1/2/1980").
_MDY_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_time(c) -> Column:
    """Parse a local wall-clock text into TIMESTAMP_NTZ; unreadable text gives NULL."""
    c = _col(c)
    fmt = F.lit(LOCAL_TIME_FORMAT)
    # try_to_timestamp only validates the text; the NTZ parse ignores time zones.
    return F.when(F.try_to_timestamp(c, fmt).isNotNull(), F.to_timestamp_ntz(c, fmt))


def day_offset(local_ts: Column, as_of: dt.date) -> Column:
    """Whole days from ``as_of`` to the date of ``local_ts``; negative in the past."""
    return F.datediff(F.to_date(local_ts), F.lit(as_of))


def daytime(local_ts: Column, first_hour: int = 6, last_hour: int = 22) -> Column:
    """True when the local hour lies between ``first_hour`` and ``last_hour`` inclusive."""
    return F.hour(local_ts).between(first_hour, last_hour)


def parse_mdy(c) -> Column:
    """Parse month/day/year text (``M/d/yyyy``, padding optional) into a DATE.

    Impossible calendar dates, other formats and NULL give NULL.
    """
    c = _col(c)
    month, day, year = (F.regexp_extract(c, _MDY_PATTERN, i).cast("int") for i in (1, 2, 3))
    return F.when(
        c.rlike(_MDY_PATTERN),
        F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date"),
    )


def years_before(as_of: dt.datetime, years: int) -> dt.datetime:
    """``as_of`` minus whole calendar years, keeping the time of day.

    29 February falls back to 28 February in a year without it.
    """
    target = as_of.year - years
    try:
        return as_of.replace(year=target)
    except ValueError:
        return as_of.replace(year=target, day=28)


def utc_epoch_seconds(ts: dt.datetime) -> int:
    """Epoch seconds of a naive or aware datetime, naive read as UTC."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp())


def utc_timestamp(ts: dt.datetime) -> Column:
    """A TIMESTAMP literal for an instant given in UTC, whatever the session zone."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    micros = int(round(ts.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def whole_years_between(start: Column, end: Column) -> Column:
    """Completed years from date ``start`` to date ``end``.

    A 29 February birthday counts as 28 February in other years.
    """
    years = F.year(end) - F.year(start)
    # Anniversary in the end year; 29 February falls back to the 28th.
    anniv = F.coalesce(
        F.try_make_timestamp_ntz(F.year(end), F.month(start), F.dayofmonth(start),
                                 F.lit(0), F.lit(0), F.lit(0)).cast("date"),
        F.try_make_timestamp_ntz(F.year(end), F.month(start), F.lit(28),
                                 F.lit(0), F.lit(0), F.lit(0)).cast("date"),
    )
    return F.when(end < anniv, years - 1).otherwise(years)


def batch_start(batch_id) -> Column:
    """Start instant of a landing batch whose id is written ``yyyyMMddHHmm`` in UTC."""
    b = _col(batch_id)
    y = (b / 100000000).cast("int")
    mo = ((b / 1000000).cast("long") % 100).cast("int")
    d = ((b / 10000).cast("long") % 100).cast("int")
    h = ((b / 100).cast("long") % 100).cast("int")
    mi = (b % 100).cast("int")
    day = F.try_make_timestamp_ntz(y, mo, d, h, mi, F.lit(0)).cast("date")
    days = F.datediff(day, F.lit(dt.date(1970, 1, 1))).cast("long")
    return F.timestamp_seconds(days * 86400 + h.cast("long") * 3600 + mi.cast("long") * 60)
