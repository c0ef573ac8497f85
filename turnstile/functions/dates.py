"""Date and time expressions. Every report takes an explicit, zone-free `as_of`."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_ts(as_of: dt.datetime) -> Column:
    """`as_of` as a zone-free timestamp literal (never shifted by the session zone)."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def today(as_of: dt.datetime) -> Column:
    return F.lit(as_of.date())


def day_start(day: dt.date) -> Column:
    return F.lit(dt.datetime(day.year, day.month, day.day).strftime("%Y-%m-%d %H:%M:%S")).cast(
        "timestamp_ntz")


def month_bounds(as_of: dt.datetime) -> tuple[dt.date, dt.date]:
    """First day of as_of's month and first day of the next month."""
    first = as_of.date().replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return first, nxt


def month_start(c: Column | str) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "MM")


def add_months_rollover(d: Column | str, months: Column | str) -> Column:
    """Same day number `months` later, surplus days carried into the next month.

    2025-01-31 plus one month is 2025-03-03 (not Spark's add_months clamp to 02-28).
    """
    d = F.col(d) if isinstance(d, str) else d
    m = F.col(months) if isinstance(months, str) else months
    return F.date_add(F.add_months(F.trunc(d, "MM"), m), F.dayofmonth(d) - 1)


_YMD = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_ymd(c: Column | str) -> Column:
    """Parse year-month-day text (four-digit year from 0001, 1-2 digit month and day) to a date.

    Anything else, including impossible days such as 1990-02-30, gives NULL.
    """
    s = F.col(c) if isinstance(c, str) else c
    return F.when(s.rlike(_YMD), F.try_to_date(s, "yyyy-M-d"))


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def wall_clock_instant(c: Column | str) -> Column:
    """A zone-free time as the instant with that wall clock in UTC, whatever the session
    time zone. Watermarks and event-time windows need instants."""
    t = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
                            F.date_part(F.lit("SECOND"), t), F.lit("UTC"))


def instant_day(c: Column | str) -> Column:
    """The UTC calendar day of an instant, independent of the session time zone."""
    t = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(_MICROS_PER_DAY)).cast("int"))


def instant_hour_ntz(c: Column | str) -> Column:
    """The UTC wall clock of an instant truncated to the hour, as a zone-free time."""
    t = F.col(c) if isinstance(c, str) else c
    day = instant_day(t)
    hour = (F.floor(F.unix_micros(t) / F.lit(_MICROS_PER_HOUR)) % 24).cast("int")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, F.lit(0), F.lit(0))


def hour_start(c: Column | str) -> Column:
    """A zone-free time truncated to the hour, staying zone-free."""
    t = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from one zone-free time to a later one, whatever the session time zone."""
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    return (end - start).cast("interval minute").cast("long")


def time_label(c: Column | str) -> Column:
    """A zone-free time as dd/MM/yyyy HH:mm, whatever the session time zone (NULL stays NULL)."""
    t = F.col(c) if isinstance(c, str) else c
    parts = (F.dayofmonth(t), F.month(t), F.year(t), F.hour(t), F.minute(t))
    return F.when(t.isNotNull(), F.format_string("%02d/%02d/%04d %02d:%02d", *parts))
