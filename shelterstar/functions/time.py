"""Date and time expressions.

Outcome times are local wall-clock values without a zone, kept as ``timestamp_ntz``; nothing
here depends on the session time zone.  ``sqltext`` parses them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month and weekday names, for labels built without any time-zone conversion.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December")
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def date_key(ts: Column) -> Column:
    """Eight-character day key, yyyyMMdd, of a date or wall-clock timestamp.

    Built from the calendar parts: ``date_format`` would pass a wall-clock value through the
    session time zone, which shifts times that do not exist there (daylight-saving gaps).
    """
    return F.format_string("%04d%02d%02d", F.year(ts), F.month(ts), F.dayofmonth(ts))


def time_of_day(ts: Column) -> Column:
    """Time part as HH:mm:ss text, built from the clock parts."""
    return F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts))


def month_name_padded(ts: Column) -> Column:
    """Full English month name padded on the right with blanks to nine characters."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.rpad(F.element_at(names, F.month(ts)), 9, " ")


def weekday_name(ts: Column) -> Column:
    """Full English name of the day of the week."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.dayofweek(ts))


def local_date(instant: Column, zone: str) -> Column:
    """Calendar date of an instant (a zoned timestamp) in zone, with its daylight-saving rules.

    The wall time in UTC is counted from 1970, then converted to the zone.  A cast would go
    through the session zone, where an hour repeats when daylight saving ends.
    """
    seconds = (F.unix_micros(instant) / F.lit(1_000_000)).cast("decimal(18,6)")
    wall = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(secs=seconds)
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), wall))
