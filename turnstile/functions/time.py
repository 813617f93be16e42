"""Instants and venue-local wall time, independent of the session time zone.

Game starts arrive as ISO-8601 text with an offset (``2026-07-05T18:05Z``,
with or without seconds, ``+00:00`` or ``Z``).  Local time is rendered in the
venue's IANA zone with daylight saving honoured, as
``2026-07-05T14:05:00-04:00``.  The steps work on ``TIMESTAMP_NTZ`` wall
times, so the session zone never leaks into the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names in the order of dayofweek(): 1 = Sunday ... 7 = Saturday.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def parse_instant(text: Column) -> Column:
    """ISO text with an offset (``Z`` or ``±hh:mm``) -> TIMESTAMP; null when it does not parse.

    Seconds are optional: ``2026-07-05T18:05Z`` gets ``:00`` inserted, then the
    built-in string-to-timestamp cast does the parsing (several times faster
    than a pattern with optional sections).  Text without an offset is
    rejected rather than read in the session zone.
    """
    with_seconds = F.when(F.substring(text, 17, 1) == F.lit(":"), text).otherwise(
        F.concat(F.substring(text, 1, 16), F.lit(":00"), F.substring(text, 17, 64))
    )
    has_offset = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    return F.when(has_offset & (F.substring(text, 11, 1) == F.lit("T")), with_seconds.try_cast("timestamp"))


def utc_wall_time(ts: Column) -> Column:
    """TIMESTAMP -> its UTC wall clock as TIMESTAMP_NTZ (exact to the microsecond)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def _local_wall_time(ts: Column, zone: Column) -> Column:
    return F.convert_timezone(F.lit("UTC"), zone, utc_wall_time(ts))


def local_iso(ts: Column, zone: Column) -> Column:
    """Local wall time in ``zone`` as ``yyyy-MM-ddTHH:mm:ss±hh:mm``."""
    utc = utc_wall_time(ts)
    local = F.convert_timezone(F.lit("UTC"), zone, utc)
    offset = local - utc  # an interval between wall times, which no session zone can shift
    sign = F.when(local < utc, F.lit("-")).otherwise(F.lit("+"))
    hours = F.lpad(F.abs(F.extract(F.lit("HOUR"), offset)).cast("string"), 2, "0")
    minutes = F.lpad(F.abs(F.extract(F.lit("MINUTE"), offset)).cast("string"), 2, "0")
    wall = F.replace(local.cast("string"), F.lit(" "), F.lit("T"))
    return F.concat(wall, sign, hours, F.lit(":"), minutes)


def local_weekday(ts: Column, zone: Column) -> Column:
    """English name of the local weekday in ``zone``."""
    day = _local_wall_time(ts, zone).cast("date")
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.dayofweek(day))


def local_date(local_iso_text: Column) -> Column:
    """The local calendar date: the first ten characters of a local ISO text."""
    return F.try_to_date(F.substring(local_iso_text, 1, 10), "yyyy-MM-dd")
