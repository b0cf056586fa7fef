"""Time helpers built from Spark's date and interval functions.

Event times are UTC instants (`timestamp`).  Stores report in a local wall
clock given as a zone id or a fixed offset such as ``"-05:00"``; hours are
truncated in that clock and converted back, so every hour is keyed by its UTC
start and a repeated local hour under daylight saving stays two rows.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall clock of the stores: UTC-5 with no daylight saving.
DEFAULT_TZ = "-05:00"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def to_instant(value) -> _dt.datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text; naive means UTC."""
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = _dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def ts_lit(value) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    if isinstance(value, Column):
        return value
    return F.lit(to_instant(value))


def local_wall_clock(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """The local wall-clock reading (timestamp_ntz) of a UTC instant."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts.cast("timestamp_ntz"))


def utc_instant(local: Column, tz: str = DEFAULT_TZ) -> Column:
    """The UTC instant (timestamp) of a local wall-clock reading."""
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), local).cast("timestamp")


_FIXED_OFFSET = re.compile(r"^([+-])(\d{2}):(\d{2})$")


def fixed_offset_micros(tz: str) -> int | None:
    """Offset from UTC in microseconds when `tz` is a fixed '+HH:MM' offset."""
    m = _FIXED_OFFSET.match(tz)
    if not m:
        return None
    sign = -1 if m.group(1) == "-" else 1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3)) * 60) * MICROS_PER_SECOND


def local_hour(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Start of the local hour holding `ts`, as a local wall-clock value."""
    return F.date_trunc("hour", local_wall_clock(ts, tz)).cast("timestamp_ntz")


def hour_start_utc(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """UTC instant at which the local hour holding `ts` starts.

    The part of the hour that has passed on the wall clock is taken off the
    instant, so an hour that a clock change repeats stays two hours.
    """
    offset = fixed_offset_micros(tz)
    if offset is not None:
        passed = F.pmod(F.unix_micros(ts) + F.lit(offset), F.lit(MICROS_PER_HOUR))
    else:
        wall = local_wall_clock(ts, tz)
        passed = F.pmod(F.unix_micros(wall.cast("timestamp")), F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(F.unix_micros(ts) - passed)


def previous_hour(as_of, tz: str = DEFAULT_TZ) -> Column:
    """UTC start of the last complete local hour before `as_of`."""
    return hour_start_utc(ts_lit(as_of) - F.expr("INTERVAL 1 HOUR"), tz)


def report_week(as_of, tz: str = DEFAULT_TZ) -> Column:
    """Struct (start_date, end_date) of the Monday-to-Monday week to report.

    On a Sunday it is the current, unfinished week; on other days the
    previous complete one.  end_date is exclusive.
    """
    local_date = F.to_date(local_wall_clock(ts_lit(as_of), tz))
    end = F.to_date(F.date_trunc("week", F.date_add(local_date, 1)))
    return F.struct(F.date_sub(end, 7).alias("start_date"), end.alias("end_date"))


def week_start(local_ts: Column) -> Column:
    """Monday of the week holding a local wall-clock value."""
    return F.to_date(F.date_trunc("week", local_ts))


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of an instant."""
    return F.unix_micros(ts)
