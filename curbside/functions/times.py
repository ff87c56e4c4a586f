"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

Spark's `date_trunc`, `timestampdiff` and `date_format` convert these through the session time
zone, shifting values that fall in a DST gap. This module is independent of the session time zone.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.columns import ColumnLike, as_column, as_value

TimeLike = Column | str | date | datetime

DEFAULT_ZONE = "America/Los_Angeles"
SECONDS_PER_UNIT = {
    "second": 1,
    "minute": 60,
    "hour": 3600,
    "day": 86400,
    "week": 604800,
}
MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}

# Both a Monday and the first day of a year, so it aligns with period boundaries for every unit.
_PERIOD_ORIGIN = datetime(1, 1, 1)
_EPOCH = datetime(1970, 1, 1)
_EPOCH_UNITS = {
    "seconds": "second",
    "milliseconds": "millisecond",
    "microseconds": "microsecond",
}
_TIME_OF_DAY = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def wall_clock(value: TimeLike) -> Column:
    """Cast a column, date or datetime to `timestamp_ntz`. Return null for unparseable strings."""
    column = as_value(value) if isinstance(value, date) else as_column(value)
    return column.try_cast("timestamp_ntz")


def period_number(unit: str, timestamp: TimeLike) -> Column:
    """Return the sequential index of the period containing `timestamp`. Weeks start on Monday."""
    timestamp = wall_clock(timestamp)
    if unit in MONTHS_PER_UNIT:
        return F.floor(
            (F.year(timestamp) * 12 + F.month(timestamp) - 13) / MONTHS_PER_UNIT[unit]
        )
    if unit in SECONDS_PER_UNIT:
        return F.floor(
            (timestamp - as_value(_PERIOD_ORIGIN)).cast("long") / SECONDS_PER_UNIT[unit]
        )
    raise ValueError(f"unknown time unit {unit!r}")


def period_start(unit: str, period_index: ColumnLike) -> Column:
    """Return the start timestamp for a period index produced by `period_number`."""
    return time_add(unit, as_column(period_index), _PERIOD_ORIGIN)


def time_add(unit: str, count: Column | int, timestamp: TimeLike) -> Column:
    """Add `count` units to a timestamp. Adding months clamps to the last day of shorter months."""
    return F.timestamp_add(unit, F.lit(count), wall_clock(timestamp))


def time_trunc(unit: str, timestamp: TimeLike) -> Column:
    """Truncate a timestamp to the given unit."""
    return period_start(unit, period_number(unit, timestamp))


def periods_between(unit: str, start: TimeLike, end: TimeLike) -> Column:
    """Count the period boundaries crossed from start to end, so 23:00 to 01:00 is one day."""
    return period_number(unit, end) - period_number(unit, start)


def seconds_between(start: TimeLike, end: TimeLike) -> Column:
    """Return the seconds elapsed from start to end, including fractional seconds."""
    return (wall_clock(end) - wall_clock(start)).cast("decimal(20,6)").cast("double")


def round_timestamp(timestamp: TimeLike) -> Column:
    """Round a timestamp to the nearest midnight. Noon rounds up."""
    return time_trunc("day", time_add("hour", 12, timestamp))


def convert_timezone(
    timestamp: TimeLike, target_tz: str = DEFAULT_ZONE, source_tz: str = "UTC"
) -> Column:
    """Convert a timestamp from the source time zone to the target time zone."""
    return F.convert_timezone(F.lit(source_tz), F.lit(target_tz), wall_clock(timestamp))


def to_unixtimestamp(timestamp: TimeLike) -> Column:
    """Return seconds since the Unix epoch, rounded down, treating the timestamp as UTC."""
    return periods_between("second", _EPOCH, timestamp)


def from_unixtimestamp(unix_time: ColumnLike, unit: str = "seconds") -> Column:
    """Convert Unix time in seconds, milliseconds or microseconds to a UTC timestamp."""
    if unit not in _EPOCH_UNITS:
        raise ValueError(f"unit must be one of {list(_EPOCH_UNITS)}, not {unit!r}")
    return time_add(_EPOCH_UNITS[unit], as_column(unix_time), _EPOCH)


def format_time(timestamp: TimeLike, pattern: str) -> Column:
    """Format a timestamp with a Spark datetime pattern, independent of the session time zone."""
    timestamp = wall_clock(timestamp)
    options = {"timestampNTZFormat": pattern, "sep": "\x01"}
    return F.when(timestamp.isNotNull(), F.to_csv(F.struct(timestamp), options))


def parse_timestamp(text: ColumnLike) -> Column:
    """Parse a timestamp in strict yyyy-MM-dd HH:mm:ss format. Return null if it is invalid."""
    text = as_column(text)
    is_well_formed = text.rlike(rf"\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {_TIME_OF_DAY}\z")
    return F.when(is_well_formed, text.try_cast("timestamp_ntz"))


def at_time_of_day(day: ColumnLike, time_str: ColumnLike) -> Column:
    """Combine a date and an HH:mm:ss string into a timestamp. Return null for an invalid time."""
    date_str = as_column(day).cast("date").cast("string")
    return parse_timestamp(F.concat(date_str, F.lit(" "), as_column(time_str)))


def date_filter(
    column: ColumnLike, start: date | None, end: date | None = None
) -> Column:
    """Build a predicate matching timestamps from `start` to `end`, inclusive.

    If `end` is None, match the calendar day of `start`. If `start` is None, match all rows.
    """
    if start is None:
        return F.lit(True)
    if end is not None:
        return wall_clock(column).between(wall_clock(start), wall_clock(end))
    midnight = datetime.combine(start, time())
    return in_range(column, midnight, midnight + timedelta(days=1))


def in_range(column: ColumnLike, start: TimeLike, end: TimeLike) -> Column:
    """Check whether a timestamp is in [start, end), in a form that allows predicate pushdown."""
    timestamp = wall_clock(column)
    return (timestamp >= wall_clock(start)) & (timestamp < wall_clock(end))


def seasonality_key(seasonality: str, timestamp: TimeLike) -> Column:
    """Return a timestamp's seasonality bucket, such as 'Friday', '13' or 'Friday13'."""
    patterns = {"day_of_week": "EEEE", "hour_of_day": "H", "hour_of_week": "EEEEH"}
    return format_time(timestamp, patterns[seasonality])
