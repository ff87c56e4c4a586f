"""Date parts and week, month, quarter and year boundaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.columns import ColumnLike, as_column
from curbside.functions.times import MONTHS_PER_UNIT


def date_of(value: ColumnLike) -> Column:
    """Cast a date or timestamp to a date."""
    return as_column(value).cast("date")


def date_part(part: str, day: ColumnLike) -> Column:
    """Extract a field such as 'year', 'quarter', 'month' or 'hour'."""
    return F.date_part(F.lit(part), as_column(day))


def day_of_month(day: ColumnLike) -> Column:
    """Return the 1-based day of the month."""
    return F.dayofmonth(as_column(day))


def day_of_year(day: ColumnLike) -> Column:
    """Return the 1-based day of the year."""
    return F.dayofyear(as_column(day))


def day_of_week(day: ColumnLike, isoweek: bool = True) -> Column:
    """Return the day of the week, where 1 is Monday if `isoweek` is true and Sunday otherwise."""
    return F.weekday(as_column(day)) + 1 if isoweek else F.dayofweek(as_column(day))


def day_name(day: ColumnLike, short: bool = True) -> Column:
    """Return the English weekday name."""
    return F.date_format(date_of(day), "EEE" if short else "EEEE")


def month_name(day: ColumnLike, short: bool = True) -> Column:
    """Return the English month name."""
    return F.date_format(date_of(day), "MMM" if short else "MMMM")


def week_start(day: ColumnLike) -> Column:
    """Return the Sunday on or before `day`."""
    return F.date_sub(week_end(day), 6)


def week_end(day: ColumnLike) -> Column:
    """Return the Saturday on or after `day`."""
    return F.next_day(F.date_sub(as_column(day), 1), "Sat")


def iso_week_start(day: ColumnLike) -> Column:
    """Return the Monday on or before `day`."""
    return F.trunc(as_column(day), "week")


def iso_week_end(day: ColumnLike) -> Column:
    """Return the Sunday on or after `day`."""
    return F.date_add(iso_week_start(day), 6)


def week_of_year(day: ColumnLike) -> Column:
    """Return the ISO week number."""
    return F.weekofyear(as_column(day))


def iso_year_week(day: ColumnLike) -> Column:
    """Return the ISO week-numbering year and week, such as '2020-W48'."""
    week = F.lpad(week_of_year(day).cast("string"), 2, "0")
    return F.concat(date_part("yearofweek", day).cast("string"), F.lit("-W"), week)


def first_day_of(unit: str, day: ColumnLike) -> Column:
    """Return the first day of the month, quarter or year."""
    return F.trunc(as_column(day), unit)


def last_day_of(unit: str, day: ColumnLike) -> Column:
    """Return the last day of the month, quarter or year."""
    return F.date_sub(F.add_months(first_day_of(unit, day), MONTHS_PER_UNIT[unit]), 1)
