"""Small helpers for naming and combining column expressions."""

import operator
from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert to a Column, parsing strings as SQL to accept both column names and expressions."""
    return F.expr(value) if isinstance(value, str) else value


def as_value(value) -> Column:
    """Convert a Python value to a literal.

    Naive datetimes become `timestamp_ntz`, so the session time zone does not affect them.
    """
    if isinstance(value, datetime) and value.tzinfo is None:
        return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")
    return F.lit(value)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or spaces."""
    return F.expr(quoted(name))


def aliased(columns: dict[str, ColumnLike]) -> list[Column]:
    """Alias each expression with its dictionary key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def is_not_false(condition: Column) -> Column:
    """Return the condition, treating null as true."""
    return F.coalesce(condition, F.lit(True))


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def within(
    value: Column, min_value=None, max_value=None, strictly: bool = False
) -> Column:
    """Check whether a value is within the bounds. At least one bound is required."""
    if min_value is None and max_value is None:
        raise ValueError("give min_value, max_value or both")
    compare = operator.lt if strictly else operator.le
    conditions = []
    if min_value is not None:
        conditions.append(compare(as_value(min_value), value))
    if max_value is not None:
        conditions.append(compare(value, as_value(max_value)))
    return all_of(conditions)
