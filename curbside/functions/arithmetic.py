"""Null-safe arithmetic that never raises on missing values, zero divisors or malformed strings."""

import operator
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.columns import ColumnLike, as_column

MONEY = "decimal(38,4)"
_PLAIN_DECIMAL = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def or_zero(value: ColumnLike) -> Column:
    """Replace null with 0."""
    return F.coalesce(as_column(value), F.lit(0))


def safe_add(*fields: ColumnLike) -> Column:
    """Sum the fields, treating null as 0."""
    return reduce(operator.add, map(or_zero, fields))


def safe_subtract(*fields: ColumnLike) -> Column:
    """Subtract the remaining fields from the first, treating null as 0."""
    return reduce(operator.sub, map(or_zero, fields))


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide as doubles to avoid scale loss on wide decimals. Return null for a zero divisor."""
    return F.try_divide(as_column(numerator).cast("double"), as_column(denominator))


def safe_cast(value: ColumnLike, data_type: str) -> Column:
    """Cast to `data_type`, returning null if the conversion fails."""
    return as_column(value).try_cast(data_type)


def parse_money(text: ColumnLike) -> Column:
    """Parse a plain decimal such as ' -1.25 '. Return null for other formats, such as '1,20'."""
    text = as_column(text)
    return F.when(text.rlike(_PLAIN_DECIMAL), safe_cast(text, MONEY))


def percent(value: ColumnLike, total: ColumnLike) -> Column:
    """Return 100 * value / total rounded to three decimals (HALF_UP), or null if total is 0.

    Spark rounds wide decimal division to six decimal places, so rounding again can change the
    last digit. Subtracting the remainder first makes the division exact.
    """
    scaled = F.try_multiply(as_column(value).cast(MONEY), F.lit(1_000_000))
    total = as_column(total).cast(MONEY)
    millionths = F.try_divide(scaled - F.try_mod(scaled, total), total)
    return F.round(millionths / 10_000, 3).cast("decimal(38,3)")


def not_percent(value: ColumnLike, total: ColumnLike) -> Column:
    """Return the complementary percentage, 100 * (total - value) / total."""
    return percent(as_column(total) - as_column(value), total)


def exceeds_share(value: Column, base: Column, share: float) -> Column:
    """Check whether value > share * base, using integer factors to stay exact on decimals."""
    ratio = Fraction(str(share)).limit_denominator(10**18)
    return value * _decimal_literal(ratio.denominator) > base * _decimal_literal(
        ratio.numerator
    )


def _decimal_literal(number: int) -> Column:
    return F.expr(f"{number}BD")


def arithmetic_min(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the minimum of two values. Unlike `least`, return null if either is null."""
    left, right = as_column(left), as_column(right)
    return F.when(left <= right, left).when(left > right, right)


def arithmetic_max(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the maximum of two values. Unlike `greatest`, return null if either is null."""
    left, right = as_column(left), as_column(right)
    return F.when(left >= right, left).when(left < right, right)


def width_bucket(
    value: ColumnLike, min_value: float, max_value: float, num_buckets: int
) -> Column:
    """Return the 1-based equal-width bucket number, with inclusive lower bounds.

    Values below `min_value` map to 0, and values at or above `max_value` to `num_buckets + 1`.
    """
    return F.width_bucket(
        as_column(value), F.lit(min_value), F.lit(max_value), num_buckets
    ).cast("int")


def log_natural(value: ColumnLike) -> Column:
    """Return the natural logarithm, or null if the value is not positive."""
    return F.ln(as_column(value))
