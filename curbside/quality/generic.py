"""Generic checks for uniqueness, referential integrity, value ranges and completeness."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.arithmetic import safe_cast, safe_divide
from curbside.functions.columns import ColumnLike, as_column, named, quoted, within
from curbside.functions.times import time_add, time_trunc, wall_clock
from curbside.quality.check import (
    ForeignKeyCheck,
    GroupCheck,
    QueryCheck,
    RowCheck,
    ValueSetCheck,
)


def not_null(column: str) -> RowCheck:
    """Check that the column contains no nulls."""
    return RowCheck(name="not_null", column=column, holds=F.isnotnull(column))


def is_positive_amount(column: str) -> RowCheck:
    """Check that every value is greater than 0. Numeric strings are cast to double."""
    is_positive = safe_cast(F.col(column), "double") > 0
    return RowCheck(name="is_positive_amount", column=column, holds=is_positive)


def accepted_range(
    column: str, min_value=None, max_value=None, inclusive: bool = True
) -> RowCheck:
    """Check that every value is within the bounds."""
    is_in_range = within(F.col(column), min_value, max_value, strictly=not inclusive)
    return RowCheck(name="accepted_range", column=column, holds=is_in_range)


def expression_is_true(expression: ColumnLike, column: str | None = None) -> RowCheck:
    """Check that an expression is true for every row.

    If `column` is given, a SQL fragment such as '> 0' is appended to the column name.
    """
    if column and isinstance(expression, str):
        expression = f"{'.'.join(map(quoted, column.split('.')))} {expression}"
    return RowCheck(
        name="expression_is_true", column=column, holds=as_column(expression)
    )


def not_empty_string(column: str, trim_whitespace: bool = True) -> RowCheck:
    """Check that no value is an empty string, trimming surrounding spaces by default."""
    text = F.trim(column) if trim_whitespace else F.col(column)
    return RowCheck(name="not_empty_string", column=column, holds=text != "")


def unique_combination_of_columns(columns: Sequence[str]) -> QueryCheck:
    """Check that `columns` form a unique composite key, treating nulls as equal.

    Each violation is a duplicate key with its row count in `n_records`.
    """

    def find_duplicates(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*columns)
            .agg(F.count("*").alias("n_records"))
            .where("n_records > 1")
        )

    return QueryCheck(
        name="unique_combination_of_columns",
        find=find_duplicates,
        failed_rows="sum(n_records)",
    )


def unique(column: str) -> QueryCheck:
    """Check that non-null values are unique."""
    base_check = unique_combination_of_columns([column])
    return QueryCheck(
        name="unique",
        column=column,
        condition=F.isnotnull(column),
        find=base_check.find,
        failed_rows=base_check.failed_rows,
    )


def relationships(column: str, parent: DataFrame, parent_key: str) -> ForeignKeyCheck:
    """Check that every non-null value exists in the `parent_key` column of `parent`."""
    return ForeignKeyCheck(
        name="relationships", column=column, parent_keys=parent.select(parent_key)
    )


def relationships_where(
    column: str,
    parent: DataFrame,
    parent_key: str,
    from_condition: ColumnLike = "true",
    to_condition: ColumnLike = "true",
) -> ForeignKeyCheck:
    """Check `relationships`, filtering child rows by `from_condition` and parents by `to_condition`."""
    check = relationships(column, parent.where(to_condition), parent_key)
    return check.where(from_condition).named("relationships_where")


def not_accepted_values(column: str, values: Collection) -> ValueSetCheck:
    """Check that the column contains none of `values`."""
    return ValueSetCheck(
        name="not_accepted_values",
        column=column,
        offending=lambda counts: counts.where(named("value").isin(*values)),
    )


def at_least_one(column: str) -> GroupCheck:
    """Check that the column has at least one non-null value. An empty table fails."""
    return GroupCheck(
        name="at_least_one",
        column=column,
        observed=F.count(column),
        accepts=lambda non_null_count: non_null_count > 0,
    )


def not_constant(column: str) -> GroupCheck:
    """Check that the non-null values are not all equal. An empty or all-null column passes."""
    value = F.col(column)
    return GroupCheck(
        name="not_constant",
        column=column,
        observed=F.min(value) != F.max(value),
        accepts=lambda has_multiple_values: has_multiple_values,
    )


def not_null_proportion(
    column: str, at_least: float, at_most: float = 1.0
) -> GroupCheck:
    """Check that the proportion of non-null values is within the bounds."""
    return GroupCheck(
        name="not_null_proportion",
        column=column,
        observed=safe_divide(F.count(column), F.count("*")),
        accepts=lambda proportion: within(proportion, at_least, at_most),
    )


def recency(
    column: str,
    unit: str,
    count: int,
    as_of: datetime,
    ignore_time_component: bool = False,
) -> GroupCheck:
    """Check that the latest timestamp is at most `count` units before `as_of`.

    An empty or all-null column passes.
    """
    latest, threshold = F.max(wall_clock(F.col(column))), time_add(unit, -count, as_of)
    if ignore_time_component:
        latest, threshold = time_trunc("day", latest), time_trunc("day", threshold)
    return GroupCheck(
        name="recency",
        column=column,
        observed=latest,
        accepts=lambda ts: ts >= threshold,
    )
