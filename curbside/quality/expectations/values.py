"""Expectations on individual column values."""

from collections.abc import Collection, Sequence

from pyspark.sql import functions as F

from curbside.functions.columns import ColumnLike, as_column, is_true, within
from curbside.quality import generic
from curbside.quality.check import QueryCheck, RowCheck
from curbside.quality.expectations.naming import build_row_check, expectation
from curbside.quality.ordering import monotonic_values


@expectation
def expression_between(
    expression: ColumnLike, min_value=None, max_value=None, strictly: bool = False
) -> RowCheck:
    """Expect an expression to be within the bounds for every row."""
    return build_row_check(
        None, within(as_column(expression), min_value, max_value, strictly)
    )


@expectation
def expect_column_values_to_be_null(column: str) -> RowCheck:
    """Expect every value to be null."""
    return build_row_check(column, F.col(column).isNull())


@expectation
def expect_column_values_to_not_be_null(column: str) -> RowCheck:
    """Expect every value to be non-null."""
    return generic.not_null(column)


@expectation
def expect_column_values_to_be_between(
    column: str, min_value=None, max_value=None, strictly: bool = False
) -> RowCheck:
    """Expect every value to be within the bounds."""
    return generic.accepted_range(column, min_value, max_value, inclusive=not strictly)


@expectation
def expect_column_values_to_be_in_set(column: str, value_set: Collection) -> RowCheck:
    """Expect every value to be in `value_set`. Nulls fail."""
    return build_row_check(column, is_true(F.col(column).isin(*value_set)))


@expectation
def expect_column_values_to_not_be_in_set(
    column: str, value_set: Collection
) -> RowCheck:
    """Expect no value to be in `value_set`."""
    return build_row_check(column, ~F.col(column).isin(*value_set))


@expectation
def expect_column_values_to_be_unique(column: str) -> QueryCheck:
    """Expect non-null values to be unique."""
    return generic.unique(column)


@expectation
def expect_column_values_to_be_increasing(
    column: str,
    sort_column: str | None = None,
    strictly: bool = True,
    step=None,
    group_by: Sequence[str] = (),
) -> QueryCheck:
    """Expect values to increase when ordered by `sort_column`. See `monotonic_values`."""
    return monotonic_values(column, sort_column, True, strictly, step, group_by)


@expectation
def expect_column_values_to_be_decreasing(
    column: str,
    sort_column: str | None = None,
    strictly: bool = True,
    step=None,
    group_by: Sequence[str] = (),
) -> QueryCheck:
    """Expect values to decrease when ordered by `sort_column`. See `monotonic_values`."""
    return monotonic_values(column, sort_column, False, strictly, step, group_by)
