"""Expectations on a column's distinct values. Each violation has a `value` and its `row_count`."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.columns import as_value, is_true, named
from curbside.quality.check import ValueSetCheck
from curbside.quality.expectations.naming import expectation


@expectation
def expect_column_distinct_values_to_be_in_set(
    column: str, value_set: Collection
) -> ValueSetCheck:
    """Expect every distinct value to be in `value_set`. Nulls fail."""
    return _build_value_set_check(
        column, lambda counts: _find_unexpected_values(counts, value_set)
    )


@expectation
def expect_column_distinct_values_to_contain_set(
    column: str, value_set: Collection
) -> ValueSetCheck:
    """Expect the column to contain every value in `value_set`."""
    return _build_value_set_check(
        column, lambda counts: _find_missing_values(counts, value_set)
    )


@expectation
def expect_column_distinct_values_to_equal_set(
    column: str, value_set: Collection
) -> ValueSetCheck:
    """Expect the distinct values to match `value_set` exactly."""
    return _build_value_set_check(
        column,
        lambda counts: _find_unexpected_values(counts, value_set).union(
            _find_missing_values(counts, value_set)
        ),
    )


@expectation
def expect_column_most_common_value_to_be_in_set(
    column: str, value_set: Collection, top_n: int = 1
) -> ValueSetCheck:
    """Expect the non-null value at frequency rank `top_n` to be in `value_set`.

    Only that rank is checked. Ties are broken by value.
    """

    def find_violations(counts: DataFrame) -> DataFrame:
        ranked = counts.where("value IS NOT NULL").orderBy(F.desc("row_count"), "value")
        return _find_unexpected_values(ranked.limit(top_n).offset(top_n - 1), value_set)

    return _build_value_set_check(column, find_violations)


def _build_value_set_check(
    column: str, find_violations: Callable[[DataFrame], DataFrame]
) -> ValueSetCheck:
    return ValueSetCheck(name="", column=column, offending=find_violations)


def _find_unexpected_values(counts: DataFrame, value_set: Collection) -> DataFrame:
    return counts.where(~is_true(named("value").isin(*map(as_value, value_set))))


def _find_missing_values(counts: DataFrame, value_set: Collection) -> DataFrame:
    values = [
        as_value(value).cast(counts.schema["value"].dataType)
        for value in set(value_set)
    ]
    expected = counts.sparkSession.range(1).select(
        F.explode(F.array(*values)).alias("value"), F.expr("0L AS row_count")
    )
    return expected.join(
        counts.where(named("value").isin(*values)), "value", "left_anti"
    )
