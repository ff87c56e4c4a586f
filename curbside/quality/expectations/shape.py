"""Schema expectations on column names, order, count and data types.

They run on the column metadata returned by `with_column_positions`, so `.per("full_table_name")`
checks every table in a warehouse in one aggregation. Names are compared in uppercase and types
in lowercase.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.columns import is_true, named, within
from curbside.quality.check import GroupCheck
from curbside.quality.expectations.naming import build_group_check, expectation

_KEY = ["full_table_name", "column_name"]


def with_column_positions(
    columns: DataFrame, other: DataFrame | None = None
) -> DataFrame:
    """Add each column's 1-based `position` in its table, plus `other_position` if `other` is given.

    Both inputs have one row per table and column, so each window partition is bounded by a
    table's column count.
    """
    table_window = Window.partitionBy("full_table_name").orderBy(
        "ordinal_position", "column_name"
    )
    position = F.row_number().over(table_window)
    metadata = columns.select(*_KEY, "data_type", position.alias("position"))
    if other is None:
        return metadata
    return metadata.join(
        other.select(*_KEY, position.alias("other_position")), _KEY, "full"
    )


@expectation
def expect_column_to_exist(column: str, column_index: int | None = None) -> GroupCheck:
    """Expect the column to exist, at the 1-based `column_index` if given."""
    position = F.max(F.when(_is_column_in([column]), named("position")))
    if column_index is None:
        return build_group_check(column, position, F.isnotnull)
    return build_group_check(
        column, position, lambda actual: is_true(actual == column_index)
    )


@expectation
def expect_table_columns_to_contain_set(columns: Collection[str]) -> GroupCheck:
    """Expect the table to contain all of the given columns."""
    return _expect_count_equals(_is_column_in(columns), len(_uppercase_names(columns)))


@expectation
def expect_table_columns_to_not_contain_set(columns: Collection[str]) -> GroupCheck:
    """Expect the table to contain none of the given columns."""
    return _expect_count_equals(_is_column_in(columns), 0)


@expectation
def expect_table_columns_to_match_set(columns: Collection[str]) -> GroupCheck:
    """Expect the table to have exactly the given columns, in any order."""
    return _expect_exact_columns(_is_column_in(columns), len(_uppercase_names(columns)))


@expectation
def expect_table_columns_to_match_ordered_list(columns: Sequence[str]) -> GroupCheck:
    """Expect the table to have exactly the given columns, in the given order."""
    expected_name = F.try_element_at(
        F.lit([name.upper() for name in columns]), "position"
    )
    return _expect_exact_columns(named("column_name") == expected_name, len(columns))


@expectation
def expect_table_column_count_to_equal(value: int) -> GroupCheck:
    """Expect the column count to equal `value`."""
    return _expect_count_equals(F.isnotnull("position"), value)


@expectation
def expect_table_column_count_to_be_between(
    min_value=None, max_value=None
) -> GroupCheck:
    """Expect the column count to be within the inclusive bounds."""
    return build_group_check(
        None, F.count("position"), lambda count: within(count, min_value, max_value)
    )


@expectation
def expect_table_column_count_to_equal_other_table() -> GroupCheck:
    """Expect both tables to have the same number of columns."""
    count_difference = F.count("position") - F.count("other_position")
    return build_group_check(None, count_difference, lambda difference: difference == 0)


@expectation
def expect_table_columns_to_match_other_table(in_order: bool = False) -> GroupCheck:
    """Expect both tables to have the same column names, in the same order if `in_order` is set."""
    if in_order:
        return _expect_count_equals(
            F.expr("position IS DISTINCT FROM other_position"), 0
        )
    return _expect_count_equals(F.expr("position IS NULL OR other_position IS NULL"), 0)


@expectation
def expect_column_values_to_be_in_type_list(
    column: str, types: Collection[str]
) -> GroupCheck:
    """Expect the declared type to be in `types`. A missing column or unknown type passes."""
    is_allowed_type = named("data_type").isin([name.lower() for name in types])
    return _expect_count_equals(_is_column_in([column]) & ~is_allowed_type, 0, column)


@expectation
def expect_column_values_to_be_of_type(column: str, data_type: str) -> GroupCheck:
    """Expect the declared type to be `data_type`. A missing column or unknown type passes."""
    return expect_column_values_to_be_in_type_list(column, [data_type])


def _uppercase_names(names: Collection[str]) -> set[str]:
    return {name.upper() for name in names}


def _is_column_in(names: Collection[str]) -> Column:
    return F.isnotnull("position") & named("column_name").isin(
        sorted(_uppercase_names(names))
    )


def _expect_count_equals(
    condition: Column, expected: int, column: str | None = None
) -> GroupCheck:
    return build_group_check(
        column, F.count_if(condition), lambda count: count == expected
    )


def _expect_exact_columns(is_match: Column, expected: int) -> GroupCheck:
    """Build a check whose observed value is the number of unexpected plus missing columns."""
    mismatch_count = F.count("position") + expected - 2 * F.count_if(is_match)
    return build_group_check(None, mismatch_count, lambda count: count == 0)
