"""Expectations across multiple columns."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.columns import ColumnLike, all_of, any_of, as_value
from curbside.quality.check import GroupCheck, QueryCheck, RowCheck
from curbside.quality.expectations.naming import (
    build_group_check,
    build_row_check,
    expectation,
)
from curbside.quality.generic import unique_combination_of_columns

ALL_MISSING = "all_values_are_missing"
ANY_MISSING = "any_value_is_missing"


def should_check_row(columns: Sequence[str], ignore_row_if: str) -> Column:
    """Return a predicate selecting the rows not excluded by the `ignore_row_if` null policy."""
    combiners = {ALL_MISSING: any_of, ANY_MISSING: all_of}
    if ignore_row_if not in combiners:
        raise ValueError(
            f"ignore_row_if must be one of {list(combiners)}, not {ignore_row_if!r}"
        )
    return combiners[ignore_row_if](F.col(column).isNotNull() for column in columns)


@expectation
def expect_column_pair_values_a_to_be_greater_than_b(
    column_a: str, column_b: str, or_equal: bool = False
) -> RowCheck:
    """Expect `column_a` > `column_b` (>= with `or_equal`) where both are non-null."""
    compare = operator.ge if or_equal else operator.gt
    return build_row_check(column_a, compare(F.col(column_a), F.col(column_b)))


@expectation
def expect_column_pair_values_to_be_equal(column_a: str, column_b: str) -> RowCheck:
    """Expect `column_a` to equal `column_b` where both are non-null."""
    return build_row_check(column_a, F.col(column_a) == F.col(column_b))


@expectation
def expect_column_pair_values_to_be_in_set(
    column_a: str, column_b: str, value_pairs: Iterable[tuple]
) -> RowCheck:
    """Expect each row's non-null values to match one of `value_pairs`."""
    a, b = F.col(column_a), F.col(column_b)
    matches = (
        (a == as_value(first)) & (b == as_value(second))
        for first, second in value_pairs
    )
    return build_row_check(None, any_of(matches))


@expectation
def expect_multicolumn_sum_to_equal(
    columns: Sequence[ColumnLike], sum_total: float | str
) -> GroupCheck:
    """Expect the combined sum of `columns` to equal a constant or the sum of another column."""
    expected = F.sum(sum_total) if isinstance(sum_total, str) else F.lit(sum_total)
    total = reduce(operator.add, (F.sum(column) for column in columns))
    return build_group_check(None, total - expected, lambda difference: difference == 0)


@expectation
def expect_compound_columns_to_be_unique(
    columns: Sequence[str], ignore_row_if: str = ALL_MISSING
) -> QueryCheck:
    """Expect `columns` to form a unique composite key among rows not excluded by `ignore_row_if`."""
    return unique_combination_of_columns(columns).where(
        should_check_row(columns, ignore_row_if)
    )


@expectation
def expect_select_column_values_to_be_unique_within_record(
    columns: Sequence[str], ignore_row_if: str = ALL_MISSING
) -> RowCheck:
    """Expect each row's values to be distinct as strings. Nulls fail unless the row is ignored."""
    values = F.array(*(F.col(column).cast("string") for column in columns))
    all_distinct = F.size(F.array_distinct(F.array_compact(values))) == len(columns)
    return build_row_check(None, all_distinct).where(
        should_check_row(columns, ignore_row_if)
    )
