"""Expectations on aggregate metrics, computed per table or per group with `.per(...)`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.arithmetic import safe_divide
from curbside.functions.columns import ColumnLike, as_column, within
from curbside.quality.check import GroupCheck, Quantile
from curbside.quality.expectations.naming import build_group_check, expectation


@expectation
def grouped_expression_is_true(expression: ColumnLike) -> GroupCheck:
    """Expect an aggregate condition, such as 'sum(price) >= max(price)', to be true."""
    return build_group_check(None, as_column(expression), lambda result: result)


@expectation
def grouped_expression_between(
    expression: ColumnLike, min_value=None, max_value=None, strictly: bool = False
) -> GroupCheck:
    """Expect an aggregate expression to be within the bounds."""
    return _aggregate_between(
        None, as_column(expression), min_value, max_value, strictly
    )


@expectation
def expect_table_row_count_to_be_between(
    min_value=None, max_value=None, strictly: bool = False
) -> GroupCheck:
    """Expect the row count to be within the bounds."""
    return _aggregate_between(None, F.count("*"), min_value, max_value, strictly)


@expectation
def expect_table_row_count_to_equal(value: int) -> GroupCheck:
    """Expect the row count to equal `value`."""
    return build_group_check(None, F.count("*"), lambda row_count: row_count == value)


@expectation
def expect_column_min_to_be_between(
    column: str, min_value=None, max_value=None, strictly: bool = False
) -> GroupCheck:
    """Expect the column minimum to be within the bounds."""
    return _aggregate_between(column, F.min(column), min_value, max_value, strictly)


@expectation
def expect_column_max_to_be_between(
    column: str, min_value=None, max_value=None, strictly: bool = False
) -> GroupCheck:
    """Expect the column maximum to be within the bounds."""
    return _aggregate_between(column, F.max(column), min_value, max_value, strictly)


@expectation
def expect_column_mean_to_be_between(
    column: str, min_value=None, max_value=None, strictly: bool = False
) -> GroupCheck:
    """Expect the mean of the non-null values to be within the bounds."""
    # Multiply by a decimal to avoid integer overflow and keep monetary sums exact until division.
    mean = safe_divide(F.sum(F.col(column) * F.expr("1BD")), F.count(column))
    return _aggregate_between(column, mean, min_value, max_value, strictly)


@expectation
def expect_column_sum_to_be_between(
    column: str, min_value=None, max_value=None, strictly: bool = False
) -> GroupCheck:
    """Expect the sum to be within the bounds. An empty or all-null column has a null sum and passes."""
    return _aggregate_between(column, F.sum(column), min_value, max_value, strictly)


@expectation
def expect_column_stdev_to_be_between(
    column: str, min_value=None, max_value=None, strictly: bool = False
) -> GroupCheck:
    """Expect the sample standard deviation to be within the bounds."""
    return _aggregate_between(
        column, F.stddev_samp(column), min_value, max_value, strictly
    )


@expectation
def expect_column_median_to_be_between(
    column: str, min_value=None, max_value=None, strictly: bool = False
) -> GroupCheck:
    """Expect the exact median to be within the bounds."""
    return _aggregate_between(
        column, Quantile(column, 0.5), min_value, max_value, strictly
    )


@expectation
def expect_column_quantile_values_to_be_between(
    column: str, quantile: float, min_value=None, max_value=None, strictly: bool = False
) -> GroupCheck:
    """Expect the exact, linearly interpolated quantile to be within the bounds."""
    return _aggregate_between(
        column, Quantile(column, quantile), min_value, max_value, strictly
    )


@expectation
def expect_column_distinct_count_to_equal(column: str, value: int) -> GroupCheck:
    """Expect the number of distinct non-null values to equal `value`."""
    return build_group_check(
        column, F.count_distinct(column), lambda count: count == value
    )


@expectation
def expect_column_distinct_count_to_be_greater_than(
    column: str, value: int
) -> GroupCheck:
    """Expect the number of distinct non-null values to be greater than `value`."""
    return build_group_check(
        column, F.count_distinct(column), lambda count: count > value
    )


@expectation
def expect_column_distinct_count_to_be_less_than(column: str, value: int) -> GroupCheck:
    """Expect the number of distinct non-null values to be less than `value`."""
    return build_group_check(
        column, F.count_distinct(column), lambda count: count < value
    )


@expectation
def expect_column_unique_value_count_to_be_between(
    column: str, min_value=None, max_value=None, strictly: bool = False
) -> GroupCheck:
    """Expect the number of distinct non-null values to be within the bounds."""
    return _aggregate_between(
        column, F.count_distinct(column), min_value, max_value, strictly
    )


@expectation
def expect_column_proportion_of_unique_values_to_be_between(
    column: str, min_value=None, max_value=None, strictly: bool = False
) -> GroupCheck:
    """Expect the ratio of distinct to non-null values (1 if there are none) to be within the bounds."""
    distinct_ratio = F.coalesce(
        safe_divide(F.count_distinct(column), F.count(column)), F.lit(1.0)
    )
    return _aggregate_between(column, distinct_ratio, min_value, max_value, strictly)


def _aggregate_between(
    column: str | None,
    observed: Column | Quantile,
    min_value,
    max_value,
    strictly: bool,
) -> GroupCheck:
    if min_value is None and max_value is None:
        raise ValueError("give min_value, max_value or both")
    return build_group_check(
        column, observed, lambda metric: within(metric, min_value, max_value, strictly)
    )
