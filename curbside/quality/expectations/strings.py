"""Expectations on string columns. Regular expressions match any substring unless anchored.

In the list variants, `match_on` sets whether 'any' or 'all' of the per-pattern conditions must be
true. A negated variant with 'any' therefore fails only for values that match every pattern.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.columns import all_of, any_of, within
from curbside.functions.text import with_flags
from curbside.operators.reshape import unpivot
from curbside.quality.check import QueryCheck, RowCheck
from curbside.quality.expectations.naming import build_row_check, expectation

_MATCH_ON = {"any": any_of, "all": all_of}


@expectation
def expect_column_value_lengths_to_be_between(
    column: str, min_value=None, max_value=None, strictly: bool = False
) -> RowCheck:
    """Expect each value's length, in code points, to be within the bounds."""
    return build_row_check(
        column, within(F.length(column), min_value, max_value, strictly)
    )


@expectation
def expect_column_value_lengths_to_equal(column: str, value: int) -> RowCheck:
    """Expect each value's length, in code points, to equal `value`."""
    return build_row_check(column, F.length(column) == value)


@expectation
def expect_column_values_to_match_like_pattern(column: str, pattern: str) -> RowCheck:
    """Expect each value to fully match the LIKE pattern."""
    return build_row_check(column, _like(column, pattern))


@expectation
def expect_column_values_to_not_match_like_pattern(
    column: str, pattern: str
) -> RowCheck:
    """Expect no value to fully match the LIKE pattern."""
    return build_row_check(column, ~_like(column, pattern))


@expectation
def expect_column_values_to_match_like_pattern_list(
    column: str, patterns: Sequence[str], match_on: str = "any"
) -> RowCheck:
    """Expect each value to match any or all of the LIKE patterns, depending on `match_on`."""
    return _combine_conditions(
        column, match_on, (_like(column, pattern) for pattern in patterns)
    )


@expectation
def expect_column_values_to_not_match_like_pattern_list(
    column: str, patterns: Sequence[str], match_on: str = "any"
) -> RowCheck:
    """Expect each value to satisfy NOT LIKE for any or all patterns, depending on `match_on`."""
    return _combine_conditions(
        column, match_on, (~_like(column, pattern) for pattern in patterns)
    )


@expectation
def expect_column_values_to_match_regex(
    column: str, regex: str, flags: str = ""
) -> RowCheck:
    """Expect each value to contain a match for the regex."""
    return build_row_check(column, _matches(column, regex, flags))


@expectation
def expect_column_values_to_not_match_regex(
    column: str, regex: str, flags: str = ""
) -> RowCheck:
    """Expect no value to contain a match for the regex."""
    return build_row_check(column, ~_matches(column, regex, flags))


@expectation
def expect_column_values_to_match_regex_list(
    column: str, regexes: Sequence[str], match_on: str = "any", flags: str = ""
) -> RowCheck:
    """Expect each value to match any or all of the regexes, depending on `match_on`."""
    return _combine_conditions(
        column, match_on, (_matches(column, regex, flags) for regex in regexes)
    )


@expectation
def expect_column_values_to_not_match_regex_list(
    column: str, regexes: Sequence[str], match_on: str = "any", flags: str = ""
) -> RowCheck:
    """Expect each value to satisfy NOT RLIKE for any or all regexes, depending on `match_on`."""
    return _combine_conditions(
        column, match_on, (~_matches(column, regex, flags) for regex in regexes)
    )


@expectation
def expect_column_values_to_have_consistent_casing(column: str) -> QueryCheck:
    """Expect no two values to differ only by case. Violations come from `find_casing_variants`."""
    return QueryCheck(
        name="",
        column=column,
        find=lambda df: find_casing_variants(df, [column]),
        failed_rows="sum(row_count)",
    )


def find_casing_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find the lowercased values with multiple casing variants in each column, in a single scan.

    Rows are pre-aggregated by exact value, so each collected list contains no duplicates.
    """
    return (
        unpivot(df.select(*columns), [], field_name="column_name")
        .where("value IS NOT NULL")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name", F.lower("value").alias("lower_value"))
        .agg(
            F.sort_array(F.collect_list("value")).alias("spellings"),
            F.count("*").alias("spelling_count"),
            F.sum("count").alias("row_count"),
        )
        .where("spelling_count > 1")
    )


def _like(column: str, pattern: str) -> Column:
    return F.col(column).like(pattern)


def _matches(column: str, regex: str, flags: str) -> Column:
    return F.col(column).rlike(with_flags(regex, flags))


def _combine_conditions(
    column: str, match_on: str, conditions: Iterable[Column]
) -> RowCheck:
    if match_on not in _MATCH_ON:
        raise ValueError(f"match_on must be one of {list(_MATCH_ON)}, not {match_on!r}")
    return build_row_check(column, _MATCH_ON[match_on](conditions))
