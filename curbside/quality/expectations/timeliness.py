"""Expectations on data recency and gaps in time series."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.columns import ColumnLike, is_true
from curbside.functions.times import (
    period_number,
    period_start,
    time_add,
    time_trunc,
    wall_clock,
)
from curbside.quality.check import GroupCheck, QueryCheck
from curbside.quality.expectations.naming import build_group_check, expectation


@expectation
def expect_row_values_to_have_recent_data(
    column: str, unit: str, count: int, as_of: datetime
) -> GroupCheck:
    """Expect a timestamp within the `count` units ending at `as_of`, ignoring later timestamps."""
    threshold = time_add(unit, -count, as_of)
    return build_group_check(
        column,
        _latest_timestamp_as_of(column, as_of),
        lambda latest: is_true(latest >= threshold),
    )


@expectation
def expect_grouped_row_values_to_have_recent_data(
    column: str, unit: str, count: int, as_of: datetime, group_by: Sequence[str] = ()
) -> GroupCheck:
    """Expect recent data in each group. Groups with no timestamp at or before `as_of` pass."""
    threshold = time_add(unit, -count, as_of)
    check = build_group_check(
        column,
        _latest_timestamp_as_of(column, as_of),
        lambda latest: latest >= threshold,
    )
    return check.per(*group_by)


def _latest_timestamp_as_of(column: str, as_of: datetime) -> Column:
    timestamp = wall_clock(F.col(column))
    return F.max(F.when(timestamp <= wall_clock(as_of), timestamp))


@expectation
def expect_row_values_to_have_data_for_every_n_datepart(
    column: str,
    unit: str = "day",
    interval: int = 1,
    start: date | None = None,
    end: date | None = None,
    report_if: ColumnLike = "true",
) -> QueryCheck:
    """Expect at least one row in every period of `interval` units from `start` up to `end`.

    The range defaults to the table's earliest date (inclusive) to its latest (exclusive). Each
    violation is the `period_start` of a missing period; `report_if` filters on that column.
    """

    def find_missing_periods(df: DataFrame) -> DataFrame:
        start_index, end_index = _period_range(df, column, unit, start, end)
        period_index = period_number(unit, F.col(column))
        observed = (
            df.where(
                wall_clock(F.col(column)) >= period_start(unit, F.lit(start_index))
            )
            .select(
                (period_index - F.pmod(period_index - start_index, interval)).alias(
                    "id"
                )
            )
            .distinct()
        )
        missing = df.sparkSession.range(start_index, end_index, interval).join(
            observed, "id", "left_anti"
        )
        return missing.select(period_start(unit, "id").alias("period_start")).where(
            report_if
        )

    return QueryCheck(name="", column=column, find=find_missing_periods)


def _period_range(
    df: DataFrame, column: str, unit: str, start: date | None, end: date | None
) -> tuple[int, int]:
    """Return the half-open range of period indices, or (0, 0) if a bound cannot be inferred."""
    lower = start or time_trunc("day", F.min(wall_clock(F.col(column))))
    upper = end or time_trunc("day", F.max(wall_clock(F.col(column))))
    source = df.sparkSession.range(1) if start and end else df
    start_index, end_index = source.select(
        period_number(unit, lower), period_number(unit, upper)
    ).first()
    return (
        (0, 0) if start_index is None or end_index is None else (start_index, end_index)
    )
