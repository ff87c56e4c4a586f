"""Checks that compare adjacent rows in sort order.

They use split windows to avoid sorting an entire table or a skewed group in a single task.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.columns import is_true, named
from curbside.functions.times import time_add, wall_clock
from curbside.operators.frames import repeat_rows
from curbside.operators.windows import SplitWindow, nulls_last
from curbside.quality.check import QueryCheck

# Required comparison between a range's upper bound and the next lower bound, per gap rule.
_GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


def sequential_values(
    column: str,
    interval: int = 1,
    unit: str | None = None,
    group_by: Sequence[str] = (),
) -> QueryCheck:
    """Check that sorted non-null values increase by `interval`, in the time `unit` if given.

    Reports one violation per gap and one per duplicate after a value's first occurrence, each
    with `previous_value` and `current_value`.
    """

    def find_violations(df: DataFrame) -> DataFrame:
        values_df = df.where(F.isnotnull(column)).select(
            *group_by, named(column).alias("_value")
        )
        window = SplitWindow.fit(values_df, group_by, ["_value"])
        value_count = F.count("*").alias("_copies")
        counts_df = (
            window.gathered(values_df).groupBy(*group_by, "_value").agg(value_count)
        )
        lagged_df = window.with_columns(
            counts_df, {"_before": window.previous("_value")}
        )
        if unit is None:
            is_gap = F.expr(
                f"_before IS NOT NULL AND NOT try_add(_before, {interval}) <=> _value"
            )
        else:
            is_gap = is_true(
                time_add(unit, interval, "_before") != wall_clock("_value")
            )
        violation_counts_df = (
            lagged_df.withColumn("_gaps", is_gap.cast("long"))
            .where("_gaps > 0 OR _copies > 1")
            .selectExpr(
                *group_by,
                "stack(2, _gaps, _before, _copies - 1, _value) AS (_breaks, previous_value)",
                "_value AS current_value",
            )
        )
        return repeat_rows(violation_counts_df, "_breaks").drop("_breaks")

    return QueryCheck(name="sequential_values", column=column, find=find_violations)


def mutually_exclusive_ranges(
    lower: str,
    upper: str,
    partition_by: Sequence[str] = (),
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
    tie_break: Sequence[str] = (),
) -> QueryCheck:
    """Check that each row is a valid range that does not overlap the next. Null bounds fail.

    `gaps` between ranges are 'allowed', 'not_allowed' or 'required'. Violations are the input
    rows plus `next_lower_bound` and the `bad_range` and `overlaps_next` flags.
    """
    if gaps not in _GAP_RULES:
        raise ValueError(f"gaps must be one of {list(_GAP_RULES)}, not {gaps!r}")
    is_ordered = operator.le if zero_length_range_allowed else operator.lt

    def find_violations(df: DataFrame) -> DataFrame:
        order_by = nulls_last(lower, upper, *tie_break)
        desc_window = SplitWindow.fit(df, partition_by, order_by, descending=True)
        next_range = desc_window.previous(F.struct(named(lower).alias("lower")))
        next_lower = F.expr("_next.lower")
        meets_gap_rule = _GAP_RULES[gaps](named(upper), next_lower)
        check_columns = {
            "next_lower_bound": next_lower,
            "bad_range": ~is_true(is_ordered(named(lower), named(upper))),
            "overlaps_next": F.isnotnull("_next") & ~is_true(meets_gap_rule),
        }
        flagged_df = desc_window.with_columns(df, {"_next": next_range}).withColumns(
            check_columns
        )
        return flagged_df.where("bad_range OR overlaps_next").drop("_next")

    return QueryCheck(name="mutually_exclusive_ranges", find=find_violations)


def monotonic_values(
    column: str,
    sort_column: str | None = None,
    increasing: bool = True,
    strictly: bool = True,
    step=None,
    group_by: Sequence[str] = (),
    ignore_copies: bool = False,
) -> QueryCheck:
    """Check that values are monotonic in `sort_column` order, changing by exactly `step` if given.

    Violations are the input rows plus `previous_value`. A null value passes, as does the row
    after it. With `ignore_copies`, identical rows are deduplicated first.
    """
    is_ordered = operator.lt if strictly else operator.le

    def find_violations(df: DataFrame) -> DataFrame:
        window = SplitWindow.fit(
            df, group_by, [*nulls_last(sort_column or column), column]
        )
        input_df = window.gathered(df).distinct() if ignore_copies else df
        lagged_df = window.with_columns(
            input_df, {"previous_value": window.previous(column)}
        )
        previous = named("previous_value")
        current = named(column)
        lesser, greater = (previous, current) if increasing else (current, previous)
        is_valid = is_ordered(lesser, greater)
        if step is not None:
            is_valid &= greater - lesser == F.lit(step)
        return lagged_df.where(~is_valid)

    return QueryCheck(name="monotonic_values", column=column, find=find_violations)
