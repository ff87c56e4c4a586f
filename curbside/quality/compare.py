"""Compare two tables by rows, value counts or per-group aggregates.

To run a comparison in a suite, wrap it as a check:

    code_check(
        lambda df: equal_rowcount(ComparisonSide(df), ComparisonSide(other))
    ).counting("sum(diff_count)")
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType

from curbside.functions.arithmetic import exceeds_share, safe_divide, safe_subtract
from curbside.functions.columns import ColumnLike, aliased, as_column, is_true, named
from curbside.operators.reshape import columns_except


@dataclass(frozen=True, eq=False)
class ComparisonSide:
    """One table in a comparison, with its grouping columns."""

    rows: DataFrame
    group_by: Sequence[str] = ()


def join_group_metrics(
    a: ComparisonSide,
    a_metrics: Mapping[str, ColumnLike],
    b: ComparisonSide,
    b_metrics: Mapping[str, ColumnLike],
) -> DataFrame:
    """Full outer join both sides' per-group metrics, with nulls where a side lacks the group.

    Grouping columns are matched by position and take their names from `a`. Null join keys never
    match. Both sides are aggregated before the join, so each has one row per key.
    """
    if len(a.group_by) != len(b.group_by):
        raise ValueError("both sides need equally many group columns")
    left = a.rows.groupBy(*a.group_by).agg(*aliased(a_metrics))
    right = (
        b.rows.groupBy(*b.group_by)
        .agg(*aliased(b_metrics))
        .toDF(*a.group_by, *b_metrics)
    )
    if not a.group_by:
        scalar_subquery = right.select(F.struct("*")).scalar()
        return left.withColumns({name: scalar_subquery[name] for name in b_metrics})
    key_casts = {
        left_field.name: named(left_field.name).cast("string")
        for left_field, right_field in zip(
            left.schema[: len(a.group_by)], right.schema, strict=False
        )
        if not _are_comparable_types(left_field.dataType, right_field.dataType)
    }
    return left.withColumns(key_casts).join(
        right.withColumns(key_casts), list(a.group_by), "full"
    )


def _are_comparable_types(left, right) -> bool:
    return left == right or (
        isinstance(left, NumericType) and isinstance(right, NumericType)
    )


def row_counts(a: ComparisonSide, b: ComparisonSide) -> DataFrame:
    """Return the row counts `count_a` and `count_b` for each group."""
    return join_group_metrics(a, {"count_a": "count(*)"}, b, {"count_b": "count(*)"})


def count_difference() -> Column:
    """Return the absolute row count difference, or null if the group exists on only one side."""
    return F.expr("abs(count_a - count_b)")


def count_excess() -> Column:
    """Return the excess of `count_a` over `count_b` if positive, 1 if they are equal, else 0."""
    return F.expr("if(count_a >= count_b, greatest(count_a - count_b, 1), 0)")


def equal_rowcount(a: ComparisonSide, b: ComparisonSide) -> DataFrame:
    """Return each group's `diff_count`. The comparison passes if these sum to 0."""
    return row_counts(a, b).withColumn("diff_count", count_difference())


def fewer_rows_than(a: ComparisonSide, b: ComparisonSide) -> DataFrame:
    """Return each group's `row_count_delta`. `a` has fewer rows if these sum to 0."""
    return row_counts(a, b).withColumn("row_count_delta", count_excess())


def exceeds_tolerance(
    left: ColumnLike,
    right: ColumnLike,
    tolerance: float = 0,
    tolerance_share: float | None = None,
) -> Column:
    """Return whether two values differ by more than the tolerance, treating null as 0.

    `tolerance_share` replaces the absolute tolerance with one relative to `left`. The relative
    difference keeps the sign of `left`, so a negative, zero or null `left` never exceeds it.
    """
    left = as_column(left)
    abs_diff = F.abs(safe_subtract(left, right))
    if tolerance_share is None:
        return exceeds_share(abs_diff, F.lit(1), tolerance)
    return is_true((left > 0) & exceeds_share(abs_diff, left, tolerance_share))


def expect_table_aggregation_to_equal_other_table(
    a: ComparisonSide,
    expression: ColumnLike,
    b: ComparisonSide,
    compare_expression: ColumnLike | None = None,
    tolerance: float = 0,
    tolerance_share: float | None = None,
) -> DataFrame:
    """Return groups whose aggregates differ beyond the tolerance.

    Each row includes `value`, `compare_value` and their absolute and relative differences.
    """
    b_expression = expression if compare_expression is None else compare_expression
    return (
        join_group_metrics(a, {"value": expression}, b, {"compare_value": b_expression})
        .where(exceeds_tolerance("value", "compare_value", tolerance, tolerance_share))
        .withColumn("difference", F.abs(safe_subtract("value", "compare_value")))
        .withColumn("difference_share", safe_divide("difference", "value"))
    )


def expect_table_row_count_to_equal_other_table(
    a: ComparisonSide, b: ComparisonSide, factor: float = 1
) -> DataFrame:
    """Return groups where the row count of `a` is not `factor` times that of `b`."""
    return expect_table_aggregation_to_equal_other_table(
        a, "count(*)", b, f"count(*) * {factor}"
    )


def expect_column_distinct_count_to_equal_other_table(
    a: ComparisonSide, column: str, b: ComparisonSide, compare_column: str | None = None
) -> DataFrame:
    """Return groups where the two columns have different distinct counts."""
    return expect_table_aggregation_to_equal_other_table(
        a, F.count_distinct(column), b, F.count_distinct(compare_column or column)
    )


def equality(
    a: DataFrame,
    b: DataFrame,
    compare_columns: Sequence[str] = (),
    exclude_columns: Sequence[str] = (),
    precision: int | None = None,
) -> DataFrame:
    """Return the tables' symmetric difference, with `which_diff` 'a_minus_b' or 'b_minus_a'.

    The comparison is null-safe and ignores duplicates. `precision` rounds fractional columns
    first. Both directions are computed in a single aggregation over the union of the tables.
    """
    if compare_columns and exclude_columns:
        raise ValueError(
            "give either the columns to compare or those to exclude, not both"
        )
    columns = list(compare_columns) or columns_except(a, exclude_columns)

    def normalize_and_tag(df: DataFrame, side: str) -> DataFrame:
        projected = df.select(*map(named, columns))
        rounded_columns = {
            field.name: F.round(named(field.name), precision).cast(field.dataType)
            for field in projected.schema
            if precision is not None and isinstance(field.dataType, FractionalType)
        }
        return projected.withColumns(rounded_columns | {"_in_a": F.lit(side == "a")})

    return (
        normalize_and_tag(a, "a")
        .union(normalize_and_tag(b, "b"))
        .groupBy(*map(named, columns))
        .agg(F.bool_and("_in_a").alias("_only_a"), F.bool_or("_in_a").alias("_some_a"))
        .where("_only_a OR NOT _some_a")
        .select(
            F.expr("if(_only_a, 'a_minus_b', 'b_minus_a') AS which_diff"),
            *map(named, columns),
        )
    )


def cardinality_equality(
    a: DataFrame, column: str, b: DataFrame, compare_column: str
) -> DataFrame:
    """Return `side` and `num_rows` for values, including null, whose counts differ by table."""
    combined = a.select(named(column), F.lit(True).alias("_in_a")).union(
        b.select(named(compare_column), F.lit(False))
    )
    return (
        combined.groupBy(named(column))
        .agg(F.count_if("_in_a").alias("a"), F.count_if(~named("_in_a")).alias("b"))
        .where("a != b")
        .unpivot([named(column)], ["a", "b"], "side", "num_rows")
        .where("num_rows > 0")
        .select("side", named(column), "num_rows")
    )
