"""Ordered window functions that stay parallel on skewed data.

A Spark window sorts each group in a single task. `SplitWindow` range-partitions the few oversized
groups into slices of consecutive rows, evaluates the window within each slice, and merges each
result with partial aggregates from the group's other slices:

    window = SplitWindow.fit(payments, ["terminal_id"], ["paid_at", "payment_id"])
    window.with_columns(payments, {"paid_so_far": window.running_sum("amount")})

Results are exact regardless of the slice boundaries, which only affect load balancing. Rows with
equal sort keys stay in the same slice, so aggregate or drop duplicates first.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbside.functions.columns import ColumnLike, as_column, named
from curbside.operators.joins import join_summary
from curbside.operators.skew import HotKeys, find_hot_keys

_SLICE = "_slice"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_MOMENTS_SCHEMA = (
    "struct<size:bigint,mean:double,squares:double,low:double,high:double>"
)


@dataclass(frozen=True, eq=False)
class Measure:
    """A window function and the logic to combine its results across slices.

    in_slice: evaluates the function over the rows of one slice.
    slice_summary: computes the partial aggregate of a whole slice.
    across_slices: computes each slice's carry-in value from the group's partial aggregates.
    merge: combines the carry-in value with the slice-local value when both are non-null.
    prepare: preprocesses the partial aggregates when `across_slices` needs an extra window pass.
    finish: finalizes the result, whether or not the group was split.
    """

    in_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]
    prepare: Callable[[Column, WindowSpec], Column] = lambda summary, _: summary
    finish: Callable[[Column], Column] = lambda value: value


def nulls_last(*columns: ColumnLike) -> list[Column]:
    """Build `SplitWindow` sort keys that order each column with nulls last."""
    return [
        key for column in map(as_column, columns) for key in (column.isNull(), column)
    ]


@dataclass(frozen=True, eq=False)
class SplitWindow:
    """A skew-aware window ordered ascending with nulls first, or descending with nulls last."""

    partition_by: Sequence[str]
    order_by: Sequence[ColumnLike]
    descending: bool = False
    hot: HotKeys | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[ColumnLike],
        descending: bool = False,
    ) -> "SplitWindow":
        """Create a window that splits the hot keys that `find_hot_keys` detects in `df`."""
        hot_keys = find_hot_keys(df, partition_by, _sort_key(order_by))
        return cls(partition_by, order_by, descending, hot_keys)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Prepare `df` for aggregating or dropping duplicates before the window is applied.

        Without hot keys, repartition by `partition_by` up front so both steps share one shuffle.
        With hot keys, return `df` unchanged so duplicates are combined map-side before the shuffle.
        """
        should_repartition = self.hot is None and self.partition_by
        return df.repartition(*self.partition_by) if should_repartition else df

    def with_columns(self, df: DataFrame, measures: Mapping[str, Measure]) -> DataFrame:
        """Add one column per measure, shuffling the rows only once."""
        if self.hot is None:
            result_df = self._measure_within(df, self.partition_by, measures)
        else:
            result_df = self._measure_in_slices(df, measures)
        return result_df.withColumns(
            {name: m.finish(named(name)) for name, m in measures.items()}
        )

    def previous(self, value: ColumnLike) -> Measure:
        """Return the previous row's value (lag), or null for the first row of a group."""
        value_struct = F.struct(as_column(value).alias("value"))
        last_by = F.min_by if self.descending else F.max_by
        return Measure(
            in_slice=lambda window: F.lag(value_struct).over(window),
            slice_summary=lambda: last_by(value_struct, _sort_key(self.order_by)),
            across_slices=lambda summary, slices: F.lag(summary).over(slices),
            merge=lambda _, local_value: local_value,
            finish=lambda result: result["value"],
        )

    def running_sum(self, value: ColumnLike) -> Measure:
        """Return the running sum through the current row; null until the first non-null value."""
        return _build_aggregate_measure(
            F.sum, operator.add, value, _CUMULATIVE_FRAME, _PRECEDING_FRAME
        )

    def running_sum_with_ties(self, value: ColumnLike) -> Measure:
        """Return the running sum through the current row, including rows with the same sort key."""
        sum_expr = F.sum(as_column(value))
        return replace(
            self.running_sum(value),
            in_slice=lambda window: sum_expr.over(
                window.rangeBetween(*_CUMULATIVE_FRAME)
            ),
        )

    def row_number(self) -> Measure:
        """Return the 1-based row number within the group, as a bigint."""
        return self.running_sum(F.lit(1))

    def group_sum(self, value: ColumnLike) -> Measure:
        """Return the sum over the whole group."""
        return _build_aggregate_measure(
            F.sum,
            lambda group_value, _: group_value,
            value,
            _UNBOUNDED_FRAME,
            _UNBOUNDED_FRAME,
        )

    def group_max(self, value: ColumnLike) -> Measure:
        """Return the maximum over the whole group."""
        return _build_aggregate_measure(
            F.max,
            lambda group_value, _: group_value,
            value,
            _UNBOUNDED_FRAME,
            _UNBOUNDED_FRAME,
        )

    def running_stats(self, value: ColumnLike, include_row: bool = True) -> Measure:
        """Return a struct of the running count (`size`), `mean` and sample `stddev`.

        The standard deviation is null for a single value and exactly 0 if all values are equal.
        """
        value = as_column(value).cast("double")
        frame = _CUMULATIVE_FRAME if include_row else _PRECEDING_FRAME
        return Measure(
            in_slice=lambda window: _moments(value, window.rowsBetween(*frame)),
            slice_summary=lambda: _moments(value),
            across_slices=_preceding_moments,
            merge=_merge_moments,
            prepare=_with_reference_mean,
            finish=_stats,
        )

    def _measure_within(
        self, df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
    ) -> DataFrame:
        window = self._ordered(keys, self.order_by)
        return df.withColumns(
            {name: measure.in_slice(window) for name, measure in measures.items()}
        )

    def _measure_in_slices(
        self, df: DataFrame, measures: Mapping[str, Measure]
    ) -> DataFrame:
        slice_keys = [*self.partition_by, _SLICE]
        sliced_df = self.hot.with_slice_number(df, _SLICE)
        slice_window = self._ordered(self.partition_by, [_SLICE])
        carry_columns = {name: f"_carried_{name}" for name in measures}

        def apply_over_slices(
            get_step: Callable[[Measure], Callable],
        ) -> dict[str, Column]:
            return {
                column: get_step(measures[name])(named(column), slice_window)
                for name, column in carry_columns.items()
            }

        summaries_df = (
            sliced_df.where(self.hot.is_hot)
            .groupBy(*slice_keys)
            .agg(
                *(
                    m.slice_summary().alias(carry_columns[name])
                    for name, m in measures.items()
                )
            )
            .withColumns(apply_over_slices(lambda measure: measure.prepare))
            .withColumns(apply_over_slices(lambda measure: measure.across_slices))
        )
        merged_columns = {
            name: _merge_null_safe(measures[name].merge, named(column), named(name))
            for name, column in carry_columns.items()
        }
        slice_results_df = self._measure_within(sliced_df, slice_keys, measures)
        # Safe to broadcast: one row per hot key slice, under twice the (capped) boundary count.
        joined_df = join_summary(
            slice_results_df, F.broadcast(summaries_df), slice_keys, "left"
        )
        return joined_df.withColumns(merged_columns).drop(
            _SLICE, *carry_columns.values()
        )

    def _ordered(
        self, keys: Sequence[str], order_by: Sequence[ColumnLike]
    ) -> WindowSpec:
        direction = F.desc if self.descending else F.asc
        return Window.partitionBy(*keys).orderBy(
            *(direction(as_column(key)) for key in order_by)
        )


def frame_stats(value: ColumnLike, window: WindowSpec) -> Column:
    """Compute the `SplitWindow.running_stats` struct over any frame of a standard Spark window."""
    return _stats(_moments(as_column(value).cast("double"), window))


def _sort_key(order_by: Sequence[ColumnLike]) -> Column:
    return F.struct(
        *(as_column(key).alias(f"key{index}") for index, key in enumerate(order_by))
    )


def _merge_null_safe(merge: Callable, carry_in: Column, local_value: Column) -> Column:
    merged = merge(carry_in, local_value)
    return (
        F.when(F.isnull(carry_in), local_value)
        .when(F.isnull(local_value), carry_in)
        .otherwise(merged)
    )


def _build_aggregate_measure(
    agg_func: Callable,
    merge: Callable,
    value: ColumnLike,
    row_frame: tuple,
    slice_frame: tuple,
) -> Measure:
    agg_expr = agg_func(as_column(value))
    return Measure(
        in_slice=lambda window: agg_expr.over(window.rowsBetween(*row_frame)),
        slice_summary=lambda: agg_expr,
        across_slices=lambda summary, slices: agg_func(summary).over(
            slices.rowsBetween(*slice_frame)
        ),
        merge=merge,
    )


def _moments(value: Column, window: WindowSpec | None = None) -> Column:
    """Compute count, mean, sum of squared deviations, min and max; null if there are no values."""
    count, mean, variance, min_value, max_value = (
        agg_func(value) if window is None else agg_func(value).over(window)
        for agg_func in (F.count, F.avg, F.var_pop, F.min, F.max)
    )
    return F.when(
        count > 0,
        F.struct(count, mean, variance * count, min_value, max_value).cast(
            _MOMENTS_SCHEMA
        ),
    )


def _with_reference_mean(moments: Column, slices: WindowSpec) -> Column:
    """Add the group's first slice mean as a reference, to avoid precision loss when squaring."""
    return moments.withField(
        "anchor", F.first(moments["mean"], ignorenulls=True).over(slices)
    )


def _preceding_moments(moments: Column, slices: WindowSpec) -> Column:
    """Combine the moments of all preceding slices."""
    preceding_window = slices.rowsBetween(*_PRECEDING_FRAME)
    weight = moments["size"]
    offset = moments["mean"] - moments["anchor"]
    count, sum_offsets, sum_squares = (
        F.sum(term).over(preceding_window)
        for term in (
            weight,
            weight * offset,
            moments["squares"] + weight * offset * offset,
        )
    )
    combined = F.struct(
        count,
        F.max(moments["anchor"]).over(preceding_window) + sum_offsets / count,
        sum_squares - sum_offsets * sum_offsets / count,
        F.min(moments["low"]).over(preceding_window),
        F.max(moments["high"]).over(preceding_window),
    )
    return F.when(count > 0, combined.cast(_MOMENTS_SCHEMA))


def _merge_moments(first: Column, second: Column) -> Column:
    """Merge moments using the parallel variance algorithm (Chan, Golub and LeVeque, 1979)."""
    count = first["size"] + second["size"]
    delta = second["mean"] - first["mean"]
    mean_shift = delta * second["size"] / count
    return F.struct(
        count,
        first["mean"] + mean_shift,
        first["squares"] + second["squares"] + delta * mean_shift * first["size"],
        F.least(first["low"], second["low"]),
        F.greatest(first["high"], second["high"]),
    ).cast(_MOMENTS_SCHEMA)


def _stats(moments: Column) -> Column:
    count = moments["size"]
    sum_squares = F.when(moments["low"] == moments["high"], 0.0).otherwise(
        moments["squares"]
    )
    stddev = F.sqrt(F.try_divide(sum_squares, count - 1))
    return F.struct(
        count.alias("size"), moments["mean"].alias("mean"), stddev.alias("stddev")
    )
