"""Exact and approximate quantiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.columns import ColumnLike, as_column
from curbside.operators.joins import join_lookup
from curbside.operators.windows import SplitWindow
from curbside.scratch import materialize


def percentile_cont(
    df: DataFrame,
    column: ColumnLike,
    quantiles: Mapping[str, float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with `value_count` and each named quantile, linearly interpolated.

    Spark's built-in exact percentile holds all of a group's values in one task's memory. This
    instead builds a histogram and finds the target ranks with a `SplitWindow` running sum.
    """
    if not all(0 <= quantile <= 1 for quantile in quantiles.values()):
        raise ValueError("a quantile lies from 0 to 1")
    values = df.select(*group_by, as_column(column).cast("double").alias("_value"))
    window = SplitWindow.fit(values, group_by, ["_value"])
    histogram = values.groupBy(*group_by, "_value").agg(
        F.count("_value").alias("_copies")
    )
    ranked = window.with_columns(
        histogram,
        {"_up_to": window.running_sum("_copies"), "_size": window.group_sum("_copies")},
    )
    return ranked.groupBy(*group_by).agg(
        F.expr("coalesce(sum(_copies), 0) AS value_count"),
        *(
            _interpolate_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )


def _interpolate_quantile(quantile: float) -> Column:
    position = f"({float(quantile)}D * (_size - 1))"
    lower, upper = (
        F.expr(
            f"max(_value) FILTER (WHERE {rank} BETWEEN _up_to - _copies AND _up_to - 1)"
        )
        for rank in (f"floor{position}", f"ceil{position}")
    )
    return lower + (upper - lower) * F.expr(f"max({position} - floor{position})")


def median(
    df: DataFrame, column: ColumnLike, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with its exact `median`."""
    return percentile_cont(df, column, {"median": 0.5}, group_by).drop("value_count")


def with_percentile(
    df: DataFrame,
    column: ColumnLike,
    quantile: float,
    output_column: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a column with the exact quantile of each row's partition."""
    quantile_df = percentile_cont(
        df, column, {output_column: quantile}, partition_by
    ).drop("value_count")
    if partition_by:
        return join_lookup(df, materialize(quantile_df), partition_by)
    return df.withColumn(output_column, quantile_df.scalar())


def approx_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    group_by: Sequence[str] = (),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Approximate `percentile_cont` in one pass, accurate to within `rank_error` * n ranks."""
    estimates = F.percentile_approx(
        column, list(quantiles.values()), round(1 / rank_error)
    )
    aggregated = df.groupBy(*group_by).agg(
        F.count(column).alias("value_count"), estimates.alias("_estimates")
    )
    quantile_columns = (
        F.get("_estimates", i).alias(name) for i, name in enumerate(quantiles)
    )
    return aggregated.select(*group_by, "value_count", *quantile_columns)
