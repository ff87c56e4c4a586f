"""Metric baselines that are robust to outliers from past incidents."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.columns import is_true, named
from curbside.functions.scores import SCORE_DECIMALS, z_score
from curbside.operators.joins import join_summary
from curbside.scratch import materialize, materialize_as_parquet

MAX_VALUES_IN_TASK = 100_000


def clipped_baselines(
    df: DataFrame, series_keys: Sequence[str], column: str, sensitivity: float = 3
) -> DataFrame:
    """Compute the mean and standard deviation of each series after sigma clipping.

    Each iteration removes values more than `sensitivity` standard deviations from the mean of the
    remaining values, until none are removed. `rounds` counts the iterations that removed values.

    Series with up to `MAX_VALUES_IN_TASK` values are clipped in memory after a single shuffle.
    Larger series are never collected into one task and use a distributed aggregation per
    iteration. Both paths give the same result. An infinity or NaN among other values makes the
    standard deviation NaN, in which case nothing is removed.
    """
    value_col = named(column).cast("double").alias("value")
    points = materialize(df.select(*series_keys, value_col).where("value IS NOT NULL"))
    series_sizes = points.groupBy(*series_keys).agg(F.count("*").alias("size"))
    large_series = materialize_as_parquet(
        series_sizes.where(named("size") > MAX_VALUES_IN_TASK)
    )
    if large_series.isEmpty():
        baselines = _clip_in_tasks(points, series_keys, sensitivity)
    else:
        small_series_points = join_summary(
            points, large_series, series_keys, "left_anti"
        )
        large_series_points = materialize_as_parquet(
            join_summary(points, large_series, series_keys)
        )
        baselines = _clip_in_tasks(
            small_series_points, series_keys, sensitivity
        ).unionByName(
            _clip_by_aggregates(large_series_points, series_keys, sensitivity)
        )
    return baselines.selectExpr(
        *series_keys,
        "rounds",
        "kept_count",
        "size - kept_count AS excluded_count",
        "mean AS baseline_avg",
        "stddev AS baseline_stddev",
    )


def _clip_in_tasks(
    points: DataFrame, series_keys: Sequence[str], sensitivity: float
) -> DataFrame:
    scale = 10**SCORE_DECIMALS

    def sigma_clip(values: np.ndarray) -> tuple:
        for rounds in count():
            if len(values) == 0:
                return rounds, 0, None, None
            if values.min() == values.max() or np.isnan(values).all():
                return rounds, len(values), values[0], 0.0 if len(values) > 1 else None
            with np.errstate(all="ignore"):
                mean, stddev = values.mean(), values.std(ddof=1)
                z_scores = (
                    np.floor(np.abs(values - mean) / stddev * scale + 0.5) / scale
                )
            outlier_mask = (z_scores > sensitivity) & (stddev > 0)
            if not outlier_mask.any():
                return rounds, len(values), mean, stddev
            values = values[~outlier_mask]

    # Use Arrow because, unlike pandas, it distinguishes NaN from null.
    @F.arrow_udf("rounds int, kept_count bigint, mean double, stddev double")
    def sigma_clip_udf(batch: pa.Array) -> pa.Array:
        fields = {
            "rounds": "int32",
            "kept_count": "int64",
            "mean": "double",
            "stddev": "double",
        }
        return pa.array(
            [sigma_clip(row.values.to_numpy()) for row in batch], pa.struct(fields)
        )

    return (
        points.groupBy(*series_keys)
        .agg(F.count("*").alias("size"), F.collect_list("value").alias("values"))
        .select(*series_keys, "size", sigma_clip_udf("values").alias("baseline"))
        .select(*series_keys, "size", "baseline.*")
    )


def _clip_by_aggregates(
    points: DataFrame, series_keys: Sequence[str], sensitivity: float
) -> DataFrame:
    """Apply sigma clipping with one distributed aggregation per iteration.

    Clipping only removes extremes, so the state is one row per series with its retained range.
    """

    def is_outlier(column: str) -> Column:
        score = F.abs(z_score(column, "mean", "stddev"))
        return is_true((score > sensitivity) & ~F.isnan(score))

    def compute_stats(df: DataFrame, condition: Column, rounds: Column) -> DataFrame:
        value = F.when(condition, named("value"))
        return materialize_as_parquet(
            df.groupBy(*series_keys, "size").agg(
                F.max(rounds).alias("rounds"),
                F.count(value).alias("kept_count"),
                F.avg(value).alias("mean"),
                F.stddev_samp(value).alias("stddev"),
                F.min(value).alias("low"),
                F.max(value).alias("high"),
            )
        )

    has_outliers = is_outlier("low") | is_outlier("high")
    is_inlier = F.expr("value BETWEEN low AND high") & ~is_outlier("value")
    state = compute_stats(points, F.lit(True), F.lit(0))
    while not state.where(has_outliers).isEmpty():
        next_state = state.withColumn(
            "rounds", named("rounds") + has_outliers.cast("int")
        ).drop("size")
        state = compute_stats(
            join_summary(points, next_state, series_keys), is_inlier, named("rounds")
        )
    constant_series_overrides = {
        "mean": F.expr("if(low = high, low, mean)"),
        "stddev": F.expr("if(low = high AND kept_count > 1, 0, stddev)"),
    }
    return state.withColumns(constant_series_overrides).drop("low", "high")
