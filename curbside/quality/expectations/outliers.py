"""Expectations that detect outliers in grouped sums using z-scores."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.arithmetic import log_natural, or_zero
from curbside.functions.columns import named
from curbside.functions.scores import z_score
from curbside.functions.times import in_range, time_add, time_trunc
from curbside.quality.check import QueryCheck
from curbside.quality.expectations.naming import expectation


@expectation
def expect_column_values_to_be_within_n_stdevs(
    column: str, group_by: Sequence[str], sigma_threshold: float = 3
) -> QueryCheck:
    """Expect group sums to be within `sigma_threshold` sample standard deviations of their mean.

    Each violation has the group's `total` and z-score (`sigma`), plus the `average` and `stddev`
    across groups.
    """

    def find_outliers(df: DataFrame) -> DataFrame:
        totals = df.groupBy(*group_by).agg(F.sum(column).alias("total"))
        summary = totals.selectExpr(
            "struct(avg(double(total)) AS average, stddev(total) AS stddev)"
        )
        stats = {name: summary.scalar()[name] for name in ("average", "stddev")}
        scored = _with_z_score(totals.withColumns(stats), "total")
        return scored.where(F.abs("sigma") > sigma_threshold)

    return QueryCheck(name="", column=column, find=find_outliers)


@expectation
def expect_column_values_to_be_within_n_moving_stdevs(
    column: str,
    time_column: str,
    as_of: datetime,
    group_by: Sequence[str] = (),
    unit: str = "day",
    lookback_periods: int = 1,
    trend_periods: int = 7,
    test_periods: int = 14,
    sigma_threshold: float | tuple[float, float] = 3,
    take_diffs: bool = True,
    take_logs: bool = True,
) -> QueryCheck:
    """Expect no outliers in each group's sums over the last `test_periods` complete periods.

    The tested metric, `change`, is derived from the period's `total`. By default it is
    log-transformed (0 where the log is undefined) and differenced at a lag of `lookback_periods`
    rows. Its z-score, `sigma`, uses the rolling `average` and `stddev` of the preceding
    `trend_periods` rows. Missing periods are not filled. Pass a tuple as `sigma_threshold` to set
    the allowed deviation below and above the average separately.
    """
    is_pair = isinstance(sigma_threshold, tuple)
    lower_sigma, upper_sigma = (
        sigma_threshold if is_pair else (sigma_threshold, sigma_threshold)
    )

    def find_outliers(df: DataFrame) -> DataFrame:
        totals = (
            df.where(F.isnotnull(time_column))
            .groupBy(*group_by, time_trunc(unit, time_column).alias("period_start"))
            .agg(F.sum(column).alias("total"))
        )
        # Each window partition has one row per period, so its size is bounded even for skewed keys.
        series_window = Window.partitionBy(*group_by).orderBy("period_start")
        trend_window = series_window.rowsBetween(-trend_periods, -1)
        metric = or_zero(
            log_natural("total") if take_logs else named("total").cast("double")
        )
        lagged_metric = F.lag(metric, lookback_periods, 0.0).over(series_window)
        changes = totals.withColumn(
            "change", metric - lagged_metric if take_diffs else metric
        )
        stats = {
            "average": F.avg("change").over(trend_window),
            "stddev": F.stddev("change").over(trend_window),
        }
        current_period = time_trunc(unit, as_of)
        return (
            _with_z_score(changes.withColumns(stats), "change")
            .where(
                in_range(
                    "period_start",
                    time_add(unit, -test_periods, current_period),
                    current_period,
                )
            )
            .where(~named("sigma").between(-lower_sigma, upper_sigma))
        )

    return QueryCheck(name="", column=column, find=find_outliers)


def _with_z_score(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn("sigma", z_score(column, "average", "stddev"))
