"""Number series, date spines and zero-filled grids."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.arithmetic import or_zero
from curbside.functions.columns import ColumnLike, aliased, as_column, named
from curbside.functions.dates import date_of
from curbside.functions.relative import RunClock
from curbside.functions.times import periods_between, time_add


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Return a DataFrame with `generated_number` from 1 to `upper_bound`, inclusive."""
    if upper_bound <= 0:
        raise ValueError("the upper bound must be positive")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def date_spine(
    spark: SparkSession, unit: str, start: date | Column, end: date | Column
) -> DataFrame:
    """Generate one `date_<unit>` row per period from `start` (inclusive) to `end` (exclusive)."""
    num_periods = spark.range(1).select(periods_between(unit, start, end)).first()[0]
    period_start = time_add(unit, named("id"), start).alias(f"date_{unit}")
    return spark.range(max(num_periods, 0)).select(period_start)


def base_dates(
    spark: SparkSession, clock: RunClock, num_periods: int, unit: str = "day"
) -> DataFrame:
    """Generate a date spine from `num_periods` periods before today through the end of today."""
    return date_spine(
        spark, unit, time_add(unit, -num_periods, clock.today()), clock.tomorrow()
    )


def explode_range(first: ColumnLike, last: ColumnLike) -> Column:
    """Explode an inclusive date or integer range. An empty or null range produces no rows."""
    first, last = as_column(first), as_column(last)
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def fill_with_zeros(
    df: DataFrame,
    keys: Sequence[str],
    step_column: str,
    last: Column,
    first: Column | None = None,
) -> DataFrame:
    """Fill gaps in each key's series through step `last`, setting new rows' value columns to 0.

    `df` must have one row per key and `step_column`, an integer such as a day number. A series
    starts at `first` if given, otherwise at its own first row. A row with a null step only
    registers its key. Each row is exploded to fill the gap after it, which avoids shuffling the
    filled grid.
    """
    window = Window.partitionBy(*keys).orderBy(step_column)
    start = named(step_column)
    if first is not None:
        start = F.when(F.row_number().over(window) == 1, first).otherwise(start)
    ranges_df = df.withColumns(
        {"_from": start, "_to": F.coalesce(F.lead(step_column).over(window) - 1, last)}
    )
    is_original_row = named("_step") == named(step_column)
    value_columns = [name for name in df.columns if name not in (*keys, step_column)]
    return ranges_df.withColumn("_step", explode_range("_from", "_to")).select(
        *keys,
        named("_step").alias(step_column),
        *(
            or_zero(F.when(is_original_row, named(name))).alias(name)
            for name in value_columns
        ),
    )


def entity_day_grid(
    df: DataFrame,
    entity_column: str,
    time_column: str,
    measures: Mapping[str, ColumnLike],
) -> DataFrame:
    """Aggregate by entity and `day` over the table's date range, filling inactive days with 0.

    `day_number` starts at 1. Rows with a null entity only contribute to the date range.
    """
    daily_df = df.groupBy(
        entity_column, F.unix_date(date_of(time_column)).alias("_day")
    ).agg(*aliased(measures))
    bounds = {"first": F.min(time_column), "last": F.max(time_column)}
    bounds_df = df.agg(
        F.struct(
            *(F.unix_date(date_of(bound)).alias(name) for name, bound in bounds.items())
        )
    )
    first_day = bounds_df.scalar()["first"]
    last_day = bounds_df.scalar()["last"]
    grid_df = fill_with_zeros(
        daily_df.where(named(entity_column).isNotNull()),
        [entity_column],
        "_day",
        last_day,
        first_day,
    )
    return grid_df.select(
        entity_column,
        F.date_from_unix_date("_day").alias("day"),
        (named("_day") - first_day + 1).alias("day_number"),
        *measures,
    )
