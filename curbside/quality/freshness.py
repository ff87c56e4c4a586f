"""Source freshness, measured from the latest load timestamp."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.columns import ColumnLike, named
from curbside.functions.times import seconds_between, wall_clock


def source_freshness(
    df: DataFrame,
    loaded_at: str,
    as_of: datetime,
    warn_after: timedelta = timedelta.max,
    error_after: timedelta = timedelta.max,
    where: ColumnLike = "true",
) -> DataFrame:
    """Return one row with `max_loaded_at`, `age_seconds` and `status` ('error' for empty input)."""
    age = named("age_seconds")
    status = (
        F.when(age.isNull() | (age > error_after.total_seconds()), "error")
        .when(age > warn_after.total_seconds(), "warn")
        .otherwise("pass")
    )
    return (
        df.where(where)
        .agg(F.max(wall_clock(loaded_at)).alias("max_loaded_at"))
        .withColumn("age_seconds", seconds_between("max_loaded_at", as_of))
        .withColumn("status", status)
    )
