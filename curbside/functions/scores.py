"""Statistical scores for anomaly detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.columns import ColumnLike, as_column

# Round scores so that floating-point summation order cannot affect threshold checks.
SCORE_DECIMALS = 6


def z_score(value: ColumnLike, mean: ColumnLike, stddev: ColumnLike) -> Column:
    """Compute the z-score. Return 0 if `stddev` is 0, or null if `stddev` is null."""
    stddev = as_column(stddev)
    score = F.try_divide(as_column(value).cast("double") - as_column(mean), stddev)
    return F.when(stddev == 0, 0.0).otherwise(F.round(score, SCORE_DECIMALS))
