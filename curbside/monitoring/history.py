"""Views over the full metric history of all monitored tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.columns import is_true, named
from curbside.functions.scores import z_score
from curbside.functions.times import wall_clock
from curbside.monitoring.scoring import RESULT_KEY
from curbside.operators.windows import SplitWindow, nulls_last

SENSITIVITIES = (1.5, 2, 2.5, 3, 3.5, 4, 4.5)


def pooled_scores(
    history: DataFrame, since: datetime, sensitivity: float = 3
) -> DataFrame:
    """Compute expanding-window z-scores for measurements whose bucket ends at or after `since`.

    All dimension values and settings of a metric are pooled, so a series can be as large as a
    table's entire history. Older rows are used only as training data.
    """
    order_by = ["bucket_start", "bucket_end", "id", "updated_at"]
    points = history.where("metric_value IS NOT NULL").select(
        *RESULT_KEY, *order_by, "metric_value"
    )
    window = SplitWindow.fit(
        points, RESULT_KEY, [*nulls_last(order_by[0]), *order_by[1:]]
    )
    stats = window.running_stats("metric_value")
    stats_df = window.with_columns(window.gathered(points).distinct(), {"stats": stats})
    score = z_score("metric_value", "stats.mean", "stats.stddev")
    return (
        stats_df.where(named("bucket_end") >= wall_clock(since))
        .select(
            "id",
            "updated_at",
            *RESULT_KEY,
            "bucket_end",
            F.expr("metric_value AS latest_metric_value"),
            F.expr("stats.size AS training_set_size"),
            F.expr("stats.mean AS training_avg"),
            F.expr("stats.stddev AS training_stddev"),
            score.alias("anomaly_score"),
        )
        .withColumn("is_anomaly", is_true(F.abs("anomaly_score") > sensitivity))
    )


def threshold_sensitivity(
    scores: DataFrame, sensitivities: Sequence[float] = SENSITIVITIES
) -> DataFrame:
    """Return scores that reach any threshold, with a flag per threshold, e.g. `is_anomaly_2_5`."""
    abs_score = F.abs("anomaly_score")
    flags = {
        f"is_anomaly_{level:g}".replace(".", "_"): abs_score >= level
        for level in sensitivities
    }
    return scores.where(abs_score >= min(sensitivities)).withColumns(flags)


def history_spans(history: DataFrame) -> DataFrame:
    """Return the first and last bucket end stored for each metric configuration."""
    return history.groupBy(*RESULT_KEY, "metric_properties").agg(
        F.min("bucket_end").alias("first_bucket_end"),
        F.max("bucket_end").alias("last_bucket_end"),
    )
