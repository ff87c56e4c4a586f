"""Compute a table's metrics per bucket as rows for the metric history."""

import json
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.functions.columns import aliased, named
from curbside.functions.keys import generate_surrogate_key
from curbside.functions.text import join_values
from curbside.functions.times import (
    in_range,
    period_number,
    period_start,
    periods_between,
    wall_clock,
)
from curbside.monitoring.buckets import Buckets, WholeTableBucket
from curbside.monitoring.column_metrics import Metric, column_metrics
from curbside.monitoring.settings import Monitor
from curbside.operators.frames import union_by_name
from curbside.operators.series import fill_with_zeros
from curbside.sources.schemas import SCHEMAS

HISTORY_SCHEMA = SCHEMAS["metric_history"]
SERIES_KEYS = (
    "full_table_name",
    "column_name",
    "metric_name",
    "dimension",
    "dimension_value",
    "metric_properties",
)
# Lookback for the last update before the first bucket, needed to compute that bucket's first gap.
FRESHNESS_LOOKBACK = timedelta(days=7)


def metric_properties(monitor: Monitor, metric: Metric) -> str:
    """Serialize the settings that define a metric to JSON. Changing them starts a new series."""
    properties = {
        "timestamp_column": monitor.timestamp_column,
        "where_expression": monitor.where,
        "time_bucket": {"period": monitor.bucket.unit, "count": monitor.bucket.count},
        "dimensions": list(metric.dimensions) or None,
    }
    if metric.event_time:
        properties["event_timestamp_column"] = metric.event_time
    return json.dumps(properties)


def measure(
    df: DataFrame,
    metrics: Sequence[Metric],
    monitor: Monitor,
    buckets: Buckets,
    run_time: datetime,
    history: DataFrame | None = None,
) -> DataFrame:
    """Compute the metrics for every bucket. Column metrics with the same dimensions share a scan.

    `history` holds stored measurements of these metrics. It is used to report a count of 0 for
    dimension values that no longer appear in the data.
    """
    filtered_df = df.where(monitor.where) if monitor.where else df
    is_whole_table = isinstance(buckets, WholeTableBucket)
    results = []
    metrics_by_dimensions = {}
    for metric in metrics:
        if metric.column or (
            is_whole_table and metric.type == "row_count" and not metric.dimensions
        ):
            metrics_by_dimensions.setdefault(metric.dimensions, []).append(metric)
        else:
            metric_df = _table_metric(filtered_df, metric, monitor, buckets, history)
            labels = {
                "metric_name": F.lit(metric.name),
                "metric_type": F.lit(metric.type),
            }
            results.append((metric, metric_df.withColumns(labels)))
    for dimensions, group in metrics_by_dimensions.items():
        # A global aggregation (no grouping keys) returns a row even for an empty table.
        keys = (
            [] if is_whole_table and not dimensions else ["_bucket", "dimension_value"]
        )
        results.append(
            (
                group[0],
                column_metrics(
                    _assign_buckets(filtered_df, buckets, dimensions), group, keys
                ),
            )
        )
    return union_by_name(
        _to_history_rows(result, metric, monitor, buckets, run_time)
        for metric, result in results
    )


def _table_metric(
    df: DataFrame,
    metric: Metric,
    monitor: Monitor,
    buckets: Buckets,
    history: DataFrame | None,
) -> DataFrame:
    if metric.type == "freshness":
        return freshness_metric(df, buckets)
    if metric.type == "event_freshness":
        return event_freshness_metric(df, buckets, metric.event_time)
    if metric.dimensions:
        metric_history = (
            None
            if history is None
            else history.where(named("metric_name") == metric.name)
        )
        return dimension_metric(
            df, buckets, metric.dimensions, metric_history, monitor.zeros_for == "seen"
        )
    return row_count_metric(df, buckets)


def row_count_metric(df: DataFrame, buckets: Buckets) -> DataFrame:
    """Count rows per bucket, returning 0 for empty buckets."""
    bucketed_df = _assign_buckets(df, buckets).selectExpr("_bucket", "true AS is_row")
    grouped = _pad_buckets(bucketed_df, buckets).groupBy("_bucket")
    return grouped.agg(F.count("is_row").alias("metric_value"))


def dimension_metric(
    df: DataFrame,
    buckets: Buckets,
    dimensions: Sequence[str],
    history: DataFrame | None = None,
    fill_new_values: bool = True,
) -> DataFrame:
    """Count rows per bucket and `dimension_value`, zero-filling gaps after a value first appears.

    If `fill_new_values` is False, only an appearance in `history` starts the zero-filling.
    """
    bucketed_df = _assign_buckets(df, buckets, dimensions).selectExpr(
        "dimension_value", "_bucket", "true AS is_row"
    )
    last_bucket = F.lit(buckets.count - 1)
    if history is not None:
        first_bucket = F.greatest(
            F.min(buckets.number_of("bucket_start")), F.lit(0)
        ).alias("first")
        known_values = (
            history.where("metric_value > 0")
            .groupBy("dimension_value")
            .agg(first_bucket)
        )
        bucket_spine = known_values.where(named("first") <= last_bucket).select(
            "dimension_value",
            F.explode(F.sequence("first", last_bucket)).alias("_bucket"),
        )
        bucketed_df = union_by_name([bucketed_df, bucket_spine])
    row_count = F.count("is_row").alias("metric_value")
    counts = bucketed_df.groupBy("dimension_value", "_bucket").agg(row_count)
    if not fill_new_values:
        return counts
    return fill_with_zeros(counts, ["dimension_value"], "_bucket", last=last_bucket)


def freshness_metric(df: DataFrame, buckets: Buckets) -> DataFrame:
    """Compute the longest gap between updates per bucket, in seconds, including any open gap.

    Updates are deduplicated to one per second, which bounds the rows sorted per bucket. The
    unpartitioned window across buckets uses only each bucket's first and last update.
    """
    if isinstance(buckets, WholeTableBucket):
        raise ValueError("freshness needs a timestamp column")
    updates = (
        df.where(
            in_range(buckets.column, buckets.start - FRESHNESS_LOOKBACK, buckets.end)
        )
        .select(period_number("second", buckets.column).alias("second"))
        .distinct()
        .withColumn("_bucket", buckets.number_of(period_start("second", "second")))
    )
    prev_update = F.lag("second").over(Window.partitionBy("_bucket").orderBy("second"))
    bucket_stats = (
        _pad_buckets(updates.withColumn("gap", named("second") - prev_update), buckets)
        .groupBy("_bucket")
        .agg(
            *aliased({"first": "min(second)", "last": "max(second)", "gap": "max(gap)"})
        )
    )
    window = Window.orderBy("_bucket")
    last_before_bucket = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_update = F.coalesce("last", last_before_bucket)
    end = period_number("second", buckets.end_of(named("_bucket")))
    return bucket_stats.select(
        "_bucket",
        F.greatest(
            "gap", named("first") - last_before_bucket, end - latest_update
        ).alias("metric_value"),
        period_start("second", latest_update).cast("string").alias("source_value"),
    ).where("_bucket >= 0 AND metric_value IS NOT NULL")


def event_freshness_metric(
    df: DataFrame, buckets: Buckets, event_time: str
) -> DataFrame:
    """Compute the maximum event-to-arrival latency per bucket, in seconds.

    Buckets with no latency values report the bucket duration. Tables without an arrival timestamp
    report the age of the latest event.
    """
    bucket = named("_bucket")
    if isinstance(buckets, WholeTableBucket):
        arrival_time = wall_clock(buckets.end)
        latency = F.min("delay")
    else:
        duration = periods_between(
            "second", buckets.start_of(bucket), buckets.end_of(bucket)
        )
        arrival_time = wall_clock(buckets.column)
        latency = F.coalesce(F.max("delay"), duration)
    delays = _assign_buckets(df, buckets).select(
        "_bucket",
        wall_clock(event_time).alias("event"),
        periods_between("second", event_time, arrival_time).alias("delay"),
    )
    return (
        _pad_buckets(delays, buckets)
        .groupBy("_bucket")
        .agg(
            latency.alias("metric_value"),
            F.max("event").cast("string").alias("source_value"),
        )
    )


def _assign_buckets(
    df: DataFrame, buckets: Buckets, dimensions: Sequence[str] = ()
) -> DataFrame:
    dimension_value = (
        join_values(dimensions) if dimensions else F.lit(None).cast("string")
    )
    grouping_cols = {"_bucket": buckets.number_of(), "dimension_value": dimension_value}
    return df.where(buckets.holds_row()).withColumns(grouping_cols)


def _pad_buckets(df: DataFrame, buckets: Buckets) -> DataFrame:
    """Add a null placeholder row to each bucket so that aggregations include empty buckets."""
    return union_by_name(
        [df, df.sparkSession.range(0, buckets.count, 1, 1).toDF("_bucket")]
    )


def _to_history_rows(
    metric_df: DataFrame,
    metric: Metric,
    monitor: Monitor,
    buckets: Buckets,
    run_time: datetime,
) -> DataFrame:
    start = buckets.start_of(named("_bucket"))
    end = buckets.end_of(named("_bucket"))
    history_df = metric_df.withColumns(
        {
            "full_table_name": F.lit(monitor.table_name),
            "bucket_start": start,
            "bucket_end": end,
            "bucket_duration_hours": periods_between("hour", start, end),
            "updated_at": wall_clock(run_time),
            "dimension": F.lit("; ".join(metric.dimensions) or None),
            "metric_properties": F.lit(metric_properties(monitor, metric)),
            "created_at": F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()),
        }
    ).to(StructType.fromDDL(HISTORY_SCHEMA))
    key_cols = [*SERIES_KEYS, "metric_type", "bucket_end"]
    return history_df.withColumn("id", generate_surrogate_key(key_cols))
