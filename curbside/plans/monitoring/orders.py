"""Monitors for the `order_header` table.

Each monitor appends its metrics to the warehouse's metric history. Anomaly monitors also record
their status in the check results.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.columns import named
from curbside.functions.times import wall_clock
from curbside.monitoring.column_metrics import Metric
from curbside.monitoring.runs import MonitorRun, history_table
from curbside.monitoring.settings import AnomalyRule, Monitor, Period
from curbside.plans.defaults import RUN_TIME
from curbside.sources.catalog import read_source
from curbside.sources.tables import Warehouse

ORDERS_MONITOR = Monitor("order_header", timestamp_column="order_ts")
SCORE_COLUMNS = ("metric_value", "training_avg", "anomaly_score", "is_anomalous")


def collect_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Record 64 days of daily order metrics.

    Covers the overall order count, plus revenue, average total and anonymous orders per truck.
    """
    dimensions = ("truck_id",)
    metrics = [
        Metric("row_count", name="orders"),
        Metric("sum", "order_total", dimensions, name="revenue"),
        Metric("average", "order_total", dimensions, name="average_total"),
        Metric("null_count", "customer_id", dimensions, name="anonymous_orders"),
    ]
    run = _create_monitor_run(
        spark, output_dir, run_time, training_period=Period(64, "day")
    )
    return run.collect(_read_orders(spark, data_dir), metrics).select(
        "metric_name",
        "column_name",
        "dimension_value",
        "bucket_start",
        "bucket_end",
        "metric_value",
        "id",
    )


def incremental_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = tuple(
        RUN_TIME - timedelta(days) for days in (8, 7, 3, 0)
    ),
) -> DataFrame:
    """Backfill daily order counts incrementally, using only orders loaded before each run time.

    Each run computes only missing and recent days; `times_measured` shows how often a day was
    computed.
    """
    orders_df = _read_orders(spark, data_dir)
    metric = Metric("row_count", name="orders_loaded")
    warehouse = Warehouse(spark, output_dir)
    for run_time in run_times:
        MonitorRun(ORDERS_MONITOR, warehouse, run_time).collect(
            filter_loaded_before(orders_df, run_time), [metric]
        )
    return (
        history_table(warehouse)
        .read([ORDERS_MONITOR.table_name])
        .where(named("metric_name") == metric.name)
        .groupBy("bucket_start")
        .agg(
            F.max_by("metric_value", F.struct("updated_at", "created_at")).alias(
                "metric_value"
            ),
            F.max("updated_at").alias("updated_at"),
            F.count_distinct("updated_at").cast("int").alias("times_measured"),
        )
    )


def volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Detect anomalies in daily order counts over the last two weeks."""
    scores_df = _create_monitor_run(spark, output_dir, run_time).volume_anomalies(
        _read_orders(spark, data_dir)
    )
    return scores_df.select(
        "bucket_start",
        "bucket_end",
        "metric_value",
        "training_avg",
        "training_set_size",
        "anomaly_score",
        "is_anomalous",
    )


def seasonal_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Detect anomalies in hourly order counts, compared with the same hour in previous weeks."""
    seasonal_rule = AnomalyRule(seasonality="hour_of_week")
    run = _create_monitor_run(
        spark, output_dir, run_time, bucket=Period(1, "hour"), rule=seasonal_rule
    )
    scores_df = run.volume_anomalies(_read_orders(spark, data_dir))
    return scores_df.select(
        "bucket_start", "bucket_end", "bucket_seasonality", *SCORE_COLUMNS
    )


def freshness_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Detect anomalies in each day's longest interval without an order."""
    scores_df = _create_monitor_run(spark, output_dir, run_time).freshness_anomalies(
        _read_orders(spark, data_dir)
    )
    return scores_df.select("bucket_start", *SCORE_COLUMNS)


def event_freshness_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Detect anomalies in each day's maximum lag between order time and load time."""
    run = _create_monitor_run(spark, output_dir, run_time, timestamp_column="loaded_at")
    scores_df = run.event_freshness_anomalies(
        _read_orders(spark, data_dir), event_time="order_ts"
    )
    return scores_df.select("bucket_start", *SCORE_COLUMNS)


def table_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Score app order volume and freshness in 12-hour buckets, with a 12-hour detection delay."""
    run = _create_monitor_run(
        spark,
        output_dir,
        run_time,
        where="order_channel = 'app'",
        bucket=Period(12, "hour"),
        detection_delay=timedelta(hours=12),
    )
    scores_df = run.table_anomalies(_read_orders(spark, data_dir))
    return scores_df.select("metric_name", "bucket_start", *SCORE_COLUMNS)


def column_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Detect anomalies in daily `order_total` statistics for each currency."""
    scores_df = _create_monitor_run(spark, output_dir, run_time).column_anomalies(
        _read_orders(spark, data_dir), "order_total", dimensions=["order_currency"]
    )
    return scores_df.select(
        "dimension_value", "metric_name", "bucket_start", *SCORE_COLUMNS
    )


def all_columns_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Detect anomalies in each column's daily averages and null, zero and missing counts.

    ID and shift time columns are excluded.
    """
    scores_df = _create_monitor_run(spark, output_dir, run_time).all_columns_anomalies(
        _read_orders(spark, data_dir),
        ["null_count", "average", "zero_count", "average_length", "missing_count"],
        exclude_prefix="shift",
        exclude_regexp=".*_id$",
    )
    return scores_df.select(
        "column_name", "metric_name", "bucket_start", *SCORE_COLUMNS
    )


def dimension_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Score daily order counts by currency and channel to detect segments that spike or vanish."""
    scores_df = _create_monitor_run(spark, output_dir, run_time).dimension_anomalies(
        _read_orders(spark, data_dir), ["order_currency", "order_channel"]
    )
    return scores_df.select("dimension_value", "bucket_start", *SCORE_COLUMNS)


def filter_loaded_before(orders_df: DataFrame, run_time: datetime) -> DataFrame:
    """Return the orders loaded before `run_time`, reproducing the input of a run at that time."""
    return orders_df.where(named("loaded_at") < wall_clock(run_time))


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, ORDERS_MONITOR.table_name)


def _create_monitor_run(
    spark: SparkSession, output_dir: str | None, run_time: datetime, **overrides
) -> MonitorRun:
    return MonitorRun(
        replace(ORDERS_MONITOR, **overrides), Warehouse(spark, output_dir), run_time
    )
