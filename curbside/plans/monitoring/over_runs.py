"""Anomaly monitors that use calendar buckets or metrics stored by previous runs."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.concurrency import run_concurrently
from curbside.functions.columns import named
from curbside.functions.times import wall_clock
from curbside.monitoring.column_metrics import Metric
from curbside.monitoring.runs import MonitorRun
from curbside.monitoring.settings import Monitor, Period
from curbside.monitoring.snapshots import SnapshotSource, monitor_snapshots
from curbside.operators.frames import union_by_name
from curbside.operators.joins import materialize_lookup, join_summary
from curbside.plans.defaults import RUN_TIME
from curbside.plans.monitoring.orders import (
    ORDERS_MONITOR,
    SCORE_COLUMNS,
    filter_loaded_before,
)
from curbside.sources.catalog import read_source
from curbside.sources.tables import Warehouse

LONG_RANGE_MONITORS = (
    replace(ORDERS_MONITOR, training_period=Period(140, "day")),
    Monitor("customer_loyalty", "sign_up_date", training_period=Period(720, "day")),
)
AMOUNT_METRICS = ("null_count", "null_percent", "min", "max", "average")


def monthly_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Score order and sign-up volumes by calendar week and month, testing the latest bucket."""
    warehouse = Warehouse(spark, output_dir)

    def score_volume(monitor: Monitor) -> DataFrame:
        source_df = read_source(spark, data_dir, monitor.table_name)
        return (
            MonitorRun(monitor, warehouse, run_time)
            .volume_anomalies(source_df)
            .select(
                F.expr("full_table_name AS table_name"),
                F.lit(monitor.bucket.unit).alias("bucket_period"),
                "bucket_start",
                "bucket_end",
                "bucket_duration_hours",
                *SCORE_COLUMNS,
            )
        )

    monitors = [
        replace(monitor, bucket=Period(1, unit))
        for monitor in LONG_RANGE_MONITORS
        for unit in ("week", "month")
    ]
    return union_by_name(run_concurrently(spark, score_volume, monitors))


def snapshot_metrics_over_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = tuple(
        RUN_TIME - timedelta(days) for days in range(14, -1, -1)
    ),
) -> DataFrame:
    """Compute full-table order and line metrics per run and score them against previous runs.

    Each run includes the orders loaded before it, and all lines except those of pending orders.
    """
    orders = read_source(spark, data_dir, "order_header")
    lines = read_source(spark, data_dir, "order_detail")
    first_loads = orders.groupBy("order_id").agg(F.min("loaded_at").alias("loaded_at"))
    pending = materialize_lookup(
        first_loads.where(named("loaded_at") >= wall_clock(min(run_times)))
    )

    def get_lines_as_of(run_time: datetime) -> DataFrame:
        still_pending = pending.where(named("loaded_at") >= wall_clock(run_time))
        return join_summary(lines, still_pending, ["order_id"], "left_anti")

    def build_metrics(amount_column: str) -> list[Metric]:
        return [
            Metric("row_count"),
            *(Metric(name, amount_column) for name in AMOUNT_METRICS),
        ]

    tables = {
        "order_header": SnapshotSource(
            lambda as_of: filter_loaded_before(orders, as_of),
            build_metrics("order_total"),
        ),
        "order_detail": SnapshotSource(get_lines_as_of, build_metrics("price")),
    }
    return monitor_snapshots(
        Warehouse(spark, output_dir), tables, run_times
    ).selectExpr(
        "full_table_name AS table_name", "metric_name", "bucket_end", *SCORE_COLUMNS
    )


def vanished_dimension_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = tuple(
        RUN_TIME - timedelta(days) for days in (61, 14, 1, 0)
    ),
) -> DataFrame:
    """Count daily orders per truck and channel in each run and detect anomalies in the latest.

    A truck and channel pair stored by a previous run is zero-filled on days without rows, so it
    is still monitored after it disappears from the table.
    """
    orders = read_source(spark, data_dir, "order_header")
    warehouse = Warehouse(spark, output_dir)
    monitor = replace(ORDERS_MONITOR, zeros_for="stored")
    metrics = [
        Metric("row_count", dimensions=("truck_id", "order_channel"), name="dimension")
    ]
    *previous_runs, latest_run = (
        MonitorRun(monitor, warehouse, run_time) for run_time in sorted(run_times)
    )
    for run in previous_runs:
        run.collect(filter_loaded_before(orders, run.run_time), metrics)
    scores = latest_run.anomalies(
        filter_loaded_before(orders, latest_run.run_time), metrics
    )
    return scores.select("dimension_value", "bucket_start", *SCORE_COLUMNS)
