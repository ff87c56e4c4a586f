"""Run histories, alerts, root causes and exports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbside.monitoring import run_log
from curbside.monitoring.column_metrics import (
    COLUMN_METRICS,
    column_metrics,
    metrics_for_columns,
)
from curbside.monitoring.lineage import root_causes
from curbside.plans.defaults import RUN_TIME
from curbside.sources.catalog import read_source
from curbside.sources.export import dump_table
from curbside.sources.tables import Warehouse

EXPORTED_COLUMNS = (
    "unique_id",
    "model_execution_id",
    "generated_at",
    "created_at",
    "status",
    "message",
    "execution_time",
    "full_refresh",
    "compiled_code",
)


def model_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model, lookup and snapshot runs with their owner, recency and order within the day."""
    return run_log.model_run_results(read_source(spark, data_dir, "run_results"))


def job_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, end time and duration of each scheduled job run."""
    invocations = read_source(spark, data_dir, "run_results").select("invocation.*")
    return run_log.job_run_results(invocations)


def run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for failed checks and models, anomalies, schema changes and stale sources."""
    return run_log.alerts(read_source(spark, data_dir, "run_results"))


def skipped_run_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skipped node with the failed upstream nodes that blocked it."""
    return root_causes(read_source(spark, data_dir, "run_results"))


def column_metrics_snapshot(
    spark: SparkSession, data_dir: str, table: str = "run_results"
) -> DataFrame:
    """Profile each column of a table with all metrics that apply to its data type."""
    df = read_source(spark, data_dir, table)
    return column_metrics(df, metrics_for_columns(df, COLUMN_METRICS)).drop(
        "metric_type"
    )


def export_run_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime | None = None,
    until: datetime = RUN_TIME,
    days_back: int = 7,
    deprecated: Sequence[str] = (),
) -> DataFrame:
    """Export each node's latest log record to CSV if it is in the time range, then read it back."""
    return dump_table(
        read_source(spark, data_dir, "run_results"),
        Warehouse(spark, output_dir).path("run_log_export"),
        "created_at",
        until,
        since,
        days_back,
        latest_per=["unique_id"],
        latest_by=["generated_at", "model_execution_id"],
        where="resource_type != 'source'",
        columns=EXPORTED_COLUMNS,
        deprecated=deprecated,
    )
