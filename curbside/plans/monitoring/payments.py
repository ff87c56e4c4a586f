"""Volume anomaly monitoring for card payments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbside.monitoring.runs import MonitorRun
from curbside.monitoring.settings import AnomalyRule, Monitor, Period
from curbside.plans.defaults import RUN_TIME
from curbside.sources.catalog import read_source
from curbside.sources.tables import Warehouse

PAYMENTS_MONITOR = Monitor(
    "customer_transactions",
    timestamp_column="tx_datetime",
    rule=AnomalyRule(
        direction="drop",
        seasonality="day_of_week",
        detection_period=Period(1, "week"),
        fail_on_zero=True,
    ),
)


def weekday_payment_drops(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Score daily payment volume with day-of-week seasonality and flag drops in the last week."""
    run = MonitorRun(PAYMENTS_MONITOR, Warehouse(spark, output_dir), run_time)
    return run.volume_anomalies(
        read_source(spark, data_dir, PAYMENTS_MONITOR.table_name)
    ).select(
        "bucket_start", "metric_value", "training_avg", "anomaly_score", "is_anomalous"
    )
