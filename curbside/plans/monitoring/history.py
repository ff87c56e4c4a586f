"""Anomaly scores, check results and baselines from the metric history of all monitored tables."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.columns import named
from curbside.functions.times import wall_clock
from curbside.monitoring import history, scoring
from curbside.monitoring.baselines import clipped_baselines
from curbside.monitoring.metrics import SERIES_KEYS
from curbside.monitoring.runs import record_anomaly_results
from curbside.monitoring.settings import AnomalyRule
from curbside.operators.joins import join_lookup
from curbside.plans.defaults import RUN_TIME
from curbside.scratch import materialize
from curbside.sources.catalog import read_source
from curbside.sources.tables import Warehouse

TRAINING_PERIOD = timedelta(days=14)
TUNING_PERIOD = timedelta(days=7)


def history_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    incident_days: Sequence[date] = (date(2022, 7, 24),),
) -> DataFrame:
    """Compute anomaly scores for the last two weeks of each series, excluding `incident_days`."""
    exclude_condition = " OR ".join(
        f"metric_date = DATE '{day}'" for day in incident_days
    )
    in_scoring_period = _in_training_period(run_time) & (
        named("bucket_end") <= wall_clock(run_time)
    )
    rule = AnomalyRule(exclude=exclude_condition or None)
    return scoring.anomaly_scores(
        _read_metric_history(spark, data_dir), rule, in_scoring_period
    ).select(
        "id",
        "full_table_name",
        "metric_name",
        "bucket_end",
        "metric_value",
        "training_set_size",
        "training_avg",
        "training_stddev",
        "anomaly_score",
        "min_metric_value",
        "max_metric_value",
    )


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies in stored row counts, ignoring changes under 20% and always failing on zero.

    Only each monitor's last two days can be flagged, so a discontinued series raises no anomalies.
    """
    rule = AnomalyRule(spike_percent=20, drop_percent=20, fail_on_zero=True)
    scores_df = scoring.anomaly_scores(
        _read_metric_history(spark, data_dir), rule, "metric_type = 'row_count'"
    )
    scores_df = materialize(scores_df)
    monitor_keys = ["full_table_name", "metric_properties"]
    end_times_df = materialize(
        scores_df.groupBy(*monitor_keys).agg(F.max("bucket_end").alias("monitor_end"))
    )
    return scoring.flag_anomalies(
        join_lookup(scores_df, end_times_df, monitor_keys), rule, "monitor_end"
    ).select(
        "id",
        "full_table_name",
        "dimension_value",
        "bucket_end",
        "metric_value",
        "anomaly_score",
        "is_anomalous",
        "min_value",
        "max_value",
    )


def anomaly_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Record one check result per table, column and metric, failing on recent spikes and drops.

    Freshness metrics fail on spikes only. They are identified by name, regardless of stored type.
    """
    rule = AnomalyRule()
    history_df = _read_metric_history(spark, data_dir).withColumn(
        "metric_type", named("metric_name")
    )
    scores_df = scoring.anomaly_scores(history_df, rule, _in_training_period(run_time))
    results_df = scoring.anomaly_results(scoring.flag_anomalies(scores_df, rule), rule)
    return record_anomaly_results(Warehouse(spark, output_dir), results_df, run_time)


def metrics_anomaly_score(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Score the last week of each metric against its full history, pooled across dimensions."""
    return history.pooled_scores(
        _read_metric_history(spark, data_dir), run_time - TUNING_PERIOD
    )


def anomaly_threshold_sensitivity(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Show which of the last week's values each anomaly threshold from 1.5 to 4.5 would flag."""
    scores_df = metrics_anomaly_score(spark, data_dir, run_time).selectExpr(
        "id",
        "updated_at",
        *scoring.RESULT_KEY,
        "latest_metric_value",
        "training_avg AS metric_avg",
        "training_stddev AS metric_stddev",
        "anomaly_score",
    )
    return history.threshold_sensitivity(scores_df)


def monitors_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range of the stored history for each monitored metric."""
    return history.history_spans(_read_metric_history(spark, data_dir))


def clipped_metric_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' mean and standard deviation after iteratively removing outliers."""
    latest_df = scoring.get_latest_metrics(_read_metric_history(spark, data_dir))
    return clipped_baselines(latest_df, SERIES_KEYS, "metric_value")


def _read_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "metric_history")


def _in_training_period(run_time: datetime) -> Column:
    return named("bucket_end") > wall_clock(run_time - TRAINING_PERIOD)
