"""Run a monitor: compute metrics, append them to the history, score them and record results."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.columns import any_of, named
from curbside.functions.times import wall_clock
from curbside.monitoring.buckets import Buckets, TimeBuckets, training_buckets
from curbside.monitoring.column_metrics import (
    DEFAULT_COLUMN_METRICS,
    Metric,
    metrics_for_columns,
)
from curbside.monitoring.metrics import HISTORY_SCHEMA, measure, metric_properties
from curbside.monitoring.scoring import (
    anomaly_results,
    anomaly_scores,
    get_latest_metrics,
    flag_anomalies,
)
from curbside.monitoring.settings import Monitor
from curbside.quality.results import record_results
from curbside.scratch import materialize
from curbside.sources.tables import Table, Warehouse

HISTORY_TABLE = "monitor_metrics"


def history_table(warehouse: Warehouse) -> Table:
    """Return the shared metric history table, partitioned by table name for partition pruning."""
    return warehouse.table(HISTORY_TABLE, partition_by=named("full_table_name"))


def matches_monitor_metrics(monitor: Monitor, metrics: Sequence[Metric]) -> Column:
    """Build a predicate matching history rows for these metrics and this monitor's settings."""
    labels_by_properties = {}
    for metric in metrics:
        label = f"{metric.column or ''}/{metric.name}"
        labels_by_properties.setdefault(metric_properties(monitor, metric), []).append(
            label
        )
    row_label = F.expr("concat(coalesce(column_name, ''), '/', metric_name)")
    return (named("full_table_name") == monitor.table_name) & any_of(
        (named("metric_properties") == properties) & row_label.isin(labels)
        for properties, labels in labels_by_properties.items()
    )


def record_anomaly_results(
    warehouse: Warehouse, results: DataFrame, run_time: datetime
) -> DataFrame:
    """Write the output of `anomaly_results` to the check results and return the stored rows."""
    column_mapping = {"full_table_name": "table_name", "metric_name": "check_name"}
    check_results = results.withColumnsRenamed(column_mapping)
    recorded = record_results(warehouse, "anomaly_detection", check_results, run_time)
    return recorded.toDF(*results.columns)


@dataclass(frozen=True)
class MonitorRun:
    """A single run of a monitor, which stores its metric history and results in a warehouse.

    The `*_anomalies` methods return every scored value, with `is_anomalous` marking the failures.
    """

    monitor: Monitor
    warehouse: Warehouse
    run_time: datetime

    def collect(self, df: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
        """Append metrics to the history without scoring them and return their latest versions."""
        if len({metric.name for metric in metrics}) < len(metrics):
            raise ValueError("every collected metric needs a name of its own")
        self._measure_and_store(df, metrics)
        return get_latest_metrics(self._stored(metrics))

    def anomalies(
        self, df: DataFrame, metrics: Sequence[Metric], report_if: str = "true"
    ) -> DataFrame:
        """Compute and score the given metrics, reporting only rows that match `report_if`."""
        self._measure_and_store(df, metrics)
        rule = self.monitor.rule
        scores = materialize(anomaly_scores(self._stored(metrics), rule))
        latest_bucket_end = scores.agg(F.max("bucket_end")).first()[0]
        flagged = flag_anomalies(
            scores, rule, latest_bucket_end or self.run_time
        ).where(report_if)
        record_anomaly_results(
            self.warehouse, anomaly_results(flagged, rule), self.run_time
        )
        return flagged

    def volume_anomalies(self, df: DataFrame) -> DataFrame:
        """Detect anomalous row counts."""
        return self.table_anomalies(df, ["row_count"])

    def freshness_anomalies(self, df: DataFrame) -> DataFrame:
        """Detect unusually long gaps between new rows."""
        return self.table_anomalies(df, ["freshness"])

    def event_freshness_anomalies(self, df: DataFrame, event_time: str) -> DataFrame:
        """Detect unusually long delays from `event_time` to the monitor's timestamp column."""
        return self.anomalies(df, [Metric("event_freshness", event_time=event_time)])

    def table_anomalies(
        self, df: DataFrame, metric_types: Collection[str] = ("row_count", "freshness")
    ) -> DataFrame:
        """Detect anomalies in several table-level metrics at once."""
        return self.anomalies(df, [Metric(name) for name in metric_types])

    def dimension_anomalies(
        self, df: DataFrame, dimensions: Sequence[str], report_if: str = "true"
    ) -> DataFrame:
        """Detect anomalous row counts for each combination of dimension values."""
        return self.anomalies(
            df, [Metric("row_count", None, dimensions, "dimension")], report_if
        )

    def column_anomalies(
        self,
        df: DataFrame,
        column: str,
        metric_types: Collection[str] = DEFAULT_COLUMN_METRICS,
        dimensions: Sequence[str] = (),
    ) -> DataFrame:
        """Detect anomalies in one column, using the metrics that apply to its data type."""
        metrics = metrics_for_columns(
            df.select(named(column)), metric_types, dimensions=dimensions
        )
        return self.anomalies(df, metrics)

    def all_columns_anomalies(
        self,
        df: DataFrame,
        metric_types: Collection[str] = DEFAULT_COLUMN_METRICS,
        exclude_prefix: str | None = None,
        exclude_regexp: str | None = None,
        dimensions: Sequence[str] = (),
    ) -> DataFrame:
        """Detect anomalies in all non-excluded columns in a single scan."""
        metrics = metrics_for_columns(
            df, metric_types, exclude_prefix, exclude_regexp, dimensions
        )
        return self.anomalies(df, metrics)

    def _measure_and_store(self, df: DataFrame, metrics: Sequence[Metric]) -> None:
        if not metrics:
            raise ValueError("there is no metric to measure")
        history = history_table(self.warehouse)
        buckets, prior_metrics = self._buckets(), None
        if history.exists():
            prior_metrics = self._stored(metrics)
            if self.monitor.incremental and isinstance(buckets, TimeBuckets):
                buckets = buckets.skipping(
                    self._settled(buckets, prior_metrics, len(metrics))
                )
            if self.monitor.zeros_for == "stored":
                is_prior_run = named("updated_at") < wall_clock(self.run_time)
                prior_metrics = self._series(metrics).where(is_prior_run)
        history.append(
            measure(df, metrics, self.monitor, buckets, self.run_time, prior_metrics)
        )

    def _settled(
        self, buckets: TimeBuckets, history: DataFrame, metric_count: int
    ) -> int:
        """Count the leading buckets that have every metric stored and are too old to recompute."""
        metric_keys = F.collect_set(F.struct("column_name", "metric_name"))
        bucket_counts = history.groupBy("bucket_start").agg(
            F.size(metric_keys).alias("metrics")
        )
        complete_starts = {
            row.bucket_start
            for row in bucket_counts.collect()
            if row.metrics >= metric_count
        }
        detection_days = timedelta(days=self.monitor.rule.detection_period.whole_days)
        cutoff = self.run_time - self.monitor.detection_delay - detection_days
        cutoff_index = max(buckets.number_at(datetime.combine(cutoff, time())), 0)
        return next(
            (
                i
                for i in range(cutoff_index)
                if buckets.boundary(i) not in complete_starts
            ),
            cutoff_index,
        )

    def _buckets(self) -> Buckets:
        return training_buckets(self.monitor, self.run_time)

    def _series(self, metrics: Sequence[Metric]) -> DataFrame:
        """Read all versions of these metrics stored after any rebuild, up to and including this run."""
        monitor = self.monitor
        computed_at = named("updated_at")
        history = history_table(self.warehouse).read(
            [monitor.table_name], HISTORY_SCHEMA
        )
        if monitor.rebuilt_at:
            history = history.where(computed_at > wall_clock(monitor.rebuilt_at))
        history_as_of_run = history.where(computed_at <= wall_clock(self.run_time))
        return history_as_of_run.where(matches_monitor_metrics(monitor, metrics))

    def _stored(self, metrics: Sequence[Metric]) -> DataFrame:
        """Return the rows from `_series` that fall within the training period."""
        monitor = self.monitor
        buckets = self._buckets()
        history = self._series(metrics)
        training_start = datetime.combine(
            buckets.end - timedelta(days=monitor.training_days), time()
        )
        if isinstance(buckets, TimeBuckets):
            # Multi-unit buckets align to the training period start, which shifts between runs.
            aligned_start = buckets.start_of(buckets.number_of("bucket_start"))
            history = history.where(named("bucket_start") == aligned_start)
            training_start = buckets.start
        bucket_end = named("bucket_end")
        return history.where(
            (bucket_end > wall_clock(training_start))
            & (bucket_end <= wall_clock(buckets.end))
        )
