"""Monitor tables without a timestamp column by measuring a full snapshot on each run."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.concurrency import run_concurrently
from curbside.functions.columns import any_of, named
from curbside.functions.times import wall_clock
from curbside.monitoring.buckets import WholeTableBucket
from curbside.monitoring.column_metrics import Metric
from curbside.monitoring.metrics import measure
from curbside.monitoring.runs import history_table, matches_monitor_metrics
from curbside.monitoring.scoring import flag_anomalies, trailing_scores
from curbside.monitoring.settings import AnomalyRule, Monitor, Period
from curbside.operators.frames import union_by_name
from curbside.quality.results import record_results
from curbside.quality.suite import verdict
from curbside.scratch import materialize
from curbside.sources.tables import Warehouse


@dataclass(frozen=True)
class SnapshotSource:
    """A point-in-time reader for a table, and the metrics to compute on each snapshot."""

    at: Callable[[datetime], DataFrame]
    metrics: Sequence[Metric]


def monitor_snapshots(
    warehouse: Warehouse,
    tables: Mapping[str, SnapshotSource],
    run_times: Sequence[datetime],
    training_period: Period = Period(14, "day"),
    rule: AnomalyRule = AnomalyRule(),
) -> DataFrame:
    """Compute table metrics at each run time and score each run against the history as of that run.

    Each run writes its metrics to the history in one append. Runs are independent, so a backfill
    computes them concurrently and then scores them all in one pass.
    """
    history = history_table(warehouse)
    monitors = {name: Monitor(name) for name in tables}

    def append_run_metrics(run_time: datetime) -> None:
        bucket = WholeTableBucket(run_time)
        metric_dfs = (
            measure(table.at(run_time), table.metrics, monitors[name], bucket, run_time)
            for name, table in tables.items()
        )
        history.append(union_by_name(metric_dfs))

    run_concurrently(warehouse.spark, append_run_metrics, run_times)
    is_monitored = any_of(
        matches_monitor_metrics(monitors[name], table.metrics)
        for name, table in tables.items()
    )
    scores = trailing_scores(
        history.read(tables).where(is_monitored), training_period, rule
    )
    run_scores = scores.where(named("bucket_end").isin(*map(wall_clock, run_times)))
    flagged = materialize(flag_anomalies(run_scores, rule, latest="bucket_end"))
    failures = F.expr("bigint(is_anomalous)")
    results = flagged.select(
        F.expr("full_table_name AS table_name"),
        "column_name",
        F.expr("metric_name AS check_name"),
        failures.alias("failures"),
        verdict(failures).alias("status"),
        F.expr("bucket_end AS run_time"),
    )
    record_results(warehouse, "anomaly_detection", results, "run_time")
    return flagged
