"""Order alerting: run one monitoring job of each type and build alerts from the stored results."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.concurrency import run_concurrently
from curbside.functions.columns import named
from curbside.functions.times import wall_clock
from curbside.models.build import try_build_model, log_build_results
from curbside.models.marts import orders_with_numeric_tax
from curbside.monitoring import drift
from curbside.monitoring.alert_feed import read_alerts
from curbside.monitoring.runs import MonitorRun
from curbside.plans.defaults import RUN_TIME
from curbside.plans.monitoring.orders import ORDERS_MONITOR, filter_loaded_before
from curbside.plans.validation.sources import record_freshness
from curbside.quality.check import FailureThresholds
from curbside.quality.generic import not_null
from curbside.quality.results import RESULTS_TABLE, record_results
from curbside.quality.suite import check_results, verdict
from curbside.scratch import materialize
from curbside.sources.catalog import read_source
from curbside.sources.tables import Warehouse

MISSING_TOTAL_THRESHOLDS = FailureThresholds(warn_above=5, error_above=30)
_NEW_CHANGES = "new_schema_changes"


def own_results_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = (
        datetime(2022, 3, 2),
        datetime(2022, 5, 12),
        RUN_TIME,
    ),
    without_warnings: bool = False,
) -> DataFrame:
    """Run the order checks, monitors and model build for each run time, then return the alerts."""
    warehouse = Warehouse(spark, output_dir)
    orders_df = read_source(spark, data_dir, "order_header")
    changes_df = drift.schema_changes(read_source(spark, data_dir, "column_snapshots"))
    changes_df = materialize(changes_df.select("detected_at"))
    for run_time in sorted(run_times):
        _OrderMonitoringRun(
            warehouse, filter_loaded_before(orders_df, run_time), changes_df, run_time
        ).run()
    return alert_feed(spark, warehouse.folder, without_warnings)


def alert_feed(
    spark: SparkSession, output_dir: str, without_warnings: bool = False
) -> DataFrame:
    """Return alerts for all check, monitor and build results stored in a warehouse."""
    return read_alerts(Warehouse(spark, output_dir), warnings=not without_warnings)


@dataclass(frozen=True, eq=False)
class _OrderMonitoringRun:
    warehouse: Warehouse
    orders: DataFrame
    changes: DataFrame
    run_time: datetime

    def run(self) -> None:
        steps = [
            self._volume,
            self._totals,
            self._freshness,
            self._schemas,
            self._model,
        ]
        run_concurrently(self.warehouse.spark, lambda step: step(), steps)

    def _totals(self) -> None:
        check = not_null("order_total").tolerating(MISSING_TOTAL_THRESHOLDS)
        results = check_results(
            {"order_header": self.orders}, {"order_header": [check]}
        )
        record_results(self.warehouse, "data_test", results, self.run_time)

    def _freshness(self) -> None:
        record_freshness(self.warehouse, {"order_header": self.orders}, self.run_time)

    def _volume(self) -> None:
        monitor = replace(ORDERS_MONITOR, incremental=False)
        MonitorRun(monitor, self.warehouse, self.run_time).volume_anomalies(self.orders)

    def _schemas(self) -> None:
        """Record the number of schema changes since the previous recorded run of this check."""
        now = wall_clock(self.run_time)
        history_df = self.warehouse.table(RESULTS_TABLE).read(
            if_missing="check_name string, run_time timestamp_ntz"
        )
        prior_runs_df = history_df.where(
            (named("check_name") == _NEW_CHANGES) & (named("run_time") < now)
        )
        last_run_time = prior_runs_df.agg(
            F.coalesce(F.max("run_time"), wall_clock(datetime.min))
        ).scalar()
        new_changes_df = self.changes.where(
            (named("detected_at") >= last_run_time) & (named("detected_at") < now)
        )
        result_df = new_changes_df.agg(
            F.lit("column_snapshots").alias("table_name"),
            F.expr("string(NULL) AS column_name"),
            F.lit(_NEW_CHANGES).alias("check_name"),
            F.count("*").alias("failures"),
            verdict(F.count("*")).alias("status"),
        )
        record_results(self.warehouse, "schema_change", result_df, self.run_time)

    def _model(self) -> None:
        model_name = "orders_with_numeric_tax"
        model_df = orders_with_numeric_tax(self.orders)
        build_result = try_build_model(
            model_name,
            "table",
            lambda: self.warehouse.table(model_name).replace(model_df),
        )
        log_build_results(self.warehouse, [build_result], self.run_time)
