"""Build the staging views, marts and feature tables, and log the results."""

import logging
import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from curbside.concurrency import run_concurrently
from curbside.models import features, marts
from curbside.operators.frames import create_literal_df
from curbside.quality.results import RUN_LOG_TABLE, append_log_entries
from curbside.sources.catalog import (
    POS_SOURCES,
    STAGING_VIEWS,
    read_source,
    staging_view,
)
from curbside.sources.tables import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """A table's transformation function and its sources, in argument order."""

    define: Callable[..., DataFrame]
    sources: Sequence[str]
    takes_run_time: bool = False


TABLE_MODELS = {
    "orders_mart": Model(
        marts.orders_mart,
        [
            "order_detail",
            "order_header",
            "truck",
            "menu",
            "franchise",
            "pos_location",
            "customer_loyalty",
        ],
    ),
    "customer_loyalty_metrics": Model(
        marts.customer_loyalty_metrics, ["customer_loyalty", "order_header"]
    ),
    "sales_metrics_by_location": Model(
        marts.sales_metrics_by_location, ["pos_location", "truck", "order_header"]
    ),
    "transaction_features": Model(
        features.transaction_features, ["customer_transactions"], takes_run_time=True
    ),
    "customer_features": Model(features.customer_features, ["customer_transactions"]),
    "terminal_features": Model(features.terminal_features, ["customer_transactions"]),
}
VIEW_MODELS = {STAGING_VIEWS[source]: source for source in POS_SOURCES}


class BuildResult(NamedTuple):
    """The status and metrics of a single model build."""

    model: str
    materialization: str
    status: str
    row_count: int | None = None
    execution_time: float = 0.0
    message: str | None = None


_BUILD_RESULT_SCHEMA = (
    "model string, materialization string, status string, row_count bigint,"
    " execution_time double, message string"
)


@dataclass(frozen=True)
class ModelBuild:
    """A build run that reads sources from `data_dir` and writes models to a warehouse."""

    data_dir: str
    warehouse: Warehouse
    run_time: datetime

    def table(self, name: str, resume: bool = False) -> DataFrame:
        """Rebuild and return a table. With `resume`, reuse one already built for this run time."""
        model = TABLE_MODELS[name]
        target = self.warehouse.table(name)
        if resume and target.progress() == self.run_time.isoformat():
            return target.read()
        args = [self._source(source) for source in model.sources]
        if model.takes_run_time:
            args.append(self.run_time)
        return target.replace(model.define(*args), progress=self.run_time.isoformat())

    def run(
        self,
        select: Collection[str] | None = None,
        resume: bool = False,
        held_back: Collection[str] = (),
    ) -> DataFrame:
        """Build the selected models and their upstream views; log and return one row per model.

        A failed model keeps its previous table and does not stop the others. Tables downstream of
        a failed view are skipped, as are models that depend on a source in `held_back`.
        Rerun to complete a partial build.
        """
        selected = set(select or [*VIEW_MODELS, *TABLE_MODELS])
        if unknown := selected - {*VIEW_MODELS, *TABLE_MODELS}:
            raise ValueError(f"unknown models: {', '.join(sorted(unknown))}")
        tables = [name for name in TABLE_MODELS if name in selected]
        deps = {source for name in tables for source in TABLE_MODELS[name].sources}
        views = [
            name
            for name, source in VIEW_MODELS.items()
            if name in selected or source in deps
        ]

        def build_view(name: str) -> BuildResult:
            if VIEW_MODELS[name] in held_back:
                return BuildResult(name, "view", "skipped")
            return try_build_model(
                name, "view", lambda: self._source(VIEW_MODELS[name])
            )

        spark = self.warehouse.spark
        results = run_concurrently(spark, build_view, views)
        failed_sources = {
            VIEW_MODELS[view.model] for view in results if view.status != "success"
        }

        def build_table(name: str) -> BuildResult:
            if failed_sources.union(held_back).intersection(TABLE_MODELS[name].sources):
                return BuildResult(name, "table", "skipped")
            return try_build_model(name, "table", lambda: self.table(name, resume))

        results += run_concurrently(spark, build_table, tables)
        return log_build_results(self.warehouse, results, self.run_time)

    def _source(self, name: str) -> DataFrame:
        reader = staging_view if name in STAGING_VIEWS else read_source
        return reader(self.warehouse.spark, self.data_dir, name)


def try_build_model(
    name: str, materialization: str, build: Callable[[], DataFrame]
) -> BuildResult:
    """Build a model and count its rows, returning an error result on a Spark exception."""
    start_time = time.monotonic()
    try:
        result = BuildResult(name, materialization, "success", build().count())
    except (PySparkException, Py4JJavaError) as exc:
        log.exception("Model %s failed", name)
        result = BuildResult(name, materialization, "error", message=str(exc))
    return result._replace(execution_time=time.monotonic() - start_time)


def log_build_results(
    warehouse: Warehouse, results: Sequence[BuildResult], run_time: datetime
) -> DataFrame:
    """Append build results to the run log and return the stored entries."""
    results_df = create_literal_df(warehouse.spark, results, _BUILD_RESULT_SCHEMA)
    return append_log_entries(warehouse, RUN_LOG_TABLE, results_df, run_time)
