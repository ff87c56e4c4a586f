"""Jobs that build the marts and feature tables. Each job overwrites its table and returns it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbside.models.build import ModelBuild
from curbside.operators.frames import union_by_name
from curbside.plans.defaults import RUN_TIME
from curbside.plans.validation.sources import source_checks
from curbside.quality.check import FailureThresholds
from curbside.quality.results import record_results
from curbside.quality.suite import check_results
from curbside.sources.catalog import POS_SOURCES, read_source
from curbside.sources.tables import Warehouse

# Failure thresholds for each source's checks. The large sales tables always contain some invalid
# rows, so their checks only warn.
QUALITY_GATE_THRESHOLDS = {
    "franchise": FailureThresholds(warn_above=2, error_above=0),
    "pos_location": FailureThresholds(warn_above=2, error_above=100),
    "menu": FailureThresholds(warn_above=2, error_above=100),
    "truck": FailureThresholds(warn_above=2, error_above=100),
    "order_header": FailureThresholds(warn_above=2, error_above=100, severity="warn"),
    "order_detail": FailureThresholds(warn_above=2, error_above=100, severity="warn"),
}


def orders_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each order line with its order, truck, menu item, franchisee, location and member."""
    return _create_build(spark, data_dir, output_dir).table("orders_mart")


def customer_loyalty_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute total sales and visited locations for each member with at least one order."""
    return _create_build(spark, data_dir, output_dir).table("customer_loyalty_metrics")


def sales_metrics_by_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each location's sales, amount and tax, and the number of trucks based in its city."""
    return _create_build(spark, data_dir, output_dir).table("sales_metrics_by_location")


def transaction_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Compute weekend and night flags for each card transaction."""
    return _create_build(spark, data_dir, output_dir, run_time).table(
        "transaction_features"
    )


def customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute rolling 1-, 7- and 30-day cardholder spending as of each transaction."""
    return _create_build(spark, data_dir, output_dir).table("customer_features")


def terminal_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute terminal volume and fraud rate as of each transaction, with a 7-day label delay."""
    return _create_build(spark, data_dir, output_dir).table("terminal_features")


def build_all_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    select: Sequence[str] = (),
    resume: bool = False,
) -> DataFrame:
    """Build all views and tables, or the selected ones, and return each model's build status."""
    return (
        _create_build(spark, data_dir, output_dir, run_time)
        .run(select, resume)
        .drop("message")
    )


def gated_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Validate the sources, build the models, and return the status of each check and model.

    Models downstream of a failed check are skipped and keep their existing tables. Warnings do
    not block the build.
    """
    build = _create_build(spark, data_dir, output_dir, run_time)
    tables = {name: read_source(spark, data_dir, name) for name in POS_SOURCES}
    checks = source_checks(tables, run_time)
    gate_checks = {
        source: [check.tolerating(thresholds) for check in checks[source]]
        for source, thresholds in QUALITY_GATE_THRESHOLDS.items()
    }
    results = record_results(
        build.warehouse, "data_test", check_results(tables, gate_checks), run_time
    )
    failed_sources = {
        row.table_name for row in results.where("status = 'fail'").collect()
    }
    check_node_expr = "concat_ws('.', table_name, column_name, check_name) AS node"
    return union_by_name(
        [
            results.selectExpr(
                check_node_expr, "'check' AS node_type", "status", "failures"
            ),
            build.run(held_back=failed_sources).selectExpr(
                "model AS node", "'model' AS node_type", "status", "row_count"
            ),
        ]
    )


def _create_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_time: datetime = RUN_TIME,
) -> ModelBuild:
    return ModelBuild(data_dir, Warehouse(spark, output_dir), run_time)
