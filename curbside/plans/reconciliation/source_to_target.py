"""Source-to-target reconciliation of row counts and sums."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbside.models.build import TABLE_MODELS
from curbside.quality.compare import ComparisonSide
from curbside.quality.reconcile import TablePair, reconcile_counts, reconcile_sums
from curbside.quality.reconcile_configs import (
    active_reconciliations,
    run_reconciliations,
)
from curbside.sources.catalog import read_source

# Tables that a reconciliation config can reference.
FACT_TABLES = ("order_header", "order_detail", "customer_transactions")
START = datetime(2022, 6, 1)
END = datetime(2022, 7, 1)


def reconcile_from_configs(
    spark: SparkSession,
    data_dir: str,
    test_id: int | None = None,
    start: datetime = START,
    end: datetime = END,
) -> DataFrame:
    """Run the active reconciliations in the config table and return the mismatched groups.

    Configs that cannot be run are skipped, and the reason is logged.
    """
    tables = {name: read_source(spark, data_dir, name) for name in FACT_TABLES}
    configs = read_source(spark, data_dir, "test_configs")
    reconciliations, _ = active_reconciliations(configs, tables, test_id)
    return run_reconciliations(spark, reconciliations, start, end)


def reconcile_row_counts(
    spark: SparkSession, data_dir: str, start: datetime = START, end: datetime = END
) -> DataFrame:
    """Reconcile sold order counts against loaded orders, payments, lines and staged orders."""
    orders = read_source(spark, data_dir, "order_header")
    payments = read_source(spark, data_dir, "customer_transactions")
    lines = read_source(spark, data_dir, "order_detail")
    order_ts_column = "order_ts"
    return reconcile_counts(
        {
            "sold_vs_loaded": TablePair(
                orders, orders, order_ts_column, "loaded_at", start, end
            ),
            "sold_vs_loaded_day": TablePair(
                orders, orders, order_ts_column, "loaded_at", start
            ),
            "orders_vs_payments": TablePair(
                orders, payments, order_ts_column, "tx_datetime", start, end
            ),
            "orders_vs_lines": TablePair(orders, lines),
            "orders_vs_staged": TablePair(
                orders, orders, order_ts_column, start=start, end=end
            ),
        }
    )


def reconcile_mart_aggregates(
    spark: SparkSession, data_dir: str, threshold: float = 0.05
) -> DataFrame:
    """Return menu items whose quantity or revenue is lost or inflated by the order mart's joins."""
    model = TABLE_MODELS["orders_mart"]
    mart = model.define(*(read_source(spark, data_dir, name) for name in model.sources))
    lines = read_source(spark, data_dir, "order_detail")
    group_keys = ["menu_item_id"]
    measures = {"quantity": "quantity", "price": "price"}
    return reconcile_sums(
        ComparisonSide(lines, group_keys),
        ComparisonSide(mart, group_keys),
        measures,
        threshold,
    )
