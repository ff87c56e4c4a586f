"""Incremental load jobs for warehouse tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbside.functions.columns import named
from curbside.functions.times import wall_clock
from curbside.models.incremental import (
    DailyLocationSales,
    merge_monthly_loads,
    order_table,
)
from curbside.monitoring.drift import snapshot_rows
from curbside.sources.catalog import read_source
from curbside.sources.changes import sync_by_hash
from curbside.sources.tables import Warehouse


def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the monthly order header loads, keeping the latest version of each order."""
    orders = read_source(spark, data_dir, "order_header").select(
        "order_id",
        "truck_id",
        "customer_id",
        "order_ts",
        "discount_id",
        "order_total",
        "loaded_at",
    )
    version_columns = [
        "loaded_at",
        "order_total",
        "discount_id",
        "order_ts",
        "truck_id",
        "customer_id",
    ]
    target = order_table(Warehouse(spark, output_dir), "current_orders")
    return merge_monthly_loads(target, orders, version_columns)


def refresh_daily_location_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = (datetime(2022, 7, 1), datetime(2022, 7, 25)),
) -> DataFrame:
    """Incrementally refresh daily sales per location, rewriting only the affected days.

    Runs one refresh per `loaded_at` cutoff, in order, then a final one up to the latest row.
    """
    model = DailyLocationSales(Warehouse(spark, output_dir))
    orders = read_source(spark, data_dir, "order_header")
    locations = read_source(spark, data_dir, "pos_location")
    for cutoff in (*cutoffs, None):
        model.refresh(orders, locations, cutoff)
    return model.sales.read()


def sync_by_row_hash(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    started_at: datetime = datetime(2022, 6, 1),
) -> DataFrame:
    """Sync the column inventory with the latest snapshots and return each row's change type.

    If the inventory does not exist, it is seeded from the latest snapshots before `started_at`.
    """

    def build_inventory(snapshots: DataFrame) -> DataFrame:
        columns = [
            "column_state_id",
            "full_table_name",
            "column_name",
            "data_type",
            "detected_at",
        ]
        return snapshot_rows(snapshots, "latest").select(*columns).distinct()

    snapshots = read_source(spark, data_dir, "column_snapshots")
    inventory = Warehouse(spark, output_dir).table("column_inventory")
    if not inventory.exists():
        inventory.replace(
            build_inventory(
                snapshots.where(named("detected_at") < wall_clock(started_at))
            )
        )
    return sync_by_hash(inventory, build_inventory(snapshots), "column_state_id")
