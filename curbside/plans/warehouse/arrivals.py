"""Batch and streaming file ingestion jobs.

Streaming jobs read incoming Parquet files from `inbox` and static tables from `data_dir`. They
return after processing all available files, unless `every` sets a trigger interval to keep them
running. Rerunning a job with the same `output_dir` resumes from its checkpoint.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curbside.sources.catalog import POS_SOURCES, read_source
from curbside.sources.raw_zone import load_raw_zone
from curbside.sources.tables import Warehouse
from curbside.streaming import loyalty, quarantine, raw_load, spending, volume
from curbside.streaming.batches import FILES_PER_BATCH, read_file_stream


def load_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: Sequence[str] = POS_SOURCES,
) -> DataFrame:
    """Load one CSV directory per source into the raw tables and return a load report."""
    return load_raw_zone(Warehouse(spark, output_dir), data_dir, sources)


def follow_raw_orders(
    spark: SparkSession,
    inbox: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Stream order headers into the raw table and return a load report by order date."""
    warehouse = Warehouse(spark, output_dir)
    orders = read_file_stream(spark, inbox, "order_header", files_per_batch)
    raw_load.start_raw_load(orders, warehouse, "order_header", every).awaitTermination()
    return raw_load.daily_load_report(warehouse.table("order_header").read())


def follow_order_lines(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Validate a stream of order lines and return the quarantined rows."""
    warehouse = Warehouse(spark, output_dir)
    checks = quarantine.order_line_checks(read_source(spark, data_dir, "order_header"))
    lines = read_file_stream(spark, inbox, "order_detail", files_per_batch)
    quarantine.start_line_checks(lines, checks, warehouse, every).awaitTermination()
    quarantined = warehouse.table(quarantine.QUARANTINE_TABLE).read()
    return quarantined.select(
        "order_detail_id", "order_id", "quantity", "price", "failed_checks"
    )


def follow_order_volume(
    spark: SparkSession,
    inbox: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Aggregate streamed order headers into hourly volume, delay and null counts per currency."""
    warehouse = Warehouse(spark, output_dir)
    orders = read_file_stream(spark, inbox, "order_header", files_per_batch)
    volume.start_volume_metrics(orders, warehouse, every).awaitTermination()
    return volume.read_volume_metrics(warehouse)


def follow_card_spending(
    spark: SparkSession,
    inbox: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Update each cardholder's spending features from a stream of card transactions."""
    warehouse = Warehouse(spark, output_dir)
    transactions = read_file_stream(
        spark, inbox, "customer_transactions", files_per_batch
    )
    spending.start_customer_features(transactions, warehouse, every).awaitTermination()
    return spending.read_customer_features(warehouse)


def follow_member_sales(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Update each member's sales and visited locations from a stream of orders and corrections."""
    warehouse = Warehouse(spark, output_dir)
    members = read_source(spark, data_dir, "customer_loyalty")
    orders = read_file_stream(spark, inbox, "order_header", files_per_batch)
    loyalty.start_loyalty_metrics(orders, members, warehouse, every).awaitTermination()
    return loyalty.read_loyalty_metrics(warehouse)
