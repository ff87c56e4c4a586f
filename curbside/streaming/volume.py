"""Hourly volume, load delay and null count metrics for incoming orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.text import join_values
from curbside.functions.times import periods_between, time_trunc
from curbside.sources.keyed import KeyedTable
from curbside.sources.tables import Warehouse
from curbside.streaming.batches import has_batch, start_foreach_batch, stream_table

METRICS_TABLE = "hourly_order_metrics"
_KEY = ["bucket_start", "dimension_value"]


def start_volume_metrics(
    orders: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains hourly metrics per currency. Late rows count by event time."""
    metrics = KeyedTable(stream_table(warehouse, METRICS_TABLE), _KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not has_batch(metrics.log, batch_id):
            metrics.accumulate(
                _summarize(_to_partial_aggregates(batch_df)),
                _summarize,
                progress=batch_id,
            )

    return start_foreach_batch(
        orders, warehouse, METRICS_TABLE, process_batch, trigger_interval
    )


def read_volume_metrics(warehouse: Warehouse) -> DataFrame:
    """Read the current metrics for each hour and currency."""
    return KeyedTable(warehouse.table(METRICS_TABLE), _KEY).read()


def _to_partial_aggregates(orders: DataFrame) -> DataFrame:
    return orders.where("order_ts IS NOT NULL").select(
        time_trunc("hour", "order_ts").alias("bucket_start"),
        join_values(["order_currency"]).alias("dimension_value"),
        F.expr("1L AS row_count"),
        F.expr("bigint(order_total IS NULL) AS null_total_count"),
        periods_between("second", "order_ts", "loaded_at").alias("max_delay_seconds"),
    )


def _summarize(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_total_count").alias("null_total_count"),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )
