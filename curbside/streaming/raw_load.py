"""Streaming ingestion into raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.dates import date_of
from curbside.sources.tables import Warehouse
from curbside.streaming.batches import has_batch, start_foreach_batch, stream_table


def start_raw_load(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each row, unchanged and exactly once, to the named table."""
    raw_table = stream_table(warehouse, table_name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not has_batch(raw_table, batch_id):
            raw_table.append(batch_df, batch_id)

    return start_foreach_batch(
        stream_df, warehouse, table_name, process_batch, trigger_interval
    )


def daily_load_report(order_header: DataFrame) -> DataFrame:
    """Count rows, distinct orders and rows over an hour late, and sum sales, per order date."""
    return order_header.groupBy(date_of("order_ts").alias("order_date")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.expr("count_if(loaded_at > order_ts + INTERVAL 1 HOUR) AS late_rows"),
        F.sum("order_total").alias("total_sales"),
    )
