"""Validate incoming order lines and quarantine invalid records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from curbside.concurrency import run_concurrently
from curbside.quality.check import ForeignKeyCheck, RowCheck
from curbside.quality.generic import is_positive_amount, not_null, relationships
from curbside.quality.suite import with_failed_checks
from curbside.scratch import materialize
from curbside.sources.tables import Warehouse
from curbside.streaming.batches import has_batch, start_foreach_batch, stream_table

CLEAN_TABLE = "clean_order_lines"
QUARANTINE_TABLE = "quarantined_order_lines"


def order_line_checks(order_header: DataFrame) -> list[RowCheck | ForeignKeyCheck]:
    """Return the data quality checks that each order line must pass."""
    return [
        *map(not_null, ["order_id", "menu_item_id", "line_number", "quantity"]),
        *map(is_positive_amount, ["quantity", "unit_price", "price"]),
        relationships("order_id", order_header, "order_id"),
    ]


def start_line_checks(
    order_lines: DataFrame,
    checks: Sequence[RowCheck | ForeignKeyCheck],
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream valid lines to the clean table and quarantine the rest with their `failed_checks`."""
    clean_table, quarantine_table = (
        stream_table(warehouse, name) for name in (CLEAN_TABLE, QUARANTINE_TABLE)
    )
    checks = [check.for_batches() for check in checks]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checked_df = materialize(with_failed_checks(batch_df, checks))
        outputs = {
            clean_table: checked_df.where("size(failed_checks) = 0").drop(
                "failed_checks"
            ),
            quarantine_table: checked_df.where("size(failed_checks) > 0"),
        }
        pending_tables = [table for table in outputs if not has_batch(table, batch_id)]
        run_concurrently(
            warehouse.spark,
            lambda table: table.append(outputs[table], batch_id),
            pending_tables,
        )

    return start_foreach_batch(
        order_lines, warehouse, "order_line_checks", process_batch, trigger_interval
    )
