"""Log tables for check, monitor and build results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.times import TimeLike, wall_clock
from curbside.sources.tables import Warehouse

RESULTS_TABLE = "check_results"
FRESHNESS_TABLE = "freshness_results"
RUN_LOG_TABLE = "model_runs"


def append_log_entries(
    warehouse: Warehouse, table_name: str, df: DataFrame, run_time: TimeLike
) -> DataFrame:
    """Append rows to a log table with their `run_time`, and return them as read from the table.

    `entry_number` increases with each append, which distinguishes a rerun from the first attempt.
    """
    table = warehouse.table(table_name)
    metadata = {
        "run_time": wall_clock(run_time),
        "entry_number": F.lit(table.version()).cast("long"),
    }
    return table.append(df.withColumns(metadata).hint("rebalance")).select(*df.columns)


def record_results(
    warehouse: Warehouse, check_type: str, results_df: DataFrame, run_time: TimeLike
) -> DataFrame:
    """Append results with at least `table_name`, `column_name`, `check_name` and `status`.

    A check type may add its own columns; the table schema evolves to include them.
    """
    labeled_df = results_df.withColumn("check_type", F.lit(check_type))
    return append_log_entries(warehouse, RESULTS_TABLE, labeled_df, run_time).drop(
        "check_type"
    )
