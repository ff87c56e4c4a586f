"""A unified alert feed from the stored results of this library's checks, monitors and builds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.functions.columns import named
from curbside.operators.frames import union_by_name
from curbside.quality.results import FRESHNESS_TABLE, RESULTS_TABLE, RUN_LOG_TABLE
from curbside.sources.tables import Warehouse

_RUN_METADATA_SCHEMA = "run_time timestamp_ntz, entry_number bigint, status string"
# Maps each results table to its read schema and the SQL expressions for its alert columns.
_SOURCES = {
    RESULTS_TABLE: (
        "check_type string, table_name string, column_name string, check_name string,"
        " failures bigint, description string",
        [
            "check_type AS alert_type",
            "concat_ws('.', table_name, column_name, check_name) AS subject",
            "double(failures) AS observed",
            "coalesce(description, failures || ' failures.') AS detail",
        ],
    ),
    FRESHNESS_TABLE: (
        "source_table string, age_seconds double",
        [
            "'source_freshness' AS alert_type",
            "source_table AS subject",
            "age_seconds AS observed",
            "coalesce('No new row for ' || bigint(age_seconds) || ' s.', 'No rows.') AS detail",
        ],
    ),
    RUN_LOG_TABLE: (
        "model string",
        [
            "'model' AS alert_type",
            "model AS subject",
            "double(NULL) AS observed",
            "'The build failed; the run log has its message.' AS detail",
        ],
    ),
}


def read_alerts(warehouse: Warehouse, warnings: bool = True) -> DataFrame:
    """Return one alert for each check, source or model that failed or warned in a run.

    Reruns are deduplicated to the latest entry, so alert IDs are stable and unique. Skipped
    models are excluded, as are warnings when `warnings` is False.
    """

    def read_results(
        table_name: str, columns_ddl: str, alert_exprs: list[str]
    ) -> DataFrame:
        schema = StructType.fromDDL(f"{_RUN_METADATA_SCHEMA}, {columns_ddl}")
        results = warehouse.table(table_name).read(if_missing=schema).to(schema)
        return results.selectExpr(
            "run_time AS detected_at", "entry_number", "status", *alert_exprs
        )

    alert_keys = ["detected_at", "alert_type", "subject"]
    recency_rank = F.rank().over(
        Window.partitionBy(*alert_keys).orderBy(F.desc("entry_number"))
    )
    ignored_statuses = ["pass", "success", "skipped", *([] if warnings else ["warn"])]
    return (
        union_by_name(read_results(name, *source) for name, source in _SOURCES.items())
        .withColumn("recency", recency_rank)
        .where((named("recency") == 1) & ~named("status").isin(*ignored_statuses))
        .groupBy(*alert_keys, "status")
        .agg(F.sum("observed").alias("observed"), F.max("detail").alias("detail"))
        .select(
            "detected_at",
            "alert_type",
            "status",
            "observed",
            F.md5(F.concat_ws("/", *alert_keys, "status")).alias("alert_id"),
            F.concat_ws(": ", "subject", "detail").alias("description"),
        )
    )
