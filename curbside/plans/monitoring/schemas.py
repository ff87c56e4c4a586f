"""Schema drift detection and table shape checks for all monitored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.columns import named
from curbside.functions.text import name_part
from curbside.monitoring import drift
from curbside.plans.defaults import RUN_TIME
from curbside.quality.expectations import shape
from curbside.quality.results import record_results
from curbside.quality.suite import evaluate_group_checks, assign_check_names
from curbside.sources.catalog import POS_SOURCES, read_source, source_path
from curbside.sources.tables import Warehouse

# Stored metrics, grouped by the column type family they require.
METRICS_BY_REQUIRED_TYPE = {
    "numeric": ("min", "max", "average", "zero_count", "standard_deviation"),
    "string": ("min_length", "max_length", "average_length", "missing_count"),
}


def snapshot_source_schemas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Record the current source file schemas in the snapshot history and return its changes."""
    history = Warehouse(spark, output_dir).table("source_column_snapshots")
    source_dfs = {
        name: spark.read.parquet(source_path(data_dir, name)) for name in POS_SOURCES
    }
    drift.record_snapshot(history, source_dfs, run_time)
    return drift.schema_changes(history.read())


def schema_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Record column additions, removals and type changes between consecutive table snapshots."""
    changes = drift.schema_changes(_read_column_snapshots(spark, data_dir))
    column_mapping = {"full_table_name": "table_name", "change_type": "check_name"}
    results = changes.withColumnsRenamed(column_mapping).selectExpr(
        "*", "1L AS failures", "'fail' AS status"
    )
    recorded = record_results(
        Warehouse(spark, output_dir), "schema_change", results, run_time
    )
    return recorded.drop("failures", "status").toDF(*changes.columns)


def schema_changes_from_baseline(
    spark: SparkSession,
    data_dir: str,
    fail_on_added: bool = False,
    enforce_types: bool = False,
) -> DataFrame:
    """Return removed columns and type changes between each table's first and latest snapshots."""
    snapshots = _read_column_snapshots(spark, data_dir)
    current, baseline = (
        drift.table_columns(snapshots, version) for version in ("latest", "earliest")
    )
    name_parts = enumerate(["database_name", "schema_name", "table_name"], start=1)
    return drift.changes_from_baseline(
        current, baseline, fail_on_added, enforce_types
    ).select(
        "full_table_name",
        *(
            name_part("full_table_name", position).alias(name)
            for position, name in name_parts
        ),
        "column_name",
        "change_type",
        "data_type",
        "pre_data_type",
    )


def exposure_schema_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monitors whose required column is now missing or has an incompatible type."""
    required_type = F.coalesce(
        *(
            F.when(named("metric_name").isin(*metrics), type_family)
            for type_family, metrics in METRICS_BY_REQUIRED_TYPE.items()
        )
    )
    requirements = (
        read_source(spark, data_dir, "metric_history")
        .where("column_name IS NOT NULL")
        .select(
            F.upper("full_table_name").alias("full_table_name"),
            F.upper("column_name").alias("column_name"),
            named("metric_name").alias("exposure"),
            required_type.alias("needed_type"),
        )
        .distinct()
    )
    return drift.find_unmet_requirements(
        drift.table_columns(_read_column_snapshots(spark, data_dir)), requirements
    )


def table_shape_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each table's current schema against project conventions and its first snapshot."""
    checks = {
        "id_is_first": shape.expect_column_to_exist("ID", column_index=1),
        "has_required": shape.expect_table_columns_to_contain_set(["ID", "UPDATED_AT"]),
        "lacks_forbidden": shape.expect_table_columns_to_not_contain_set(["TMP_COPY"]),
        "count_in_range": shape.expect_table_column_count_to_be_between(5, 12),
        "same_count": shape.expect_table_column_count_to_equal_other_table(),
        "same_set": shape.expect_table_columns_to_match_other_table(),
        "same_order": shape.expect_table_columns_to_match_other_table(in_order=True),
        "id_type_ok": shape.expect_column_values_to_be_in_type_list(
            "ID", ["int", "bigint"]
        ),
    }
    snapshots = _read_column_snapshots(spark, data_dir)
    column_metadata = shape.with_column_positions(
        drift.table_columns(snapshots, "latest"),
        drift.table_columns(snapshots, "earliest"),
    )
    return evaluate_group_checks(
        column_metadata, assign_check_names(checks), ["full_table_name"]
    ).selectExpr(
        "full_table_name",
        "count_in_range.observed AS column_count",
        *(f"{name}.passed AS {name}" for name in checks),
    )


def _read_column_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "column_snapshots")
