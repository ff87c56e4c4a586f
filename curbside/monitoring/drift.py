"""Schema drift detection using joins over a multi-table history of schema snapshots.

A snapshot is all rows with the same `full_table_name` and `detected_at`. Names are compared in
upper case and types in lower case, and repeated columns are deduplicated.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.columns import named
from curbside.functions.keys import generate_surrogate_key
from curbside.functions.times import wall_clock
from curbside.operators.frames import create_literal_df, union_by_name
from curbside.operators.joins import materialize_lookup, join_lookup, join_summary
from curbside.operators.windows import SplitWindow
from curbside.scratch import materialize
from curbside.sources.tables import Table

TABLE_NAME_COLUMN = "full_table_name"

# Data types accepted for each type family. Any other required type must match exactly.
TYPE_FAMILIES = {
    "numeric": "tinyint smallint short int bigint long float double decimal".split(),
    "temporal": ["date", "timestamp", "timestamp_ntz"],
}


def snapshot_columns(
    spark: SparkSession, tables: Mapping[str, DataFrame], detected_at: datetime
) -> DataFrame:
    """Snapshot the current schema of each table, with one row per column."""
    columns = create_literal_df(
        spark,
        [
            (name, field.name, field.dataType.simpleString(), position)
            for name, df in tables.items()
            for position, field in enumerate(df.schema, start=1)
        ],
        f"{TABLE_NAME_COLUMN} string, column_name string, data_type string, ordinal_position int",
    )
    return columns.select(
        generate_surrogate_key([TABLE_NAME_COLUMN, "column_name", "data_type"]).alias(
            "column_state_id"
        ),
        F.concat_ws(".", TABLE_NAME_COLUMN, "column_name").alias("full_column_name"),
        "*",
        wall_clock(detected_at).alias("detected_at"),
    )


def record_snapshot(
    history: Table, tables: Mapping[str, DataFrame], detected_at: datetime
) -> None:
    """Append the current schema of each table to the snapshot history."""
    history.append(snapshot_columns(history.spark, tables, detected_at))


def _normalize_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.selectExpr(
        f"upper({TABLE_NAME_COLUMN}) AS {TABLE_NAME_COLUMN}",
        "detected_at",
        "upper(column_name) AS column_name",
        "lower(data_type) AS data_type",
        "ordinal_position",
    )


def snapshot_rows(snapshots: DataFrame, version: str = "latest") -> DataFrame:
    """Return the rows of each table's 'earliest' or 'latest' snapshot, without normalization."""
    agg_func = {"earliest": F.min, "latest": F.max}[version]
    keyed_df = snapshots.withColumn("_table", F.upper(TABLE_NAME_COLUMN))
    snapshot_times = materialize(
        keyed_df.groupBy("_table").agg(agg_func("detected_at").alias("detected_at"))
    )
    return join_lookup(
        keyed_df, snapshot_times, ["_table", "detected_at"], "left_semi"
    ).drop("_table")


def table_columns(snapshots: DataFrame, version: str = "latest") -> DataFrame:
    """Return one row per column of each table's 'earliest' or 'latest' snapshot."""
    return (
        _normalize_snapshots(snapshot_rows(snapshots, version))
        .groupBy(TABLE_NAME_COLUMN, "column_name")
        .agg(*(F.min(name).alias(name) for name in ("data_type", "ordinal_position")))
    )


def column_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str] = (TABLE_NAME_COLUMN,)
) -> DataFrame:
    """Return the added columns, removed columns and type changes between two snapshots.

    A null type is treated as unknown and is not reported as a type change.
    """
    column_keys = [*keys, "column_name"]
    combined_df = union_by_name(
        [
            before.selectExpr(
                *column_keys, "false AS is_after", "data_type AS pre_data_type"
            ),
            after.selectExpr(*column_keys, "true AS is_after", "data_type"),
        ]
    )
    change_type = F.expr("""CASE WHEN bool_and(is_after) THEN 'column_added'
                WHEN NOT bool_or(is_after) THEN 'column_removed'
                WHEN min(data_type) != min(pre_data_type) THEN 'type_changed' END""")
    description = F.expr(
        """'Column ' || column_name || CASE change_type
                WHEN 'column_added' THEN ' is new.'
                WHEN 'column_removed' THEN ' is gone.'
                ELSE ' went from ' || pre_data_type || ' to ' || data_type || '.' END"""
    )
    return (
        combined_df.groupBy(*column_keys)
        .agg(
            change_type.alias("change_type"),
            F.min("data_type").alias("data_type"),
            F.min("pre_data_type").alias("pre_data_type"),
        )
        .where("change_type IS NOT NULL")
        .withColumn("description", description)
    )


def schema_changes(snapshots: DataFrame) -> DataFrame:
    """Diff each table's consecutive snapshots, reporting changes at the later `detected_at`."""
    normalized_df = _normalize_snapshots(snapshots)
    snapshot_keys = [TABLE_NAME_COLUMN, "detected_at"]
    window = SplitWindow.fit(normalized_df, [TABLE_NAME_COLUMN], ["detected_at"])
    lagged_df = window.with_columns(
        normalized_df.select(*snapshot_keys).distinct(),
        {"earlier": window.previous("detected_at")},
    )
    pairs = materialize_lookup(lagged_df.where("earlier IS NOT NULL"))
    previous_df = normalized_df.withColumnRenamed("detected_at", "earlier")
    before = join_summary(previous_df, pairs, [TABLE_NAME_COLUMN, "earlier"])
    return column_changes(
        before, join_summary(normalized_df, pairs, snapshot_keys), snapshot_keys
    )


def changes_from_baseline(
    current: DataFrame,
    baseline: DataFrame,
    fail_on_added: bool = False,
    enforce_types: bool = False,
) -> DataFrame:
    """Diff the current schemas against a baseline, both in `table_columns` format.

    Added columns are ignored unless `fail_on_added` is set. With `enforce_types`, an untyped
    baseline column raises a ValueError instead of matching any type.
    """
    if enforce_types and (untyped := baseline.where("data_type IS NULL").first()):
        raise ValueError(
            f"the baseline has no type for {untyped[TABLE_NAME_COLUMN]}.{untyped.column_name}"
        )
    changes = column_changes(baseline, current)
    return changes if fail_on_added else changes.where("change_type != 'column_added'")


def strip_type_parameters(columns: DataFrame) -> DataFrame:
    """Strip type parameters from `table_columns` output, e.g. 'decimal(38,4)' to 'decimal'."""
    return columns.withColumn("data_type", F.substring_index("data_type", "(", 1))


def find_unmet_requirements(columns: DataFrame, requirements: DataFrame) -> DataFrame:
    """Return the downstream schema requirements that the `table_columns` output does not satisfy.

    A requirement has a table, a `column_name` and a `needed_type` (a type, type family or null).
    The result adds the actual `data_type` and an `error`. Tables without a snapshot are skipped.
    Types are compared as recorded; apply `strip_type_parameters` to `columns` to ignore length,
    precision and scale.
    """
    actual_columns = columns.selectExpr(
        TABLE_NAME_COLUMN, "column_name", "data_type", "true AS _is_listed"
    )
    applicable_requirements = join_summary(
        requirements,
        columns.select(TABLE_NAME_COLUMN).distinct(),
        [TABLE_NAME_COLUMN],
        "left_semi",
    )
    family_mismatches = (
        F.when(named("needed_type") == family, ~named("data_type").isin(*types))
        for family, types in TYPE_FAMILIES.items()
    )
    is_type_mismatch = F.coalesce(
        *family_mismatches, F.expr("data_type != needed_type")
    )
    error = F.when(F.isnull("_is_listed"), "missing").when(
        is_type_mismatch, "wrong_type"
    )
    return (
        join_summary(
            applicable_requirements,
            actual_columns,
            [TABLE_NAME_COLUMN, "column_name"],
            "left",
        )
        .withColumn("error", error)
        .where("error IS NOT NULL")
        .drop("_is_listed")
    )
