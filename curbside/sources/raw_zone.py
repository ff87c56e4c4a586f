"""Load delivered CSV folders into typed raw tables and profile the loaded data."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

from curbside.concurrency import run_concurrently
from curbside.functions.columns import any_of, named, quoted
from curbside.functions.json_text import parse_json_strict
from curbside.operators.frames import create_literal_df, union_by_name, union_with_label
from curbside.sources.catalog import POS_SOURCES
from curbside.sources.formats import CSV, FileFormat
from curbside.sources.schemas import JSON_COLUMNS, SCHEMAS
from curbside.sources.tables import Warehouse


def load_csv(
    warehouse: Warehouse, folder: str, source: str, file_format: FileFormat = CSV
) -> DataFrame:
    """Overwrite a raw table from a CSV folder. A malformed record leaves the table unchanged."""
    df = file_format.read(warehouse.spark, [folder], SCHEMAS[source])
    parsed_columns = {
        name: parse_json_strict(name) for name in JSON_COLUMNS.get(source, ())
    }
    return warehouse.table(source).replace(df.withColumns(parsed_columns))


def load_raw_zone(
    warehouse: Warehouse, landing_dir: str, sources: Sequence[str] = POS_SOURCES
) -> DataFrame:
    """Load `<landing_dir>/<source>` for each source and return a profile of the loaded tables.

    A failed source does not block the others; its error is raised after they finish.
    """
    loaded_dfs = run_concurrently(
        warehouse.spark,
        lambda name: load_csv(warehouse, f"{landing_dir}/{name}", name),
        sources,
    )
    return profile_tables(dict(zip(sources, loaded_dfs, strict=True)))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, non-null and distinct counts and total text length per table and column.

    All four metrics are derived from value counts, so each column is scanned once. Variant values
    do not support equality, so they get only row and non-null counts.
    """
    value_counts = union_with_label(
        {name: _value_counts(df) for name, df in tables.items()}, "table_name"
    )
    type_names = value_counts.drop("table_name", "position", "copies").columns
    is_not_null = any_of(F.isnotnull(named(type_name)) for type_name in type_names)
    length = F.length("string") if "string" in type_names else F.lit(0)
    column_stats = value_counts.groupBy("table_name", "position").agg(
        F.sum("copies").alias("total"),
        F.sum(F.when(is_not_null, named("copies"))).alias("filled"),
        F.count_if(is_not_null).alias("different"),
        F.sum(named("copies") * length).alias("length"),
    )
    column_metadata = create_literal_df(
        value_counts.sparkSession,
        [
            (name, position, column.name.lower(), column.dataType.typeName())
            for name, df in tables.items()
            for position, column in enumerate(df.schema)
        ],
        "table_name string, position int, column_name string, type string",
    )
    return column_metadata.join(
        column_stats, ["table_name", "position"], "left"
    ).selectExpr(
        "table_name",
        "column_name",
        "coalesce(total, 0) AS row_count",
        "coalesce(filled, 0) AS filled_count",
        f"if(type = '{VariantType.typeName()}', NULL, coalesce(different, 0)) AS distinct_count",
        f"if(type = '{StringType.typeName()}', coalesce(length, 0), NULL) AS text_length",
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Return the distinct values of each column, with their frequency in `copies`.

    Each data type is aggregated separately from a scan of its own columns. A task therefore holds
    values of only one type, and the grouping key needs no null fields for the other types.
    """
    exprs_by_type = defaultdict(dict)
    for position, column in enumerate(df.schema):
        if isinstance(column.dataType, VariantType):
            exprs_by_type["string"][position] = f"nvl2({quoted(column.name)}, '', NULL)"
        else:
            exprs_by_type[column.dataType.simpleString()][position] = quoted(
                column.name
            )
    return union_by_name(
        df.select(_unpivot_values(exprs, type_name))
        .groupBy("position", named(type_name))
        .agg(F.count("*").alias("copies"))
        for type_name, exprs in exprs_by_type.items()
    )


def _unpivot_values(exprs: Mapping[int, str], type_name: str) -> Column:
    """Unpivot column expressions into rows of `position` and a value column named `type_name`."""
    stack_args = ", ".join(f"{position}, {expr}" for position, expr in exprs.items())
    return F.expr(
        f"stack({len(exprs)}, {stack_args}) AS (position, {quoted(type_name)})"
    )
