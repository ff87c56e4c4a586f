"""Helpers to select, pivot, unpivot and union columns. Column matching is case-insensitive."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from curbside.functions.columns import ColumnLike, as_column, as_value, named
from curbside.operators.frames import union_by_name, union_with_label


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return all column names except those in `excluded`."""
    excluded_names = _lowercase_names(excluded)
    return [name for name in df.columns if name.lower() not in excluded_names]


def star(
    df: DataFrame, excluded: Iterable[str] = (), prefix: str = "", suffix: str = ""
) -> list[Column]:
    """Build a select list of the non-excluded columns, aliased with `prefix` and `suffix`."""
    return [
        named(name).alias(prefix + name + suffix)
        for name in columns_except(df, excluded)
    ]


def nullcheck(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace empty strings with null in the given string columns (all of them by default)."""
    target_columns = _lowercase_names(df.columns if columns is None else columns)
    return df.withColumns(
        {
            field.name: F.nullif(named(field.name), F.lit(""))
            for field in df.schema
            if isinstance(field.dataType, StringType)
            and field.name.lower() in target_columns
        }
    )


def unpivot(
    df: DataFrame,
    id_columns: Sequence[str],
    remove: Sequence[str] = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot columns not in `id_columns` or `remove` into name/value rows, preserving nulls."""
    value_columns = columns_except(df, [*id_columns, *remove])
    cast_df = df.select(
        *id_columns, *(named(name).cast(cast_to).alias(name) for name in value_columns)
    )
    return cast_df.unpivot(list(id_columns), None, field_name, value_name)


def pivot(
    column: ColumnLike,
    values: Iterable,
    agg_func: Callable[[Column], Column] = F.sum,
    compare: Callable[[Column, Column], Column] = operator.eq,
    prefix: str = "",
    suffix: str = "",
    then_value=1,
    else_value=0,
) -> list[Column]:
    """Build one conditional aggregate per pivot value.

    Each aggregates `then_value` where the comparison is true and `else_value` otherwise.
    Multiple pivots in a single `agg` share one scan and one shuffle. To count distinct
    values, pass `F.count_distinct` with `else_value=None`.
    """
    column, then_expr, else_expr = (
        as_column(column),
        as_value(then_value),
        as_value(else_value),
    )
    return [
        agg_func(
            F.when(compare(column, as_value(value)), then_expr).otherwise(else_expr)
        ).alias(f"{prefix}{value}{suffix}")
        for value in values
    ]


def union_relations(
    relations: Mapping[str, DataFrame],
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    column_override: Mapping[str, str] | None = None,
    where: ColumnLike | None = None,
    source_column: str | None = "source_relation",
) -> DataFrame:
    """Union tables by lowercased column name, filling missing columns with null.

    Each column is cast to its type in the first table that contains it, unless `column_override`
    specifies a type. `where` filters each table, and `source_column` records each row's source.
    """
    if include and exclude:
        raise ValueError(
            "give either an include or an exclude list of columns, not both"
        )
    if not relations:
        raise ValueError("there are no tables to stack")
    included = _lowercase_names(include)
    excluded = _lowercase_names(exclude)
    overrides = {
        name.lower(): data_type for name, data_type in (column_override or {}).items()
    }
    column_types = {}
    aligned_dfs = {}
    for source, df in relations.items():
        columns = []
        for field in df.schema:
            name = field.name.lower()
            if name not in excluded and (not included or name in included):
                data_type = column_types.setdefault(
                    name, overrides.get(name, field.dataType)
                )
                columns.append(named(field.name).cast(data_type).alias(name))
        aligned_dfs[source] = (df if where is None else df.where(where)).select(
            *columns
        )
    return (
        union_with_label(aligned_dfs, source_column)
        if source_column
        else union_by_name(aligned_dfs.values())
    )


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name and remove duplicate rows."""
    return union_by_name(dfs).distinct()


def _lowercase_names(names: Iterable[str]) -> set[str]:
    return {name.lower() for name in names}
