"""Helpers to create and union DataFrames and to repeat rows."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from curbside.functions.columns import ColumnLike, as_column

REPEAT_PIECE_ROWS = 100_000


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a literal in the query plan, so no Python worker is needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()
    )


def repeat_rows(df: DataFrame, times: ColumnLike) -> DataFrame:
    """Repeat each row `times` times, reversing a group-by count.

    Large counts are split into chunks and rebalanced across the cluster before being exploded.
    """
    chunks = (
        df.withColumn("_times", as_column(times).cast("long"))
        .where("_times > 0")
        .withColumn(
            "_from", F.expr(f"explode(sequence(1, _times, {REPEAT_PIECE_ROWS}))")
        )
        .hint("rebalance")
    )
    copy_index = F.expr(
        f"explode(sequence(_from, least(_times, _from + {REPEAT_PIECE_ROWS - 1})))"
    )
    return chunks.withColumn("_copy", copy_index).drop("_times", "_from", "_copy")
