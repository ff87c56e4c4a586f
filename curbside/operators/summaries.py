"""Top-N values, approximate distinct counts and sampling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.arithmetic import or_zero
from curbside.functions.columns import ColumnLike, as_column, named
from curbside.functions.keys import uniform_draw
from curbside.operators.frames import union_by_name

# 2^14 HyperLogLog registers give a standard error of 0.8% and a sketch size of at most 16 KB.
_SKETCH_BITS = 14


def column_values(
    df: DataFrame, column: str, score: ColumnLike = "count(*)"
) -> DataFrame:
    """Aggregate a `score` per `column_value`, sorted by descending score and then by value."""
    scored_df = df.groupBy(named(column).alias("column_value")).agg(
        as_column(score).alias("score")
    )
    return scored_df.orderBy(*_score_desc_order())


def top_values(
    df: DataFrame, column: str, top_n: int, score: ColumnLike = "count(*)"
) -> DataFrame:
    """Return a column's `top_n` values by aggregate score, with a 1-based `value_rank`.

    Each task keeps only its local top N, so the ranking window never sees more than `top_n` rows.
    """
    top_df = column_values(df, column, score).limit(top_n)
    rank = F.row_number().over(Window.orderBy(*_score_desc_order()))
    return top_df.select(rank.alias("value_rank"), "column_value", "score")


def _score_desc_order() -> list:
    return [F.desc_nulls_last("score"), F.asc_nulls_last("column_value")]


def approx_distinct_rollup(
    df: DataFrame, levels: Sequence[str], distinct_columns: Mapping[str, str]
) -> DataFrame:
    """Roll up `row_count` and approximate distinct counts over `levels`, with a grand total.

    `distinct_columns` maps output names to integer or string columns. HLL sketches are built once,
    at the finest grain. Coarser levels merge those sketches and have null for the rolled-up keys.
    """
    sketches_df = df.groupBy(*levels).agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(column, _SKETCH_BITS).alias(name)
            for name, column in distinct_columns.items()
        ),
    )
    rollup_aggs = [or_zero(F.sum("row_count")).alias("row_count")]
    rollup_aggs += [F.hll_union_agg(name).alias(name) for name in distinct_columns]
    rollup_dfs = [
        sketches_df.groupBy(*levels[:depth]).agg(*rollup_aggs)
        for depth in range(len(levels))
    ]
    estimates = {
        name: or_zero(F.hll_sketch_estimate(name)) for name in distinct_columns
    }
    return union_by_name([sketches_df, *rollup_dfs]).withColumns(estimates)


def sample_by_key(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample rows whose key has a random `draw` below `fraction`. Deterministic for a given seed."""
    return df.withColumn("draw", uniform_draw(keys, seed)).where(
        named("draw") < fraction
    )
