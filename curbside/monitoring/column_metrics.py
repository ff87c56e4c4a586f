"""Column metrics: definitions, selection by data type and computation in a single aggregation."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from curbside.functions.columns import quoted

_NULLS = "count_if({column} IS NULL)"
_ZEROS = "count_if({column} IS NULL OR {column} = 0)"
# Floating-point error varies between buckets and would be scored as variance. To avoid this, sum
# integers and decimals exactly, and use the value itself as the average of a constant column.
_SUM = "coalesce(double(try_sum({column})), sum(double({column})))"
_AVERAGE = f"try_divide({_SUM}, count({{column}}))"
_IS_CONSTANT = "min(double({column})) = max(double({column}))"
_MISSING = (
    "count_if({column} IS NULL OR trim({column}) = ''"
    " OR octet_length({column}) = 4 AND lower({column}) = 'null')"
)


def _count_and_percent_metrics(count_sql: str, name: str) -> dict[str, str]:
    def build_percent_sql(numerator: str) -> str:
        return f"round(try_divide(100 * {numerator}, count(*)), 3)"

    return {
        f"{name}_count": count_sql,
        f"{name}_percent": build_percent_sql(count_sql),
        f"not_{name}_percent": build_percent_sql(f"(count(*) - {count_sql})"),
    }


# SQL aggregate template for each metric, grouped by the data type it applies to.
_AGGREGATES: dict[type[DataType], dict[str, str]] = {
    DataType: _count_and_percent_metrics(_NULLS, "null"),
    NumericType: {
        "min": "min(double({column}))",
        "max": "max(double({column}))",
        "average": f"if({_IS_CONSTANT}, min(double({{column}})), {_AVERAGE})",
        "sum": _SUM,
        "standard_deviation": "stddev_samp({column})",
        "variance": "var_samp({column})",
        **_count_and_percent_metrics(_ZEROS, "zero"),
    },
    StringType: {
        "min_length": "min(length({column}))",
        "max_length": "max(length({column}))",
        "average_length": "avg(length({column}))",
        **_count_and_percent_metrics(_MISSING, "missing"),
    },
    BooleanType: {
        "count_true": "count_if({column})",
        "count_false": "count_if({column} IS NOT TRUE)",
    },
}
COLUMN_METRICS = {
    name: sql for metrics in _AGGREGATES.values() for name, sql in metrics.items()
}
DEFAULT_COLUMN_METRICS = tuple(
    name for name in COLUMN_METRICS if name != "sum" and not name.startswith("not_")
)
TABLE_METRICS = ("row_count", "freshness", "event_freshness")


@dataclass(frozen=True)
class Metric:
    """A metric to compute per bucket, grouped by `dimensions`.

    `type` is one of `COLUMN_METRICS`, which require a `column`, or one of `TABLE_METRICS`.
    For 'event_freshness', `event_time` names the event timestamp column.
    `name` defaults to the type.
    """

    type: str
    column: str | None = None
    dimensions: tuple[str, ...] = ()
    name: str = ""
    event_time: str | None = None

    def __post_init__(self):
        if self.type not in (COLUMN_METRICS if self.column else TABLE_METRICS):
            raise ValueError(
                f"{self.type!r} is no {'column' if self.column else 'table'} metric"
            )
        if (self.type == "event_freshness") != (self.event_time is not None):
            raise ValueError("event_time goes with event_freshness, which needs it")
        if self.dimensions and self.type.endswith("freshness"):
            raise ValueError(
                "freshness is measured for the whole table, without dimensions"
            )
        object.__setattr__(self, "name", self.name or self.type)
        object.__setattr__(self, "dimensions", tuple(self.dimensions))

    @property
    def aggregate(self) -> str:
        """The SQL aggregate expression for a column metric or the row count."""
        if self.type == "row_count":
            return "count(*)"
        return COLUMN_METRICS[self.type].format(column=quoted(self.column))


def metrics_for_columns(
    df: DataFrame,
    metric_types: Collection[str] = DEFAULT_COLUMN_METRICS,
    exclude_prefix: str | None = None,
    exclude_regexp: str | None = None,
    dimensions: Sequence[str] = (),
) -> list[Metric]:
    """Build metrics for each column from the `metric_types` that apply to its data type.

    Both exclusions are case-insensitive and match from the start of the column name.
    """
    unknown_types = sorted(set(metric_types) - set(COLUMN_METRICS))
    if unknown_types:
        raise ValueError(f"unknown column metrics: {', '.join(unknown_types)}")
    exclusions = filter(None, [re.escape(exclude_prefix or ""), exclude_regexp])
    patterns = [re.compile(pattern, re.IGNORECASE) for pattern in exclusions]
    return [
        Metric(name, field.name, dimensions)
        for field in df.schema
        if not any(pattern.match(field.name) for pattern in patterns)
        for data_type, metrics in _AGGREGATES.items()
        if isinstance(field.dataType, data_type)
        for name in metrics
        if name in metric_types
    ]


def column_metrics(
    df: DataFrame, metrics: Sequence[Metric], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute metrics in a single aggregation, returning one row per group and non-null metric."""
    aggregates_sql = ", ".join(f"double({metric.aggregate})" for metric in metrics)
    labels = {
        "column_name": [metric.column for metric in metrics],
        "metric_name": [metric.name for metric in metrics],
        "metric_type": [metric.type for metric in metrics],
    }

    def get_label(values: list[str | None]) -> Column:
        return F.get(F.lit(values), "_metric").cast("string")

    return (
        df.groupBy(*group_by)
        .agg(F.expr(f"array({aggregates_sql}) AS _values"))
        .selectExpr(*group_by, "posexplode(_values) AS (_metric, metric_value)")
        .where("metric_value IS NOT NULL")
        .select(
            *group_by,
            *(get_label(values).alias(name) for name, values in labels.items()),
            "metric_value",
        )
    )
