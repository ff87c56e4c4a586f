"""Reconcile row counts and sums between source and target tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from curbside.functions.arithmetic import (
    MONEY,
    exceeds_share,
    or_zero,
    parse_money,
    safe_cast,
)
from curbside.functions.columns import aliased, any_of, as_flag, named
from curbside.functions.times import date_filter
from curbside.operators.frames import union_by_name
from curbside.operators.reshape import pivot
from curbside.quality.compare import ComparisonSide, join_group_metrics


@dataclass(frozen=True, eq=False)
class TablePair:
    """A source and a target table filtered to the same date range by `date_filter`.

    Without a date column nothing is filtered. The target's date column defaults to the source's.
    """

    source: DataFrame
    target: DataFrame
    date_column: str | None = None
    target_date_column: str | None = None
    start: date | None = None
    end: date | None = None

    def sides(self) -> dict[str, tuple[DataFrame, Column]]:
        """Return each side's DataFrame and filter condition, keyed by 'source' and 'target'."""

        def build_date_filter(column: str | None) -> Column:
            if self.date_column is None:
                return F.lit(True)
            return date_filter(named(column or self.date_column), self.start, self.end)

        return {
            "source": (self.source, build_date_filter(self.date_column)),
            "target": (self.target, build_date_filter(self.target_date_column)),
        }


def reconcile_counts(pairs: Mapping[str, TablePair]) -> DataFrame:
    """Return each named `comparison` whose `source_count` and `target_count` differ.

    Date-filtered counts of a DataFrame share one scan over the union of their date ranges. The
    unfiltered count is computed separately, since it does not need to read any columns.
    """
    conditions_by_scan: dict[tuple[DataFrame, bool], dict[tuple[str, str], Column]] = {}
    for name, pair in pairs.items():
        has_date_filter = pair.date_column is not None and pair.start is not None
        for side, (df, condition) in pair.sides().items():
            conditions_by_scan.setdefault((df, has_date_filter), {})[
                name, side
            ] = condition

    def count_rows(
        df: DataFrame, conditions: Mapping[tuple[str, str], Column]
    ) -> DataFrame:
        count_fields = (
            {
                "comparison": F.lit(name),
                "side": F.lit(side),
                "rows": F.count_if(condition),
            }
            for (name, side), condition in conditions.items()
        )
        counts_array = F.array(*(F.struct(*aliased(fields)) for fields in count_fields))
        return df.where(any_of(conditions.values())).agg(counts_array.alias("counts"))

    return (
        union_by_name(
            count_rows(df, conditions)
            for (df, _), conditions in conditions_by_scan.items()
        )
        .select(F.inline("counts"))
        .groupBy("comparison")
        .agg(
            *pivot(
                "side", ["source", "target"], suffix="_count", then_value=named("rows")
            )
        )
        .where("source_count != target_count")
    )


def reconcile_sums(
    source: ComparisonSide,
    target: ComparisonSide,
    measures: Mapping[str, str],
    threshold: float = 0,
) -> DataFrame:
    """Return groups where any measure's sums differ by more than `threshold` relative to the target.

    `measures` maps each source column to its target column. For a measure m the result has
    `source_m` and `target_m` (0 where there is nothing to sum), `diff_m` and a 0/1 `fail_m`.
    """
    sums_df = join_group_metrics(
        source,
        {f"source_{name}": _exact_sum(source.rows, name) for name in measures},
        target,
        {
            f"target_{name}": _exact_sum(target.rows, column)
            for name, column in measures.items()
        },
    )
    columns = []
    for name in measures:
        source_sum = or_zero(named(f"source_{name}"))
        target_sum = or_zero(named(f"target_{name}"))
        difference = F.abs(source_sum - target_sum)
        columns += [
            source_sum.alias(f"source_{name}"),
            target_sum.alias(f"target_{name}"),
            difference.alias(f"diff_{name}"),
            as_flag(exceeds_share(difference, F.abs(target_sum), threshold)).alias(
                f"fail_{name}"
            ),
        ]
    flagged_df = sums_df.select(*source.group_by, *columns)
    return flagged_df.where(any_of(named(f"fail_{name}") == 1 for name in measures))


def _exact_sum(df: DataFrame, column: str) -> Column:
    """Sum a column exactly, converting floats and numeric strings to four-place decimals."""
    value = named(column)
    data_type = df.select(value).schema[0].dataType
    if isinstance(data_type, IntegralType):
        return F.sum(value)
    if isinstance(data_type, NumericType):
        return F.sum(safe_cast(value, MONEY))
    return F.sum(parse_money(value.cast("string")))
