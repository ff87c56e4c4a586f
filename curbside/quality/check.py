"""Core check types. A check is a named rule that finds violations in a table.

Checks are defined independently of the data and applied later:

    not_null("order_total").where("order_channel = 'app'").violations(orders)

Because each check's type is known, a suite can evaluate many of them in a single scan.

A string passed as a column is treated as a column name, as in `F.col`. Only conditions and
arguments named `expression` are parsed as SQL.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.arithmetic import or_zero
from curbside.functions.columns import (
    ColumnLike,
    aliased,
    as_column,
    is_not_false,
    named,
)
from curbside.operators.joins import BatchKeys, join_lookup, join_summary
from curbside.operators.quantiles import percentile_cont
from curbside.scratch import materialize, materialize_as_parquet
from curbside.sources.keyed import cluster_by_key


@dataclass(frozen=True)
class FailureThresholds:
    """Failure counts above which a check warns or fails.

    Setting `severity` to 'warn' downgrades a failure to a warning.
    """

    warn_above: int = 0
    error_above: int = 0
    severity: str = "error"

    def __post_init__(self):
        if self.severity not in ("warn", "error"):
            raise ValueError(
                f"severity must be 'warn' or 'error', not {self.severity!r}"
            )

    def status(self, failure_count: Column) -> Column:
        """Map a failure count to 'pass', 'warn' or 'fail'."""
        return (
            F.when(
                failure_count > self.error_above,
                "fail" if self.severity == "error" else "warn",
            )
            .when(failure_count > self.warn_above, "warn")
            .otherwise("pass")
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class Check(ABC):
    """Base class for a data quality check on a table.

    `failures` and `failed_rows` are SQL aggregate expressions over the violations. They compute
    the failure count and the number of affected input rows, respectively.
    """

    name: str
    column: str | None = None
    condition: Column | None = None
    failures: str = "count(*)"
    failed_rows: str = "count(*)"
    limits: FailureThresholds = FailureThresholds()

    def tolerating(self, thresholds: FailureThresholds) -> Self:
        """Return a copy with the given thresholds. By default, any failure fails the check."""
        return replace(self, limits=thresholds)

    def for_batches(self) -> Self:
        """Return this check prepared for reuse across batches."""
        return self

    def named(self, name: str) -> Self:
        """Return a copy with the given name."""
        return replace(self, name=name)

    def where(self, condition: ColumnLike) -> Self:
        """Return a copy restricted to rows that match `condition` and any existing filter."""
        predicate = as_column(condition)
        return replace(
            self,
            condition=(
                predicate if self.condition is None else self.condition & predicate
            ),
        )

    def counting(self, expression: str) -> Self:
        """Return a copy that counts failures with a custom aggregate, such as 'sum(diff_count)'."""
        return replace(self, failures=expression, failed_rows=expression)

    def scope(self, df: DataFrame) -> DataFrame:
        """Filter `df` by the check's condition, if any."""
        return df if self.condition is None else df.where(self.condition)

    @abstractmethod
    def violations(self, df: DataFrame) -> DataFrame:
        """Return the violations, or an empty DataFrame if the check passes."""

    def tally(self, df: DataFrame) -> DataFrame:
        """Return a single row with the check's `failures` and `failed_row_count`."""
        return _totals(self.violations(df), self.failures, self.failed_rows)

    def bound_to(self, df: DataFrame) -> Self:
        """Return a check valid only for `df`, precomputing what `tally` and `violations` share."""
        return self


@dataclass(frozen=True, eq=False, kw_only=True)
class RowCheck(Check):
    """A row-level predicate check. Rows where the predicate evaluates to null pass."""

    holds: Column

    def fails(self) -> Column:
        """Return a predicate that matches exactly the failing rows of the unfiltered table."""
        return ~self.holds if self.condition is None else self.condition & ~self.holds

    def violations(self, df: DataFrame) -> DataFrame:
        return df.where(self.fails())


@dataclass(frozen=True)
class Quantile:
    """An exact quantile of a column, for use as a `GroupCheck` metric."""

    column: str
    fraction: float


@dataclass(frozen=True, eq=False, kw_only=True)
class GroupCheck(Check):
    """A check on a table-level or per-group metric. A null predicate result passes."""

    observed: Column | Quantile
    accepts: Callable[[Column], Column]
    group_by: Sequence[str] = ()

    def per(self, *group_by: str) -> Self:
        """Return a copy that is evaluated per group. Null keys form their own group."""
        return replace(self, group_by=group_by)

    def passes(self, observed: Column) -> Column:
        """Return whether the observed metric passes. The result is never null."""
        return is_not_false(self.accepts(observed))

    def violations(self, df: DataFrame) -> DataFrame:
        metrics = compute_group_metrics(
            self.scope(df), {"observed": self.observed}, self.group_by
        )
        return metrics.where(~self.passes(named("observed")))


@dataclass(frozen=True, eq=False, kw_only=True)
class ValueSetCheck(Check):
    """A check on a column's distinct values, evaluated from its `value_counts`."""

    offending: Callable[[DataFrame], DataFrame]
    failed_rows: str = "sum(row_count)"

    def violations(self, df: DataFrame) -> DataFrame:
        return self.offending(value_counts(self.scope(df), self.column))


@dataclass(frozen=True, eq=False, kw_only=True)
class ForeignKeyCheck(Check):
    """A check that every non-null key exists in `parent_keys`, a single-column DataFrame."""

    parent_keys: DataFrame
    known_orphans: DataFrame | None = None

    def for_batches(self) -> Self:
        """Materialize the sorted parent keys so that each batch reads only its own key range."""
        sorted_keys = materialize_as_parquet(
            cluster_by_key(self.parent_keys.toDF("_key"), ["_key"])
        )
        return replace(self, parent_keys=sorted_keys)

    def bound_to(self, df: DataFrame) -> Self:
        return replace(self, known_orphans=materialize(self._orphans(df)))

    def tally(self, df: DataFrame) -> DataFrame:
        orphans = (
            self._orphans(df) if self.known_orphans is None else self.known_orphans
        )
        return _totals(orphans, "sum(count)", "sum(count)")

    def violations(self, df: DataFrame) -> DataFrame:
        """Return orphaned rows. Their keys usually fit in a broadcast, which avoids a shuffle."""
        bound_check = self.bound_to(df) if self.known_orphans is None else self
        orphans = bound_check.known_orphans.select("_key")
        return join_lookup(self._keyed(df), orphans, ["_key"], "left_semi").drop("_key")

    def with_verdict(self, batch: DataFrame, flag_column: str) -> DataFrame:
        """Add a flag column that is true for a batch's orphaned rows and null otherwise.

        A batch is usually much smaller than the parent table, so its keys prefilter the parent.
        """
        keys = materialize(self._key_counts(batch).select("_key"))
        parent_keys = BatchKeys.of(keys, ["_key"]).restrict(self._parents())
        orphans = materialize(
            keys.join(parent_keys, "_key", "left_anti").withColumn(
                flag_column, F.lit(True)
            )
        )
        return join_lookup(self._keyed(batch), orphans, ["_key"], "left").drop("_key")

    def _orphans(self, df: DataFrame) -> DataFrame:
        return self._key_counts(df).join(self._parents(), "_key", "left_anti")

    def _keyed(self, df: DataFrame) -> DataFrame:
        key = F.col(self.column)
        return df.withColumn(
            "_key", key if self.condition is None else F.when(self.condition, key)
        )

    def _key_counts(self, df: DataFrame) -> DataFrame:
        return self._keyed(df).where("_key IS NOT NULL").groupBy("_key").count()

    def _parents(self) -> DataFrame:
        return self.parent_keys.toDF("_key").distinct()


@dataclass(frozen=True, eq=False, kw_only=True)
class QueryCheck(Check):
    """A check defined by an arbitrary query that returns its violations."""

    find: Callable[[DataFrame], DataFrame]

    def violations(self, df: DataFrame) -> DataFrame:
        return self.find(self.scope(df))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct `value` of a column, including null, with its `row_count`."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("row_count"))


def compute_group_metrics(
    df: DataFrame,
    metrics: Mapping[str, Column | Quantile],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute the named metrics, returning one row per group.

    All aggregates are computed in a single pass, as are all quantiles of the same column.
    """
    aggregates, quantiles = {}, {}
    for name, metric in metrics.items():
        if isinstance(metric, Quantile):
            quantiles.setdefault(metric.column, {})[name] = metric.fraction
        else:
            aggregates[name] = metric
    metric_dfs = [df.groupBy(*group_by).agg(*aliased(aggregates))] if aggregates else []
    metric_dfs += [
        percentile_cont(df, column, fractions, group_by).drop("value_count")
        for column, fractions in quantiles.items()
    ]

    def join_metrics(left: DataFrame, right: DataFrame) -> DataFrame:
        if group_by:
            return join_summary(left, right, group_by)
        scalar_subquery = right.select(F.struct("*")).scalar()
        return left.withColumns({name: scalar_subquery[name] for name in right.columns})

    return reduce(join_metrics, metric_dfs).select(*group_by, *map(named, metrics))


def _totals(
    violations: DataFrame, failures_expr: str, failed_rows_expr: str
) -> DataFrame:
    return violations.agg(
        or_zero(failures_expr).cast("long").alias("failures"),
        or_zero(failed_rows_expr).cast("long").alias("failed_row_count"),
    )
