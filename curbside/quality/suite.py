"""Run suites of checks with shared scans and report their results."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.columns import aliased, any_of, named
from curbside.operators.frames import union_by_name, union_with_label
from curbside.quality.check import (
    Check,
    ForeignKeyCheck,
    GroupCheck,
    RowCheck,
    ValueSetCheck,
    compute_group_metrics,
    value_counts,
)
from curbside.scratch import materialize


def verdict(failure_count: Column) -> Column:
    """Return 'pass' if the failure count is zero, otherwise 'fail'."""
    return F.when(failure_count == 0, "pass").otherwise("fail")


def check_results(
    tables: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Return one row per table and check, with its failure count, failed row count and status.

    The status is 'pass', 'warn' or 'fail', based on the check's `FailureThresholds`.
    """
    results = {
        name: _count_failures(tables[name], suite) for name, suite in checks.items()
    }
    return union_with_label(results, "table_name").drop("position")


def _count_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Count failures per check, keyed by `position`. All row checks share one aggregation."""
    result_dfs, row_check_structs = [], []
    for position, check in enumerate(checks):
        id_columns = aliased(
            {
                "position": F.lit(position),
                "column_name": F.lit(check.column).cast("string"),
                "check_name": F.lit(check.name),
            }
        )
        if isinstance(check, RowCheck):
            failure_count = F.count_if(check.fails())
            count_columns = aliased(
                {"failures": failure_count, "failed_row_count": failure_count}
            )
            status = check.limits.status(failure_count).alias("status")
            row_check_structs.append(F.struct(*id_columns, *count_columns, status))
        else:
            status = check.limits.status(named("failures")).alias("status")
            result_dfs.append(check.tally(df).select(*id_columns, "*", status))
    if row_check_structs:
        result_dfs.append(
            df.agg(F.array(*row_check_structs).alias("each")).select(F.inline("each"))
        )
    return union_by_name(result_dfs)


def sample_failures(
    df: DataFrame, checks: Sequence[Check], sample_size: int = 5
) -> DataFrame:
    """Return up to `sample_size` violations per failed check, as JSON in `result_row`.

    Failures are counted first, so passing checks need no second scan. The scan for a failed
    check stops as soon as the sample size is reached.
    """
    checks = [check.bound_to(df) for check in checks]
    counts = {
        row.position: row.failed_row_count
        for row in _count_failures(df, checks).collect()
    }

    def sample_check(position: int, check: Check) -> DataFrame:
        sample_df = check.violations(df).limit(sample_size if counts[position] else 0)
        row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        json_df = sample_df.agg(F.collect_list(row_json).alias("rows")).select(
            F.posexplode("rows")
        )
        return json_df.select(
            F.lit(check.name).alias("check_name"),
            F.expr("pos + 1 AS sample_no"),
            F.lit(counts[position]).cast("long").alias("failed_row_count"),
            F.expr("col AS result_row"),
        )

    return union_by_name(
        sample_check(position, check) for position, check in enumerate(checks)
    )


def explode_failed_checks(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return each row once per check it fails, using a single scan and no shuffle.

    Adds `check_name` and `checked_value` (the check's column cast to string, if it has one).
    """
    check_structs = (
        F.struct(
            F.lit(check.name).alias("check_name"),
            (F.col(check.column) if check.column else F.lit(None))
            .cast("string")
            .alias("checked_value"),
            check.fails().alias("_fails"),
        )
        for check in checks
    )
    failed_df = df.where(any_of(check.fails() for check in checks))
    return (
        failed_df.select(F.inline(F.array(*check_structs)), "*")
        .where("_fails")
        .drop("_fails")
    )


def with_failed_checks(
    df: DataFrame, checks: Sequence[RowCheck | ForeignKeyCheck]
) -> DataFrame:
    """Add `failed_checks`, the sorted, distinct names of the checks each row fails."""
    columns, conditions_by_name = df.columns, {}
    for position, check in enumerate(checks):
        if isinstance(check, ForeignKeyCheck):
            df = check.with_verdict(df, f"_orphan_{position}")
            conditions_by_name.setdefault(check.name, []).append(
                named(f"_orphan_{position}")
            )
        else:
            conditions_by_name.setdefault(check.name, []).append(check.fails())
    failed_names = (
        F.when(any_of(conditions_by_name[name]), F.lit([name])).otherwise(F.array())
        for name in sorted(conditions_by_name)
    )
    return df.select(
        *map(named, columns), F.concat(*failed_names).alias("failed_checks")
    )


def evaluate_group_checks(
    df: DataFrame,
    checks: Sequence[GroupCheck],
    group_by: Sequence[str] = (),
    decimals: int | None = None,
) -> DataFrame:
    """Return one row per group, with a struct of `observed` and `passed` named after each check.

    `decimals` rounds each metric before evaluation, so floating-point error cannot flip the result
    at a boundary. The checks share scans, so they cannot have their own filter conditions.
    """
    _require_distinct_names(checks)
    if any(check.condition is not None or check.group_by for check in checks):
        raise ValueError(
            "checks that share a pass take their rows and groups from the caller"
        )

    def evaluate_check(check: GroupCheck) -> Column:
        observed = named(check.name)
        if decimals is not None:
            observed = F.round(observed, decimals).cast("double")
        return F.struct(
            observed.alias("observed"), check.passes(observed).alias("passed")
        )

    metrics_df = compute_group_metrics(
        df, {check.name: check.observed for check in checks}, group_by
    )
    return metrics_df.withColumns(
        {check.name: evaluate_check(check) for check in checks}
    )


def failing_groups(df: DataFrame, check: GroupCheck) -> DataFrame:
    """Return the groups that fail a check, with the `observed` metric and checked `row_count`."""
    metrics = {"observed": check.observed, "row_count": F.count("*")}
    return compute_group_metrics(check.scope(df), metrics, check.group_by).where(
        ~check.passes(named("observed"))
    )


def find_value_violations(df: DataFrame, checks: Sequence[ValueSetCheck]) -> DataFrame:
    """Return violations by `check_name` for checks on one column, computing value counts once."""
    _require_distinct_names(checks)
    columns = {check.column for check in checks}
    if len(columns) != 1 or any(check.condition is not None for check in checks):
        raise ValueError(
            "checks that share a count must cover all rows of the same column"
        )
    counts_df = materialize(value_counts(df, columns.pop()))
    return union_with_label(
        {check.name: check.offending(counts_df) for check in checks}, "check_name"
    )


def assign_check_names(checks: Mapping[str, Check]) -> list:
    """Return a copy of each check, named after its key in the mapping."""
    return [replace(check, name=name) for name, check in checks.items()]


def _require_distinct_names(checks: Sequence[Check]) -> None:
    if len({check.name for check in checks}) < len(checks):
        raise ValueError("give each check a name of its own, with `named`")
