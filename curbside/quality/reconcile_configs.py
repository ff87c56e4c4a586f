"""Reconciliations defined in a config table, so new ones can be added without code changes."""

import json
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from curbside.functions.arithmetic import MONEY
from curbside.functions.columns import named
from curbside.functions.text import join_values
from curbside.operators.frames import create_literal_df, union_by_name
from curbside.quality.compare import ComparisonSide
from curbside.quality.reconcile import TablePair, reconcile_sums

log = logging.getLogger(__name__)

_RESULT_SCHEMA = (
    "test_id bigint, group_key string, measure string,"
    f" source_value {MONEY}, target_value {MONEY}, difference {MONEY}"
)


class InvalidConfig(ValueError):
    """Raised when a config row fails validation."""


@dataclass(frozen=True, eq=False)
class TableConfig:
    """The source or target table settings from a config row."""

    rows: DataFrame
    groups: Sequence[str]
    measures: Sequence[str]
    date_column: str | None

    @classmethod
    def parse(
        cls,
        tables: Mapping[str, DataFrame],
        name: str | None,
        groups: str | None,
        measures: str | None,
        date_column: str | None,
    ) -> "TableConfig":
        """Resolve table and column names case-insensitively, or raise `InvalidConfig`."""
        df = tables.get((name or "").lower())
        if df is None:
            raise InvalidConfig(f"unknown table {name!r}")
        date_column = date_column and date_column.lower()
        config = cls(
            df, _parse_column_list(groups), _parse_column_list(measures), date_column
        )
        dtypes = {column.lower(): data_type for column, data_type in df.dtypes}
        missing = sorted(
            {*config.groups, *config.measures, date_column} - {*dtypes, None}
        )
        if missing:
            raise InvalidConfig(f"{name} has no column {', '.join(missing)}")
        if date_column and not dtypes[date_column].startswith(
            ("date", "timestamp", "string")
        ):
            raise InvalidConfig(f"{name}.{date_column} holds no dates")
        return config

    def numbered(self, df: DataFrame) -> ComparisonSide:
        """Alias group and measure columns by position, since a column may be listed twice."""
        key_aliases = [f"key_{index}" for index in range(len(self.groups))]
        measure_aliases = [f"m{index}" for index in range(len(self.measures))]
        selected_df = df.select(*map(named, [*self.groups, *self.measures]))
        return ComparisonSide(
            selected_df.toDF(*key_aliases, *measure_aliases), key_aliases
        )


@dataclass(frozen=True, eq=False)
class Reconciliation:
    """A validated config row."""

    test_id: int
    source: TableConfig
    target: TableConfig
    threshold: float

    @classmethod
    def parse(cls, row: Row, tables: Mapping[str, DataFrame]) -> "Reconciliation":
        """Validate a config row against the available tables, or raise `InvalidConfig`."""
        source_date = row.date_column or None
        target_date = source_date and (row.tgt_date_column or source_date)
        source = TableConfig.parse(
            tables,
            row.source_table,
            row.group_columns,
            row.measure_columns,
            source_date,
        )
        target = TableConfig.parse(
            tables,
            row.target_table,
            row.tgt_group_columns,
            row.tgt_measure_columns,
            target_date,
        )
        if (len(source.groups), len(source.measures)) != (
            len(target.groups),
            len(target.measures),
        ):
            raise InvalidConfig("the source and target column lists do not pair up")
        threshold = row.threshold or 0
        if not math.isfinite(threshold):
            raise InvalidConfig(f"the threshold {threshold} is not a number")
        return cls(row.test_id, source, target, threshold)

    def mismatches(self, start: date | None, end: date | None) -> DataFrame:
        """Return one row per group and measure that is out of tolerance."""
        source, target = self.source, self.target
        pair = TablePair(
            source.rows, target.rows, source.date_column, target.date_column, start, end
        )
        source_df, target_df = (
            df.where(condition) for df, condition in pair.sides().values()
        )
        source_side = source.numbered(source_df)
        target_side = target.numbered(target_df)
        aliases = {
            f"m{index}": measure for index, measure in enumerate(source.measures)
        }
        measure_structs = (
            F.struct(
                F.lit(measure).alias("measure"),
                F.expr(f"cast(source_{name} AS {MONEY}) AS source_value"),
                F.expr(f"cast(target_{name} AS {MONEY}) AS target_value"),
                F.expr(f"cast(diff_{name} AS {MONEY}) AS difference"),
                F.expr(f"fail_{name} = 1 AS fails"),
            )
            for name, measure in aliases.items()
        )
        return (
            reconcile_sums(
                source_side,
                target_side,
                {name: name for name in aliases},
                self.threshold,
            )
            .select(
                F.lit(self.test_id).cast("long").alias("test_id"),
                join_values(source_side.group_by).alias("group_key"),
                F.inline(F.array(*measure_structs)),
            )
            .where("fails")
            .drop("fails")
        )


def active_reconciliations(
    configs_df: DataFrame, tables: Mapping[str, DataFrame], test_id: int | None = None
) -> tuple[list[Reconciliation], list[tuple[int, str]]]:
    """Return the runnable active configs, and the test ID and reason for each skipped one.

    The configs are collected to the driver because each distinct one becomes a separate query.
    """
    active_df = configs_df.where("active_ind = 'Y'")
    if test_id is not None:
        active_df = active_df.where(named("test_id") == test_id)
    runnable, skipped = [], []
    for row in sorted(active_df.distinct().collect(), key=str):
        try:
            runnable.append(Reconciliation.parse(row, tables))
        except InvalidConfig as error:
            log.warning("Skipping reconciliation %s: %s", row.test_id, error)
            skipped.append((row.test_id, str(error)))
    return runnable, skipped


def run_reconciliations(
    spark: SparkSession,
    reconciliations: Sequence[Reconciliation],
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the mismatches from all reconciliations over a date range."""
    if not reconciliations:
        return create_literal_df(spark, [], _RESULT_SCHEMA)
    return union_by_name(
        reconciliation.mismatches(start, end) for reconciliation in reconciliations
    )


def _parse_column_list(text: str | None) -> list[str]:
    try:
        names = json.loads(text or "")
    except ValueError:
        names = None
    if not (
        isinstance(names, list)
        and names
        and all(isinstance(name, str) for name in names)
    ):
        raise InvalidConfig(f"{text!r} is not a JSON array of column names")
    return [name.lower() for name in names]
