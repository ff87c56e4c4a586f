"""Merge-on-read tables with one current row per key, where upserts write only changed rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.operators.dedupe import latest_per_key
from curbside.operators.joins import BatchKeys
from curbside.scratch import materialize
from curbside.sources.tables import Progress, Table

_CHANGE_NUMBER_COLUMN = "change_number"


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A table that appends changes to `log` and returns the latest row per key on read.

    Files are sorted by key, so lookups can skip most files when ids increase over time.
    Log compaction drops superseded rows. Keys must not be null.
    """

    log: Table
    key: Sequence[str]

    def upsert(self, df: DataFrame, progress: Progress = None) -> None:
        """Insert or update rows by key. `df` must have at most one row per key."""
        versioned_df = df.withColumn(
            _CHANGE_NUMBER_COLUMN, F.lit(self.log.version()).cast("long")
        )
        self.log.append(
            versioned_df.sortWithinPartitions(*self.key), progress, self._compacted
        )

    def accumulate(
        self,
        partials: DataFrame,
        summarize: Callable[[DataFrame], DataFrame],
        to_partials: Callable[[DataFrame], DataFrame] = lambda df: df,
        progress: Progress = None,
    ) -> None:
        """Merge partial aggregates into the stored aggregates, recomputing only affected keys.

        `summarize` aggregates partials to one row per key, and `to_partials` converts stored rows
        back to partials.
        """
        if self.log.exists():
            partials = materialize(partials)
            stored_partials = to_partials(self.lookup(BatchKeys.of(partials, self.key)))
            partials = stored_partials.unionByName(partials)
        self.upsert(summarize(partials), progress)

    def read(self, if_missing: StructType | str | None = None) -> DataFrame:
        """Return the latest row for each key."""
        log_df = self.log.read(if_missing=if_missing)
        return (
            self._current(log_df) if _CHANGE_NUMBER_COLUMN in log_df.columns else log_df
        )

    def lookup(self, keys: BatchKeys) -> DataFrame:
        """Return the current rows for the given keys."""
        return self._current(keys.restrict(self.log.read()))

    def where(self, condition: Column) -> DataFrame:
        """Return the current rows matching a selective condition, using predicate pushdown."""
        candidate_keys = materialize(self.log.read().where(condition).select(*self.key))
        return self.lookup(BatchKeys.of(candidate_keys, self.key)).where(condition)

    def _current(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, [_CHANGE_NUMBER_COLUMN]).drop(
            _CHANGE_NUMBER_COLUMN
        )

    def _compacted(self, df: DataFrame) -> DataFrame:
        return cluster_by_key(
            latest_per_key(df, self.key, [_CHANGE_NUMBER_COLUMN]), self.key
        )


def cluster_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition and sort by key so each file and row group covers a narrow key range."""
    return df.repartitionByRange(*key).sortWithinPartitions(*key)
