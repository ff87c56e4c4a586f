"""Indexed time buckets for metric aggregation."""

from dataclasses import dataclass, replace
from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.times import (
    TimeLike,
    in_range,
    periods_between,
    time_add,
    wall_clock,
)
from curbside.monitoring.settings import Monitor, Period


@dataclass(frozen=True)
class TimeBuckets:
    """`count` consecutive, zero-indexed buckets from `start`. Bucket ends are exclusive."""

    column: str
    size: Period
    start: datetime
    count: int

    @classmethod
    def covering(
        cls, column: str, size: Period, since: datetime, until: datetime
    ) -> "TimeBuckets":
        """Build complete buckets from `since`, truncated to the day, week or month, to `until`."""
        start = datetime.combine(since, time())
        if size.unit == "week":
            start -= timedelta(days=start.weekday())
        elif size.unit == "month":
            start = start.replace(day=1)
        buckets = cls(column, size, start, 0)
        return replace(buckets, count=buckets.number_at(until))

    @property
    def end(self) -> datetime:
        """The end of the last bucket."""
        return self.boundary(self.count)

    def boundary(self, index: int) -> datetime:
        """Return the start of the bucket at `index`."""
        units = index * self.size.count
        if self.size.unit != "month":
            return self.start + timedelta(**{f"{self.size.unit}s": units})
        years, month = divmod(self.start.month - 1 + units, 12)
        return self.start.replace(year=self.start.year + years, month=month + 1)

    def number_at(self, timestamp: datetime) -> int:
        """Return the index of the bucket containing `timestamp`."""
        if self.size.unit != "month":
            return (timestamp - self.start) // (self.boundary(1) - self.start)
        months = (
            (timestamp.year - self.start.year) * 12 + timestamp.month - self.start.month
        )
        return months // self.size.count

    def skipping(self, num_buckets: int) -> "TimeBuckets":
        """Return a copy without the first `num_buckets` buckets."""
        return replace(
            self, start=self.boundary(num_buckets), count=self.count - num_buckets
        )

    def holds_row(self) -> Column:
        """Return a filter matching rows in any bucket. Supports predicate pushdown."""
        return in_range(self.column, self.start, self.end)

    def number_of(self, timestamp: TimeLike | None = None) -> Column:
        """Return the bucket index of `timestamp`, which defaults to the timestamp column."""
        timestamp = self.column if timestamp is None else timestamp
        return F.floor(
            periods_between(self.size.unit, self.start, timestamp) / self.size.count
        )

    def start_of(self, index: Column) -> Column:
        """Return the bucket start time for an index column."""
        return time_add(self.size.unit, index * self.size.count, self.start)

    def end_of(self, index: Column) -> Column:
        """Return the bucket end time for an index column."""
        return self.start_of(index + 1)


@dataclass(frozen=True)
class WholeTableBucket:
    """A single bucket of all rows, with no start time, for tables without a timestamp column."""

    end: datetime
    count = 1

    def holds_row(self) -> Column:
        return F.lit(True)

    def number_of(self, timestamp: TimeLike | None = None) -> Column:
        return F.expr("bigint(0)")

    def start_of(self, index: Column) -> Column:
        return wall_clock(F.lit(None))

    def end_of(self, index: Column) -> Column:
        return wall_clock(self.end)


Buckets = TimeBuckets | WholeTableBucket


def training_buckets(monitor: Monitor, run_time: datetime) -> Buckets:
    """Return the buckets in the monitor's training window as of `run_time`."""
    if monitor.timestamp_column is None:
        return WholeTableBucket(run_time)
    until = run_time - monitor.detection_delay
    since = until - timedelta(days=monitor.training_days)
    return TimeBuckets.covering(monitor.timestamp_column, monitor.bucket, since, until)
