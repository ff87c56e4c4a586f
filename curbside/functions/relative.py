"""Date expressions relative to a job's run time."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions import dates
from curbside.functions.columns import ColumnLike
from curbside.functions.times import (
    DEFAULT_ZONE,
    TimeLike,
    convert_timezone,
    periods_between,
)


@dataclass(frozen=True)
class RunClock:
    """Clock fixed at a UTC run time, for computing relative dates in a given time zone.

    The run time is passed in rather than read from the system clock, to support reruns and
    backfills. Weeks start on Monday.
    """

    run_time: datetime
    zone: str = DEFAULT_ZONE

    def now(self) -> Column:
        """Return the run time in the configured time zone."""
        return convert_timezone(self.run_time, self.zone)

    def today(self) -> Column:
        """Return the run date in the configured time zone."""
        return dates.date_of(self.now())

    def periods_since(self, timestamp: TimeLike, unit: str = "day") -> Column:
        """Count the period boundaries crossed between `timestamp` and the run time."""
        return periods_between(unit, timestamp, self.now())

    def n_days_away(self, n: int, day: ColumnLike | None = None) -> Column:
        """Return the date `n` days after `day`, which defaults to today."""
        return F.date_add(self.today() if day is None else dates.date_of(day), n)

    def n_days_ago(self, n: int, day: ColumnLike | None = None) -> Column:
        """Return the date `n` days before `day`, which defaults to today."""
        return self.n_days_away(-n, day)

    def yesterday(self) -> Column:
        """Return the day before the run date."""
        return self.n_days_ago(1)

    def tomorrow(self) -> Column:
        """Return the day after the run date."""
        return self.n_days_away(1)

    def n_weeks_away(self, n: int) -> Column:
        """Return the first day of the week `n` weeks after the current week."""
        return dates.iso_week_start(self.n_days_away(7 * n))

    def n_weeks_ago(self, n: int) -> Column:
        """Return the first day of the week `n` weeks before the current week."""
        return self.n_weeks_away(-n)

    def last_week(self) -> Column:
        """Return the first day of last week."""
        return self.n_weeks_ago(1)

    def next_week(self) -> Column:
        """Return the first day of next week."""
        return self.n_weeks_away(1)

    def n_months_away(self, n: int) -> Column:
        """Return the first day of the month `n` months after the current month."""
        return F.add_months(dates.first_day_of("month", self.today()), n)

    def n_months_ago(self, n: int) -> Column:
        """Return the first day of the month `n` months before the current month."""
        return self.n_months_away(-n)

    def last_month(self) -> Column:
        """Return the first day of last month."""
        return self.n_months_ago(1)

    def next_month(self) -> Column:
        """Return the first day of next month."""
        return self.n_months_away(1)

    def last_month_name(self, short: bool = True) -> Column:
        """Return the English name of last month."""
        return dates.month_name(self.last_month(), short)

    def next_month_name(self, short: bool = True) -> Column:
        """Return the English name of next month."""
        return dates.month_name(self.next_month(), short)

    def last_month_number(self) -> Column:
        """Return last month's number (1-12)."""
        return F.month(self.last_month())

    def next_month_number(self) -> Column:
        """Return next month's number (1-12)."""
        return F.month(self.next_month())
