"""4-5-4 retail calendar with 52- or 53-week fiscal years."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.columns import ColumnLike, as_column

_WEEKDAYS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


@dataclass(frozen=True)
class FiscalCalendar:
    """Fiscal calendar whose years end on the week-ending date nearest the end of `year_end_month`.

    `week_start_day` is 1 for Sunday. The fiscal year is the calendar year of its closing month
    minus `shift_year`. All expressions are closed-form, so fact tables need no date dimension join.
    """

    year_end_month: int = 12
    week_start_day: int = 1
    shift_year: int = 1

    def __post_init__(self):
        if not (1 <= self.year_end_month <= 12 and 1 <= self.week_start_day <= 7):
            raise ValueError(
                "year_end_month runs from 1 to 12 and week_start_day from 1 to 7"
            )

    def last_day(self, year: ColumnLike) -> Column:
        """Return the last day of the given fiscal year."""
        closing_month = F.make_date(
            as_column(year) + self.shift_year, F.lit(self.year_end_month), F.lit(1)
        )
        return self.week_end(F.date_sub(F.last_day(closing_month), 3))

    def first_day(self, year: ColumnLike) -> Column:
        """Return the first day of the given fiscal year."""
        return F.date_add(self.last_day(as_column(year) - 1), 1)

    def week_end(self, day: ColumnLike) -> Column:
        """Return the last day of the fiscal week containing `day`."""
        return F.next_day(
            F.date_sub(as_column(day), 1), _WEEKDAYS[self.week_start_day - 2]
        )

    def year_of(self, day: ColumnLike) -> Column:
        """Return the fiscal year containing `day`, determined by the midpoint of its week."""
        midweek = F.date_sub(self.week_end(day), 3)
        return F.year(F.add_months(midweek, 12 - self.year_end_month)) - self.shift_year
