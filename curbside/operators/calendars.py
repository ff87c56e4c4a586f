"""Calendar and fiscal attributes for a date column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions import dates
from curbside.functions.columns import aliased
from curbside.functions.fiscal import FiscalCalendar


def date_dimension(df: DataFrame, column: str = "date_day") -> DataFrame:
    """Build a date dimension with day, week, month, quarter, year and prior-year attributes.

    Prior-year weeks are based on the same weekday 364 days earlier. Prior-year months are
    based on the same date one calendar year earlier.
    """
    day = dates.date_of(column)
    same_date_last_year = F.add_months(day, -12)
    same_weekday_last_year = F.date_sub(day, 364)
    columns = {
        "date_day": day,
        "prior_date_day": F.date_sub(day, 1),
        "next_date_day": F.date_add(day, 1),
        "prior_year_date_day": same_date_last_year,
        "prior_year_over_year_date_day": same_weekday_last_year,
        "day_of_week": dates.day_of_week(day, isoweek=False),
        "day_of_week_iso": dates.day_of_week(day),
        "day_of_week_name": dates.day_name(day, short=False),
        "day_of_week_name_short": dates.day_name(day),
        "day_of_month": dates.day_of_month(day),
        "day_of_year": dates.day_of_year(day),
        "week_start_date": dates.week_start(day),
        "week_end_date": dates.week_end(day),
        "prior_year_week_start_date": dates.week_start(same_weekday_last_year),
        "prior_year_week_end_date": dates.week_end(same_weekday_last_year),
        "week_of_year": dates.week_of_year(day),
        "iso_week_start_date": dates.iso_week_start(day),
        "iso_week_end_date": dates.iso_week_end(day),
        "prior_year_iso_week_start_date": dates.iso_week_start(same_weekday_last_year),
        "prior_year_iso_week_end_date": dates.iso_week_end(same_weekday_last_year),
        "iso_week_of_year": dates.week_of_year(day),
        "iso_year_week": dates.iso_year_week(day),
        "prior_year_week_of_year": dates.week_of_year(same_weekday_last_year),
        "prior_year_iso_week_of_year": dates.week_of_year(same_weekday_last_year),
        "month_of_year": F.month(day),
        "month_name": dates.month_name(day, short=False),
        "month_name_short": dates.month_name(day),
        "month_start_date": dates.first_day_of("month", day),
        "month_end_date": dates.last_day_of("month", day),
        "prior_year_month_start_date": dates.first_day_of("month", same_date_last_year),
        "prior_year_month_end_date": dates.last_day_of("month", same_date_last_year),
        "quarter_of_year": F.quarter(day),
        "quarter_start_date": dates.first_day_of("quarter", day),
        "quarter_end_date": dates.last_day_of("quarter", day),
        "year_number": F.year(day),
        "year_start_date": dates.first_day_of("year", day),
        "year_end_date": dates.last_day_of("year", day),
    }
    return df.select(*aliased(columns))


def with_fiscal_year(df: DataFrame, column: str, calendar: FiscalCalendar) -> DataFrame:
    """Add the fiscal year and week of a date column, with their inclusive start and end dates."""
    week_end = calendar.week_end(column)
    week_number_expr = (
        "int(datediff(week_start_date, fiscal_year_start_date) div 7 + 1)"
    )
    return (
        df.withColumn("fiscal_year_number", calendar.year_of(column))
        .withColumns(
            {
                "fiscal_year_start_date": calendar.first_day("fiscal_year_number"),
                "fiscal_year_end_date": calendar.last_day("fiscal_year_number"),
                "week_start_date": F.date_sub(week_end, 6),
                "week_end_date": week_end,
            }
        )
        .withColumn("fiscal_week_of_year", F.expr(week_number_expr))
    )


def with_fiscal_periods(
    df: DataFrame,
    column: str,
    calendar: FiscalCalendar,
    quarter_weeks: tuple[int, int, int] = (4, 5, 4),
) -> DataFrame:
    """Add the fiscal year, week, period and quarter. Week 53 is assigned to the last period."""
    if len(quarter_weeks) != 3 or sum(quarter_weeks) != 13:
        raise ValueError("a quarter has three periods and thirteen weeks")
    weeks_per_period = list(quarter_weeks * 4)
    weeks_per_period[-1] += 1
    week_structs = ", ".join(
        f"struct({week + 1} AS fiscal_week_of_period, {period + 1} AS fiscal_period_number,"
        f" {period // 3 + 1} AS fiscal_quarter_number,"
        f" {period % 3 + 1} AS fiscal_period_of_quarter)"
        for period, num_weeks in enumerate(weeks_per_period)
        for week in range(num_weeks)
    )
    fiscal_df = with_fiscal_year(df, column, calendar).withColumn(
        "_place", F.expr(f"element_at(array({week_structs}), fiscal_week_of_year)")
    )
    return fiscal_df.select("*", "_place.*").drop("_place")
