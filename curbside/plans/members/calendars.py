"""Calendar tables covering the history of the business, starting from the first sign-up."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import calendars
from curbside.operators.series import explode_range
from curbside.plans.defaults import FISCAL_YEARS, RUN_TIME
from curbside.sources.catalog import read_source


def date_dimension(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build a date dimension from the first sign-up through the day before `run_time`."""
    yesterday = F.lit(run_time.date() - timedelta(days=1))
    days_df = _sign_up_date_range(spark, data_dir).select(
        explode_range("earliest", yesterday).alias("date_day")
    )
    return calendars.date_dimension(days_df)


def fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each day of the fiscal years with sign-ups to its 4-5-4 week, period and quarter."""
    first_day = FISCAL_YEARS.first_day("year(earliest)")
    last_day = FISCAL_YEARS.last_day("year(latest)")
    days_df = _sign_up_date_range(spark, data_dir).select(
        explode_range(first_day, last_day).alias("date_day")
    )
    return calendars.with_fiscal_periods(days_df, "date_day", FISCAL_YEARS)


def _sign_up_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    members_df = read_source(spark, data_dir, "customer_loyalty")
    return members_df.selectExpr(
        "min(sign_up_date) AS earliest", "max(sign_up_date) AS latest"
    )
