"""Row-level derived columns that require no shuffle."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbside.functions import arithmetic, times, urls
from curbside.functions.columns import aliased
from curbside.functions.relative import RunClock
from curbside.plans.defaults import RUN_TIME
from curbside.sources.catalog import read_source


def order_amount_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order's tax and discount strings and derive totals, rates and an amount bucket."""
    orders = read_source(spark, data_dir, "order_header").withColumns(
        {
            "tax": arithmetic.parse_money("order_tax_amount"),
            "discount": arithmetic.parse_money("order_discount_amount"),
        }
    )
    gross = arithmetic.safe_add("order_amount", "tax")
    derived_columns = {
        "gross": gross,
        "unexplained": arithmetic.safe_subtract(gross, "discount", "order_total"),
        "tax_percent": arithmetic.percent("tax", "order_amount"),
        "discount_share": arithmetic.safe_divide("discount", "order_amount"),
        "capped_discount": arithmetic.arithmetic_min("discount", "order_amount"),
        "log_total": arithmetic.log_natural("order_total"),
        "total_bucket": arithmetic.width_bucket("order_total", 0, 100, 10),
    }
    return orders.select(
        "order_id", "order_total", "tax", "discount", *aliased(derived_columns)
    )


def order_time_columns(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Derive each order's local, epoch, rounded and shifted timestamps, age and load latency."""
    clock = RunClock(run_time, "UTC")
    epoch_seconds = times.to_unixtimestamp("order_ts")
    derived_columns = {
        "local_ts": times.convert_timezone("order_ts"),
        "epoch_seconds": epoch_seconds,
        "from_epoch": times.from_unixtimestamp(epoch_seconds),
        "nearest_midnight": times.round_timestamp("order_ts"),
        "hour_label": times.format_time("order_ts", "yyyy-MM-dd HH:00"),
        "month_later": times.time_add("month", 1, "order_ts"),
        "days_since": clock.periods_since("order_ts", "day"),
        "weeks_since": clock.periods_since("order_ts", "week"),
        "months_since": clock.periods_since("order_ts", "month"),
        "load_hours": times.periods_between("hour", "order_ts", "loaded_at"),
    }
    orders = read_source(spark, data_dir, "order_header")
    return orders.select("order_id", "order_ts", *aliased(derived_columns))


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host, path, and `utm_source` and `page` query parameters from each page URL."""
    parts = {
        "host": urls.get_url_host("url"),
        "path": urls.get_url_path("url"),
        "utm_source": urls.get_url_parameter("url", "utm_source"),
        "page_param": urls.get_url_parameter("url", "page"),
    }
    return read_source(spark, data_dir, "pages").select("page_id", *aliased(parts))
