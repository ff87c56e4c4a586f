"""A custom serving time check implemented with the DataFrame API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.columns import named
from curbside.functions.times import parse_timestamp, periods_between
from curbside.quality.custom import code_check
from curbside.sources.catalog import read_source


def implausible_serving_times(orders: DataFrame, max_wait_seconds: int) -> DataFrame:
    """Return orders whose `served_ts` is unparseable, before `order_ts`, or past the wait limit."""
    wait_seconds = named("wait_seconds")
    reason = (
        F.when(wait_seconds.isNull(), "unreadable")
        .when(wait_seconds < 0, "before_order")
        .when(wait_seconds > max_wait_seconds, "too_slow")
    )
    wait_expr = periods_between("second", "order_ts", parse_timestamp("served_ts"))
    return (
        orders.select("order_id", "served_ts", wait_expr.alias("wait_seconds"))
        .withColumn("reason", reason)
        .where("reason IS NOT NULL")
    )


def custom_code_check(
    spark: SparkSession, data_dir: str, max_wait_seconds: int = 1200
) -> DataFrame:
    """Return served orders with an implausible serving time."""
    check = code_check(implausible_serving_times, max_wait_seconds=max_wait_seconds)
    served_orders_check = check.where("order_ts IS NOT NULL AND served_ts IS NOT NULL")
    return served_orders_check.violations(read_source(spark, data_dir, "order_header"))
