"""Sales, ranking and fleet reports."""

import operator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.arithmetic import MONEY
from curbside.functions.columns import named
from curbside.functions.dates import date_of, first_day_of
from curbside.functions.relative import RunClock
from curbside.functions.times import DEFAULT_ZONE
from curbside.models import reports
from curbside.operators.frames import union_with_label
from curbside.operators.quantiles import median, percentile_cont, with_percentile
from curbside.operators.reshape import pivot
from curbside.operators.summaries import approx_distinct_rollup, top_values
from curbside.plans.defaults import FISCAL_YEARS, RUN_TIME
from curbside.sources.catalog import read_source


def pivot_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each truck's daily orders, sales and customers by channel, and count large orders."""
    channel_column = "order_channel"
    order_total = named("order_total")
    customer_id = named("customer_id")
    return (
        read_source(spark, data_dir, "order_header")
        .groupBy("truck_id", date_of("order_ts").alias("order_date"))
        .agg(
            *pivot(
                channel_column, ["counter", "app", "kiosk", "drone"], prefix="orders_"
            ),
            *pivot(
                channel_column,
                ["counter", "app"],
                suffix="_sales",
                then_value=order_total,
            ),
            *pivot(
                channel_column,
                ["app"],
                F.count_distinct,
                suffix="_members",
                then_value=customer_id,
                else_value=None,
            ),
            *pivot(order_total, [50, 100], compare=operator.ge, prefix="total_from_"),
        )
    )


def top_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by paid order count and the top 20 menu items by revenue."""
    paid_orders = read_source(spark, data_dir, "order_header").where("order_total > 0")
    lines = read_source(spark, data_dir, "order_detail")
    rankings = {
        "customer_id": top_values(
            paid_orders, "customer_id", 100, F.count("*").cast(MONEY)
        ),
        "menu_item_id": top_values(lines, "menu_item_id", 20, F.sum("price")),
    }
    return union_with_label(rankings, "column_name")


def order_total_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quantiles of order totals per truck, along with the overall median."""
    orders = read_source(spark, data_dir, "order_header")
    quantiles = {"p25": 0.25, "median": 0.5, "p75": 0.75, "p99": 0.99}
    truck_quantiles = percentile_cont(orders, "order_total", quantiles, ["truck_id"])
    return truck_quantiles.withColumn(
        "overall_median", median(orders, "order_total").scalar()
    )


def unusually_large_orders(
    spark: SparkSession, data_dir: str, quantile: float = 0.99
) -> DataFrame:
    """Return orders above an exact quantile of their truck's totals, to review for entry errors."""
    orders = read_source(spark, data_dir, "order_header").select(
        "order_id", "truck_id", "order_ts", "order_total"
    )
    orders_with_threshold = with_percentile(
        orders, "order_total", quantile, "truck_limit", ["truck_id"]
    )
    return orders_with_threshold.where("double(order_total) > truck_limit")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and order counts per truck and month, per truck, and overall."""
    orders = (
        read_source(spark, data_dir, "order_header")
        .dropna(subset=["truck_id", "order_ts"])
        .withColumn("month_start", first_day_of("month", "order_ts"))
    )
    count_columns = {"approx_customers": "customer_id", "approx_orders": "order_id"}
    return approx_distinct_rollup(orders, ["truck_id", "month_start"], count_columns)


def truck_travel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's daily travel distance between sales locations."""
    return reports.truck_travel(
        read_source(spark, data_dir, "order_header"),
        read_source(spark, data_dir, "pos_location"),
    )


def relative_period_sales(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Return orders and sales for yesterday, last week, last month, etc. in the given time zone."""
    periods = reports.named_periods(RunClock(run_time, zone))
    return reports.period_sales(
        read_source(spark, data_dir, "order_header"), periods, zone
    )


def recent_hourly_sales(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Return orders and sales by local hour for today and the prior week, including empty hours."""
    orders = read_source(spark, data_dir, "order_header")
    return reports.hourly_sales(orders, RunClock(run_time, zone), days_back=7)


def fiscal_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per country and fiscal period, with the period-over-period change."""
    orders = read_source(spark, data_dir, "order_header")
    return reports.fiscal_period_sales(
        orders, read_source(spark, data_dir, "truck"), FISCAL_YEARS
    )
