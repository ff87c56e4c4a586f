"""Group-level and time series data quality checks."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.dates import date_of
from curbside.functions.scores import SCORE_DECIMALS
from curbside.operators.frames import union_with_label
from curbside.plans.defaults import RUN_TIME
from curbside.quality import generic
from curbside.quality.check import GroupCheck
from curbside.quality.expectations import aggregates, outliers, timeliness
from curbside.quality.suite import (
    failing_groups,
    evaluate_group_checks,
    assign_check_names,
)
from curbside.sources.catalog import read_source


def group_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trucks with too few orders, no customer IDs, one channel or too many null taxes."""
    checks = {
        "orders": aggregates.expect_table_row_count_to_be_between(min_value=10),
        "members": generic.at_least_one("customer_id"),
        "channels": generic.not_constant("order_channel"),
        "tax": generic.not_null_proportion("order_tax_amount", at_least=0.9),
    }
    orders = read_source(spark, data_dir, "order_header")
    return (
        evaluate_group_checks(orders, assign_check_names(checks), ["truck_id"])
        .where(" OR ".join(f"NOT {name}.passed" for name in checks))
        .selectExpr(
            "truck_id",
            "orders.observed AS row_count",
            "orders.passed AS row_count_ok",
            "members.passed AS has_customer",
            "channels.passed AS channel_varies",
            "tax.observed AS tax_filled_share",
            "tax.passed AS tax_share_ok",
        )
    )


def aggregate_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check nine summary statistics of each truck's order totals against their bounds."""
    column = "order_total"
    checks = {
        "min": aggregates.expect_column_min_to_be_between(column, min_value=0),
        "max": aggregates.expect_column_max_to_be_between(column, max_value=500),
        "mean": aggregates.expect_column_mean_to_be_between(column, 20, 45),
        "sum": aggregates.expect_column_sum_to_be_between(
            column, min_value=500, strictly=True
        ),
        "stdev": aggregates.expect_column_stdev_to_be_between(column, max_value=40),
        "median": aggregates.expect_column_median_to_be_between(column, 15, 35),
        "quantile": aggregates.expect_column_quantile_values_to_be_between(
            column, 0.95, max_value=100
        ),
        "distinct_count": aggregates.expect_column_distinct_count_to_be_greater_than(
            column, 10
        ),
        "unique_share": aggregates.expect_column_proportion_of_unique_values_to_be_between(
            column, 0.5, 1
        ),
    }
    orders = read_source(spark, data_dir, "order_header")
    return (
        evaluate_group_checks(
            orders, assign_check_names(checks), ["truck_id"], decimals=6
        )
        .unpivot("truck_id", None, "check_name", "verdict")
        .select("truck_id", "check_name", "verdict.*")
    )


def grouped_expression_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and shifts that fail an aggregate condition or a distinct count check."""
    expect_true = aggregates.grouped_expression_is_true
    expect_distinct_count = aggregates.expect_column_unique_value_count_to_be_between
    expression_checks = {
        "lines_numbered": (
            "order_detail",
            expect_true("min(line_number) = 1 AND max(line_number) = count(*)").per(
                "order_id"
            ),
        ),
        "shift_on_one_day": (
            "order_header",
            expect_true("date(min(order_ts)) = date(max(order_ts))").per("shift_id"),
        ),
    }
    distinct_checks = {
        "distinct_items": (
            "order_detail",
            expect_distinct_count("menu_item_id", 1, 6)
            .where("quantity > 0")
            .per("order_id"),
        ),
        "distinct_locations": (
            "order_header",
            expect_distinct_count("location_id", 0, 2, strictly=True).per("shift_id"),
        ),
    }
    failures = {
        name: failing_groups(read_source(spark, data_dir, table), check).selectExpr(
            f"{check.group_by[0]} AS group_id",
            "row_count",
            f"bigint({'observed' if name in distinct_checks else 'NULL'}) AS distinct_count",
        )
        for name, (table, check) in (expression_checks | distinct_checks).items()
    }
    return union_with_label(failures, "check_name")


def stale_trucks(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Check that each truck, and the table overall, has an order in the last three days.

    `fails_recency` counts future-dated orders as recent; `fails_recent_data` ignores them.
    """
    freshness_window = ("day", 3, run_time)

    def check_freshness(
        df: DataFrame,
        recency_check: GroupCheck,
        recent_data_check: GroupCheck,
        *keys: str,
    ) -> DataFrame:
        checks = assign_check_names(
            {"any_time": recency_check, "trusted": recent_data_check}
        )
        return evaluate_group_checks(df, checks, keys).selectExpr(
            *keys,
            "any_time.observed AS most_recent",
            "trusted.observed AS latest_valid",
            "NOT any_time.passed AS fails_recency",
            "NOT trusted.passed AS fails_recent_data",
        )

    truck_results = check_freshness(
        read_source(spark, data_dir, "order_header"),
        generic.recency("order_ts", *freshness_window),
        timeliness.expect_grouped_row_values_to_have_recent_data(
            "order_ts", *freshness_window
        ),
        "truck_id",
    )
    table_result = check_freshness(
        truck_results,
        generic.recency("most_recent", *freshness_window),
        timeliness.expect_row_values_to_have_recent_data(
            "latest_valid", *freshness_window
        ),
    )
    return union_with_label(
        {"truck": truck_results, "table": table_result}, "check_scope"
    )


def missing_periods(
    spark: SparkSession,
    data_dir: str,
    trading_since: date = date(2022, 3, 1),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return days and business hours with no orders, and three-hour slots with no card payments."""
    expect_data_every = timeliness.expect_row_values_to_have_data_for_every_n_datepart
    orders = read_source(spark, data_dir, "order_header")
    transactions = read_source(spark, data_dir, "customer_transactions")
    is_business_hour = "hour(period_start) BETWEEN 8 AND 22"
    hourly_check = expect_data_every(
        "order_ts",
        "hour",
        start=trading_since,
        end=run_time,
        report_if=is_business_hour,
    )
    gaps = {
        "order_days": expect_data_every("order_ts", "day").violations(orders),
        "order_hours": hourly_check.violations(orders),
        "transaction_slots": expect_data_every(
            "tx_datetime", "hour", interval=3
        ).violations(transactions),
    }
    return union_with_label(gaps, "check_name")


def group_sum_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily truck sales totals more than three standard deviations from the overall mean."""
    group_keys = ["truck_id", "order_date"]
    orders = read_source(spark, data_dir, "order_header")
    check = outliers.expect_column_values_to_be_within_n_stdevs(
        "order_total", group_keys
    )
    return check.violations(orders.withColumn("order_date", date_of("order_ts"))).toDF(
        *group_keys, "total_sales", "sales_average", "sales_stddev", "sigma"
    )


def moving_stdev_outliers(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return rolling z-score outliers in each truck's daily sales change for the last two weeks."""
    check = outliers.expect_column_values_to_be_within_n_moving_stdevs(
        "order_total", "order_ts", run_time, group_by=["truck_id"]
    )
    stat_aliases = {
        "change": "log_change",
        "average": "rolling_average",
        "stddev": "rolling_stddev",
    }
    return check.violations(read_source(spark, data_dir, "order_header")).select(
        "truck_id",
        date_of("period_start").alias("order_date"),
        F.expr("total AS total_sales"),
        *(
            F.round(column, SCORE_DECIMALS).alias(name)
            for column, name in stat_aliases.items()
        ),
        "sigma",
    )
