"""Key uniqueness, referential integrity and row ordering checks."""

from pyspark.sql import DataFrame, SparkSession

from curbside.functions.dates import date_of
from curbside.functions.times import at_time_of_day
from curbside.operators.frames import union_with_label
from curbside.quality.expectations.multi_column import (
    ALL_MISSING,
    ANY_MISSING,
    should_check_row,
)
from curbside.quality.generic import relationships_where, unique_combination_of_columns
from curbside.quality.ordering import (
    monotonic_values,
    mutually_exclusive_ranges,
    sequential_values,
)
from curbside.scratch import materialize
from curbside.sources.catalog import read_source


def orphan_loyalty_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid orders whose customer has no loyalty record with a sign-up date."""
    check = relationships_where(
        "customer_id",
        read_source(spark, data_dir, "customer_loyalty"),
        "customer_id",
        from_condition="order_total > 0",
        to_condition="sign_up_date IS NOT NULL",
    )
    orphan_orders = check.violations(read_source(spark, data_dir, "order_header"))
    return orphan_orders.select("order_id", "customer_id", "order_ts", "order_total")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order line keys and whether each still fails when null keys are skipped."""
    key_columns = ["order_id", "line_number"]
    lines = read_source(spark, data_dir, "order_detail")
    failure_flags = {
        "fails_skipping_all_null": should_check_row(key_columns, ALL_MISSING),
        "fails_skipping_any_null": should_check_row(key_columns, ANY_MISSING),
    }
    return (
        unique_combination_of_columns(key_columns)
        .violations(lines)
        .withColumns(failure_flags)
    )


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps and duplicates in transaction IDs and in each order's line numbers."""
    transactions = read_source(spark, data_dir, "customer_transactions")
    lines = read_source(spark, data_dir, "order_detail")
    violations = {
        "line_number": sequential_values(
            "line_number", group_by=["order_id"]
        ).violations(lines),
        "transaction_id": sequential_values("transaction_id").violations(transactions),
    }
    return union_with_label(violations, "check_name")


def overlapping_shifts(
    spark: SparkSession,
    data_dir: str,
    gaps: str = "allowed",
    allow_zero_length: bool = False,
) -> DataFrame:
    """Return shifts that have an invalid time range or overlap the same truck's next shift."""
    shifts = (
        read_source(spark, data_dir, "order_header")
        .dropna(subset=["truck_id", "order_ts"])
        .withColumn("day", date_of("order_ts"))
        .select("truck_id", "shift_id", "day", "shift_start_time", "shift_end_time")
        .distinct()
        .select(
            "truck_id",
            "shift_id",
            at_time_of_day("day", "shift_start_time").alias("lower_bound"),
            at_time_of_day("day", "shift_end_time").alias("upper_bound"),
        )
    )
    check = mutually_exclusive_ranges(
        "lower_bound",
        "upper_bound",
        ["truck_id"],
        gaps,
        allow_zero_length,
        tie_break=["shift_id"],
    )
    return check.violations(materialize(shifts.distinct()))


def transaction_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose timestamp is not after the previous one (by ID) at the terminal."""
    transactions = read_source(spark, data_dir, "customer_transactions").select(
        "transaction_id", "terminal_id", "tx_datetime"
    )
    check = monotonic_values(
        "tx_datetime",
        sort_column="transaction_id",
        group_by=["terminal_id"],
        ignore_copies=True,
    )
    return check.violations(transactions).selectExpr(
        *transactions.columns,
        "previous_value AS previous_datetime",
        "previous_value = tx_datetime AS is_tie",
    )
