"""Row-level and column value expectations."""

from pyspark.sql import DataFrame, SparkSession

from curbside.functions.arithmetic import parse_money
from curbside.operators.frames import union_by_name
from curbside.quality import generic
from curbside.quality.expectations import multi_column, sets, strings, values
from curbside.quality.suite import (
    explode_failed_checks,
    find_value_violations,
    assign_check_names,
)
from curbside.sources.catalog import read_source

SHIFT_HOURS = [
    ("07:30:00", "15:00:00"),
    ("08:00:00", "15:00:00"),
    ("15:00:00", "23:00:00"),
    ("15:00:00", "23:30:00"),
]


def value_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that fail null, range, accepted-value or empty-string checks."""
    channels = ["counter", "app", "web", "kiosk", "phone", "courier"]
    null_discount_check = values.expect_column_values_to_be_null("discount_id")
    checks = {
        "total_not_null": values.expect_column_values_to_not_be_null("order_total"),
        "no_discount_on_refund": null_discount_check.where("order_amount < 0"),
        "total_between": values.expect_column_values_to_be_between(
            "order_total", 0, 200, strictly=True
        ),
        "change_between": values.expression_between(
            "order_total - order_amount", -10, 15
        ),
        "loaded_after_sale": generic.expression_is_true("loaded_at >= order_ts"),
        "channel_in_set": values.expect_column_values_to_be_in_set(
            "order_channel", channels
        ),
        "discount_not_in_set": values.expect_column_values_to_not_be_in_set(
            "discount_id", ["SAVE15", "SAVE30"]
        ),
        "tax_not_empty": generic.not_empty_string("order_tax_amount"),
    }
    violations = explode_failed_checks(
        read_source(spark, data_dir, "order_header"), assign_check_names(checks)
    )
    return violations.select("check_name", "order_id", "loaded_at")


def string_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loyalty member values that fail string length or pattern checks."""
    checks = {
        "name_length": strings.expect_column_value_lengths_to_be_between(
            "last_name", 2, 60
        ),
        "postal_length": strings.expect_column_value_lengths_to_equal("postal_code", 5),
        "mail_like": strings.expect_column_values_to_match_like_pattern(
            "e_mail", "%@%.%"
        ),
        "mail_not_like": strings.expect_column_values_to_not_match_like_pattern(
            "e_mail", "test+%"
        ),
        "mail_like_any": strings.expect_column_values_to_match_like_pattern_list(
            "e_mail", ["%.example", "%.org", "%.net"]
        ),
        "name_not_like_all": strings.expect_column_values_to_not_match_like_pattern_list(
            "first_name", [" %", "% "], match_on="all"
        ),
        "phone_regex": strings.expect_column_values_to_match_regex(
            "phone_number", r"^[0-9]{3}-[0-9]{3}-[0-9]{4}\z"
        ),
        "mail_not_regex": strings.expect_column_values_to_not_match_regex(
            "e_mail", "^NO-?REPLY@", flags="i"
        ),
        "children_regex_any": strings.expect_column_values_to_match_regex_list(
            "children_count", [r"^[0-9]+\z", r"^Undisclosed\z"]
        ),
        "name_regex_all": strings.expect_column_values_to_match_regex_list(
            "first_name", ["[A-Z]", "[a-z]"], match_on="all"
        ),
        "phone_not_regex_any": strings.expect_column_values_to_not_match_regex_list(
            "phone_number", ["^000", r"0000\z"]
        ),
    }
    members = read_source(spark, data_dir, "customer_loyalty")
    violations = explode_failed_checks(members, assign_check_names(checks))
    return violations.select("check_name", "customer_id", "checked_value")


def multi_column_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines, orders and shifts that fail cross-column consistency checks."""
    shift_columns = ["shift_start_time", "shift_end_time"]
    line_checks = {
        "price_at_least_unit": multi_column.expect_column_pair_values_a_to_be_greater_than_b(
            "price", "unit_price", or_equal=True
        ),
        "single_price_equal": multi_column.expect_column_pair_values_to_be_equal(
            "price", "unit_price"
        ).where("quantity = 1"),
    }
    order_checks = {
        "shift_pair_in_set": multi_column.expect_column_pair_values_to_be_in_set(
            *shift_columns, SHIFT_HOURS
        ),
        "shift_times_differ": multi_column.expect_select_column_values_to_be_unique_within_record(
            shift_columns
        ),
    }
    sum_check = multi_column.expect_multicolumn_sum_to_equal(
        ["order_amount", parse_money("order_tax_amount")], "order_total"
    )
    lines = read_source(spark, data_dir, "order_detail")
    orders = read_source(spark, data_dir, "order_header")
    invalid_lines = explode_failed_checks(lines, assign_check_names(line_checks))
    invalid_orders = explode_failed_checks(orders, assign_check_names(order_checks))
    invalid_shifts = (
        sum_check.where("discount_id IS NULL").per("shift_id").violations(orders)
    )
    return union_by_name(
        [
            invalid_lines.selectExpr("check_name", "order_detail_id AS record_id"),
            invalid_orders.selectExpr("check_name", "order_id AS record_id"),
            invalid_shifts.selectExpr(
                "'shift_sums_add_up' AS check_name", "shift_id AS record_id"
            ),
        ]
    )


def distinct_set_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales channels that are unexpected, missing, disallowed or unexpectedly frequent."""
    column = "order_channel"
    expected = ["counter", "app", "web", "kiosk", "phone", "drone"]
    checks = {
        "in_set": sets.expect_column_distinct_values_to_be_in_set(column, expected),
        "contain_set": sets.expect_column_distinct_values_to_contain_set(
            column, expected
        ),
        "equal_set": sets.expect_column_distinct_values_to_equal_set(column, expected),
        "not_accepted": generic.not_accepted_values(column, ["", "null", "test"]),
        "most_common": sets.expect_column_most_common_value_to_be_in_set(
            column, ["counter", "app"], top_n=2
        ),
    }
    orders = read_source(spark, data_dir, "order_header")
    return find_value_violations(orders, assign_check_names(checks)).withColumnRenamed(
        "value", "channel"
    )


def inconsistent_casing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loyalty member values that appear with inconsistent casing."""
    members = read_source(spark, data_dir, "customer_loyalty")
    return strings.find_casing_variants(
        members, ["first_name", "city", "country", "gender", "e_mail"]
    )
