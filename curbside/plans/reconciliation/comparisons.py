"""Order comparisons across sale dates, load dates, line items and reloaded versions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.dates import date_of
from curbside.functions.times import in_range, time_add
from curbside.operators.joins import salted_join
from curbside.operators.skew import find_hot_keys
from curbside.quality import compare
from curbside.quality.compare import ComparisonSide
from curbside.scratch import materialize
from curbside.sources.catalog import read_source


def compare_group_counts(
    spark: SparkSession, data_dir: str, factor: float = 1
) -> DataFrame:
    """Compare daily order and distinct customer counts by sale date (a) and load date (b)."""
    orders = read_source(spark, data_dir, "order_header")

    def group_by_date(column: str) -> ComparisonSide:
        return ComparisonSide(
            orders.withColumn("group_date", date_of(column)), ["group_date"]
        )

    def build_metrics(side: str) -> dict[str, str]:
        return {
            f"count_{side}": "count(*)",
            f"customers_{side}": "count(DISTINCT customer_id)",
        }

    daily_counts = compare.join_group_metrics(
        group_by_date("order_ts"),
        build_metrics("a"),
        group_by_date("loaded_at"),
        build_metrics("b"),
    )
    return daily_counts.select(
        "group_date",
        "count_a",
        "count_b",
        "customers_a",
        "customers_b",
        compare.count_difference().alias("diff_count"),
        compare.count_excess().alias("row_count_delta"),
        (~compare.exceeds_tolerance("count_a", f"count_b * {factor}")).alias(
            "count_matches"
        ),
        (~compare.exceeds_tolerance("customers_a", "customers_b")).alias(
            "distinct_matches"
        ),
    )


def order_amounts_match_lines(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 0.25,
    tolerance_share: float = 0.05,
) -> DataFrame:
    """Return orders whose amount and line total differ, flagging large relative differences."""
    orders = ComparisonSide(read_source(spark, data_dir, "order_header"), ["order_id"])
    lines = ComparisonSide(read_source(spark, data_dir, "order_detail"), ["order_id"])
    mismatches = compare.expect_table_aggregation_to_equal_other_table(
        orders, "max(order_amount)", lines, "sum(price)", tolerance
    ).withColumnsRenamed({"value": "header_amount", "compare_value": "line_amount"})
    is_large_mismatch = compare.exceeds_tolerance(
        "header_amount", "line_amount", tolerance_share=tolerance_share
    )
    return mismatches.withColumn("exceeds_share", is_large_mismatch)


def table_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that differ between the first (a) and last (b) load of each order."""
    orders = read_source(spark, data_dir, "order_header")
    compare_columns = [
        "order_id",
        "truck_id",
        "customer_id",
        "order_channel",
        "order_ts",
        "order_total",
    ]
    # Skip orders loaded only once, since their first and last versions are identical.
    reloaded = (
        orders.groupBy("order_id")
        .agg(
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
        )
        .where("first_load != last_load")
    )
    versions = orders.select(*compare_columns, "loaded_at")
    hot_keys = find_hot_keys(orders, ["order_id"])
    versions = materialize(
        salted_join(versions, reloaded, ["order_id"], hot_left=hot_keys)
    )
    first = versions.where("loaded_at = first_load")
    last = versions.where("loaded_at = last_load")
    return compare.equality(first, last, compare_columns, precision=1)


def cardinality_equality(
    spark: SparkSession, data_dir: str, month: date = date(2022, 6, 1)
) -> DataFrame:
    """Return customers whose counts of orders sold (a) and loaded (b) in `month` differ."""
    orders = read_source(spark, data_dir, "order_header")
    sold_orders, loaded_orders = (
        orders.where(in_range(column, month, time_add("month", 1, month)))
        for column in ("order_ts", "loaded_at")
    )
    return compare.cardinality_equality(
        sold_orders, "customer_id", loaded_orders, "customer_id"
    )
