"""Data quality and freshness checks on the raw sources, with results stored in the warehouse."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from curbside.functions.columns import named
from curbside.functions.times import wall_clock
from curbside.operators.frames import union_with_label
from curbside.plans.defaults import RUN_TIME
from curbside.quality import freshness
from curbside.quality.check import Check
from curbside.quality.generic import (
    accepted_range,
    expression_is_true,
    is_positive_amount,
    not_null,
    relationships,
    unique,
)
from curbside.quality.results import FRESHNESS_TABLE, append_log_entries, record_results
from curbside.quality.suite import check_results, sample_failures, assign_check_names
from curbside.sources.catalog import POS_SOURCES, read_source
from curbside.sources.tables import Warehouse

TIME_COLUMNS = {
    "order_header": "order_ts",
    "customer_transactions": "tx_datetime",
    "run_results": "created_at",
    "column_snapshots": "detected_at",
}


def source_checks(
    tables: Mapping[str, DataFrame], run_time: datetime
) -> dict[str, list[Check]]:
    """Return the check definitions, keyed by source name."""

    def not_null_checks(*columns: str) -> list[Check]:
        return [not_null(column) for column in columns]

    def positive_amount_checks(*columns: str) -> list[Check]:
        return [is_positive_amount(column) for column in columns]

    def foreign_key_check(column: str, parent_table: str) -> Check:
        return relationships(column, tables[parent_table], column)

    return {
        "country": [
            *not_null_checks("country_id", "country", "iso_country"),
            *positive_amount_checks("city_population"),
            accepted_range("country_id", 1, 1000),
        ],
        "franchise": not_null_checks(
            "franchise_id", "first_name", "last_name", "e_mail"
        ),
        "pos_location": [
            *not_null_checks(
                "location_id", "location", "city", "iso_country_code", "country"
            ),
            unique("location_id"),
            unique("placekey"),
        ],
        "menu": [
            *not_null_checks(
                "menu_id", "menu_type_id", "menu_item_id", "menu_item_name"
            ),
            *positive_amount_checks("cost_of_goods_usd", "sale_price_usd"),
            unique("menu_id"),
        ],
        "order_detail": [
            *not_null_checks(
                "order_detail_id", "order_id", "menu_item_id", "line_number", "quantity"
            ),
            *positive_amount_checks("quantity", "unit_price", "price"),
            foreign_key_check("order_id", "order_header"),
        ],
        "order_header": [
            *not_null_checks("order_id", "truck_id", "location_id", "order_ts"),
            *not_null_checks("order_currency", "order_amount", "order_total"),
            *positive_amount_checks("order_amount", "order_total"),
            accepted_range("order_amount", 0, 10),
            expression_is_true(named("order_ts") <= wall_clock(run_time), "order_ts"),
            foreign_key_check("truck_id", "truck"),
            foreign_key_check("location_id", "pos_location"),
        ],
        "truck": [
            *not_null_checks("truck_id", "menu_type_id", "primary_city", "country"),
            *not_null_checks("year", "truck_opening_date"),
            unique("truck_id"),
            foreign_key_check("franchise_id", "franchise"),
        ],
    }


def source_check_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    sources: Sequence[str] = POS_SOURCES,
) -> DataFrame:
    """Run all checks defined for the given sources and record one result per check."""
    tables = {
        name: read_source(spark, data_dir, name) for name in {*POS_SOURCES, *sources}
    }
    checks = source_checks(tables, run_time)
    results = check_results(
        tables, {name: checks[name] for name in sources if name in checks}
    )
    return record_results(Warehouse(spark, output_dir), "data_test", results, run_time)


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Check and record source freshness: warn after 3 hours, error after 12."""
    tables = {source: read_source(spark, data_dir, source) for source in TIME_COLUMNS}
    return record_freshness(Warehouse(spark, output_dir), tables, run_time)


def record_freshness(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], run_time: datetime
) -> DataFrame:
    """Record each table's freshness based on its latest timestamp at or before `run_time`."""
    freshness_by_source = {
        source: freshness.source_freshness(
            df,
            TIME_COLUMNS[source],
            run_time,
            warn_after=timedelta(hours=3),
            error_after=timedelta(hours=12),
            where=named(TIME_COLUMNS[source]) <= wall_clock(run_time),
        )
        for source, df in tables.items()
    }
    results = union_with_label(freshness_by_source, "source_table")
    return append_log_entries(warehouse, FRESHNESS_TABLE, results, run_time)


def failed_row_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Store up to five failing order lines per check, with the total failed row count."""
    checks = {
        "id_not_null": not_null("order_detail_id"),
        "quantity_not_null": not_null("quantity"),
        "quantity_positive": is_positive_amount("quantity"),
        "price_positive": is_positive_amount("price"),
        "order_known": relationships(
            "order_id", read_source(spark, data_dir, "order_header"), "order_id"
        ),
    }
    lines = read_source(spark, data_dir, "order_detail")
    samples = sample_failures(lines, assign_check_names(checks)).selectExpr(
        "check_name",
        "sample_no",
        "failed_row_count",
        "bigint(get_json_object(result_row, '$.order_detail_id')) AS order_detail_id",
        "result_row",
    )
    return append_log_entries(
        Warehouse(spark, output_dir), "failed_rows", samples, run_time
    )
