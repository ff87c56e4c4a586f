"""Tests for exactly-once stream processing across batches, late data, failures and restarts."""

from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest

from curbside.plans.warehouse import arrivals
from curbside.streaming import loyalty, quarantine, spending
from tests.comparison import assert_same_rows
from tests.interruptions import stop_before_writing


@pytest.fixture
def inbox(tmp_path) -> str:
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(source, inbox):
    def write_batch(table: str, columns: str, *rows: tuple) -> None:
        source(table, columns, *rows).write.mode("append").parquet(inbox)

    return write_batch


def may_datetime(day: int, hour: int = 12) -> datetime:
    return datetime(2022, 5, day, hour)


def test_raw_load_keeps_duplicates_and_skips_loaded_files(
    spark, warehouse, inbox, deliver
):
    order = (
        "order_header",
        "order_id order_ts loaded_at",
        (1, may_datetime(1), may_datetime(2)),
    )
    run_stream = partial(
        arrivals.follow_raw_orders, spark, inbox, warehouse.folder, files_per_batch=1
    )
    deliver(*order)
    run_stream()
    deliver(*order)
    with stop_before_writing(warehouse.path("order_header")):
        run_stream()
    assert_same_rows(run_stream(), [(may_datetime(1).date(), 2, 1, 2, None)])


def test_routes_lines_to_clean_or_quarantine_exactly_once(
    spark, warehouse, inbox, deliver, source, tmp_path
):
    headers_df = source("order_header", "order_id", (1,), (1,))
    headers_df.write.parquet(str(tmp_path / "order_header.parquet"))
    deliver(
        "order_detail",
        "order_detail_id order_id menu_item_id line_number quantity",
        (1, 1, 1, 1, 1),
        (2, None, 1, 1, 1),
        (3, 9, 1, None, 0),
    )
    run_stream = partial(
        arrivals.follow_order_lines, spark, str(tmp_path), inbox, warehouse.folder
    )
    with stop_before_writing(warehouse.path(quarantine.QUARANTINE_TABLE)):
        run_stream()
    assert_same_rows(
        run_stream().select("order_detail_id", "failed_checks"),
        [(2, ["not_null"]), (3, ["is_positive_amount", "not_null", "relationships"])],
    )
    assert warehouse.table(quarantine.CLEAN_TABLE).read().count() == 1


def test_late_order_updates_its_event_time_hour(spark, warehouse, inbox, deliver):
    write_orders = partial(
        deliver, "order_header", "order_ts loaded_at order_currency order_total"
    )
    future_ts = datetime(2030, 1, 1)
    write_orders(
        (may_datetime(1), may_datetime(1, 13), None, 5),
        (future_ts, future_ts, "EUR", 5),
        (None, may_datetime(1), "EUR", 5),
    )
    arrivals.follow_order_volume(spark, inbox, warehouse.folder)
    write_orders((may_datetime(1), may_datetime(2), None, None))
    assert_same_rows(
        arrivals.follow_order_volume(spark, inbox, warehouse.folder),
        [(may_datetime(1), "NULL", 2, 1, 86400), (future_ts, "EUR", 1, 0, 0)],
    )


def test_streaming_features_deduplicate_and_include_late_rows(
    spark, warehouse, inbox, deliver
):
    columns = "transaction_id customer_id tx_datetime tx_amount"
    write_transactions = partial(deliver, "customer_transactions", columns)
    run_stream = partial(arrivals.follow_card_spending, spark, inbox, warehouse.folder)
    latest_tx = (1, 1, may_datetime(20), 10.0)
    write_transactions(
        latest_tx,
        latest_tx,
        (2, 2, may_datetime(1), None),
        (3, None, may_datetime(1), 1.0),
    )
    run_stream()
    write_transactions(
        latest_tx,
        (4, 1, may_datetime(19), -1.0),
        (5, 1, may_datetime(13), 4.0),
        (6, 1, datetime(2022, 1, 1), 9.0),
    )
    with stop_before_writing(warehouse.path(spending.SEEN_TABLE)):
        run_stream()
    assert_same_rows(
        run_stream(),
        [
            (1, may_datetime(20), 1, 9.0, 9.0, *(2, 13.0, 6.5) * 2),
            (2, may_datetime(1), *(1, None, None) * 3),
        ],
    )


def test_order_update_retracts_previous_version(
    spark, warehouse, inbox, deliver, source, tmp_path
):
    members_df = source("customer_loyalty", "customer_id", (1,), (2,), (2,), (3,))
    members_df.write.parquet(str(tmp_path / "customer_loyalty.parquet"))
    columns = "order_id loaded_at customer_id location_id order_total"
    write_orders = partial(deliver, "order_header", columns)
    run_stream = partial(
        arrivals.follow_member_sales, spark, str(tmp_path), inbox, warehouse.folder
    )
    write_orders(
        (1, may_datetime(1), 1, 7.0, 10),
        (2, may_datetime(5), 2, 8.0, 20),
        (3, may_datetime(1), 3, None, None),
        (4, may_datetime(1), 3, None, 5),
    )
    run_stream()
    write_orders(
        (1, may_datetime(2), 2, 6.0, 11),
        (2, may_datetime(1), 1, 9.0, 99),
        (4, may_datetime(2), 404, None, 5),
    )
    with stop_before_writing(warehouse.path(loyalty.ORDERS_TABLE)):
        run_stream()
    assert_same_rows(run_stream(), [(2, 2, Decimal(31), [6.0, 8.0]), (3, 1, None, [])])
