"""End-to-end job tests on small inputs with hand-computed expected results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

from curbside.plans.defaults import RUN_TIME
from curbside.plans.monitoring import history, over_runs, payments, schemas
from curbside.plans.run_log import runs
from curbside.plans.sales import reports
from curbside.plans.validation.groups import grouped_expression_checks
from curbside.plans.warehouse import models
from curbside.quality.results import RESULTS_TABLE
from tests.comparison import assert_same_rows

METRIC_POINT_COLUMNS = """id full_table_name metric_name metric_type dimension_value metric_value bucket_end
    updated_at"""


def days_ago(days: float) -> datetime:
    return RUN_TIME - timedelta(days=days)


def compute_single_outlier_score(sample_size: int) -> float:
    """Return the absolute z-score of a single outlier among otherwise identical values."""
    return (sample_size - 1) / math.sqrt(sample_size)


def make_metric_series(
    metric: str, values: list, dimension: str | None = None, ended: int = 0
) -> list[tuple]:
    series_key = "T", metric, metric, dimension
    return [
        (f"{metric}{dimension}{age}", *series_key, value, days_ago(age), RUN_TIME)
        for age, value in enumerate(reversed(values), start=ended)
    ]


def test_orders_mart_requires_match_in_all_joins_except_customer(spark, sources):
    sources("franchise", "franchise_id first_name", (1, "Ann"), (1, "Anne"))
    sources("truck", "truck_id franchise_id", (1, 1), (2, None))
    sources("menu", "menu_item_id menu_item_name", (5, "Tea"))
    sources("pos_location", "location_id", (7,))
    sources("customer_loyalty", "customer_id first_name", (3, "Bo"))
    headers = [(1, 1, 7.0, 3), (2, 1, 7.0, 404), (3, 2, 7.0, 3), (4, 1, 7.5, 3)]
    sources("order_header", "order_id truck_id location_id customer_id", *headers)
    lines = [(1, 5), (1, 6), (2, 5), (3, 5), (4, 5), (9, 5)]
    mart = models.orders_mart(
        spark, sources("order_detail", "order_id menu_item_id", *lines)
    )
    unmatched_customer_rows = [(2, "Ann", None, None), (2, "Anne", None, None)]
    assert_same_rows(
        mart.select("order_id", "franchisee_first_name", "customer_id", "first_name"),
        [(1, "Ann", 3, "Bo"), (1, "Anne", 3, "Bo"), *unmatched_customer_rows],
    )


def test_location_sales_exclude_cities_without_trucks(spark, sources):
    sources("truck", "truck_id primary_city", (1, "Oslo"), (2, "Oslo"), (3, None))
    locations = [
        (1, "Quay", "Oslo"),
        (2, "Park", "Oslo"),
        (3, "Hill", "oslo"),
        (4, "Lost", None),
    ]
    sources("pos_location", "location_id location city", *locations)
    orders = [(1.0, 11, 10, " 1.00005 "), (1.0, None, 5, "1,20")]
    unmatched_orders = [(1.5, 99, 99, "9"), (3.0, 9, 9, "9")]
    columns = "location_id order_total order_amount order_tax_amount"
    data_dir = sources("order_header", columns, *orders, *unmatched_orders)
    label = "Oslo (Trucks: 2)"
    assert_same_rows(
        models.sales_metrics_by_location(spark, data_dir),
        [
            (1, "Quay", "Oslo", 2, Decimal(11), Decimal(15), Decimal("1.0001"), label),
            (2, "Park", "Oslo", 2, Decimal(0), Decimal(0), Decimal(0), label),
        ],
    )


def test_model_runs_rank_latest_first_and_flag_first_and_last_of_day(spark, sources):
    node = {"materialization": "view"}
    data_dir = sources(
        "run_results",
        "model_execution_id resource_type unique_id invocation_id generated_at materialization"
        " node",
        ("a", "model", "x", "early", "2022-07-01 01:00:00", None, node),
        ("b", "model", "x", "late", "2022-07-01 09:00:00", "table", node),
        ("c", "model", "y", "next", "2022-07-02 01:00:00", None, node),
        ("d", "lookup", "z", "last", "2022-07-01 23:00:00", None, node),
        ("e", "model", "gone", "last", "2022-07-01 23:00:00", None, None),
        ("f", "test", "t", "last", "2022-07-01 23:00:00", None, node),
    )
    actual = runs.model_run_results(spark, data_dir)
    assert_same_rows(
        actual.select("model_execution_id", *actual.columns[-4:]),
        [
            ("a", "view", 2, True, False),
            ("b", "table", 1, False, True),
            ("c", "view", 1, True, True),
            ("d", None, None, None, None),
        ],
    )


def test_job_run_duration_spans_all_invocations(spark, sources):
    def make_invocation(job_id: str | None, run_id: str, start: str, end: str) -> tuple:
        timestamps = {
            "run_started_at": f"2022-07-01 {start}",
            "run_completed_at": f"2022-07-01 {end}",
        }
        return ({"job_id": job_id, "job_run_id": run_id, **timestamps},)

    data_dir = sources(
        "run_results",
        "invocation",
        make_invocation("j", "1", "01:00:00", "01:10:00"),
        make_invocation("j", "1", "01:30:00", "02:00:00"),
        make_invocation("j", "2", "05:00:00", "never"),
        make_invocation(None, "3", "06:00:00", "07:00:00"),
    )
    one_am, two_am, five_am = (datetime(2022, 7, 1, hour) for hour in (1, 2, 5))
    expected = [
        (None, "j", "1", one_am, two_am, 3600),
        (None, "j", "2", five_am, None, None),
    ]
    assert_same_rows(runs.job_run_results(spark, data_dir), expected)


def test_exposure_validation_reports_unlisted_types_and_missing_columns(spark, sources):
    types = {"a": "BIGINT", "b": "numeric", "c": "string(20)", "d": "string", "e": None}
    current_snapshot = [
        ("t", column, dtype, RUN_TIME) for column, dtype in types.items()
    ]
    dropped_column = ("t", "f", "int", days_ago(1))
    columns = "full_table_name column_name data_type detected_at"
    sources("column_snapshots", columns, *current_snapshot, dropped_column)
    metrics = [("t", name, "min") for name in "abef"] + [
        ("t", name, "min_length") for name in "cd"
    ]
    columns = "full_table_name column_name metric_name"
    data_dir = sources("metric_history", columns, *metrics, ("unlisted", "a", "min"))
    assert_same_rows(
        schemas.exposure_schema_validity(spark, data_dir),
        [
            ("T", "B", "min", "numeric", "numeric", "wrong_type"),
            ("T", "C", "min_length", "string", "string(20)", "wrong_type"),
            ("T", "F", "min", "numeric", None, "missing"),
        ],
    )


def test_pooled_scores_train_on_history_across_dimensions(spark, sources):
    old_points = make_metric_series("min", [1, 2], "north", ended=20)
    new_points = make_metric_series("min", [6], "south")
    data_dir = sources(
        "metric_history", METRIC_POINT_COLUMNS, *old_points, *new_points, *new_points
    )
    scores = history.metrics_anomaly_score(spark, data_dir)
    expected = (6.0, 3, 3.0, math.sqrt(7), 3 / math.sqrt(7), False)
    assert_same_rows(scores.select(scores.columns[-6:]), [expected])


def test_flags_small_change_in_large_sum_but_not_improved_freshness(spark, sources):
    points = make_metric_series("sum", [1e13] * 12 + [1e13 + 20]) + make_metric_series(
        "freshness", [900] * 12 + [5]
    )
    results = history.anomaly_results(
        spark, sources("metric_history", METRIC_POINT_COLUMNS, *points)
    )
    assert dict(results.select("metric_name", "failures").collect()) == {
        "sum": 1,
        "freshness": 0,
    }


def test_series_ending_before_latest_monitor_bucket_is_not_flagged(spark, sources):
    points = make_metric_series("row_count", [9, 0], "live") + make_metric_series(
        "row_count", [9, 0], "stopped", ended=2
    )
    flagged = history.flag_anomalies(
        spark, sources("metric_history", METRIC_POINT_COLUMNS, *points)
    )
    assert_same_rows(
        flagged.where("is_anomalous").select("dimension_value"), [("live",)]
    )


def test_travel_leg_is_attributed_to_arrival_date(spark, sources):
    locations = [(1, 0.0, 0.0), (2, 0.0, 90.0), (3, None, 5.0)]
    sources("pos_location", "location_id latitude longitude", *locations)
    stops = [(1.9, 1.0), (1.9, 1.0), (1.5, 1.0), (1.2, 3.0), (0.5, 2.0)]
    orders = [(1, days_ago(age), location_id) for age, location_id in stops]
    data_dir = sources("order_header", "truck_id order_ts location_id", *orders)
    miles = 3961 * math.pi / 2
    assert_same_rows(
        reports.truck_travel_distance(spark, data_dir),
        [
            (1, date(2022, 7, 30), 2, 0, 0.0, 0.0),
            (1, date(2022, 7, 31), 1, 1, miles, miles * 1.60934),
        ],
    )


def test_fiscal_periods_follow_4_5_4_calendar(spark, sources):
    sources("truck", "truck_id country", (1, "Norway"))
    data_dir = sources(
        "order_header",
        "order_id truck_id order_ts order_total loaded_at",
        (1, 1, datetime(2022, 1, 29), 10, days_ago(9)),
        (2, 1, datetime(2022, 3, 1), 99, days_ago(9)),
        (2, 1, datetime(2022, 1, 30), 12, days_ago(1)),
        (3, 1, datetime(2022, 2, 26), 3, days_ago(9)),
        (4, 1, datetime(2022, 4, 3), 7, days_ago(9)),
        (5, 9, datetime(2022, 4, 2), None, days_ago(9)),
    )
    assert_same_rows(
        reports.fiscal_period_sales(spark, data_dir),
        [
            ("Norway", 2021, 12, 1, Decimal(10), None),
            ("Norway", 2022, 1, 2, Decimal(15), 0.5),
            ("Norway", 2022, 3, 1, Decimal(7), None),
            (None, 2022, 2, 1, Decimal(0), None),
        ],
    )


def test_hourly_sales_use_local_time_and_include_empty_hours(spark, sources):
    orders = [
        (datetime(2022, 7, 31, 6, 59), 4),
        (datetime(2022, 7, 31, 6), None),
        (days_ago(9), 1),
    ]
    data_dir = sources("order_header", "order_ts order_total", *orders)
    hourly_sales = reports.recent_hourly_sales(spark, data_dir)
    assert hourly_sales.count() == 8 * 24
    assert_same_rows(
        hourly_sales.where("order_count > 0"),
        [(datetime(2022, 7, 30, 23), 2, Decimal(4))],
    )


def test_large_order_threshold_is_computed_per_truck(spark, sources):
    orders = [
        (1, 1, 10),
        (2, 1, 20),
        (3, 1, 120),
        (4, 2, 500),
        (5, 2, 500),
        (6, 2, None),
    ]
    data_dir = sources("order_header", "order_id truck_id order_total", *orders)
    large_orders = reports.unusually_large_orders(spark, data_dir)
    assert_same_rows(large_orders.select("order_id", "truck_limit"), [(3, 118.0)])


def test_partial_drop_on_high_volume_weekday_is_flagged(spark, sources):
    baseline_counts = {
        age: 20 if days_ago(age).weekday() == 4 else 5 for age in range(1, 99)
    }
    counts = baseline_counts | {3: 12, 5: 50}
    transactions = [
        (days_ago(age),) for age, count in counts.items() for _ in range(count)
    ]
    data_dir = sources("customer_transactions", "tx_datetime", *transactions)
    assert_same_rows(
        payments.weekday_payment_drops(spark, data_dir).where("is_anomalous"),
        [
            (
                days_ago(3),
                12.0,
                (13 * 20 + 12) / 14,
                -compute_single_outlier_score(14),
                True,
            )
        ],
    )


def test_monthly_volume_uses_complete_months_and_flags_only_latest_bucket(
    spark, sources, warehouse
):
    sources(
        "order_header", "order_ts", (datetime(2022, 2, 28),), (datetime(2022, 3, 1),)
    )
    data_dir = sources(
        "customer_loyalty", "sign_up_date", (date(2022, 7, 2),), (date(2022, 8, 1),)
    )
    scored = over_runs.monthly_volume_anomalies(spark, data_dir, warehouse.folder)
    assert_same_rows(
        scored.where("metric_value > 0").drop(
            "bucket_end", "metric_value", "training_avg"
        ),
        [
            ("order_header", "month", datetime(2022, 3, 1), 744, None, False),
            (
                "customer_loyalty",
                "month",
                datetime(2022, 7, 1),
                744,
                compute_single_outlier_score(24),
                True,
            ),
            (
                "customer_loyalty",
                "week",
                datetime(2022, 6, 27),
                168,
                compute_single_outlier_score(99),
                False,
            ),
        ],
    )
    status_counts = warehouse.table(RESULTS_TABLE).read().groupBy("status").count()
    assert dict(status_counts.collect()) == {"pass": 3, "fail": 1}


def test_snapshot_metrics_train_on_fourteen_runs_and_are_idempotent(
    spark, sources, warehouse
):
    sources(
        "order_header", "order_id loaded_at", (1, days_ago(13.5)), (2, days_ago(0.5))
    )
    data_dir = sources("order_detail", "order_id price", (1, 4), (2, None), (404, 2))
    over_runs.snapshot_metrics_over_runs(spark, data_dir, warehouse.folder)
    scored = over_runs.snapshot_metrics_over_runs(
        spark, data_dir, warehouse.folder, [RUN_TIME]
    )
    outlier_score = compute_single_outlier_score(14)
    assert_same_rows(
        scored.where("table_name = 'order_detail'").drop("table_name", "bucket_end"),
        [
            ("row_count", 3.0, 29 / 14, outlier_score, True),
            ("null_count", 1.0, 1 / 14, outlier_score, True),
            ("null_percent", 33.333, 33.333 / 14, outlier_score, True),
            ("min", 2.0, 2.0, 0.0, False),
            ("max", 4.0, 4.0, 0.0, False),
            ("average", 3.0, 3.0, 0.0, False),
        ],
    )


def test_dimension_value_seen_only_in_history_is_zero_filled(spark, sources, warehouse):
    truck_order_ages = [(1, age + 0.5) for age in range(1, 20)] + [(2, 65.5), (3, 9.5)]
    orders = [
        (truck_id, days_ago(age), days_ago(age)) for truck_id, age in truck_order_ages
    ]
    data_dir = sources("order_header", "truck_id order_ts loaded_at", *orders)
    for _ in range(2):
        scored = over_runs.vanished_dimension_values(spark, data_dir, warehouse.folder)
        assert_same_rows(
            scored.select(
                "dimension_value", "bucket_start", "metric_value", "is_anomalous"
            ),
            [
                ("1; NULL", days_ago(age), float(age > 1), age == 1)
                for age in range(1, 15)
            ]
            + [("2; NULL", days_ago(age), 0.0, False) for age in range(1, 15)]
            + [
                ("3; NULL", days_ago(age), float(age == 10), False)
                for age in (10, 2, 1)
            ],
        )


def test_grouped_checks_report_condition_and_distinct_count_violations(spark, sources):
    lines = [(1, 1, 5, 1), (1, 3, 5, 1), (2, None, None, 1), (None, 1, None, 0)]
    lines += [(3, line_number, line_number, 1) for line_number in range(1, 8)]
    sources("order_detail", "order_id line_number menu_item_id quantity", *lines)
    orders = [(1, days_ago(1.5), 7.0), (1, days_ago(0.5), 7.0)]
    orders += [(None, None, 7.0), (None, None, 8.0)]
    data_dir = sources("order_header", "shift_id order_ts location_id", *orders)
    assert_same_rows(
        grouped_expression_checks(spark, data_dir),
        [
            ("lines_numbered", 1, 2, None),
            ("distinct_items", 2, 1, 0),
            ("distinct_items", 3, 7, 7),
            ("shift_on_one_day", 1, 2, None),
            ("distinct_locations", None, 2, 2),
        ],
    )
