"""Tests for check failure thresholds, quality-gated builds and alerts from stored results."""

from datetime import datetime, timedelta

import pytest

from curbside.plans.defaults import RUN_TIME
from curbside.plans.monitoring.alerts import alert_feed, own_results_alerts
from curbside.plans.registry import sql_definition
from curbside.plans.validation.sources import source_check_suite
from curbside.plans.warehouse.models import gated_build
from curbside.quality.check import FailureThresholds
from curbside.quality.generic import not_null, unique
from curbside.quality.suite import check_results
from curbside.sources.catalog import POS_SOURCES
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize(
    ("limits", "status"),
    [
        (FailureThresholds(), "fail"),
        (FailureThresholds(2, 2), "pass"),
        (FailureThresholds(1, 2), "warn"),
        (FailureThresholds(5, 1), "fail"),
        (FailureThresholds(5, 1, "warn"), "warn"),
    ],
)
def test_thresholds_determine_status_for_two_failures(frame, limits, status):
    checks = [check("id").tolerating(limits) for check in (not_null, unique)]
    results = check_results(
        {"t": frame("id int", None, None, 1, 1, 2, 2)}, {"t": checks}
    )
    assert_same_rows(results.select("failures", "status"), [(2, status)] * 2)


def test_gated_build_failure_counts_match_source_check_suite(spark, sample_dir):
    checks = gated_build(spark, sample_dir).where("node_type = 'check'")
    expected_sql = f"""
        SELECT concat_ws('.', table_name, column_name, check_name) AS node,
               CASE WHEN failures > if(table_name = 'franchise', 0, 100)
                         AND table_name NOT LIKE 'order%' THEN 'fail'
                    WHEN failures > 2 THEN 'warn' ELSE 'pass' END AS status, failures
        FROM ({sql_definition(source_check_suite)})"""
    assert_matches_sql(
        checks.select("node", "status", "failures"), expected_sql, sample_dir
    )


def test_failed_check_skips_downstream_models_until_fixed(spark, sources, warehouse):
    for name in POS_SOURCES:
        sources(name, "")
    sources("order_header", "order_id", *[(1,)] * 200)
    sources("customer_transactions", "transaction_id", (1,), (2,))

    def run_build(email: str | None, day: int) -> dict[str, str]:
        franchise_row = (1, "A", "B", email)
        data_dir = sources(
            "franchise", "franchise_id first_name last_name e_mail", franchise_row
        )
        report = gated_build(spark, data_dir, warehouse.folder, datetime(2022, 8, day))
        return dict(report.select("node", "status").collect())

    initial_statuses = run_build("a@b.example", 1)
    assert len(initial_statuses) == 61 and set(initial_statuses.values()) == {
        "pass",
        "warn",
        "success",
    }
    initial_folders = warehouse.table("orders_mart").folders()
    assert dict(run_build(None, 2).items() - initial_statuses.items()) == {
        "franchise.e_mail.not_null": "fail",
        "raw_pos_franchise": "skipped",
        "orders_mart": "skipped",
    }
    assert warehouse.table("orders_mart").folders() == initial_folders
    failures = alert_feed(spark, warehouse.folder, without_warnings=True)
    assert_same_rows(
        failures.select("detected_at", "observed"), [(datetime(2022, 8, 2), 1.0)]
    )

    assert run_build("a@b.example", 2) == initial_statuses
    assert warehouse.table("orders_mart").folders() != initial_folders
    assert warehouse.table("transaction_features").read().count() == 2
    assert alert_feed(spark, warehouse.folder, without_warnings=True).isEmpty()


def test_each_result_type_alerts_without_duplicates(spark, sources, warehouse):
    def hours_ago(hours: float) -> datetime:
        return RUN_TIME - timedelta(hours=hours)

    baseline_rows = [
        (hours_ago(24 * day + 4), hours_ago(24 * day + 4), 5, "0.50")
        for day in range(1, 20)
    ]
    spike_rows = [(hours_ago(13), hours_ago(13), None, "n/a")] * 31
    sources(
        "order_header",
        "order_ts loaded_at order_total order_tax_amount",
        *baseline_rows,
        *spike_rows,
    )
    snapshots = [
        ("t", "a", dtype, hours_ago(hours))
        for dtype, hours in [("x", 99), ("y", 50), ("z", 24)]
    ]
    columns = "full_table_name column_name data_type detected_at"
    data_dir = sources("column_snapshots", columns, *snapshots)

    alerts = own_results_alerts(
        spark, data_dir, warehouse.folder, [hours_ago(24), RUN_TIME]
    ).collect()
    assert_same_rows(
        [row[:4] for row in alerts],
        [
            (hours_ago(24), "source_freshness", "warn", 4 * 3600.0),
            (hours_ago(24), "schema_change", "fail", 1.0),
            (RUN_TIME, "data_test", "fail", 31.0),
            (RUN_TIME, "source_freshness", "error", 13 * 3600.0),
            (RUN_TIME, "anomaly_detection", "fail", 1.0),
            (RUN_TIME, "schema_change", "fail", 1.0),
            (RUN_TIME, "model", "error", None),
        ],
    )
    assert len({row.alert_id for row in alerts}) == len(alerts)
    assert warehouse.table("orders_with_numeric_tax").read().count() == len(
        baseline_rows
    )
    rerun_alerts = own_results_alerts(
        spark, data_dir, warehouse.folder, [hours_ago(24)], without_warnings=True
    )
    assert_same_rows(rerun_alerts, [row for row in alerts if row.status != "warn"])
