"""Tests for fraud features and scores, model builds and incremental tables."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.models import build, features, fraud
from curbside.models.incremental import (
    DailyLocationSales,
    merge_monthly_loads,
    order_table,
)
from curbside.operators import skew
from curbside.plans.payments.fraud import fraud_feature_table, fraud_model_scores
from curbside.plans.registry import discover_jobs, sql_definition
from curbside.plans.warehouse.loads import refresh_daily_location_sales
from curbside.sources.catalog import read_source, source_path
from tests.comparison import assert_matches_sql, assert_same_rows, connect
from tests.interruptions import stop_before_writing

RUN_TIME = datetime(2022, 8, 1)
PAYMENT_COLUMNS = (
    "transaction_id customer_id terminal_id tx_datetime tx_amount tx_fraud"
)


def march_datetime(day: int, hour: int = 12) -> datetime:
    return datetime(2022, 3, day, hour)


def test_spending_windows_cover_full_days_plus_current_day(source):
    payments = source(
        "customer_transactions",
        PAYMENT_COLUMNS,
        (1, 1, 1, march_datetime(1), 100.0, 0),
        (2, 1, 1, march_datetime(2), 10.0, 0),
        (3, 1, 1, march_datetime(8, 1), -4.0, 0),
        (4, 1, 1, march_datetime(9, 1), None, 0),
        (5, 1, 1, march_datetime(9, 2), 1.0, 0),
        (6, 1, 1, march_datetime(9, 2), 2.0, 0),
        (7, None, 1, march_datetime(9, 2), 2.0, 0),
    )
    actual = features.customer_features(payments).where("day(event_timestamp) = 9")
    assert_same_rows(
        actual.select(
            "cust_cnt_tx_1", "cust_tot_amount_1", "cust_cnt_tx_7", "cust_tot_amount_7"
        ),
        [(1, None, 2, None), (3, -1.0, 4, 9.0), (3, -1.0, 4, 9.0)],
    )


def test_terminal_risk_lags_one_week_and_requires_same_day_label(source):
    labels = [
        (march_datetime(1), 1),
        (march_datetime(1), 0),
        (march_datetime(8), 1),
        (march_datetime(9, 1), None),
        (march_datetime(9, 2), 0),
    ]
    payments = source(
        "customer_transactions",
        PAYMENT_COLUMNS,
        *(
            (tx_id, 1, 1, timestamp, 1.0, label)
            for tx_id, (timestamp, label) in enumerate(labels)
        ),
    )
    actual = features.terminal_features(payments, {1: 1}).drop("terminal_id")
    expected_first_day = [(march_datetime(1), None, 0.0)] * 2
    expected_later_days = [
        (march_datetime(8), 0, 0.0),
        (march_datetime(9, 1), 2, 0.0),
        (march_datetime(9, 2), 2, 0.5),
    ]
    assert_same_rows(actual, expected_first_day + expected_later_days)


def make_edge_case_payments(hot_key: int | None) -> list[tuple]:
    """Generate payments with ties, duplicates, refunds, nulls and a third of rows on a hot key."""
    payments = [
        (
            n,
            hot_key if n % 3 == 0 else n % 101 or None,
            hot_key if n % 9 < 3 else n % 103 or None,
            march_datetime(20 if n % 2 else n % 31 + 1, n % 5) if n % 37 else None,
            n % 17 * 1.01 - 3.03 if n % 7 else None,
            [0, 0, 1, None][n % 11 % 4],
        )
        for n in range(1500)
    ]
    return payments + payments[::10]


@pytest.mark.parametrize("busy_key", [1, None])
def test_fraud_features_match_sql_on_edge_case_payments(
    spark, sources, tiny_slices, busy_key
):
    data_dir = sources(
        "customer_transactions", PAYMENT_COLUMNS, *make_edge_case_payments(busy_key)
    )
    actual = fraud_feature_table(spark, data_dir)
    assert_matches_sql(actual, sql_definition(fraud_feature_table), data_dir)


@pytest.mark.parametrize("busy_key", [1, None])
def test_same_rows_label_counts_match_join_based_counts(
    spark, sources, tiny_slices, busy_key
):
    data_dir = sources(
        "customer_transactions", PAYMENT_COLUMNS, *make_edge_case_payments(busy_key)
    )
    payments = read_source(spark, data_dir, "customer_transactions")
    joined_df = features.with_terminal_labels(payments, payments, {2: 2, 9: 9}, 3)
    same_rows_df = features.with_terminal_labels(
        payments, payments, {2: 2, 9: 9}, 3, same_rows=True
    )
    assert same_rows_df.dtypes == joined_df.dtypes
    assert_same_rows(same_rows_df, joined_df.collect())


def test_model_inputs_do_not_leak_recent_labels_or_future_data(source):
    def get_march_9_predictors(recent_label: int, future_amount: float) -> list[float]:
        payments = source(
            "customer_transactions",
            PAYMENT_COLUMNS,
            (1, 1, 1, march_datetime(1), 10.0, 1),
            (2, 1, 1, march_datetime(2), 10.0, recent_label),
            (3, 1, 1, march_datetime(9), 50.0, recent_label),
            (4, 1, 1, march_datetime(9, 13), future_amount, recent_label),
        )
        return (
            fraud.model_inputs(payments).where("transaction_id = 3").first().predictors
        )

    assert get_march_9_predictors(0, 1.0) == get_march_9_predictors(1, 999.0)


def test_fraud_scores_beat_amount_baseline_on_holdout_set(spark, sample_dir, warehouse):
    def compute_roc_auc(labels, scores) -> float:
        margins = scores[labels == 1][:, None] - scores[labels == 0]
        return float((np.sign(margins).mean() + 1) / 2)

    scores = fraud_model_scores(spark, sample_dir, warehouse.folder)
    holdout_df = read_source(spark, sample_dir, "customer_transactions").distinct()
    holdout_df = holdout_df.where("tx_datetime >= '2022-06-01'").drop("tx_fraud")
    scored = holdout_df.join(scores, "transaction_id", "full").toPandas()
    assert len(scored) == holdout_df.count() and scored.fraud_score.between(0, 1).all()
    labels = scored.tx_fraud.to_numpy()
    model_auc = compute_roc_auc(labels, scored.fraud_score.to_numpy())
    assert model_auc >= max(
        0.78, compute_roc_auc(labels, scored.tx_amount.fillna(0).to_numpy())
    )
    logged_run = warehouse.table("fraud_model_runs").read().first()
    assert logged_run.area_under_roc == pytest.approx(model_auc, abs=0.01)


def test_failed_build_preserves_previous_table_until_resumed(
    tiny_dir, warehouse, monkeypatch
):
    name = "customer_loyalty_metrics"
    with connect(tiny_dir) as connection:
        queries = {view: f"FROM {table}" for view, table in build.VIEW_MODELS.items()}
        queries |= {
            model: sql_definition(discover_jobs()[model])
            for model in build.TABLE_MODELS
        }
        expected_counts = {
            model: len(connection.sql(query).fetchall())
            for model, query in queries.items()
        }
    build.ModelBuild(tiny_dir, warehouse, datetime(2022, 7, 31)).table(name)
    current_build = build.ModelBuild(tiny_dir, warehouse, RUN_TIME)

    def define_failing_model(members, orders):
        return members.selectExpr("string(raise_error('stop'))")

    with monkeypatch.context() as patch:
        patch.setitem(
            build.TABLE_MODELS,
            name,
            replace(build.TABLE_MODELS[name], define=define_failing_model),
        )
        table_results = current_build.run([name, "transaction_features"]).where(
            "materialization = 'table'"
        )
    statuses = dict(table_results.select("model", "status").collect())
    assert statuses == {name: "error", "transaction_features": "success"}
    assert warehouse.table(name).read().count() == expected_counts[name]

    folders_before_resume = warehouse.table("transaction_features").folders()
    report = current_build.run(resume=True).select("model", "status", "row_count")
    assert_same_rows(
        report, [(model, "success", count) for model, count in expected_counts.items()]
    )
    assert warehouse.table("transaction_features").folders() == folders_before_resume
    assert warehouse.table(build.RUN_LOG_TABLE).read().count() == 4 + 13


def test_tables_downstream_of_missing_source_are_skipped(warehouse, tmp_path):
    model_build = build.ModelBuild(str(tmp_path), warehouse, RUN_TIME)
    statuses = model_build.run(["customer_loyalty_metrics"]).select(
        "materialization", "status"
    )
    assert_same_rows(
        statuses, [("view", "error"), ("view", "error"), ("table", "skipped")]
    )
    with pytest.raises(ValueError, match="unknown models"):
        model_build.run(["typo"])


def test_resumed_monthly_merge_keeps_latest_versions(frame, warehouse):
    orders = frame(
        "order_id bigint, total int, loaded_at timestamp_ntz",
        (1, 10, march_datetime(1)),
        (2, 20, march_datetime(2)),
        (1, None, datetime(2022, 4, 1)),
        (1 << 40, 30, datetime(2022, 4, 20)),
    )
    target = order_table(warehouse, "orders")
    version_columns = ["loaded_at", "total"]
    merge_monthly_loads(
        target, orders.where("loaded_at < '2022-04-10'"), version_columns
    )
    merged = merge_monthly_loads(target, orders, version_columns).drop("loaded_at")
    assert_same_rows(merged, [(1, None), (2, 20), (1 << 40, 30)])


def test_refresh_applies_corrections_and_recovers_from_interruption(source, warehouse):
    orders = source(
        "order_header",
        "order_id order_ts location_id order_total loaded_at",
        (1, march_datetime(1), 7.0, 10, march_datetime(1)),
        (2, march_datetime(2), 7.0, 20, march_datetime(2)),
        (3, march_datetime(3), 7.0, 30, march_datetime(3)),
        (4, march_datetime(3), 7.0, None, march_datetime(3)),
        (2, march_datetime(4), 7.0, 25, march_datetime(10)),
        (3, march_datetime(3), 7.5, 30, march_datetime(11)),
    )
    locations = source("pos_location", "location_id", (7,))
    model = DailyLocationSales(warehouse)
    model.refresh(orders, locations, until=march_datetime(5))
    first_day_partitions = [
        folder for folder in model.sales.folders() if folder.endswith("2022-03-01")
    ]
    with stop_before_writing(model.orders.log.path):
        model.refresh(orders, locations)
    model.refresh(orders, locations)
    model.refresh(orders, locations, until=march_datetime(5))
    assert_same_rows(
        model.sales.read().select("order_date", "order_count", "total_sales"),
        [
            (date(2022, 3, day), 1, Decimal(total))
            for day, total in [(1, 10), (3, 0), (4, 25)]
        ],
    )
    assert first_day_partitions[0] in model.sales.folders()


def test_refresh_after_partial_load_picks_up_all_later_rows(
    spark, sample_dir, warehouse, tmp_path
):
    initial_load_filters = {
        "order_header": "loaded_at < '2022-06-15'",
        "pos_location": "true",
    }
    for name, condition in initial_load_filters.items():
        df = read_source(spark, sample_dir, name).where(condition)
        df.write.parquet(source_path(str(tmp_path), name))
    refresh_daily_location_sales(spark, str(tmp_path), warehouse.folder)
    refreshed_df = refresh_daily_location_sales(spark, sample_dir, warehouse.folder)
    assert_matches_sql(
        refreshed_df, sql_definition(refresh_daily_location_sales), sample_dir
    )


@pytest.mark.parametrize(
    "add_features",
    [
        features.with_spending,
        lambda df: features.with_terminal_labels(df, df),
        lambda df: features.with_terminal_labels(df, df, same_rows=True),
    ],
)
def test_single_day_hot_key_is_split_across_partitions(
    spark, monkeypatch, add_features
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    payments = session.range(0, 60_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS customer_id",
        "customer_id AS terminal_id",
        "timestampadd(second, id * if(id % 3 = 0, 1, 50), TIMESTAMP_NTZ '2022-03-01')"
        " AS tx_datetime",
        "double(id % 7) AS tx_amount",
        "int(id % 2) AS tx_fraud",
    )
    split_rows = (
        add_features(payments).withColumn("task", F.spark_partition_id()).collect()
    )
    assert (
        max(Counter(row.task for row in split_rows if row.customer_id == 0).values())
        < 20_000 / 3
    )
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 10**9)
    unsplit_rows = add_features(payments).collect()
    assert Counter(row[:-1] for row in split_rows) == Counter(map(tuple, unsplit_rows))
