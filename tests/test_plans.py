"""Tests for the physical plan properties that affect scalability."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbside.functions import json_text
from curbside.models import features, marts
from curbside.operators import joins
from curbside.operators.dedupe import latest_per_key
from curbside.operators.skew import find_hot_keys
from curbside.plans.reconciliation.source_to_target import reconcile_row_counts
from curbside.plans.run_log.contents import json_schema_check
from curbside.plans.sales import derived_columns
from curbside.plans.validation import rows
from curbside.quality.check import ForeignKeyCheck
from curbside.quality.generic import is_positive_amount, not_null, relationships
from curbside.quality.suite import check_results, sample_failures
from curbside.sources.catalog import read_source
from curbside.sources.raw_zone import profile_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_aqe_splits_skewed_partition_in_summary_join(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 4 > 0, 0, id) AS key", "hash(id) AS v"
    )
    joined = joins.join_summary(df, df.groupBy("key").agg(F.max("v")), ["key"], "left")
    assert len(joined.collect()) == 100_000
    assert "skew=true" in plan_of(joined)


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(0, 40_000, 1, 8).selectExpr(
        "if(id % 10 > 0, 0, id) AS id"
    )
    hot_keys = find_hot_keys(skewed_df, ["id"])
    joined = joins.salted_join(
        skewed_df, session.range(40_000), ["id"], hot_left=hot_keys
    )
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 20_000


def test_broadcast_if_small_uses_measured_size(spark, plan_of, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)

    def is_broadcast(key_length: int) -> bool:
        keys = session.range(10).selectExpr(f"repeat(string(id), {key_length}) AS key")
        return "Broadcast" in plan_of(keys.join(joins.broadcast_if_small(keys), "key"))

    assert is_broadcast(5) and not is_broadcast(500)


def test_deduplication_applies_window_group_limit_before_shuffle(
    spark, tiny_dir, plan_of
):
    orders = read_source(spark, tiny_dir, "order_header")
    plan = plan_of(latest_per_key(orders, ["order_id"], ["loaded_at"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_row_checks_share_one_pruned_scan_per_table(spark, tiny_dir, plan_of):
    tables = {"lines": read_source(spark, tiny_dir, "order_detail")}
    checks = {
        "lines": [not_null("price"), not_null("quantity"), is_positive_amount("price")]
    }
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", plan_of(check_results(tables, checks))
    )
    assert [re.sub(r"#\w+", "", scan) for scan in scans] == ["quantity,price"]


def test_profiling_uses_narrow_grouping_keys_and_scans_each_column_once(
    spark, tiny_dir, plan_of
):
    orders = read_source(spark, tiny_dir, "order_header")
    plan = re.sub(r"#\w+", "", plan_of(profile_tables({"orders": orders})))
    assert {
        len(keys.split(", ")) for keys in re.findall(r"Aggregate\(keys=\[(.*?)\]", plan)
    } == {2}
    scanned_columns = ",".join(re.findall(r"FileScan parquet \[(.*?)\]", plan))
    assert sorted(scanned_columns.split(",")) == sorted(orders.columns)


def test_loyalty_mart_aggregates_before_join(spark, tiny_dir, plan_of):
    sources = (
        read_source(spark, tiny_dir, name)
        for name in ("customer_loyalty", "order_header")
    )
    plan = plan_of(marts.customer_loyalty_metrics(*sources))
    assert "Aggregate" not in plan[: plan.index("Join")]


def count_shuffled_rows(plan) -> int:
    """Return the total shuffle records written by an executed non-adaptive plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    child_total = sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


@pytest.mark.parametrize("key", ["id % 499", "if(id % 5 = 0, 0, id % 499)"])
def test_fraud_features_shuffle_daily_totals_only_for_hot_keys(spark, key):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    payments = session.range(0, 20_000, 1, 4).selectExpr(
        "id AS transaction_id",
        f"{key} AS customer_id",
        f"{key} AS terminal_id",
        "timestampadd(minute, id * 10, TIMESTAMP_NTZ '2022-03-01') AS tx_datetime",
        "double(id % 7) AS tx_amount",
        "int(id % 2) AS tx_fraud",
    )
    features_df = features.fraud_feature_table(payments)
    assert len(features_df.collect()) == 20_000
    assert (
        2
        <= count_shuffled_rows(features_df._jdf.queryExecution().executedPlan())
        / 20_000
        < 2.5
    )


@pytest.mark.parametrize(
    "job",
    [
        derived_columns.order_amount_breakdown,
        derived_columns.order_time_columns,
        derived_columns.url_parts,
        rows.value_expectations,
        rows.string_expectations,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, tiny_dir, plan_of, job):
    assert not re.search("Exchange|Python|Pandas", plan_of(job(spark, tiny_dir)))


def test_json_schema_check_runs_in_single_pass(spark, tiny_dir, plan_of):
    plan = plan_of(json_schema_check(spark, tiny_dir))
    assert "Exchange" not in plan and plan.count("Python") == 1


def test_json_parsing_falls_back_to_python_only_if_native_parser_fails(
    spark, frame, monkeypatch
):
    fallback_count = spark.sparkContext.accumulator(0)

    def count_fallbacks(texts: pa.Array) -> pa.Array:
        fallback_count.add(len(texts) - texts.null_count)
        return texts

    monkeypatch.setattr(json_text, "_rewrite_each", count_fallbacks)
    texts = frame("text string", '{"a": 1}', "[]", None, '{"a": 1, "a": 2}', "{")
    texts.select(json_text.parse_json_strict("text")).collect()
    assert fallback_count.value == 2


def test_row_count_date_filters_are_pushed_down(spark, tiny_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = plan_of(reconcile_row_counts(session, tiny_dir))
    scans = re.findall("PushedFilters: (.*), ReadSchema: (.*)", plan)
    assert sorted("2022-06-01" in filters for filters, _ in scans) == [
        False,
        False,
        True,
        True,
    ]
    assert all(columns == "struct<>" for filters, columns in scans if filters == "[]")


def test_batch_key_range_is_pushed_down(spark, tiny_dir, plan_of):
    batch = joins.BatchKeys.of(spark.range(70, 80).toDF("order_id"), ["order_id"])
    plan = plan_of(batch.restrict(read_source(spark, tiny_dir, "order_header")))
    assert "GreaterThanOrEqual(order_id,70), LessThanOrEqual(order_id,79)" in plan


def test_sampling_computes_foreign_key_orphans_once(spark, monkeypatch):
    calls, original = [], ForeignKeyCheck._orphans
    monkeypatch.setattr(
        ForeignKeyCheck, "_orphans", lambda *args: calls.append(args) or original(*args)
    )
    samples = sample_failures(
        spark.range(10), [relationships("id", spark.range(8), "id")]
    )
    assert samples.count() == 2 and len(calls) == 1
