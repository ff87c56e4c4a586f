"""Tests for jobs with no exact SQL equivalent, using brute-force results or error bounds."""

import json
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from curbside.plans.members.profiles import localized_sign_up_dates
from curbside.plans.monitoring.orders import collect_metrics
from curbside.plans.payments.audits import approx_amount_quantiles, audit_sample
from curbside.plans.reconciliation.source_to_target import reconcile_from_configs
from curbside.plans.run_log import contents
from curbside.plans.sales.reports import approx_distinct_counts
from curbside.plans.validation.sources import failed_row_samples
from tests.comparison import assert_matches_sql, assert_same_rows, connect


@pytest.fixture(scope="module")
def query(sample_dir):
    with connect(sample_dir) as connection:
        yield lambda sql: connection.sql(sql).fetchall()


def test_reconcile_from_configs_matches_brute_force(spark, sample_dir, query):
    def sum_by_group(
        side: str, table: str, groups: str, measure: str, date_col: str | None
    ) -> dict:
        date_filter = (
            f"{date_col} BETWEEN '2022-06-01' AND '2022-07-01'" if date_col else "true"
        )
        rows = query(
            f"SELECT {', '.join(json.loads(groups))}, sum({measure}::DECIMAL(38, 4))"
            f" FROM {table} WHERE {date_filter} GROUP BY ALL"
        )
        return {(tuple(key), None in key and side): total or 0 for *key, total in rows}

    expected = []
    for config in query(
        "FROM test_configs WHERE active_ind = 'Y' AND target_table IS NOT NULL"
    ):
        test_id, source, target, groups, tgt_groups, measures, tgt_measures = config[:7]
        date_col, tgt_date_col, threshold = config[7:10]
        for measure, tgt_measure in zip(
            json.loads(measures), json.loads(tgt_measures), strict=True
        ):
            src_sums = sum_by_group("source", source, groups, measure, date_col)
            tgt_sums = sum_by_group(
                "target",
                target,
                tgt_groups,
                tgt_measure,
                date_col and (tgt_date_col or date_col),
            )
            for group in src_sums.keys() | tgt_sums.keys():
                totals = src_sums.get(group, 0), tgt_sums.get(group, 0)
                difference = abs(totals[0] - totals[1])
                if difference * 1000 > round((threshold or 0) * 1000) * abs(totals[1]):
                    key = "; ".join(
                        "NULL" if value is None else str(value) for value in group[0]
                    )
                    amounts = map(Decimal, (*totals, difference))
                    expected.append((test_id, key, measure.lower(), *amounts))
    actual = reconcile_from_configs(spark, sample_dir)
    assert expected
    assert_same_rows(actual, expected)


def test_collect_metrics_is_correct_and_idempotent(spark, sample_dir, warehouse):
    first_run = collect_metrics(spark, sample_dir, warehouse.folder).collect()
    second_run = collect_metrics(spark, sample_dir, warehouse.folder)
    assert_same_rows(second_run, first_run)
    assert len({row.id for row in first_run}) == len(first_run)
    sql = """
        WITH days AS (
            SELECT range AS bucket_start, order_header.*
            FROM range(TIMESTAMP '2022-05-29', TIMESTAMP '2022-08-01', INTERVAL 1 DAY)
            LEFT JOIN order_header ON order_ts::DATE = range
        ), trucks AS (
            SELECT coalesce(truck_id::VARCHAR, 'NULL') AS dimension_value, bucket_start,
                   sum(order_total)::DOUBLE AS revenue, avg(order_total) AS average_total,
                   (count(*) - count(customer_id))::DOUBLE AS anonymous_orders
            FROM days WHERE order_id IS NOT NULL GROUP BY ALL
        )
        FROM (UNPIVOT trucks ON revenue, average_total, anonymous_orders
              INTO NAME metric_name VALUE metric_value)
        UNION ALL
        SELECT NULL, bucket_start, 'orders', count(order_id) FROM days GROUP BY ALL"""
    actual = second_run.select(
        "dimension_value", "bucket_start", "metric_name", "metric_value"
    )
    assert_matches_sql(actual, sql, sample_dir)


def test_failed_row_samples_contain_violations_and_total_counts(
    spark, sample_dir, query
):
    failure_conditions = {
        "id_not_null": "order_detail_id IS NULL",
        "quantity_not_null": "quantity IS NULL",
        "quantity_positive": "quantity <= 0",
        "price_positive": "price <= 0",
        "order_known": "order_id NOT IN (SELECT order_id FROM order_header)",
    }
    samples = failed_row_samples(spark, sample_dir).collect()
    for name, condition in failure_conditions.items():
        failed_ids = Counter(
            query(f"SELECT order_detail_id FROM order_detail WHERE {condition}")
        )
        check_rows = [row for row in samples if row.check_name == name]
        assert (
            sorted(row.sample_no for row in check_rows)
            == [1, 2, 3, 4, 5][: failed_ids.total()]
        )
        assert Counter((row.order_detail_id,) for row in check_rows) <= failed_ids
        assert all(row.failed_row_count == failed_ids.total() for row in check_rows)
        assert all(len(json.loads(row.result_row)) == 9 for row in check_rows)


def test_distinct_counts_are_within_five_percent(spark, sample_dir, query):
    exact = query(
        """SELECT truck_id, date_trunc('month', order_ts)::DATE AS month, count(*),
                  count(DISTINCT customer_id), count(DISTINCT order_id)
           FROM order_header WHERE truck_id IS NOT NULL AND order_ts IS NOT NULL
           GROUP BY ROLLUP (truck_id, month)"""
    )
    actual = {
        row[:2]: row[2:] for row in approx_distinct_counts(spark, sample_dir).collect()
    }
    assert len(actual) == len(exact)
    for truck, month, row_count, *distinct_counts in exact:
        assert actual[truck, month][0] == row_count
        assert list(actual[truck, month][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_quantile_estimates_are_within_rank_error(spark, sample_dir, query):
    amounts = query(
        """SELECT terminal_id, list(tx_amount ORDER BY tx_amount) FROM customer_transactions
           WHERE terminal_id IS NOT NULL AND tx_amount IS NOT NULL GROUP BY ROLLUP (terminal_id)"""
    )
    actual = {
        row[0]: row[1:] for row in approx_amount_quantiles(spark, sample_dir).collect()
    }
    assert len(actual) == len(amounts)
    for terminal, sorted_amounts in amounts:
        row_count, *estimates = actual[terminal]
        assert row_count == len(sorted_amounts)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.002) * row_count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * row_count), row_count)
            assert (
                sorted_amounts[min_rank - 1] <= estimate <= sorted_amounts[max_rank - 1]
            )


def test_audit_sample_is_uniform_and_deterministic(spark, sample_dir, query):
    sample = audit_sample(spark, sample_dir).collect()
    assert_same_rows(audit_sample(spark, sample_dir), sample)
    assert set(audit_sample(spark, sample_dir, seed=1).collect()) != set(sample)
    assert len({row.transaction_id for row in sample}) == len(sample)
    assert all(0 <= row.draw < 0.05 for row in sample)
    sample_counts = Counter(row.tx_datetime and row.tx_datetime.month for row in sample)
    for month, tx_count in query(
        "SELECT month(tx_datetime), count(DISTINCT transaction_id) FROM customer_transactions"
        " GROUP BY 1"
    ):
        assert (
            abs(sample_counts[month] - 0.05 * tx_count)
            <= 5 * math.sqrt(0.0475 * tx_count) + 1
        )


def test_sign_up_dates_are_localized_for_supported_languages(spark, sample_dir, query):
    rows = localized_sign_up_dates(spark, sample_dir).collect()
    assert [(len(rows),)] == query("SELECT count(*) FROM customer_loyalty")
    for _, day, language, day_name, month_name in rows:
        assert (
            (day_name is None)
            == (month_name is None)
            == (day is None or language is None)
        )
        if day and language == "en":
            assert f"{day_name} {month_name}" == f"{day:%A %B}"


def test_inferred_json_path_counts_match_sql(spark, sample_dir, query):
    actual = (
        contents.infer_json_schema(spark, sample_dir).groupBy("path").sum("occurrences")
    )
    expected = query(r"""SELECT regexp_replace(fullkey, '\[\d+\]', '[]', 'g'), count(*)
            FROM run_results, json_tree(coalesce(try_cast(adapter_response AS JSON), '0'))
            WHERE adapter_response != '' GROUP BY 1""")
    assert_same_rows(actual, expected)


def test_well_formed_responses_produce_schema_document(
    spark, source, warehouse, tmp_path
):
    runs = source("run_results", "adapter_response", ('{"code": "OK"}',))
    runs.write.parquet(str(tmp_path / "run_results.parquet"))
    contents.infer_json_schema(spark, str(tmp_path), warehouse.folder)
    (folder,) = warehouse.table("adapter_response_schema").folders()
    document = json.loads(
        "".join(map(Path.read_text, sorted(Path(folder).glob("*.txt"))))
    )
    assert document["properties"] == {"code": {"type": ["string"]}}


def test_messages_with_error_keywords_are_rejected(spark, sample_dir, query):
    error_pattern = "|".join(contents.ERROR_KEYWORDS)
    expected = query(
        "SELECT message, count(*), 'false', 'rejected' FROM run_results"
        f" WHERE regexp_matches(message, '{error_pattern}', 'i') GROUP BY 1"
    )
    assert_same_rows(contents.prompt_text_validation(spark, sample_dir), expected)
