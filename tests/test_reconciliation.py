"""Tests for table comparisons and config-driven reconciliations."""

from decimal import Decimal

import pytest

from curbside.quality import compare
from curbside.quality.compare import ComparisonSide
from curbside.quality.custom import code_check
from curbside.quality.reconcile import reconcile_sums
from curbside.quality.reconcile_configs import (
    active_reconciliations,
    run_reconciliations,
)
from tests.comparison import assert_same_rows

CONFIG_COLUMNS = (
    "test_id source_table target_table group_columns tgt_group_columns measure_columns"
    " tgt_measure_columns date_column active_ind"
)


@pytest.fixture(scope="module")
def sides(frame) -> tuple[ComparisonSide, ComparisonSide]:
    a = frame("key int, n int", (1, 1), (1, 2), (2, 5), (3, 0), (None, 1))
    b = frame("other bigint, n int", (1, 3), (2, 5), (4, 1), (None, 1))
    return ComparisonSide(a, ["key"]), ComparisonSide(b, ["other"])


def test_row_counts_by_group(sides):
    unmatched = [(3, 1, None), (4, None, 1), (None, 1, None), (None, None, 1)]
    expected_equal = [(1, 2, 1, 1), (2, 1, 1, 0), *((*row, None) for row in unmatched)]
    expected_fewer = [(1, 2, 1, 1), (2, 1, 1, 1), *((*row, 0) for row in unmatched)]
    assert_same_rows(compare.equal_rowcount(*sides), expected_equal)
    assert_same_rows(compare.fewer_rows_than(*sides), expected_fewer)


def test_comparison_wrapped_as_check_counts_failures(sides):
    check = code_check(
        lambda df: compare.fewer_rows_than(ComparisonSide(df, ["key"]), sides[1])
    )
    assert_same_rows(
        check.counting("sum(row_count_delta)").tally(sides[0].rows), [(2, 2)]
    )


def test_table_comparison_without_grouping_keys(sides):
    a, b = (ComparisonSide(side.rows) for side in sides)
    assert compare.expect_table_row_count_to_equal_other_table(
        a, b, factor=1.25
    ).isEmpty()
    distinct_counts = compare.expect_column_distinct_count_to_equal_other_table(
        a, "n", b
    )
    assert_same_rows(distinct_counts, [(4, 3, 1, 0.25)])
    with pytest.raises(ValueError, match="equally many"):
        compare.equal_rowcount(a, sides[1])


def test_relative_tolerance_passes_when_denominator_is_zero(sides):
    mismatches = compare.expect_table_aggregation_to_equal_other_table(
        sides[0], "max(n)", sides[1], tolerance_share=0.5
    )
    assert_same_rows(mismatches.select("key"), [(None,)])


def test_reconcile_sums_at_threshold_and_with_zero_target(frame):
    source = frame("key int, n int", (1, 105), (2, 106), (3, 0), (4, 1), (5, -105))
    target = frame(
        "key int, text string", (1, "100"), (2, " 100 "), (3, "junk"), (5, "-100")
    )
    mismatches = reconcile_sums(
        ComparisonSide(source, ["key"]),
        ComparisonSide(target, ["key"]),
        {"n": "text"},
        0.05,
    )
    assert_same_rows(
        mismatches.select("key", "diff_n"), [(2, Decimal(6)), (4, Decimal(1))]
    )


def test_equality_uses_set_semantics_at_given_precision(frame):
    a = frame(
        "id int, x double, note string",
        (1, 62.3888186, "a"),
        (2, None, "a"),
        (2, None, "a"),
    )
    b = frame("x double, id int, note string", (62.3888187, 1, "b"), (None, 2, "b"))
    assert compare.equality(a, b, exclude_columns=["NOTE"], precision=4).isEmpty()
    mismatches = compare.equality(a, b, ["id", "x"]).select("which_diff", "id")
    assert_same_rows(mismatches, [("a_minus_b", 1), ("b_minus_a", 1)])


def test_invalid_configs_are_skipped_with_reason(spark, frame, source):
    tables = {"t": frame("k int, name string, n int, m int", (1, "one", 1, 2))}
    key, measure = '["k"]', '["n"]'
    configs = source(
        "test_configs",
        CONFIG_COLUMNS,
        (
            1,
            "T",
            "t",
            '["K", "k"]',
            '["k", "k"]',
            '["n", "n"]',
            '["n", "M"]',
            None,
            "Y",
        ),
        (
            1,
            "T",
            "t",
            '["K", "k"]',
            '["k", "k"]',
            '["n", "n"]',
            '["n", "M"]',
            None,
            "Y",
        ),
        (2, "t", "t", key, '["name"]', measure, measure, None, "Y"),
        (3, "t", "t", key, key, measure, '["m"]', None, "y"),
        (4, "t", None, key, key, measure, measure, None, "Y"),
        (5, "t", "t", "[]", "[]", measure, measure, None, "Y"),
        (6, "t", "t", '["k"', key, measure, measure, None, "Y"),
        (7, "t", "t", key, key, measure, '["n", "m"]', None, "Y"),
        (8, "t", "t", key, key, measure, measure, "day", "Y"),
    )
    runnable, skipped = active_reconciliations(configs, tables)
    assert [test_id for test_id, _ in skipped] == [4, 5, 6, 7, 8]
    assert "no column day" in skipped[-1][1]
    actual = run_reconciliations(spark, runnable).select(
        "test_id", "group_key", "difference"
    )
    diff = Decimal(1)
    assert_same_rows(actual, [(1, "1; 1", diff), (2, "1", diff), (2, "one", diff)])
    empty_reconciliations, _ = active_reconciliations(configs, tables, test_id=3)
    assert run_reconciliations(spark, empty_reconciliations).isEmpty()
