"""Test that data quality checks flag violations, pass valid data and handle nulls as documented."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from curbside.quality import generic, ordering, suite
from curbside.quality.expectations import (
    aggregates,
    multi_column,
    outliers,
    sets,
    shape,
    strings,
    timeliness,
    values,
)
from curbside.quality.freshness import source_freshness
from tests.comparison import assert_same_rows

NOW = datetime(2022, 1, 10, 12)


@pytest.fixture(scope="module")
def table(frame):
    return frame(
        "id int, team string, a int, b int, word string, at timestamp_ntz",
        (1, "x", 1, 1, "Ab", datetime(2022, 1, 1)),
        (2, "x", 5, 2, "ab", datetime(2022, 1, 9, 6)),
        (3, "y", 0, 3, " ", datetime(2022, 1, 3)),
        (4, "y", 0, None, "7", datetime(2022, 2, 1)),
        (5, None, None, None, None, None),
    )


def test_row_checks(table):
    cases = [
        (generic.not_null("b"), {4, 5}),
        (generic.not_null("b").where("team = 'y'"), {4}),
        (generic.is_positive_amount("a"), {3, 4}),
        (generic.is_positive_amount("word"), set()),
        (generic.accepted_range("a", 0, 1), {2}),
        (generic.accepted_range("a", min_value=0, inclusive=False), {3, 4}),
        (generic.accepted_range("at", max_value=NOW), {4}),
        (generic.expression_is_true("a >= b"), {3}),
        (generic.expression_is_true("< 5", "a"), {2}),
        (generic.not_empty_string("word"), {3}),
        (generic.not_empty_string("word", trim_whitespace=False), set()),
        (values.expression_between("a + b", 2, 3), {2}),
        (values.expect_column_values_to_be_null("b"), {1, 2, 3}),
        (values.expect_column_values_to_not_be_null("a"), {5}),
        (
            values.expect_column_values_to_be_between("a", 0, 5, strictly=True),
            {2, 3, 4},
        ),
        (values.expect_column_values_to_be_in_set("a", [0, 1]), {2, 5}),
        (values.expect_column_values_to_not_be_in_set("a", [0]), {3, 4}),
        (strings.expect_column_value_lengths_to_be_between("word", 2), {3, 4}),
        (strings.expect_column_value_lengths_to_equal("word", 1), {1, 2}),
        (strings.expect_column_values_to_match_like_pattern("word", "_b"), {3, 4}),
        (strings.expect_column_values_to_not_match_like_pattern("word", "A%"), {1}),
        (
            strings.expect_column_values_to_match_like_pattern_list(
                "word", ["A%", "7"]
            ),
            {2, 3},
        ),
        (
            strings.expect_column_values_to_not_match_like_pattern_list(
                "word", ["A%", "%b"]
            ),
            {1},
        ),
        (strings.expect_column_values_to_match_regex("word", "^a", flags="i"), {3, 4}),
        (strings.expect_column_values_to_not_match_regex("word", "[0-9]"), {4}),
        (
            strings.expect_column_values_to_match_regex_list("word", ["a", "b"], "all"),
            {1, 3, 4},
        ),
        (
            strings.expect_column_values_to_not_match_regex_list(
                "word", ["a", "7"], "all"
            ),
            {2, 4},
        ),
        (
            multi_column.expect_column_pair_values_a_to_be_greater_than_b("a", "b"),
            {1, 3},
        ),
        (multi_column.expect_column_pair_values_to_be_equal("a", "b"), {2, 3}),
        (
            multi_column.expect_column_pair_values_to_be_in_set(
                "a", "b", [(1, 1), (0, 9)]
            ),
            {2, 3},
        ),
        (
            multi_column.expect_select_column_values_to_be_unique_within_record(
                ["a", "b"]
            ),
            {1, 4},
        ),
    ]
    checks = [check.named(str(index)) for index, (check, _) in enumerate(cases)]
    violations = suite.explode_failed_checks(table, checks).collect()
    for index, (check, ids) in enumerate(cases):
        assert {
            row.id for row in violations if row.check_name == str(index)
        } == ids, check.name


def test_group_checks(table):
    cases = [
        (generic.at_least_one("b"), {None}),
        (generic.not_constant("a"), {"y"}),
        (generic.not_null_proportion("b", 0.5, 0.9), {"x", None}),
        (generic.recency("at", "day", 1, NOW), {"x"}),
        (generic.recency("at", "day", 1, NOW, ignore_time_component=True), set()),
        (
            timeliness.expect_row_values_to_have_recent_data("at", "day", 2, NOW),
            {"y", None},
        ),
        (
            timeliness.expect_grouped_row_values_to_have_recent_data(
                "at", "day", 2, NOW
            ),
            {"y"},
        ),
        (aggregates.grouped_expression_is_true("sum(a) > max(b)"), {"y"}),
        (aggregates.grouped_expression_between("sum(a * b)", 1), {"y"}),
        (aggregates.expect_table_row_count_to_be_between(max_value=1), {"x", "y"}),
        (aggregates.expect_table_row_count_to_equal(2), {None}),
        (aggregates.expect_column_min_to_be_between("a", 1), {"y"}),
        (aggregates.expect_column_max_to_be_between("a", max_value=4), {"x"}),
        (aggregates.expect_column_mean_to_be_between("a", 3, 3), {"y"}),
        (
            aggregates.expect_column_sum_to_be_between("a", 0, 6, strictly=True),
            {"x", "y"},
        ),
        (aggregates.expect_column_stdev_to_be_between("a", 2.8, 2.9), {"y"}),
        (aggregates.expect_column_median_to_be_between("b", 1.5, 1.5), {"y"}),
        (
            aggregates.expect_column_quantile_values_to_be_between("a", 0.25, 2, 2),
            {"y"},
        ),
        (aggregates.expect_column_distinct_count_to_equal("a", 1), {"x", None}),
        (
            aggregates.expect_column_distinct_count_to_be_greater_than("a", 1),
            {"y", None},
        ),
        (aggregates.expect_column_distinct_count_to_be_less_than("a", 2), {"x"}),
        (aggregates.expect_column_unique_value_count_to_be_between("a", 1, 2), {None}),
        (
            aggregates.expect_column_proportion_of_unique_values_to_be_between(
                "a", 0.6
            ),
            {"y"},
        ),
        (multi_column.expect_multicolumn_sum_to_equal(["a", "b"], 9), {"y"}),
    ]
    checks = [check.named(f"c{index}") for index, (check, _) in enumerate(cases)]
    groups = suite.evaluate_group_checks(table, checks, ["team"]).collect()
    for index, (check, teams) in enumerate(cases):
        assert {
            row.team for row in groups if not row[f"c{index}"].passed
        } == teams, check.name


def test_ungrouped_checks_aggregate_entire_table_even_when_empty(table):
    empty_df = table.limit(0)
    assert_same_rows(generic.at_least_one("a").violations(empty_df), [(0,)])
    assert generic.recency("at", "day", 1, NOW).violations(empty_df).isEmpty()
    checks = [
        generic.at_least_one("a"),
        aggregates.expect_column_median_to_be_between("a", 1),
    ]
    assert_same_rows(
        suite.evaluate_group_checks(table, checks), [((4, True), (0.5, False))]
    )


def test_value_set_checks(table):
    checks = {
        "inside": sets.expect_column_distinct_values_to_be_in_set("a", [0, 1, 2]),
        "contains": sets.expect_column_distinct_values_to_contain_set("a", [0, 2, 2]),
        "equal": sets.expect_column_distinct_values_to_equal_set("a", [0, 1, 5]),
        "first": sets.expect_column_most_common_value_to_be_in_set("a", [0]),
        "second": sets.expect_column_most_common_value_to_be_in_set("a", [0], top_n=2),
        "banned": generic.not_accepted_values("a", [0, 9]),
    }
    assert_same_rows(
        suite.find_value_violations(table, suite.assign_check_names(checks)),
        [
            ("inside", 5, 1),
            ("inside", None, 1),
            ("contains", 2, 0),
            ("equal", None, 1),
            ("second", 1, 1),
            ("banned", 0, 2),
        ],
    )


def test_suite_counts_failures_and_failed_rows(table, frame):
    parent_rows = [(1.0, True), (1.0, True), (5.0, False), (0.5, True)]
    parent_df = frame("key double, active boolean", *parent_rows)
    expected = [
        (generic.not_null("id"), 0, 0),
        (generic.unique("a"), 1, 2),
        (values.expect_column_values_to_be_unique("b"), 0, 0),
        (generic.unique_combination_of_columns(["b"]), 1, 2),
        (multi_column.expect_compound_columns_to_be_unique(["team", "a"]), 1, 2),
        (generic.relationships("a", parent_df, "key"), 2, 2),
        (generic.relationships_where("a", parent_df, "key", "id < 4", "active"), 2, 2),
        (strings.expect_column_values_to_have_consistent_casing("word"), 1, 2),
        (generic.not_constant("a").per("team"), 1, 1),
    ]
    results = suite.check_results(
        {"t": table}, {"t": [check for check, *_ in expected]}
    )
    assert_same_rows(
        results,
        [
            (
                "t",
                check.column,
                check.name,
                failures,
                failed_rows,
                "fail" if failures else "pass",
            )
            for check, failures, failed_rows in expected
        ],
    )


def test_batched_checks_reject_duplicate_names_and_filters(table):
    check = generic.at_least_one("a")
    with pytest.raises(ValueError, match="name of its own"):
        suite.evaluate_group_checks(table, [check, check])
    with pytest.raises(ValueError, match="share a pass"):
        suite.evaluate_group_checks(table, [check.where("id > 1")])


def test_sequential_values(frame, tiny_slices):
    even_numbers_df = frame("n bigint", *range(0, 40, 2), 38, 38, 44, None, 2**63 - 1)
    violations = ordering.sequential_values("n", interval=2).violations(even_numbers_df)
    assert_same_rows(violations, [(38, 38), (38, 38), (38, 44), (44, 2**63 - 1)])
    months_df = frame("day date", date(2020, 1, 1), date(2020, 2, 1), date(2020, 4, 1))
    violations = ordering.sequential_values("day", unit="month").violations(months_df)
    assert_same_rows(violations, [(date(2020, 2, 1), date(2020, 4, 1))])


@pytest.mark.parametrize(
    ("options", "offending"),
    [
        ({}, {4, 8, 9}),
        ({"zero_length_range_allowed": True}, {4, 9}),
        ({"gaps": "not_allowed"}, {1, 4, 5, 8, 9}),
        ({"gaps": "required"}, {0, 4, 8, 9}),
    ],
)
def test_mutually_exclusive_ranges(frame, options, offending):
    ranges_df = frame(
        "low int, high int", (0, 1), (1, 2), (4, 6), (5, 7), (8, 8), (9, None)
    )
    violations = ordering.mutually_exclusive_ranges(
        "low", "high", **options
    ).violations(ranges_df)
    assert {row.low for row in violations.collect()} == offending


@pytest.mark.parametrize(
    ("expect", "options", "offending"),
    [
        (values.expect_column_values_to_be_increasing, {}, {2, 6}),
        (values.expect_column_values_to_be_increasing, {"strictly": False}, {6}),
        (values.expect_column_values_to_be_increasing, {"step": 1}, {2, 3, 6}),
        (values.expect_column_values_to_be_decreasing, {}, {1, 2, 3}),
    ],
)
def test_monotonic_values(frame, expect, options, offending):
    readings_df = frame("id int, value int", *enumerate([1, 2, 2, 5, None, 3, 1]))
    violations = expect("value", "id", **options).violations(readings_df)
    assert {row.id for row in violations.collect()} == offending


def test_detects_periods_without_data(table):
    make_check = timeliness.expect_row_values_to_have_data_for_every_n_datepart
    check = make_check("at", "day", 2, end=date(2022, 1, 10))
    assert_same_rows(
        check.violations(table), [(datetime(2022, 1, 5),), (datetime(2022, 1, 7),)]
    )
    assert make_check("at", "month").violations(table).isEmpty()


def test_moving_stdev_check_supports_asymmetric_thresholds(frame):
    totals = [10, 11, 10, 11, 10, 11, 50]
    df = frame(
        "at date, n int",
        *((date(2022, 1, d), n) for d, n in enumerate(totals, start=3)),
    )

    def find_outliers(threshold) -> list[int]:
        check = outliers.expect_column_values_to_be_within_n_moving_stdevs(
            "n", "at", NOW, sigma_threshold=threshold, take_diffs=False, take_logs=False
        )
        return [row.total for row in check.violations(df).collect()]

    assert (find_outliers(3), find_outliers((3, 1000))) == ([50], [])


def test_table_schema_checks(frame):
    columns_df = frame(
        "full_table_name string, column_name string, data_type string, ordinal_position int",
        ("right", "ID", "int", 1),
        ("right", "NAME", "string", 5),
        ("swapped", "NAME", "string", 1),
        ("swapped", "ID", None, 2),
        ("short", "ID", "string", 1),
    )
    cases = [
        (shape.expect_column_to_exist("name"), {"short"}),
        (shape.expect_column_to_exist("name", 2), {"swapped", "short"}),
        (shape.expect_table_columns_to_contain_set(["id", "name"]), {"short"}),
        (shape.expect_table_columns_to_not_contain_set(["name"]), {"right", "swapped"}),
        (shape.expect_table_columns_to_match_set(["id"]), {"right", "swapped"}),
        (
            shape.expect_table_columns_to_match_ordered_list(["id", "name"]),
            {"swapped", "short"},
        ),
        (shape.expect_table_column_count_to_equal(2), {"short"}),
        (shape.expect_column_values_to_be_of_type("id", "INT"), {"short"}),
    ]
    checks = [check.named(f"c{index}") for index, (check, _) in enumerate(cases)]
    metadata_df = shape.with_column_positions(columns_df)
    tables = suite.evaluate_group_checks(
        metadata_df, checks, ["full_table_name"]
    ).collect()
    for index, (check, names) in enumerate(cases):
        assert {
            row[0] for row in tables if not row[f"c{index}"].passed
        } == names, check.name


def test_freshness_without_thresholds_fails_only_without_timestamps(table):
    assert source_freshness(table, "at", NOW, where="id = 1").first().status == "pass"
    assert source_freshness(table, "at", NOW, where="id = 5").first().status == "error"


def test_failed_check_names_are_deduplicated_and_sorted(table, frame):
    checks = [
        generic.relationships("a", frame("a int", 1, 1), "a").where(F.col("id") != 2),
        generic.not_null("a"),
        generic.not_null("b"),
    ]
    actual = suite.with_failed_checks(table, checks).select("id", "failed_checks")
    names = ["not_null", "relationships"]
    assert_same_rows(
        actual, [(1, []), (2, []), (3, names[1:]), (4, names), (5, names[:1])]
    )


@pytest.mark.parametrize(
    "declare",
    [
        generic.not_null,
        generic.unique,
        generic.is_positive_amount,
        lambda column: generic.accepted_range(column, min_value=0),
        lambda column: generic.expression_is_true("> 0", column),
        lambda column: generic.not_accepted_values(column, [-7]),
        lambda column: values.expect_column_values_to_be_in_set(column, [1]),
        lambda column: strings.expect_column_value_lengths_to_equal(column, 1),
        lambda column: aggregates.expect_column_mean_to_be_between(column, min_value=0),
        lambda column: multi_column.expect_column_pair_values_to_be_equal(column, "b"),
    ],
)
def test_column_names_are_not_parsed_as_sql(frame, declare):
    df = frame("a int, b int, `a-b` int", (2, 1, None), (2, 1, -7), (2, 1, -7))
    assert not declare("a-b").violations(df).isEmpty()
