"""Tests for join, reshape, series and summary operators."""

import operator
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from curbside.functions.fiscal import FiscalCalendar
from curbside.functions.relative import RunClock
from curbside.operators import frames, joins, reshape, series, summaries
from curbside.operators.calendars import with_fiscal_periods
from curbside.operators.dedupe import deduplicate, latest_per_key
from curbside.operators.joins import join_summary, salted_join
from curbside.operators.skew import find_hot_keys
from tests.comparison import assert_same_rows


def test_summary_join_matches_null_keys(frame):
    df = frame("key int, value int", (1, 1), (None, 2), (None, 3))
    totals = df.groupBy("key").agg(F.sum("value").alias("total"))
    assert_same_rows(
        join_summary(df, totals, ["key"]), [(1, 1, 1), (None, 2, 5), (None, 3, 5)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_slices, how):
    left = spark.range(0, 90, 1, 5).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key", "id AS a"
    )
    right = spark.range(0, 60, 1, 3).selectExpr(
        "double(if(id % 2 = 0, 4, id)) AS key", "id AS b"
    )
    hot_left = find_hot_keys(left, ["key"])
    hot_right = find_hot_keys(right, ["key"])
    assert hot_left and hot_right
    joined = salted_join(
        left, right, ["key"], how, hot_left, hot_right if how == "inner" else None
    )
    assert_same_rows(joined, left.join(right, "key", how).collect())
    with pytest.raises(ValueError, match="unmatched"):
        salted_join(left, right, ["key"], "left", hot_right=hot_right)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_too_large_to_broadcast_is_salted(
    spark, tiny_slices, monkeypatch, hot_key
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(0, 900, 1, 8).selectExpr(f"if(id % 3 = 1, {hot_key}, id) AS key")
    joined = joins.join_lookup(df, df.groupBy("key").count(), ["key"])
    partition_counts = (
        joined.groupBy(F.expr("count AS size"), F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(count for _, _, count in partition_counts) == 900
    assert max(count for size, _, count in partition_counts if size == 300) < 200


def test_deduplicate_keeps_rows_with_nulls(frame):
    df = frame(
        "key int, version int, note string",
        (1, 1, "a"),
        (1, 2, None),
        (None, None, "b"),
    )
    assert_same_rows(
        latest_per_key(df, ["key"], ["version"]), [(1, 2, None), (None, None, "b")]
    )
    assert_same_rows(
        deduplicate(df, ["key"], ["version"]), [(1, 1, "a"), (None, None, "b")]
    )


def test_repeat_rows_across_chunks(frame, monkeypatch):
    monkeypatch.setattr(frames, "REPEAT_PIECE_ROWS", 3)
    counts = [("none", 0), ("null", None), ("one", 1), ("even", 6), ("odd", 7)]
    repeated = frames.repeat_rows(frame("name string, times int", *counts), "times")
    assert_same_rows(repeated.groupBy("name").count(), counts[2:])


def test_star_and_nullcheck_ignore_case(frame):
    df = frame("id int, `a.b` string, Secret string, blank string", (1, "", "", " "))
    cleaned = reshape.nullcheck(df)
    renamed = cleaned.select(*reshape.star(cleaned, ["SECRET"], "x_", "_y"))
    assert renamed.first().asDict() == {"x_id_y": 1, "x_a.b_y": None, "x_blank_y": " "}
    assert tuple(reshape.nullcheck(df, ["secret"]).first()) == (1, "", None, " ")


def test_unpivot_keeps_nulls(frame):
    df = frame(
        "id int, day date, status string, name string", (1, date(2020, 1, 2), None, "x")
    )
    unpivoted = reshape.unpivot(df, ["id"], remove=["NAME"])
    assert_same_rows(unpivoted, [(1, "day", "2020-01-02"), (1, "status", None)])


def test_pivot(frame):
    rows = [("S", "red", 2), ("S", "it's", 5), ("M", None, 1)]
    df = frame("size string, colour string, n int", *rows)
    n = F.col("n")
    pivoted = df.groupBy("size").agg(
        *reshape.pivot("colour", ["red", "it's"]),
        *reshape.pivot(
            "n", [2], F.max, operator.ge, "from_", then_value=n, else_value=None
        ),
    )
    assert pivoted.columns == ["size", "red", "it's", "from_2"]
    assert_same_rows(pivoted, [("S", 1, 1, 5), ("M", 0, 0, None)])


def test_union_uses_column_types_from_first_table(frame):
    tables = {
        "a": frame("id int, number string", (1, "pi"), (0, "skipped")),
        "b": frame("NUMBER int, colour string, ID int", (7, "red", 2)),
    }
    unioned = reshape.union_relations(tables, where="id > 0")
    assert_same_rows(unioned, [("a", 1, "pi", None), ("b", 2, "7", "red")])
    only_id = reshape.union_relations(
        tables, include=["Id"], column_override={"ID": "double"}, source_column=None
    )
    assert only_id.dtypes == [("id", "double")]
    with pytest.raises(ValueError, match="not both"):
        reshape.union_relations(tables, include=["id"], exclude=["colour"])


def test_union_distinct_treats_nulls_as_equal(frame):
    df = frame("value int", 1, None, None)
    assert_same_rows(reshape.union_distinct(df, df), [(1,), (None,)])


def test_series_and_date_spines(spark):
    assert_same_rows(series.generate_series(spark, 3), [(1,), (2,), (3,)])
    with pytest.raises(ValueError, match="positive"):
        series.generate_series(spark, 0)
    assert (
        series.date_spine(spark, "day", date(2018, 1, 1), date(2018, 1, 10)).count()
        == 9
    )
    assert series.date_spine(
        spark, "month", date(2018, 3, 1), date(2018, 1, 1)
    ).isEmpty()
    recent_dates = series.base_dates(
        spark, RunClock(datetime(2020, 3, 1, 12), "UTC"), 2
    )
    expected = [datetime(2020, 2, 28), datetime(2020, 2, 29), datetime(2020, 3, 1)]
    assert [row.date_day for row in recent_dates.collect()] == expected


def test_day_grid_includes_entities_with_only_null_timestamps(frame):
    df = frame(
        "entity int, at timestamp_ntz",
        (1, datetime(2020, 1, 2, 5)),
        (1, None),
        (2, None),
        (None, datetime(2020, 1, 1)),
        (None, datetime(2020, 1, 3)),
    )
    grid = series.entity_day_grid(df, "entity", "at", {"rows": "count(*)"}).drop("day")
    assert_same_rows(
        grid, [(1, 1, 0), (1, 2, 1), (1, 3, 0), (2, 1, 0), (2, 2, 0), (2, 3, 0)]
    )


def test_week_53_belongs_to_last_fiscal_period(frame):
    days = frame("day date", date(2018, 2, 3), date(2018, 2, 4), date(2018, 3, 4))
    actual = with_fiscal_periods(days, "day", FiscalCalendar(year_end_month=1)).select(
        "fiscal_year_number",
        "fiscal_week_of_year",
        "fiscal_period_number",
        "fiscal_week_of_period",
    )
    assert_same_rows(actual, [(2017, 53, 12, 5), (2018, 1, 1, 1), (2018, 5, 2, 1)])


def test_top_values_break_ties_by_value_with_null_last(frame):
    df = frame("value string", "b", "b", None, None, "a", "a", "c")
    assert_same_rows(
        summaries.top_values(df, "value", 3), [(1, "a", 2), (2, "b", 2), (3, None, 2)]
    )
