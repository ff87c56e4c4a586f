"""Tests that split windows and exact quantiles match the results of sorting each group in full."""

import random
import statistics
import time
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.operators.quantiles import median, percentile_cont, with_percentile
from curbside.operators.skew import MAX_SLICES
from curbside.operators.windows import SplitWindow, nulls_last
from tests.comparison import assert_same_rows


def make_skewed_rows() -> list[tuple]:
    """Return (key, position, value) rows, about a third with a hot key and a third with a null key."""
    rng = random.Random(1)
    keys = ["hot"] * 10 + [None] * 10 + list("abcdefghij")
    values = [None, 1e9, *(1e9 + n / 7 for n in range(8))]
    return [(rng.choice(keys), position, rng.choice(values)) for position in range(400)]


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("keys", [["key"], []])
def test_window_functions_are_correct_across_slices(
    frame, tiny_slices, keys, descending
):
    rows = make_skewed_rows()
    df = frame("key string, position int, value double", *rows)
    window = SplitWindow.fit(df, keys, ["position"], descending)
    assert len(window.hot.cuts) >= 8
    result_df = window.with_columns(
        df,
        {
            "number": window.row_number(),
            "previous": window.previous("value"),
            "running": window.running_sum("value"),
            "total": window.group_sum("position"),
            "highest": window.group_max("position"),
            "stats": window.running_stats("value"),
        },
    )

    def get_group_key(row: tuple) -> str:
        return str(row[0]) if keys else ""

    expected = []
    for _, group_rows in groupby(sorted(rows, key=get_group_key), get_group_key):
        group_rows = sorted(group_rows, key=lambda row: row[1], reverse=descending)
        positions = [position for _, position, _ in group_rows]
        for i, row in enumerate(group_rows):
            running_values = [
                value for *_, value in group_rows[: i + 1] if value is not None
            ]
            expected.append(
                (
                    *row,
                    i + 1,
                    group_rows[i - 1][2] if i else None,
                    sum(running_values) if running_values else None,
                    sum(positions),
                    max(positions),
                    len(running_values) or None,
                    statistics.mean(running_values) if running_values else None,
                    (
                        statistics.stdev(running_values)
                        if len(running_values) > 1
                        else None
                    ),
                )
            )
    assert_same_rows(result_df.select("*", "stats.*").drop("stats"), expected)


def test_constant_values_have_zero_stddev_across_slices(spark, tiny_slices):
    df = spark.range(300).withColumn("value", F.lit(0.1))
    window = SplitWindow.fit(df, [], ["id"])
    stats_df = window.with_columns(df, {"stats": window.running_stats("value")})
    assert {row.stddev for row in stats_df.select("stats.stddev").collect()} == {
        None,
        0.0,
    }


def test_nulls_can_sort_last(frame, tiny_slices):
    df = frame("name string", None, *(f"{n:02}" for n in range(40)))
    window = SplitWindow.fit(df, [], nulls_last("name"))
    lag_by_name = dict(
        window.with_columns(df, {"before": window.previous("name")}).collect()
    )
    assert (lag_by_name["00"], lag_by_name["20"], lag_by_name[None]) == (
        None,
        "19",
        "39",
    )


def test_only_hot_keys_are_split(spark):
    uniform_df = spark.range(60_000).selectExpr("id % 1000 AS key", "id")
    assert SplitWindow.fit(uniform_df, ["key"], ["id"]).hot is None
    skewed_df = uniform_df.selectExpr("if(id % 3 = 0, -1, key) AS key", "id")
    hot_keys = SplitWindow.fit(skewed_df, ["key"], ["id"]).hot
    assert len(hot_keys.cuts) >= 8
    assert_same_rows(skewed_df.where(hot_keys.is_hot).select("key").distinct(), [(-1,)])


def test_query_planning_scales_to_thousands_of_slices(spark, tiny_slices, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    df = session.range(300_000)
    window = SplitWindow.fit(df, [], ["id"])
    assert len(window.hot.cuts) == pytest.approx(MAX_SLICES, rel=0.02)
    start_time = time.monotonic()
    window.with_columns(df, {"before": window.previous("id")}).where(
        "before > 0"
    ).explain()
    assert "Window" in capsys.readouterr().out and time.monotonic() - start_time < 60
    slice_sizes = (
        window.hot.with_slice_number(df, "slice").toPandas()["slice"].value_counts()
    )
    assert len(slice_sizes) > 16_000 and slice_sizes.max() < 1000


def test_exact_quantiles_match_numpy(frame, tiny_slices):
    rng = random.Random(2)
    groups = {
        "hot": [rng.randint(-5, 40) for _ in range(301)],
        None: [3, 3, 9, 10],
        "one": [7],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = frame("key string, value int", *rows, ("none", None))
    quantiles = {"low": 0, "third": 1 / 3, "p99": 0.99, "high": 1}
    expected = [
        (key, len(values), *map(float, np.quantile(values, list(quantiles.values()))))
        for key, values in groups.items()
    ]
    expected.append(("none", 0, None, None, None, None))
    assert_same_rows(percentile_cont(df, "value", quantiles, ["key"]), expected)


def test_with_percentile_adds_quantile_to_every_row(frame):
    df = frame("key int, value int", (1, 1), (1, 2), (None, 9))
    result_df = with_percentile(df, "value", 0.5, "middle", ["key"])
    assert_same_rows(result_df, [(1, 1, 1.5), (1, 2, 1.5), (None, 9, 9.0)])
    assert {
        row.middle for row in with_percentile(df, "value", 0.5, "middle").collect()
    } == {2.0}
    assert_same_rows(median(df.limit(0), "value"), [(None,)])
    with pytest.raises(ValueError, match="quantile"):
        percentile_cont(df, "value", {"wrong": 95})
