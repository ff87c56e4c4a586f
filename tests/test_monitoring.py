"""Tests for metrics, anomaly detection, baselines, schema drift and root cause analysis."""

import math
import random
import statistics
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from curbside.monitoring import baselines, drift, run_log
from curbside.monitoring.buckets import TimeBuckets
from curbside.monitoring.column_metrics import (
    Metric,
    column_metrics,
    metrics_for_columns,
)
from curbside.monitoring.lineage import root_causes
from curbside.monitoring.runs import HISTORY_TABLE, MonitorRun
from curbside.monitoring.scoring import anomaly_results, anomaly_scores, flag_anomalies
from curbside.monitoring.settings import AnomalyRule, Monitor, Period
from curbside.quality.results import RESULTS_TABLE
from tests.comparison import assert_same_rows

NOW = datetime(2022, 8, 1)
EVENTS_MONITOR = Monitor("events", timestamp_column="at")
STABLE_SERIES = [100, 101] * 7


def days_ago(days: float) -> datetime:
    return NOW - timedelta(days=days)


@pytest.fixture(scope="module")
def history(source):
    """Return daily metric series, each with an anomaly on or shortly before the last day."""
    series = {
        "spike": [*STABLE_SERIES, 110],
        "drop": [*STABLE_SERIES, 20],
        "old_spike": [*STABLE_SERIES, 500, 100, 100],
        "zero": [0, 9, 0],
    }
    rows = [
        (f"{name}{age}", name, "row_count", "row_count", value, days_ago(age), NOW)
        for name, values in series.items()
        for age, value in enumerate(reversed(values))
    ]
    stale_row = ("drop0", "drop", "row_count", "row_count", 100, NOW, days_ago(1))
    columns = (
        "id full_table_name metric_name metric_type metric_value bucket_end updated_at"
    )
    return source("metric_history", columns, *rows, stale_row)


@pytest.mark.parametrize(
    ("rule", "anomalous"),
    [
        (AnomalyRule(), {"spike", "drop"}),
        (AnomalyRule(sensitivity=3.6), {"drop"}),
        (AnomalyRule(direction="spike"), {"spike"}),
        (AnomalyRule(direction="drop"), {"drop"}),
        (AnomalyRule(spike_percent=20), {"drop"}),
        (AnomalyRule(fail_on_zero=True, drop_percent=90), {"spike", "zero"}),
        (
            AnomalyRule(detection_period=Period(72, "hour")),
            {"spike", "drop", "old_spike"},
        ),
        (
            AnomalyRule(exclude="metric_date = '2022-08-01' AND metric_value < 50"),
            {"spike"},
        ),
    ],
)
def test_rules_flag_expected_anomalies(history, rule, anomalous):
    flagged = flag_anomalies(anomaly_scores(history, rule), rule).where("is_anomalous")
    assert {row.full_table_name for row in flagged.collect()} == anomalous


def test_anomaly_reports_bounds_of_previous_bucket(history):
    rule = AnomalyRule(direction="spike")
    rows = {
        row.id: row
        for row in flag_anomalies(anomaly_scores(history, rule), rule).collect()
    }
    previous, anomaly = rows["spike1"], rows["spike0"]
    assert previous.max_value == pytest.approx(
        100.5 + 3 * statistics.stdev(STABLE_SERIES)
    )
    assert (anomaly.min_value, anomaly.max_value) == pytest.approx(
        (101, previous.max_value)
    )


def test_results_count_only_anomalies_in_metric_detection_period(source):
    def make_series(
        name: str, metric: str, last_value: int, end_age: int
    ) -> list[tuple]:
        values = enumerate(reversed([*STABLE_SERIES, last_value]), start=end_age)
        return [
            (f"{name}{age}", name, metric, metric, x, days_ago(age))
            for age, x in values
        ]

    history = source(
        "metric_history",
        "id dimension_value metric_name metric_type metric_value bucket_end",
        *make_series("live", "row_count", 500, end_age=0),
        *make_series("stopped", "row_count", 500, end_age=5),
        *make_series("quick", "freshness", 1, end_age=0),
    )

    def count_failures(rule: AnomalyRule) -> dict[str, int]:
        results = anomaly_results(
            flag_anomalies(anomaly_scores(history, rule), rule), rule
        )
        return dict(results.select("metric_name", "failures").collect())

    assert count_failures(AnomalyRule()) == {"row_count": 1, "freshness": 0}
    assert count_failures(AnomalyRule(spike_only_metrics=())) == {
        "row_count": 1,
        "freshness": 1,
    }


def test_outage_is_detected_and_recorded(frame, warehouse):
    events = frame("at timestamp_ntz", *(days_ago(age + 0.5) for age in range(1, 30)))
    flagged = (
        MonitorRun(EVENTS_MONITOR, warehouse, NOW)
        .table_anomalies(events)
        .where("is_anomalous")
    )
    actual = flagged.select("metric_name", "bucket_start", "metric_value")
    assert_same_rows(
        actual, [("row_count", days_ago(1), 0.0), ("freshness", days_ago(1), 129600.0)]
    )
    results = (
        warehouse.table(RESULTS_TABLE)
        .read()
        .select("table_name", "check_name", "status")
    )
    assert_same_rows(
        results, [("events", "row_count", "fail"), ("events", "freshness", "fail")]
    )


@pytest.mark.parametrize(
    ("settings", "measured_again"),
    [
        ({}, 2),
        ({"incremental": False}, 14),
        ({"rebuilt_at": days_ago(0.5)}, 14),
        ({"where": "at IS NOT NULL"}, 14),
    ],
)
def test_subsequent_run_recomputes_only_required_buckets(
    frame, warehouse, settings, measured_again
):
    events = frame("at timestamp_ntz", days_ago(5))
    metrics = [Metric("row_count")]
    MonitorRun(EVENTS_MONITOR, warehouse, days_ago(1)).collect(events, metrics)
    current = MonitorRun(replace(EVENTS_MONITOR, **settings), warehouse, NOW).collect(
        events, metrics
    )
    stored = warehouse.table(HISTORY_TABLE).read().collect()
    assert sum(row.updated_at == NOW for row in stored) == measured_again
    assert sorted(row.metric_value for row in current.collect()) == [0] * 13 + [1]


def test_constant_column_average_scores_zero_with_varying_row_counts(frame, warehouse):
    rows = [
        (days_ago(age + 0.5), 0.1)
        for age in range(14)
        for _ in range(3 if age == 0 else 2)
    ]
    events = frame("at timestamp_ntz, rate double", *rows)
    scored = MonitorRun(EVENTS_MONITOR, warehouse, NOW).column_anomalies(
        events, "rate", ["average"]
    )
    assert {row.anomaly_score for row in scored.collect()} == {None, 0}


def test_missing_dimension_value_is_zero_filled(frame, warehouse):
    events = frame(
        "at timestamp_ntz, kind string", (days_ago(5), "gone"), (days_ago(1), None)
    )
    metrics = [Metric("row_count", dimensions=("kind",))]
    MonitorRun(EVENTS_MONITOR, warehouse, days_ago(3)).collect(events, metrics)
    current = MonitorRun(EVENTS_MONITOR, warehouse, NOW).collect(events, metrics)
    expected = [("gone", 1.0), *[("gone", 0.0)] * 4, ("NULL", 1.0)]
    assert_same_rows(current.select("dimension_value", "metric_value"), expected)


def test_monitor_without_timestamp_column_records_one_point_per_run(frame, warehouse):
    events = frame("at timestamp_ntz", days_ago(3), None)
    metrics = [
        Metric("row_count"),
        Metric("null_count", "at"),
        Metric("event_freshness", event_time="at"),
    ]
    MonitorRun(Monitor("events"), warehouse, days_ago(1)).collect(
        events.dropna(), metrics
    )
    current = MonitorRun(Monitor("events"), warehouse, NOW).collect(events, metrics)
    expected = {
        "row_count": (1, 2),
        "null_count": (0, 1),
        "event_freshness": (172800, 259200),
    }
    assert_same_rows(
        current.select("metric_name", "bucket_start", "metric_value"),
        [
            (name, None, float(value))
            for name, values in expected.items()
            for value in values
        ],
    )


@pytest.mark.parametrize(
    ("size", "start", "end", "count"),
    [
        (Period(5, "hour"), datetime(2022, 1, 12), datetime(2022, 6, 15, 9), 741),
        (Period(1, "week"), datetime(2022, 1, 10), datetime(2022, 6, 13), 22),
        (Period(2, "month"), datetime(2022, 1, 1), datetime(2022, 5, 1), 2),
    ],
)
def test_incomplete_buckets_are_excluded(frame, size, start, end, count):
    buckets = TimeBuckets.covering(
        "at", size, datetime(2022, 1, 12, 7), datetime(2022, 6, 15, 12)
    )
    assert (buckets.start, buckets.end, buckets.count) == (start, end, count)
    boundaries = frame("at timestamp_ntz", start, end - timedelta(microseconds=1), end)
    bucket_indices = boundaries.where(buckets.holds_row()).select(buckets.number_of())
    assert_same_rows(bucket_indices, [(0,), (count - 1,)])


def test_invalid_settings_are_rejected(frame, warehouse):
    with pytest.raises(ValueError, match="hour_of_week"):
        replace(EVENTS_MONITOR, rule=AnomalyRule(seasonality="hour_of_week"))
    with pytest.raises(ValueError, match="direction"):
        AnomalyRule(direction="up")
    with pytest.raises(ValueError, match="no table metric"):
        Metric("average")
    same_name_metrics = [
        Metric("row_count", name="n"),
        Metric("null_count", "at", name="n"),
    ]
    with pytest.raises(ValueError, match="name of its own"):
        MonitorRun(EVENTS_MONITOR, warehouse, NOW).collect(
            frame("at timestamp_ntz"), same_name_metrics
        )


def test_null_counts_as_missing_zero_and_false(frame):
    df = frame(
        "`a text` string, number int, flag boolean, tmp_x int",
        (None, None, None, 0),
        (" ", 0, False, 0),
        ("NuLL", 1, True, 0),
        (" null ", 2, True, 0),
    )
    metrics = metrics_for_columns(
        df, ["missing_count", "zero_percent", "count_false"], "TMP"
    )
    assert_same_rows(
        column_metrics(df, metrics).select("column_name", "metric_value"),
        [("a text", 3.0), ("number", 50.0), ("flag", 2.0)],
    )


@pytest.mark.parametrize("in_task", [100, 20])
def test_in_memory_and_distributed_clipping_match(frame, monkeypatch, in_task):
    monkeypatch.setattr(baselines, "MAX_VALUES_IN_TASK", in_task)
    rng = random.Random(3)
    inliers = [rng.uniform(9, 11) for _ in range(30)]
    series = {
        None: [*inliers, 30, -400, 1e5],
        "calm": inliers,
        "flat": [0.1] * 25,
        "one": [5, None],
    }
    points = frame(
        "name string, x double", *((n, x) for n, xs in series.items() for x in xs)
    )
    inlier_stats = (statistics.mean(inliers), statistics.stdev(inliers))
    assert_same_rows(
        baselines.clipped_baselines(points, ["name"], "x"),
        [
            (None, 3, 30, 3, *inlier_stats),
            ("calm", 0, 30, 0, *inlier_stats),
            ("flat", 0, 25, 0, 0.1, 0.0),
            ("one", 0, 1, 0, 5.0, None),
        ],
    )


def test_schema_drift_is_detected_between_snapshots(frame, warehouse):
    snapshots = warehouse.table("column_snapshots")
    drift.record_snapshot(
        snapshots, {"t": frame("id int, name string, nick string")}, days_ago(1)
    )
    assert drift.schema_changes(snapshots.read()).isEmpty()
    drift.record_snapshot(
        snapshots, {"T": frame("NICK string, id string, age int")}, NOW
    )
    expected = [
        ("ID", "type_changed"),
        ("NAME", "column_removed"),
        ("AGE", "column_added"),
    ]
    columns = ["column_name", "change_type"]
    assert_same_rows(drift.schema_changes(snapshots.read()).select(*columns), expected)
    latest, baseline = (
        drift.table_columns(snapshots.read(), which) for which in ("latest", "earliest")
    )
    changes = drift.changes_from_baseline(
        latest, baseline, fail_on_added=True, enforce_types=True
    )
    assert_same_rows(changes.select(*columns), expected)


def test_enforce_types_rejects_untyped_baseline(frame):
    schema = "full_table_name string, column_name string, data_type string"
    columns = frame(schema, ("T", "A", None))
    with pytest.raises(ValueError, match="T.A"):
        drift.changes_from_baseline(columns, columns, enforce_types=True)


def test_alerts_on_warnings_and_skips_are_optional(source):
    runs = source(
        "run_results",
        "model_execution_id resource_type test_type status",
        *(
            (status, "test", "data_test", status)
            for status in ("PASS", "warn", "fail", "skipped")
        ),
    )
    assert {row.alert_id for row in run_log.alerts(runs).collect()} == {"warn", "fail"}
    alerts = run_log.alerts(runs, warnings=False, skips=True)
    assert {row.alert_id for row in alerts.collect()} == {"fail", "skipped"}


def test_root_causes_handles_long_chains_and_cycles(source):
    chain = [
        (f"s{n}", "i", "skipped", [f"s{n - 1}", f"s{n - 1}", None])
        for n in range(1, 11)
    ]
    nodes = [
        ("s0", "i", "ERROR", None),
        *chain,
        ("other", "i", "runtime error", []),
        ("loop", "i", "Skipped", ["back", "s2", "s9", "other"]),
        ("back", "i", "skipped", ["loop"]),
        ("fine", "i", "success", ["s0"]),
        ("behind_fine", "i", "skipped", ["fine", "unknown"]),
        ("elsewhere", "j", "skipped", ["s0"]),
    ]
    columns = "model_execution_id unique_id invocation_id status depends_on_nodes"
    runs = source("run_results", columns, *((node[0], *node) for node in nodes))
    assert_same_rows(
        root_causes(runs).select("unique_id", "cause_unique_id", "hops"),
        [
            *((f"s{n}", "s0", n) for n in range(1, 11)),
            ("loop", "s0", 3),
            ("loop", "other", 1),
            ("back", "s0", 4),
            ("back", "other", 2),
            ("behind_fine", None, None),
            ("elsewhere", None, None),
        ],
    )


@pytest.mark.parametrize("in_task", [100, 0])
def test_in_memory_and_distributed_clipping_match_on_infinity_and_nan(
    frame, monkeypatch, in_task
):
    monkeypatch.setattr(baselines, "MAX_VALUES_IN_TASK", in_task)
    inf, nan = math.inf, math.nan
    series = [
        [1, 2, inf],
        [1, nan],
        [-inf, inf],
        [inf, inf],
        [nan, nan],
        [nan],
        [0.1] * 3,
    ]
    points = frame(
        "name int, x double", *((n, x) for n, xs in enumerate(series) for x in xs)
    )
    expected = [
        (inf, nan),
        (nan, nan),
        (nan, nan),
        (inf, 0.0),
        (nan, 0.0),
        (nan, None),
        (0.1, 0.0),
    ]
    assert_same_rows(
        baselines.clipped_baselines(points, ["name"], "x"),
        [
            (name, 0, len(series[name]), 0, *stats)
            for name, stats in enumerate(expected)
        ],
    )


def test_all_constant_columns_score_zero_with_varying_daily_row_counts(
    spark, warehouse
):
    df = spark.range(3000).selectExpr(
        "timestampadd(day, -1 - int(sqrt(id) / 4), TIMESTAMP_NTZ '2022-08-01') AS at",
        "0.1D AS rate",
        "0.1BD AS fee",
    )
    run = MonitorRun(EVENTS_MONITOR, warehouse, NOW)
    scored = run.all_columns_anomalies(
        df, ["average", "standard_deviation", "variance"]
    )
    assert scored.count() == 6 * 14 and scored.where("anomaly_score != 0").isEmpty()
