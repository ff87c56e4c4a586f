"""From measured values to scores, verdicts and one result per metric."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.columns import ColumnLike, all_of, any_of, is_true, named
from curbside.functions.scores import z_score
from curbside.functions.times import (
    SECONDS_PER_UNIT,
    TimeLike,
    seasonality_key,
    time_add,
    to_unixtimestamp,
)
from curbside.monitoring.metrics import SERIES_KEYS
from curbside.monitoring.settings import AnomalyRule, Period
from curbside.operators.dedupe import latest_per_key
from curbside.operators.windows import SplitWindow, frame_stats
from curbside.quality.suite import verdict

RESULT_KEY = ("full_table_name", "column_name", "metric_name")
# The metrics whose expected range may reach below 0.
SIGNED_METRICS = ("min", "max", "average", "standard_deviation", "variance", "sum")


def get_latest_metrics(history: DataFrame) -> DataFrame:
    """The latest computation of each metric id. Late rows make buckets get measured again."""
    return latest_per_key(history, ["id"], ["updated_at", "created_at"])


def anomaly_scores(
    history: DataFrame, rule: AnomalyRule = AnomalyRule(), where: ColumnLike = "true"
) -> DataFrame:
    """Score the current values that meet `where` against their series up to and including each.

    Adds the `training_set_size`, `training_avg` and `training_stddev`, the `anomaly_score`, and
    the expected range from `min_metric_value` to `max_metric_value`. Since a value is part of its
    own training set, a score can only pass 3 from the eleventh value on.
    """

    def points(rows: DataFrame) -> DataFrame:
        slot = (
            seasonality_key(rule.seasonality, "bucket_end")
            if rule.seasonality
            else F.lit(None)
        )
        chosen = _drop_excluded_points(
            rows.where(where).where("metric_value IS NOT NULL"), rule
        )
        return chosen.withColumn("bucket_seasonality", slot.cast("string"))

    series = SplitWindow.fit(
        points(history), [*SERIES_KEYS, "bucket_seasonality"], ["bucket_end", "id"]
    )
    trained = series.with_columns(
        points(get_latest_metrics(history)),
        {
            "_stats": series.running_stats("metric_value"),
            "_stats_before": series.running_stats("metric_value", include_row=False),
            "previous_value": series.previous("metric_value"),
            "series_end": series.group_max("bucket_end"),
        },
    )
    return _add_score_columns(trained, rule)


def trailing_scores(
    history: DataFrame, training_period: Period, rule: AnomalyRule = AnomalyRule()
) -> DataFrame:
    """Like `anomaly_scores`, but each value trains only on the period that ends with it.

    This is for series with one value per run, which are short enough for a plain window.
    """
    in_order = Window.partitionBy(*SERIES_KEYS).orderBy(to_unixtimestamp("bucket_end"))
    reach = training_period.whole_days * SECONDS_PER_UNIT["day"] - 1
    points = _drop_excluded_points(
        get_latest_metrics(history).where("metric_value IS NOT NULL"), rule
    )
    training = {
        "_stats": frame_stats("metric_value", in_order.rangeBetween(-reach, 0)),
        "_stats_before": frame_stats("metric_value", in_order.rangeBetween(-reach, -1)),
        "previous_value": F.lag("metric_value").over(in_order),
    }
    return _add_score_columns(points.withColumns(training), rule)


def _add_score_columns(trained: DataFrame, rule: AnomalyRule) -> DataFrame:
    mean = F.expr("_stats.mean")
    stddev = F.expr("_stats.stddev")
    low, high = _expected_range("_stats", rule)
    previous_low, previous_high = _expected_range("_stats_before", rule)
    return trained.withColumns(
        {
            "training_set_size": F.expr("_stats.size"),
            "training_avg": mean,
            "training_stddev": stddev,
            "anomaly_score": z_score("metric_value", mean, stddev),
            "min_metric_value": low,
            "max_metric_value": high,
            "previous_min_metric_value": previous_low,
            "previous_max_metric_value": previous_high,
        }
    ).drop("_stats", "_stats_before")


def _drop_excluded_points(points: DataFrame, rule: AnomalyRule) -> DataFrame:
    if rule.exclude is None:
        return points
    measured_for = F.coalesce("bucket_start", "bucket_end")
    helpers = {
        "metric_time_bucket": measured_for,
        "metric_date": measured_for.cast("date"),
    }
    return (
        points.withColumns(helpers).where(~is_true(F.expr(rule.exclude))).drop(*helpers)
    )


def _expected_range(stats: str, rule: AnomalyRule) -> tuple[Column, Column]:
    mean = F.expr(f"{stats}.mean")
    stddev = F.expr(f"{stats}.stddev")
    margin = stddev * rule.sensitivity
    low, high = mean - margin, mean + margin
    if rule.drop_percent:
        low = F.least(low, mean * (1 - rule.drop_percent / 100))
    if rule.spike_percent:
        high = F.greatest(high, mean * (1 + rule.spike_percent / 100))
    floor = F.when(~named("metric_name").isin(*SIGNED_METRICS), 0.0)
    has_range = F.isnotnull(stddev)
    return F.when(has_range, F.greatest(low, floor)), F.when(has_range, high)


def flag_anomalies(
    scores: DataFrame,
    rule: AnomalyRule = AnomalyRule(),
    latest: TimeLike = "series_end",
) -> DataFrame:
    """Add `is_anomalous`, and the range from `min_value` to `max_value` to draw around a value.

    Only recent values are flagged: those within the detection period of `latest`, by default the
    latest bucket of their own series. An anomaly has already widened its own range, so it is
    shown with the range of the value before it.
    """
    since = time_add("day", -rule.detection_period.whole_days, latest)
    is_wrong = _is_outlier(rule) & _exceeds_change_threshold(rule)
    if rule.fail_on_zero:
        is_wrong |= F.expr("metric_value = 0 AND anomaly_score IS NOT NULL")

    def shown(bound: str, unwatched_if: str) -> Column:
        if rule.direction == unwatched_if:
            return F.expr("if(is_anomalous, previous_value, metric_value)")
        return F.expr(
            f"if(is_anomalous, previous_{bound}_metric_value, {bound}_metric_value)"
        )

    flagged = scores.withColumn(
        "is_anomalous", is_true(is_wrong & (named("bucket_end") > since))
    )
    bounds = {"min_value": shown("min", "spike"), "max_value": shown("max", "drop")}
    return flagged.withColumns(bounds)


def _is_outlier(rule: AnomalyRule) -> Column:
    score = named("anomaly_score")
    spike = score > rule.sensitivity
    drop = score < -rule.sensitivity
    watched = {"spike": spike, "drop": drop, "both": spike | drop}[rule.direction]
    return F.when(named("metric_type").isin(*rule.spike_only_metrics), spike).otherwise(
        watched
    )


def _exceeds_change_threshold(rule: AnomalyRule) -> Column:
    """Each percentage is a floor for changes in its own direction only."""
    value = named("metric_value")
    mean = named("training_avg")
    rises, falls = [value > mean], [value < mean]
    if rule.spike_percent:
        rises.append(value > mean * (1 + rule.spike_percent / 100))
    if rule.drop_percent:
        falls.append(value < mean * (1 - rule.drop_percent / 100))
    return any_of([all_of(rises), all_of(falls)])


def anomaly_results(flagged: DataFrame, rule: AnomalyRule = AnomalyRule()) -> DataFrame:
    """One result per table, column and metric, describing its latest scored value.

    An anomaly is a failure while it is recent for the metric as a whole, so one at the end of a
    series that has since stopped is not. Only the anomalies keep their time until that is known.
    """
    scored_order = F.expr("if(anomaly_score IS NULL, NULL, struct(bucket_end, id))")
    point = F.struct("metric_value", "training_avg", "dimension", "dimension_value")
    parts = flagged.groupBy(
        *RESULT_KEY, F.expr("if(is_anomalous, bucket_end, NULL) AS at")
    ).agg(
        F.count("anomaly_score").alias("scored"),
        F.max("bucket_end").alias("end"),
        F.max(scored_order).alias("order"),
        F.max_by(point, scored_order).alias("point"),
    )
    metric_end = F.max("end").over(Window.partitionBy(*RESULT_KEY))
    since = time_add("day", -rule.detection_period.whole_days, metric_end)
    summary = (
        parts.withColumn("since", since)
        .groupBy(*RESULT_KEY)
        .agg(
            F.sum("scored").alias("scored_points"),
            F.expr("sum(if(at > since, scored, 0)) AS failures"),
            F.max_by("point", "order").alias("latest"),
        )
    )
    subject = F.concat_ws(
        " ",
        "metric_name",
        F.expr("'of ' || column_name"),
        F.expr("'where ' || latest.dimension || ' is ' || latest.dimension_value"),
    )
    description = F.when(
        F.isnull("latest"), "Too few values so far to judge."
    ).otherwise(
        F.format_string(
            "Latest %s: %s, against an average of %s.",
            subject,
            _round_to_three_decimals("latest.metric_value"),
            _round_to_three_decimals("latest.training_avg"),
        )
    )
    return summary.select(
        *RESULT_KEY,
        "scored_points",
        "failures",
        verdict(named("failures")).alias("status"),
        F.expr("latest.metric_value AS latest_value"),
        F.expr("latest.training_avg AS latest_average"),
        description.alias("description"),
    )


def _round_to_three_decimals(value: str) -> Column:
    """Going through a decimal keeps floating-point noise from changing the wording between runs."""
    return F.round(F.expr(value).try_cast("decimal(38,7)"), 3)
