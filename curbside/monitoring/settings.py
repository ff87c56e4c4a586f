"""Monitor and anomaly detection settings. Derive variants with `dataclasses.replace`."""

from dataclasses import dataclass
from datetime import datetime, timedelta

_HOURS_PER_UNIT = {"hour": 1, "day": 24, "week": 7 * 24, "month": 30 * 24}
_DIRECTIONS = ("both", "spike", "drop")


@dataclass(frozen=True)
class Period:
    """A duration in hours, days, weeks or months."""

    count: int
    unit: str

    def __post_init__(self):
        if self.unit not in _HOURS_PER_UNIT or self.count < 1:
            raise ValueError(
                f"a period is a positive number of {', '.join(_HOURS_PER_UNIT)}"
            )

    @property
    def whole_days(self) -> int:
        """The duration rounded down to whole days, counting a month as 30 days."""
        return self.count * _HOURS_PER_UNIT[self.unit] // 24


# Required bucket size and training period multiplier for each seasonality.
_SEASONALITIES = {
    "day_of_week": (Period(1, "day"), 7),
    "hour_of_day": (Period(1, "hour"), 1),
    "hour_of_week": (Period(1, "hour"), 7),
}


@dataclass(frozen=True)
class AnomalyRule:
    """Criteria for flagging a metric value as an anomaly.

    sensitivity: the z-score threshold, in standard deviations from the mean.
    direction: 'both', 'spike' or 'drop'.
    detection_period: only values within this period of the latest value can be flagged.
    seasonality: compare only within each 'day_of_week', 'hour_of_day' or 'hour_of_week'.
    spike_percent, drop_percent: ignore changes smaller than this percentage of the mean.
    fail_on_zero: flag a value of 0 regardless of its score.
    spike_only_metrics: metric types that are checked only for spikes.
    exclude: a SQL predicate for values to exclude. It can reference the metric's columns,
        `metric_time_bucket` and `metric_date`.
    """

    sensitivity: float = 3.0
    direction: str = "both"
    detection_period: Period = Period(2, "day")
    seasonality: str | None = None
    spike_percent: float | None = None
    drop_percent: float | None = None
    fail_on_zero: bool = False
    spike_only_metrics: tuple[str, ...] = ("freshness", "event_freshness")
    exclude: str | None = None

    def __post_init__(self):
        if self.direction not in _DIRECTIONS:
            raise ValueError(
                f"direction must be one of {_DIRECTIONS}, not {self.direction!r}"
            )
        if self.seasonality is not None and self.seasonality not in _SEASONALITIES:
            raise ValueError(f"seasonality must be one of {list(_SEASONALITIES)}")


@dataclass(frozen=True)
class Monitor:
    """Monitoring configuration for one table.

    timestamp_column: assigns rows to time buckets. If unset, each run measures the whole table once.
    where: a filter on the rows to measure.
    training_period: the lookback period for buckets; weekly seasonality multiplies it by 7.
    detection_delay: how long to wait for late-arriving rows before a bucket is measured.
    incremental: measure only missing and recent buckets. Disable it if old rows can change.
    rebuilt_at: the time of the table's last full refresh; earlier measurements are ignored.
    zeros_for: which dimension values to zero-fill in buckets where they have no rows: those 'seen'
        in the training period, including this run, or those 'stored' by any earlier run of any age.

    Changing the timestamp column, bucket size or filter starts new series.
    """

    table_name: str
    timestamp_column: str | None = None
    bucket: Period = Period(1, "day")
    where: str | None = None
    training_period: Period = Period(14, "day")
    detection_delay: timedelta = timedelta(0)
    incremental: bool = True
    rebuilt_at: datetime | None = None
    rule: AnomalyRule = AnomalyRule()
    zeros_for: str = "seen"

    def __post_init__(self):
        if self.zeros_for not in ("seen", "stored"):
            raise ValueError(
                f"zeros_for must be 'seen' or 'stored', not {self.zeros_for!r}"
            )
        if (seasonality := self.rule.seasonality) is None:
            return
        required_bucket, _ = _SEASONALITIES[seasonality]
        if self.timestamp_column is None or self.bucket != required_bucket:
            raise ValueError(
                f"{seasonality} needs a time column and 1-{required_bucket.unit} buckets"
            )

    @property
    def training_days(self) -> int:
        """The training period in days, extended for weekly seasonality."""
        _, multiplier = _SEASONALITIES.get(self.rule.seasonality, (None, 1))
        return self.training_period.whole_days * multiplier
