"""Point-in-time card transaction features for fraud models.

Windows cover full calendar days plus the current day up to the transaction. Full days are
computed from daily aggregates, with one row per cardholder or terminal per day, so no window
partition holds all the transactions of a hot key. Other keys can have as many aggregate rows as
transactions, so where their rows are already being shuffled, the days are summed directly from
those rows to avoid shuffling the aggregates too.
`windows` maps each feature suffix to its window length in days.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbside.functions.arithmetic import or_zero
from curbside.functions.columns import aliased, as_flag, named
from curbside.functions.times import wall_clock
from curbside.operators.frames import repeat_rows, union_by_name
from curbside.operators.joins import salted_join
from curbside.operators.skew import (
    HotKeys,
    find_hot_keys_per_grouping,
    find_hot_keys,
    get_shuffle_partitions,
)
from curbside.operators.windows import SplitWindow
from curbside.scratch import materialize

WINDOWS: Mapping[int, int] = {1: 1, 7: 7, 30: 30}
# Fraud is reported late, so features only use labels older than this many days to avoid leakage.
LABEL_DELAY_DAYS = 7
# A key is hot if its transactions would fill this fraction of a shuffle partition.
_HOT_KEY_FILL_RATIO = 1 / 8
_DAY = "unix_date(date(tx_datetime))"
_CUSTOMER_DAY = ["customer_id", "day"]
_TERMINAL_DAY = ["terminal_id", "day"]
_PAYMENT_TOTALS = {
    "payments": "1",
    "positive": "if(tx_amount > 0, 1, 0)",
    "amount": "tx_amount",
}


def with_day(transactions: DataFrame) -> DataFrame:
    """Add a `day` column with the transaction date as days since the Unix epoch."""
    return transactions.withColumn("day", F.expr(_DAY))


def time_flags() -> dict[str, Column]:
    """Return 0/1 flags for weekend (Saturday or Sunday) and night (21:00 to 05:59)."""
    return {
        "tx_during_weekend": as_flag(F.expr("weekday(tx_datetime) >= 5")),
        "tx_during_night": as_flag(F.expr("hour(tx_datetime) NOT BETWEEN 6 AND 20")),
    }


def transaction_features(
    customer_transactions: DataFrame, run_time: datetime
) -> DataFrame:
    """Return each transaction with its event timestamp, load timestamp and time flags."""
    return customer_transactions.select(
        "transaction_id",
        "customer_id",
        "terminal_id",
        "tx_datetime",
        F.expr("tx_datetime AS event_timestamp"),
        wall_clock(run_time).alias("ct_datetime"),
        "tx_amount",
        "tx_time_seconds",
        "tx_time_days",
        "tx_fraud",
        "tx_fraud_scenario",
        *aliased(time_flags()),
    )


def spending_columns(suffix: int, count: Column, total: Column) -> dict[str, Column]:
    """Return the count, total and average spending features for one window, keyed by name."""
    return {
        f"cust_cnt_tx_{suffix}": count,
        f"cust_tot_amount_{suffix}": total,
        f"cust_avg_amount_{suffix}": total / count,
    }


def with_spending(
    transactions: DataFrame, windows: Mapping[int, int] = WINDOWS
) -> DataFrame:
    """Add point-in-time spending features; null if the cardholder or timestamp is missing.

    Counts for prior days include only positive payments. Counts for the current day include all
    payments up to the transaction, including those with the same timestamp.
    """
    is_valid = F.expr("customer_id IS NOT NULL AND tx_datetime IS NOT NULL")
    valid = transactions.where(is_valid)
    is_hot = _is_hot_key(
        find_hot_keys(valid, ["customer_id"], fill=_HOT_KEY_FILL_RATIO)
    )
    payments = _prepare_payments(valid)
    day_window = SplitWindow.fit(payments, _CUSTOMER_DAY, ["tx_datetime"])
    hot = _with_spending(
        day_window.gathered(payments.where(is_hot)), day_window, windows, valid.columns
    )
    non_hot = _with_spending_single_shuffle(valid.where(~is_hot), windows)
    return union_by_name([hot, non_hot, transactions.where(~is_valid)])


def customer_features(
    customer_transactions: DataFrame, windows: Mapping[int, int] = WINDOWS
) -> DataFrame:
    """Compute the cardholder's payment count, total and average as of each transaction.

    A cardholder's transactions with the same timestamp share features, which are computed once.
    """
    payments = _prepare_payments(
        customer_transactions.dropna(subset=["customer_id", "tx_datetime"])
    )
    day_window = SplitWindow.fit(payments, _CUSTOMER_DAY, ["tx_datetime"])
    totals = (F.sum(name).alias(name) for name in _PAYMENT_TOTALS)
    by_time = (
        day_window.gathered(payments)
        .groupBy(*_CUSTOMER_DAY, "tx_datetime")
        .agg(*totals)
    )
    enriched = _with_spending(
        by_time, day_window, windows, ["customer_id", "tx_datetime", "payments"]
    )
    per_transaction = repeat_rows(enriched, "payments").drop("payments")
    return per_transaction.withColumnRenamed("tx_datetime", "event_timestamp")


def _prepare_payments(transactions: DataFrame) -> DataFrame:
    totals = {name: F.expr(sql) for name, sql in _PAYMENT_TOTALS.items()}
    return with_day(transactions).withColumns(totals)


def _with_spending(
    payments: DataFrame,
    day_window: SplitWindow,
    windows: Mapping[int, int],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Add spending features, salting the join on the same hot keys that the window splits."""
    running_totals = {
        "count_today": day_window.running_sum_with_ties("payments"),
        "sum_today": day_window.running_sum_with_ties("amount"),
    }
    daily = payments.groupBy(*_CUSTOMER_DAY).agg(
        F.sum("positive").alias("count"), F.sum("amount").alias("sum")
    )
    trailing = _trailing_sums(
        daily, "customer_id", ["count", "sum"], windows, skip_days=0
    )
    intraday = day_window.with_columns(payments, running_totals)
    joined = salted_join(intraday, trailing, _CUSTOMER_DAY, hot_left=day_window.hot)
    return joined.select(*keep_cols, *_spending_features(windows))


def _with_spending_single_shuffle(
    transactions: DataFrame, windows: Mapping[int, int]
) -> DataFrame:
    """Add the same features as `_with_spending` using a single shuffle on `customer_id`."""
    # Each task sorts twice, by day and then by time, so halve the usual partition size.
    df = with_day(
        transactions.repartition(
            2 * get_shuffle_partitions(transactions), "customer_id"
        )
    )
    full_day = Window.partitionBy(*_CUSTOMER_DAY).orderBy("day")
    by_time = Window.partitionBy(*_CUSTOMER_DAY).orderBy("tx_datetime")
    by_day = Window.partitionBy("customer_id").orderBy("day")
    # Put each day's total on a single row so that rounding matches the daily aggregate path.
    day_amount = F.when(
        F.row_number().over(full_day) == 1, F.sum("tx_amount").over(full_day)
    )
    intraday = {
        "count_today": F.count("*").over(by_time),
        "sum_today": F.sum("tx_amount").over(by_time),
    }
    totals = {
        "count": F.sum(F.expr(_PAYMENT_TOTALS["positive"])),
        "sum": F.sum("_day_amount"),
    }
    return (
        df.withColumn("_day_amount", day_amount)
        .withColumns(intraday)
        .withColumns(_trailing_aggregates(totals, by_day, windows, skip_days=0))
        .select(*transactions.columns, *_spending_features(windows))
    )


def _spending_features(windows: Mapping[int, int]) -> list[Column]:
    features = {}
    for suffix in windows:
        count = F.expr(f"count_{suffix} + count_today")
        total = F.expr(f"sum_{suffix} + sum_today")
        features |= spending_columns(suffix, count, total)
    return aliased(features)


def delayed_labels(
    transactions: DataFrame,
    entity: str,
    windows: Mapping[int, int] = WINDOWS,
    delay_days: int = LABEL_DELAY_DAYS,
) -> DataFrame:
    """Compute the `labelled_N` and `frauds_N` counts known for each entity on each active `day`.

    `first_label_at` is the timestamp of the entity's first labelled transaction on that day.
    """
    daily = (
        with_day(transactions.dropna(subset=[entity, "tx_datetime"]))
        .groupBy(entity, "day")
        .agg(
            F.count("tx_fraud").alias("labelled"),
            F.sum("tx_fraud").alias("frauds"),
            F.expr(
                "min(tx_datetime) FILTER (WHERE tx_fraud IS NOT NULL) AS first_label_at"
            ),
        )
    )
    return _trailing_sums(daily, entity, ["labelled", "frauds"], windows, delay_days)


def with_terminal_labels(
    df: DataFrame,
    transactions: DataFrame,
    windows: Mapping[int, int] = WINDOWS,
    delay_days: int = LABEL_DELAY_DAYS,
    same_rows: bool = False,
) -> DataFrame:
    """Join `delayed_labels` to `df` on terminal and day, salting hot keys.

    Set `same_rows` if `df` is exactly `transactions` with extra columns. Daily aggregates are
    then shuffled only for hot terminals.
    """
    if same_rows:
        return _with_labels_colocated(df, transactions, windows, delay_days)
    label_stats = delayed_labels(transactions, "terminal_id", windows, delay_days)
    hot_days = find_hot_keys(with_day(transactions), _TERMINAL_DAY)
    return salted_join(
        with_day(df), label_stats, _TERMINAL_DAY, "left", hot_left=hot_days
    )


def _with_labels_colocated(
    df: DataFrame, transactions: DataFrame, windows: Mapping[int, int], delay_days: int
) -> DataFrame:
    """Add delayed label counts, using a join for hot terminals and a window for the rest.

    Hot terminals are partitioned by day. Other terminals get a null `day` in the join key, which
    colocates their rows so that a window can count their labels without another shuffle.
    """

    def with_window_labels(left: DataFrame, keys: list[str]) -> DataFrame:
        by_day = Window.partitionBy(*keys).orderBy(F.expr(_DAY))
        totals = {
            "_own_labelled": F.count("tx_fraud"),
            "_own_frauds": F.sum("tx_fraud"),
        }
        window_cols = _trailing_aggregates(totals, by_day, windows, delay_days)
        labelled_at = F.when(F.isnotnull("tx_fraud"), named("tx_datetime"))
        window_cols["_own_first_label_at"] = F.min(labelled_at).over(
            by_day.rangeBetween(0, 0)
        )
        # Repartition first to keep the window's derived inputs out of the shuffle.
        return left.repartition(*keys).withColumns(window_cols)

    hot_terminals, hot_days = find_hot_keys_per_grouping(
        with_day(transactions),
        [["terminal_id"], _TERMINAL_DAY],
        fill=_HOT_KEY_FILL_RATIO,
    )
    is_hot = _is_hot_key(hot_terminals)
    label_stats = delayed_labels(
        transactions.where(is_hot), "terminal_id", windows, delay_days
    )
    keyed = df.withColumn("day", F.when(is_hot, F.expr(_DAY)))
    joined = salted_join(
        keyed, label_stats, _TERMINAL_DAY, "left", hot_days, on_left=with_window_labels
    )
    is_valid = F.expr("terminal_id IS NOT NULL AND tx_datetime IS NOT NULL")
    label_cols = label_stats.drop(*_TERMINAL_DAY).columns
    labels = {
        name: F.when(is_valid, F.coalesce(name, f"_own_{name}")) for name in label_cols
    }
    return (
        with_day(joined)
        .withColumns(labels)
        .drop(*(f"_own_{name}" for name in label_cols))
    )


def with_terminal_features(
    df: DataFrame,
    transactions: DataFrame,
    windows: Mapping[int, int] = WINDOWS,
    delay_days: int = LABEL_DELAY_DAYS,
    same_rows: bool = False,
) -> DataFrame:
    """Add the terminal's delayed volume and fraud rate; null if the terminal is missing.

    The volume is null on the first day in `transactions`. The rate is 0 until the terminal has a
    labelled transaction on the current day. See `with_terminal_labels` for `same_rows`.
    """
    has_history = named("day") > with_day(transactions).agg(F.min("day")).scalar()
    features = {}
    for suffix in windows:
        features[f"nb_tx_window_{suffix}"] = F.when(
            has_history, named(f"labelled_{suffix}")
        )
        features[f"term_risk_{suffix}"] = F.expr(
            f"""CASE WHEN frauds_{suffix} > 0 AND first_label_at <= tx_datetime
                     THEN frauds_{suffix} / labelled_{suffix}
                     WHEN terminal_id IS NOT NULL THEN 0D END"""
        )
    joined = with_terminal_labels(df, transactions, windows, delay_days, same_rows)
    return joined.select(*df.columns, *aliased(features))


def terminal_features(
    customer_transactions: DataFrame,
    windows: Mapping[int, int] = WINDOWS,
    delay_days: int = LABEL_DELAY_DAYS,
) -> DataFrame:
    """Compute terminal volume and fraud rate as of each transaction, using only delayed labels."""
    df = customer_transactions.select("terminal_id", "tx_datetime").dropna()
    enriched = with_terminal_features(df, customer_transactions, windows, delay_days)
    return enriched.withColumnRenamed("tx_datetime", "event_timestamp")


def deduplicate_transactions(customer_transactions: DataFrame) -> DataFrame:
    """Return distinct transactions with a non-null timestamp.

    The result is materialized because every feature group reads it.
    """
    valid = customer_transactions.where("tx_datetime IS NOT NULL").select(
        "transaction_id",
        "customer_id",
        "terminal_id",
        "tx_datetime",
        "tx_amount",
        "tx_fraud",
    )
    return materialize(valid.distinct())


def fraud_feature_table(customer_transactions: DataFrame) -> DataFrame:
    """Build one row per transaction with its label and time, cardholder and terminal features."""
    transactions = deduplicate_transactions(customer_transactions)
    return with_terminal_features(
        with_spending(transactions), transactions, same_rows=True
    ).select(
        "transaction_id",
        F.expr("tx_datetime AS event_timestamp"),
        "tx_amount",
        *aliased(time_flags()),
        *(
            f"{name}_{n}"
            for n in WINDOWS
            for name in ("cust_cnt_tx", "cust_avg_amount")
        ),
        *(f"{name}_{n}" for n in WINDOWS for name in ("nb_tx_window", "term_risk")),
        "tx_fraud",
    )


def _is_hot_key(hot_keys: HotKeys | None) -> Column:
    return hot_keys.is_hot if hot_keys else F.lit(False)


def _trailing_sums(
    daily: DataFrame,
    entity: str,
    sum_cols: list[str],
    windows: Mapping[int, int],
    skip_days: int,
) -> DataFrame:
    """Replace `sum_cols` with their sums over each window ending `skip_days + 1` days earlier."""
    by_day = Window.partitionBy(entity).orderBy("day")
    sums = _trailing_aggregates(
        {name: F.sum(name) for name in sum_cols}, by_day, windows, skip_days
    )
    return daily.withColumns(sums).drop(*sum_cols)


def _trailing_aggregates(
    aggregates: Mapping[str, Column],
    by_day: WindowSpec,
    windows: Mapping[int, int],
    skip_days: int,
) -> dict[str, Column]:
    """Apply each aggregate over each window ending `skip_days + 1` days earlier; 0 if empty."""
    return {
        f"{name}_{suffix}": or_zero(
            aggregate.over(by_day.rangeBetween(-skip_days - days, -skip_days - 1))
        )
        for suffix, days in windows.items()
        for name, aggregate in aggregates.items()
    }
