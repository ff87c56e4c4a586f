"""Incrementally update each cardholder's spending features for real-time fraud scoring."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.columns import aliased
from curbside.models.features import WINDOWS, spending_columns, with_day
from curbside.operators.joins import BatchKeys
from curbside.scratch import materialize
from curbside.sources.keyed import KeyedTable
from curbside.sources.tables import Warehouse
from curbside.streaming.batches import has_batch, start_foreach_batch, stream_table

FEATURES_TABLE = "live_customer_features"
SEEN_TABLE = "live_customer_features_seen"
_DAILY_TOTAL_COLUMNS = ["day", "payments", "positive", "amount", "latest"]


def start_customer_features(
    transactions: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains one feature row per cardholder, as of their latest transaction.

    Each row stores daily totals for the longest window, so late transactions are merged without
    rescanning history. A table of seen ids deduplicates transactions across batches.
    """
    features = KeyedTable(stream_table(warehouse, FEATURES_TABLE), ["customer_id"])
    seen_ids = KeyedTable(stream_table(warehouse, SEEN_TABLE), ["transaction_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Seen ids are committed last, so a replayed batch treats the same transactions as new.
        if has_batch(seen_ids.log, batch_id):
            return
        valid_df = batch_df.select(
            "transaction_id", "customer_id", "tx_datetime", "tx_amount"
        ).dropna(subset=["customer_id", "tx_datetime"])
        new_df = materialize(valid_df.distinct())
        if seen_ids.log.exists():
            new_df = new_df.join(
                seen_ids.lookup(BatchKeys.of(new_df, seen_ids.key)),
                seen_ids.key,
                "left_anti",
            )
        if not has_batch(features.log, batch_id):
            daily_totals = _aggregate_daily_totals(_to_partial_aggregates(new_df))
            features.accumulate(
                daily_totals, _summarize, _explode_recent_days, batch_id
            )
        seen_ids.upsert(new_df.select(*seen_ids.key), batch_id)

    return start_foreach_batch(
        transactions, warehouse, FEATURES_TABLE, process_batch, trigger_interval
    )


def read_customer_features(warehouse: Warehouse) -> DataFrame:
    """Read the current features, excluding the underlying daily totals."""
    return (
        KeyedTable(warehouse.table(FEATURES_TABLE), ["customer_id"])
        .read()
        .drop("recent_days")
    )


def _to_partial_aggregates(transactions: DataFrame) -> DataFrame:
    return with_day(transactions).selectExpr(
        "customer_id",
        "day",
        "1 AS payments",
        "if(tx_amount > 0, 1, 0) AS positive",
        "tx_amount AS amount",
        "tx_datetime AS latest",
    )


def _aggregate_daily_totals(partials: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("payments", "positive", "amount"))
    return partials.groupBy("customer_id", "day").agg(
        *sums, F.max("latest").alias("latest")
    )


def _explode_recent_days(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", F.inline("recent_days"))


def _summarize(partials: DataFrame) -> DataFrame:
    age_days = F.max("day").over(Window.partitionBy("customer_id")) - F.col("day")
    recent_totals = (
        _aggregate_daily_totals(partials)
        .withColumn("age", age_days)
        .where(f"age <= {max(WINDOWS.values())}")
    )
    features = {}
    for suffix, days in WINDOWS.items():
        count_sql = f"sum(if(age = 0, payments, positive)) FILTER (WHERE age <= {days})"
        prior_total_sql = (
            f"coalesce(sum(amount) FILTER (WHERE age BETWEEN 1 AND {days}), 0)"
        )
        total_sql = f"{prior_total_sql} + sum(amount) FILTER (WHERE age = 0)"
        features |= spending_columns(suffix, F.expr(count_sql), F.expr(total_sql))
    return recent_totals.groupBy("customer_id").agg(
        F.max("latest").alias("event_timestamp"),
        *aliased(features),
        F.collect_list(F.struct(*_DAILY_TOTAL_COLUMNS)).alias("recent_days"),
    )
