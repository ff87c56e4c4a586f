"""Daily totals, distributions and samples of card transactions."""

from pyspark.sql import DataFrame, SparkSession

from curbside.operators.frames import union_by_name
from curbside.operators.quantiles import approx_quantiles
from curbside.operators.series import entity_day_grid
from curbside.operators.summaries import sample_by_key
from curbside.sources.catalog import read_source


def terminal_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per terminal over the data's date range, zero-filling inactive days."""
    aggregations = {
        "tx_count": "count(*)",
        "labelled_count": "count(tx_fraud)",
        "fraud_count": "sum(tx_fraud)",
        "total_amount": "sum(tx_amount)",
    }
    transactions = read_source(spark, data_dir, "customer_transactions")
    grid = entity_day_grid(transactions, "terminal_id", "tx_datetime", aggregations)
    return grid.withColumnRenamed("day", "tx_date")


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 transaction amounts, per terminal and overall."""
    transactions = read_source(spark, data_dir, "customer_transactions").where(
        "terminal_id IS NOT NULL AND tx_amount IS NOT NULL"
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    grouping_sets = (["terminal_id"], [])
    return union_by_name(
        approx_quantiles(transactions, "tx_amount", quantiles, keys)
        for keys in grouping_sets
    )


def audit_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 42
) -> DataFrame:
    """Return a deterministic uniform sample of distinct transactions for manual audit."""
    transactions = read_source(spark, data_dir, "customer_transactions").select(
        "transaction_id", "terminal_id", "tx_datetime", "tx_amount"
    )
    return sample_by_key(transactions, ["transaction_id"], fraction, seed).distinct()
