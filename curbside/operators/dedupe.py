"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to `order_by`. Null is treated as a regular key value.

    Spark plans this filter as a window group limit that also runs before the shuffle, so each
    task shuffles only one row for a hot key.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return (
        df.withColumn("_position", row_number).where("_position = 1").drop("_position")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key, ordering by `version_columns` descending with nulls last."""
    return deduplicate(
        df, keys, [F.desc_nulls_last(column) for column in version_columns]
    )
