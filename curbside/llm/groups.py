"""Skew-aware join of rows to their group aggregates; one group may hold a third of all rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Approximate maximum number of rows from one group per task.
TASK_ROWS = 1 << 20


def salted_join_groups(
    rows: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a materialized DataFrame with one row per `key` and the group size in `n_rows`.

    Groups larger than `TASK_ROWS` are salted, and their group row is replicated for each salt
    value. Only these hot keys are broadcast, at most one per million rows.
    """
    n_salts = F.ceil(F.col("n_rows") / TASK_ROWS)
    hot_keys = groups.where(F.col("n_rows") > TASK_ROWS).select(
        key, n_salts.alias("n_shares")
    )
    salt = F.expr("coalesce(spark_partition_id() % n_shares, 0)")
    salted_rows = rows.join(F.broadcast(hot_keys), key, "left").withColumn(
        "share", salt
    )
    replicated_groups = groups.withColumn(
        "share", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(replicated_groups.drop("n_rows"), [key, "share"], how).drop(
        "share", "n_shares"
    )
