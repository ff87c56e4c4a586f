"""Apply upserts, deletes and syncs to a stored table, each in one atomic write."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.columns import named
from curbside.operators.joins import broadcast_if_small, join_summary
from curbside.scratch import materialize
from curbside.sources.tables import Progress, Table


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    source_keys: DataFrame | None = None,
) -> DataFrame:
    """Return all source rows, plus the target rows with no matching source key.

    `source_keys` overrides the source's keys, to make the join cheaper or delete additional rows.
    """
    keys_df = source.select(*key) if source_keys is None else source_keys
    unmatched_df = target.join(keys_df, list(key), "left_anti").select(*target.columns)
    return unmatched_df.unionByName(source, allowMissingColumns=True)


def upsert(
    table: Table, df: DataFrame, key: Sequence[str], progress: Progress = None
) -> None:
    """Upsert `df` into the table, replacing rows with a matching key and inserting the rest.

    `df` must have one row per key, and the key must determine the partition. Only affected
    partitions are read and rewritten. For small or frequent changes, use a `KeyedTable`.
    """
    df = materialize(df)
    affected_partitions = table.partitions_of(df)
    existing_df = table.read(affected_partitions, if_missing=df.schema)
    merged_df = merge_rows(existing_df, df, key, broadcast_if_small(df.select(*key)))
    table.replace_partitions(merged_df, affected_partitions, progress)


def delete_and_insert(
    table: Table, inserts_df: DataFrame, deletes_df: DataFrame, key: str
) -> None:
    """Delete existing rows whose key is null or appears in `deletes_df`, then add `inserts_df`."""
    non_null_df = table.read().where(named(key).isNotNull())
    retained_df = join_summary(
        non_null_df, deletes_df.select(key).distinct(), [key], "left_anti"
    )
    table.replace(retained_df.unionByName(inserts_df))


def sync_by_hash(table: Table, source_df: DataFrame, hash_col: str) -> DataFrame:
    """Sync a table with `source_df`, leaving rows whose hash is still in the source unchanged.

    Returns each existing and inserted row with an `action`: 'kept', 'deleted' or 'inserted'.
    """
    target_df = table.read()
    source_df = materialize(source_df)

    def get_distinct_hashes(df: DataFrame) -> DataFrame:
        return df.select(hash_col).dropna().distinct()

    hashes_df = get_distinct_hashes(source_df).withColumn("action", F.lit("kept"))
    old_df = join_summary(target_df, hashes_df, [hash_col], "left").fillna(
        {"action": "deleted"}
    )
    new_df = join_summary(
        source_df, get_distinct_hashes(target_df), [hash_col], "left_anti"
    )
    actions_df = materialize(
        old_df.unionByName(new_df.withColumn("action", F.lit("inserted")))
    )
    table.replace(actions_df.where("action != 'deleted'").drop("action"))
    return actions_df


def delete_duplicate_rows(table: Table) -> DataFrame:
    """Deduplicate the table on all columns and return the result. Nulls compare as equal."""
    return table.replace(table.read().distinct())


def truncate_table(table: Table) -> None:
    """Delete all rows from a table, preserving its schema."""
    table.replace(table.read().limit(0))
