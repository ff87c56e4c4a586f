"""Skew-resistant joins for data with hot keys, including null."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from curbside.functions.columns import all_of, as_value, named, quoted
from curbside.operators.skew import HotKeys, find_hot_keys, get_shuffle_partitions
from curbside.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20
_SALT = "_salt"


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_left: HotKeys | None = None,
    hot_right: HotKeys | None = None,
    on_left: Callable[[DataFrame, list[str]], DataFrame] = lambda rows, _: rows,
) -> DataFrame:
    """Equi-join two DataFrames, salting hot keys and replicating their matches for every salt.

    Spark's built-in skew handling uses compressed size, so it misses hot keys whose rows are
    similar and compress well. Other keys are joined as usual.

    `on_left` is a final transformation of the left side before the join. It receives the shuffle
    keys, including the salt, so a window partitioned by them can share the join's shuffle.
    """
    if how not in (
        ("inner",) if hot_right else ("inner", "left", "left_semi", "left_anti")
    ):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of a copied side"
        )
    if hot_left is None and hot_right is None:
        return on_left(left, list(keys)).join(right, list(keys), how)
    is_hot_left = hot_left.is_hot if hot_left else F.lit(False)
    is_hot_right = hot_right.is_hot & ~is_hot_left if hot_right else F.lit(False)
    left = _add_salt(left, is_hot_left, is_hot_right)
    right = _add_salt(right, is_hot_right, is_hot_left)
    return on_left(left, [*keys, _SALT]).join(right, [*keys, _SALT], how).drop(_SALT)


def _add_salt(df: DataFrame, dealt_out: Column, copied: Column) -> DataFrame:
    """Salt rows matching `dealt_out` and replicate rows matching `copied` for every salt.

    The salt is derived from the partition ID, so unlike a random salt it is stable on task retries.
    """
    num_salts = get_shuffle_partitions(df)
    partition_salt = F.expr(f"array(spark_partition_id() % {num_salts})")
    all_salts = F.expr(f"sequence(0, {num_salts - 1})")
    row_salts = (
        F.when(dealt_out, partition_salt)
        .when(copied, all_salts)
        .otherwise(F.expr("array(0)"))
    )
    return df.withColumn(_SALT, F.explode(row_salts))


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a summary with one row per key. Null keys match, as they do in a group-by.

    Spark only splits skewed partitions at runtime if both sides come directly from a shuffle.
    Plain equality would prevent this by reusing the partitioning from the summary's aggregation;
    null-safe equality does not.
    """
    key_aliases = {key: f"_summary_key_{i}" for i, key in enumerate(keys)}
    join_condition = all_of(
        F.equal_null(named(key), alias) for key, alias in key_aliases.items()
    )
    joined = rows.join(summary.withColumnsRenamed(key_aliases), join_condition, how)
    return joined.drop(*key_aliases.values())


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized lookup via `join_summary`: broadcast it if small, else salt any hot keys."""
    if _fits_broadcast_limit(lookup):
        return join_summary(rows, F.broadcast(lookup), keys, how)
    if (hot_keys := find_hot_keys(rows, keys)) is None:
        return join_summary(rows, lookup, keys, how)
    salted_rows = _add_salt(rows, dealt_out=hot_keys.is_hot, copied=F.lit(False))
    replicated_lookup = _add_salt(
        lookup, dealt_out=F.lit(False), copied=hot_keys.is_hot
    )
    return join_summary(salted_rows, replicated_lookup, [*keys, _SALT], how).drop(_SALT)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast a materialized DataFrame without arrays or maps if it fits the broadcast limit.

    Spark does not know the size of a checkpoint, and would shuffle the other side to find out.
    """
    return F.broadcast(keys) if _fits_broadcast_limit(keys) else keys


def _fits_broadcast_limit(df: DataFrame) -> bool:
    return (
        df.selectExpr(f"sum({_row_size_expr(df.schema)})").first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def _row_size_expr(schema: StructType, prefix: str = "") -> str:
    size_exprs = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        field_path = prefix + quoted(field.name)
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({field_path}), 0)")
        elif isinstance(field.dataType, StructType):
            size_exprs.append(_row_size_expr(field.dataType, f"{field_path}."))
    return " + ".join(size_exprs)


def materialize_lookup(summary: DataFrame) -> DataFrame:
    """Materialize a summary and broadcast it if small, to avoid shuffling the other join side."""
    return broadcast_if_small(materialize(summary))


@dataclass(frozen=True, eq=False)
class BatchKeys:
    """The keys of a batch, used to filter a much larger table to the matching rows."""

    keys: DataFrame
    in_range: Column

    @classmethod
    def of(cls, batch: DataFrame, key: Sequence[str]) -> "BatchKeys":
        """Extract a materialized batch's keys, broadcast if small, and the first key column's range."""
        keys = batch.select(*key)
        first_key = named(key[0])
        size_bytes = F.expr(f"sum({_row_size_expr(keys.schema)})")
        size_bytes, min_key, max_key = keys.agg(
            size_bytes, F.min(first_key), F.max(first_key)
        ).first()
        keys = F.broadcast(keys) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else keys
        return cls(keys, first_key.between(as_value(min_key), as_value(max_key)))

    def restrict(self, table: DataFrame) -> DataFrame:
        """Semi-join the table to these keys, pushing the key range filter down to the scan."""
        matched = table.where(self.in_range).join(
            self.keys, self.keys.columns, "left_semi"
        )
        return matched.select(*map(named, table.columns))
