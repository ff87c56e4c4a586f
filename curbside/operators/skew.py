"""Data skew detection: find hot keys that have too many rows for a single task.

Hot key detection only affects how work is distributed, never the results.
"""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from curbside.functions.columns import as_flag, named

MIN_SLICE_ROWS = 500
MAX_SLICES = 16_384
# A key is hot if it spans at least this many slices, enough to fill a shuffle partition.
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True, eq=False)
class HotKeys:
    """A DataFrame's hot keys and the range boundaries that split their rows into even slices.

    `is_hot` and `position` are row-level expressions. `cuts` holds up to about `MAX_SLICES`
    sorted boundary positions, as the JSON values of an array of type `cuts_type`.
    """

    is_hot: Column
    position: Column
    cuts: list[dict]
    cuts_type: ArrayType

    def with_slice_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add a slice number: the count of boundaries at or before the row, or 0 for non-hot keys.

        Uses a binary search that computes one bit of the number per projection. Unrolling the
        search keeps it in generated code, and each boundary appears in the query plan only once.
        """
        slice_number = named(name)
        position = named("_position")
        df = df.withColumns(
            {name: F.lit(0), "_position": F.when(self.is_hot, self.position)}
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints_json = json.dumps(self.cuts[(1 << bit) - 1 :: 2 << bit])
            midpoint = F.get(
                F.from_json(F.lit(midpoints_json), self.cuts_type), slice_number
            )
            df = df.withColumn(name, slice_number * 2 + as_flag(position >= midpoint))
        # The explode is an optimizer barrier. Without it, Spark would trace a join on the slice
        # number back through every projection, at a cost that doubles with each one.
        return df.drop("_position").withColumn(name, F.explode(F.array(slice_number)))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    sort_key: Column | None = None,
    fill: float = 1.0,
) -> HotKeys | None:
    """Detect hot keys from a row count and a bounded-size sample. Return None if there are none.

    Scans the key columns twice. Pass a DataFrame from upstream of any join or aggregation so the
    scans do not recompute a shuffle. `fill` is the hot key threshold, as a fraction of a shuffle
    partition.
    """
    return find_hot_keys_per_grouping(df, [keys], sort_key, fill)[0]


def find_hot_keys_per_grouping(
    df: DataFrame,
    groupings: Sequence[Sequence[str]],
    sort_key: Column | None = None,
    fill: float = 1.0,
) -> list[HotKeys | None]:
    """Detect hot keys for multiple groupings, sharing the same two scans. See `find_hot_keys`."""
    row_count = df.count()
    target_slices = min(
        get_shuffle_partitions(df) * _SLICES_PER_PARTITION, row_count // MIN_SLICE_ROWS
    )
    num_slices = min(round(target_slices / fill), MAX_SLICES, row_count)
    if num_slices < _SLICES_PER_PARTITION:
        return [None] * len(groupings)
    stride = min(_SAMPLES_PER_SLICE, row_count // num_slices)
    sort_expr = F.lit(0) if sort_key is None else sort_key
    group_hashes = [_group_hash(df, keys) for keys in groupings]
    positions = [
        F.struct(group_hash.alias("group"), sort_expr.alias("key"))
        for group_hash in group_hashes
    ]
    sorted_samples = (F.sort_array(F.collect_list(position)) for position in positions)
    boundaries_df = df.sample(stride * num_slices / row_count, seed=0).agg(
        F.array(
            *(
                F.filter(sample, lambda _, i: i % stride == stride // 2)
                for sample in sorted_samples
            )
        ).alias("cuts")
    )
    boundaries_type = boundaries_df.schema["cuts"].dataType.elementType.toNullable()

    def build_hot_keys(
        group_hash: Column, position: Column, candidates: list[dict]
    ) -> HotKeys | None:
        slice_counts = Counter(bound["group"] for bound in candidates)
        boundaries = [
            bound
            for bound in candidates
            if slice_counts[bound["group"]] >= _SLICES_PER_PARTITION
        ]
        if not boundaries:
            return None
        is_hot = group_hash.isin(*{bound["group"] for bound in boundaries})
        return HotKeys(
            is_hot,
            position.cast(boundaries_type.elementType),
            boundaries,
            boundaries_type,
        )

    candidates_per_grouping = json.loads(
        boundaries_df.select(F.to_json("cuts")).first()[0]
    )
    return list(map(build_hot_keys, group_hashes, positions, candidates_per_grouping))


def _group_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    # Cast so that a key has the same hash in another DataFrame that stores it as a different type.
    typed_keys = (
        named(field.name).try_cast(field.dataType)
        for field in df.select(*map(named, keys)).schema
    )
    return F.xxhash64(F.lit(0), *typed_keys)
