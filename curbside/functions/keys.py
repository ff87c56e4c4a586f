"""Surrogate keys and deterministic pseudorandom numbers derived from column values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.columns import ColumnLike, as_column
from curbside.functions.text import join_values


def generate_surrogate_key(
    fields: Sequence[ColumnLike], null_as: str = "_null_"
) -> Column:
    """Return the MD5 hash of the fields, cast to strings and concatenated with '-'.

    `null_as` is the placeholder for null fields. The default distinguishes null from ''. To
    reproduce existing keys, pass the placeholder they were generated with.
    """
    return F.md5(join_values(fields, separator="-", null_as=null_as))


def uniform_draw(keys: Sequence[ColumnLike], seed: int) -> Column:
    """Return a uniform pseudorandom number in [0, 1) determined only by the keys and seed.

    Unlike `rand`, the result is stable across repartitioning and task retries.
    """
    key_hash = F.xxhash64(F.lit(seed), *map(as_column, keys))
    return F.shiftrightunsigned(key_hash, 11) / float(1 << 53)
