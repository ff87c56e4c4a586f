"""Helpers for running NumPy operations on bounded-size batches inside Spark tasks."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbside.llm.arrays import is_run_start, lengths_to_offsets, run_offsets
from curbside.workers import ship_library

# Intermediate arrays are many times larger than the text and are fastest when they fit in CPU cache.
SLICE_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

Columns = Mapping[str, object]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to executors and limit the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    ship_library(spark)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition `df` if it has fewer partitions than the cluster's default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def text_bytes(col_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).cast("binary")


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def as_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    """Build a table from named lists, NumPy arrays or Arrow arrays. Missing columns are null."""
    nulls = pa.nulls(len(next(iter(columns.values()))))
    return pa.Table.from_pydict(
        {name: columns.get(name, nulls) for name in schema.names}, schema
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"working_{uuid.uuid4().hex}"


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Apply `compute` to a binary column and add its output columns, one result per input row.

    Only `input_col` is sent to Python. `compute` receives slices of about `SLICE_BYTES`; a slice
    can be larger if it ends with an oversized row.
    """
    prepare_workers(df.sparkSession)
    output_schema = arrow_schema(schema)
    temp_col = temp_column_name()

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.binary_length(batch).fill_null(0).to_numpy()
            for start, end in pairwise(
                run_offsets((np.cumsum(sizes) - sizes) // SLICE_BYTES)
            ):
                yield from as_table(
                    compute(batch[start:end]), output_schema
                ).to_struct_array().chunks

    # Mark the UDF nondeterministic so a downstream filter does not make Spark evaluate it twice.
    compute_udf = F.arrow_udf(evaluate, StructType.fromDDL(schema)).asNondeterministic()
    fields = {field: F.col(temp_col)[field] for field in output_schema.names}
    return (
        df.withColumn(temp_col, compute_udf(input_col))
        .withColumns(fields)
        .drop(temp_col)
    )


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `compute` to each partition's Arrow batches, producing any number of rows."""
    prepare_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            yield from as_table(columns, output_schema).to_batches()

    return df.mapInArrow(evaluate, schema)


def gathered(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Buffer consecutive batches into tables, flushing each once it reaches `target_bytes`."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(batch.nbytes for batch in buffer) >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table], Iterator[Columns]],
    schema: str,
    row_bytes: Column,
    shard_bytes: int,
) -> DataFrame:
    """Shuffle rows by integer keys and apply `compute` to shards of complete groups in key order.

    A shard holds about `shard_bytes`, or more if it ends with an oversized group. Unlike
    `applyInArrow`, this avoids the overhead of a call and an Arrow stream per small group. Shard
    boundaries depend only on group sizes, so they are deterministic across task retries.
    """

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in _iter_shards(batches, keys, shard_bytes):
            yield from compute(shard)

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return map_batches(sorted_df.withColumn("row_bytes", row_bytes), evaluate, schema)


def _iter_shards(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], shard_bytes: int
) -> Iterator[pa.Table]:
    pending, base_offset = [], 0
    for batch in batches:
        table = pa.concat_tables([*pending, pa.table(batch)])
        byte_offsets = base_offset + lengths_to_offsets(table["row_bytes"].to_numpy())
        group_starts = run_offsets(*(table[key].to_numpy() for key in keys))[:-1]
        shard_starts = group_starts[
            is_run_start(byte_offsets[group_starts] // shard_bytes)
        ]
        yield from (table[start:end] for start, end in pairwise(shard_starts))
        pending = [table[shard_starts[-1] :]]
        base_offset = byte_offsets[shard_starts[-1]]
    yield from pending
