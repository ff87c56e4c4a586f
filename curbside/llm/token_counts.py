"""Per-document token counts for flat, unindexed token files."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm.arrays import list_column
from curbside.llm.storage import open_file
from curbside.llm.tasks import Columns, map_batches
from curbside.operators.skew import get_shuffle_partitions
from curbside.scratch import materialize_as_parquet


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 21,
) -> DataFrame:
    """Count tokens per document in files of raw `dtype` ids, where `end_id` is the EOS token.

    `path` is a file, directory or glob. Returns one row per document with `file`, `ordinal` and
    `start` (both zero-based within the file), `n_tokens` (excluding EOS) and `is_ended`.

    Tasks scan a file's blocks for EOS tokens in parallel. A prefix scan over one summary row per
    block then gives each block the number of preceding documents and the previous EOS position.
    A document can therefore span any number of blocks, and no tokens are shuffled.

    Two consecutive EOS tokens delimit an empty document. Tokens after a file's last EOS form an
    unterminated document. Empty files yield no rows; a file truncated mid-id raises an error.
    """
    itemsize = np.dtype(dtype).itemsize
    if not np.iinfo(dtype).min <= end_id <= np.iinfo(dtype).max:
        raise ValueError(f"{end_id} is not a value of type {dtype}")

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            if block["length"] % itemsize:
                raise ValueError(f"{block['file']} stops within an id")
            start = block["first"]
            size = block["length"] // itemsize
            with open_file(block["file"]) as file:
                content = file.read_at(
                    min(block_tokens, size - start) * itemsize, start * itemsize
                )
            ids = np.frombuffer(content, dtype)
            ends = start + np.flatnonzero(ids == end_id)
            if start + len(ids) == size and ids[-1] != end_id:
                ends = np.append(ends, size)
            ends_column = list_column(np.array([0, len(ends)]), ends)
            yield {
                "file": [block["file"]],
                "size": [size],
                "first": [start],
                "ends": ends_column,
            }

    files_df = spark.read.format("binaryFile").load(path).where("length > 0")
    block_starts = F.expr(f"sequence(0L, (length - 1) div {itemsize}, {block_tokens}L)")
    blocks_df = files_df.select(
        F.col("_metadata.file_path").alias("file"),
        "length",
        F.explode(block_starts).alias("first"),
    ).repartition(get_shuffle_partitions(files_df), "file", "first")
    scanned_df = map_batches(
        blocks_df, scan_blocks, "file string, size long, first long, ends array<long>"
    )
    return _merge_block_boundaries(materialize_as_parquet(scanned_df))


def token_totals(counts_df: DataFrame) -> DataFrame:
    """Aggregate the output of `count_tokens` by file."""
    return counts_df.groupBy("file").agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
        F.bool_and("is_ended").alias("is_complete"),
    )


def _merge_block_boundaries(blocks_df: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summary_df = blocks_df.selectExpr(
        "file", "first", "size(ends) AS n", "array_max(ends) AS last_end"
    )
    prefix_df = summary_df.select(
        "file",
        "first",
        F.coalesce(F.sum("n").over(preceding_window), F.lit(0)).alias("ended_before"),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    starts = F.expr(
        "transform(ends, (_, i) -> coalesce(get(ends, i - 1), end_before) + 1)"
    )
    documents_df = (
        blocks_df.join(prefix_df, ["file", "first"])
        .withColumn("starts", starts)
        .select(
            "file", "size", "ended_before", F.posexplode(F.arrays_zip("starts", "ends"))
        )
    )
    return documents_df.selectExpr(
        "file",
        "ended_before + pos AS ordinal",
        "col.starts AS start",
        "col.ends - col.starts AS n_tokens",
        "col.ends < size AS is_ended",
    )
