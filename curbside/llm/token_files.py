"""Compressed token files: ids are mapped to frequency ranks and encoded in one to four bytes.

Directory layout:

    ranks.bin           token ids in descending frequency order, as unsigned 32-bit integers
    part-*.tok          documents, in ascending id order within and across files
    manifest.parquet    each part's name, totals and global token offset

A part contains `MAGIC`, the document count (64 bits), one `INDEX_DTYPE` record per document, all
control bytes, then all data bytes (see `vbyte`). Each document is padded to whole groups so it
can be decoded independently. All integers are little-endian. The manifest is written last.
"""

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbside.llm import vbyte
from curbside.llm.arrays import (
    binary_column,
    coverage_mask,
    lengths_to_offsets,
    row_sums,
    run_offsets,
)
from curbside.llm.storage import create_file, open_file
from curbside.llm.tasks import (
    Columns,
    gathered,
    map_batches,
    text_bytes,
    with_computed_columns,
)
from curbside.llm.texts import Texts
from curbside.llm.token_ids import (
    ID_TYPE,
    IDS_SCHEMA,
    CachedWordEncoder,
    broadcast_vocabulary,
    flat_ids,
    ids_columns,
    tokenizer_file,
)
from curbside.operators.skew import get_shuffle_partitions
from curbside.scratch import materialize_as_parquet
from curbside.sources import files

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAGIC = b"RANKVB01"
INDEX_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("data_bytes", "<u4")]
)
# Exclusive upper bound on token ids. Caps the collected and broadcast rank table at 16 MB.
MAX_IDS = 1 << 22
MEMO_BITS = 22
_DECODE_TOKENS = 1 << 18
_PARTS_SCHEMA = "part string, n_documents long, n_tokens long"


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str | None = None, word_by_word: bool = False
) -> DataFrame:
    """Add `ids` (see `token_ids`) and `n_tokens` using a Hugging Face `tokenizers` file.

    No special tokens are added. `word_by_word` is several times faster and produces the same ids
    if the tokenizer always starts a new token where whitespace begins. Each row is encoded
    independently, without truncation; null text is treated as empty.
    Empty input returns no rows. Other columns are preserved unless an output column has the same
    name.
    """
    path = tokenizer_path or tokenizer_file(DEFAULT_TOKENIZER)
    definition = broadcast_vocabulary(docs.sparkSession, path)

    def tokenize(texts: pa.Array) -> Columns:
        return ids_columns(
            *_get_encoder(definition.value, word_by_word)(Texts.of(texts))
        )

    return with_computed_columns(docs, text_bytes(), tokenize, IDS_SCHEMA)


def write_token_files(
    tokenized_df: DataFrame,
    folder: str,
    end_id: int | None = None,
    part_bytes: int = 64 << 20,
) -> DataFrame:
    """Write `doc_id` and `ids` to a new folder, appending `end_id` to each document if given.

    Returns the manifest. Ranks are based on token counts across all rows, with ties broken by id.
    Documents are compressed before sorting, so the single shuffle is no larger than the output.

    Every row is written in full, and other columns are ignored. Null `ids` are treated as empty.
    Rows with a null `doc_id` sort last, and rows sharing a `doc_id` are ordered by a hash of their
    token ids. Empty input produces no part files.
    """
    spark = tokenized_df.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    eos_bytes = b"" if end_id is None else end_id.to_bytes(ID_TYPE.itemsize, "little")
    ids_with_eos = F.concat(F.coalesce("ids", F.lit(b"")), F.lit(eos_bytes)).alias(
        "ids"
    )
    tokens_df = materialize_as_parquet(
        tokenized_df.select(F.col("doc_id").cast("long"), ids_with_eos)
    )
    ranked_ids = _ids_by_frequency(tokens_df)
    files.write_bytes_atomically(spark, f"{folder}/ranks.bin", ranked_ids.tobytes())

    sort_key = F.col("doc_id").asc_nulls_last()
    compressed_df = (
        _compress_ids(tokens_df, ranked_ids)
        .withColumn("tie_break", F.xxhash64("control", "data", "n_tokens"))
        .repartitionByRange(sort_key, "tie_break")
        .sortWithinPartitions(sort_key, "tie_break")
    )
    uri = files.full_uri(spark, folder)
    parts_df = map_batches(
        compressed_df,
        lambda batches: _write_parts(batches, uri, part_bytes),
        _PARTS_SCHEMA,
    )
    start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    parts_df.withColumn("start", start).write.parquet(f"{folder}/manifest.parquet")
    return _read_manifest(spark, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `ids` and `n_tokens`."""
    uri = files.full_uri(spark, folder)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        with open_file(f"{uri}/ranks.bin") as file:
            ranked_ids = np.frombuffer(file.read(), ID_TYPE)
        for batch in batches:
            for part in batch.to_pylist():
                with open_file(f"{uri}/{part['part']}") as file:
                    yield from _read_part(file, part["start"], ranked_ids)

    manifest_df = _read_manifest(spark, folder)
    parts_df = manifest_df.repartition(get_shuffle_partitions(manifest_df))
    return map_batches(parts_df, read_parts, f"doc_id long, start long, {IDS_SCHEMA}")


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_PARTS_SCHEMA}, start long").parquet(
        f"{folder}/manifest.parquet"
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes, word_by_word: bool) -> Callable[[Texts], tuple]:
    # A Spark task gets one core, but `tokenizers` would otherwise start a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(raw_texts: list[bytes]) -> list[bytes]:
        texts = [raw_text.decode(errors="replace") for raw_text in raw_texts]
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    if word_by_word:
        return CachedWordEncoder(encode, MEMO_BITS).encode
    return lambda texts: flat_ids(encode(texts.slices(texts.starts, texts.ends)))


def _ids_by_frequency(tokens_df: DataFrame) -> np.ndarray:
    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(MAX_IDS, np.int64)
        for batch in batches:
            ids, _ = flat_ids(batch["ids"].to_pylist())
            if ids.max(initial=0) >= MAX_IDS:
                raise ValueError(f"token ids must be below {MAX_IDS}")
            counts = np.bincount(ids)
            totals[: len(counts)] += counts
        seen_ids = np.flatnonzero(totals)
        yield {"id": seen_ids, "n": totals[seen_ids]}

    counts_df = map_batches(tokens_df.select("ids"), count_ids, "id int, n long")
    totals = counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ranked = totals.sort_by([("n", "descending"), ("id", "ascending")])
    return ranked["id"].to_numpy().astype(ID_TYPE)


def _padded_layout(n_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return document offsets in vbyte groups and a mask of the non-padding positions."""
    group_offsets = lengths_to_offsets(-(-n_tokens // vbyte.GROUP))
    offsets = group_offsets * vbyte.GROUP
    return group_offsets, coverage_mask(
        offsets[:-1], offsets[:-1] + n_tokens, offsets[-1]
    )


def _compress_ids(tokens_df: DataFrame, ranked_ids: np.ndarray) -> DataFrame:
    rank_table = np.zeros(ranked_ids.max(initial=0) + 1, ID_TYPE)
    rank_table[ranked_ids] = np.arange(len(ranked_ids))
    broadcast_ranks = tokens_df.sparkSession.sparkContext.broadcast(rank_table)

    def compress(packed: pa.Array) -> Columns:
        ids, offsets = flat_ids(packed.to_pylist())
        group_offsets, is_token = _padded_layout(np.diff(offsets))
        ranks = np.zeros(len(is_token), ID_TYPE)
        ranks[is_token] = broadcast_ranks.value.take(ids)
        control, data = vbyte.encode(ranks)
        data_offsets = lengths_to_offsets(
            row_sums(vbyte.GROUP_BYTES.take(control), group_offsets)
        )
        return {
            "n_tokens": np.diff(offsets),
            "control": binary_column(group_offsets, control),
            "data": binary_column(data_offsets, data),
        }

    schema = "n_tokens long, control binary, data binary"
    return with_computed_columns(tokens_df, F.col("ids"), compress, schema).drop("ids")


def _write_parts(
    batches: Iterator[pa.RecordBatch], uri: str, part_bytes: int
) -> Iterator[Columns]:
    """Write a partition's part files and yield a manifest row for each.

    File names and contents depend only on the partition, so task retries are idempotent.
    """
    partition_id = TaskContext.get().partitionId()
    for part_index, table in enumerate(gathered(batches, part_bytes)):
        name = f"part-{partition_id:08d}-{part_index:06d}.tok"
        control, data = table["control"].to_pylist(), table["data"].to_pylist()
        doc_ids = table["doc_id"]
        n_tokens = table["n_tokens"].to_numpy()
        fields = [
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
            n_tokens,
            [len(blob) for blob in data],
        ]
        with create_file(f"{uri}/{name}") as file:
            file.write(MAGIC + len(table).to_bytes(8, "little"))
            file.write(np.rec.fromarrays(fields, INDEX_DTYPE).tobytes())
            file.write(b"".join(control + data))
        yield {
            "part": [name],
            "n_documents": [len(table)],
            "n_tokens": [n_tokens.sum()],
        }


def _read_part(
    file: pa.NativeFile, start: int, ranked_ids: np.ndarray
) -> Iterator[Columns]:
    if file.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token file")
    n_documents = int.from_bytes(file.read(8), "little")
    index = np.frombuffer(file.read(n_documents * INDEX_DTYPE.itemsize), INDEX_DTYPE)
    n_tokens = index["n_tokens"].astype(np.int64)
    starts = start + lengths_to_offsets(n_tokens)[:-1]
    control = np.frombuffer(
        file.read(int((-(-n_tokens // vbyte.GROUP)).sum())), np.uint8
    )
    for low, high in pairwise(run_offsets(starts // _DECODE_TOKENS)):
        group_offsets, is_token = _padded_layout(n_tokens[low:high])
        data = file.read(int(index["data_bytes"][low:high].sum()))
        ranks = vbyte.decode(control[: group_offsets[-1]], data)
        control = control[group_offsets[-1] :]
        yield {
            "doc_id": pa.array(
                index["doc_id"][low:high].copy(), mask=~index["has_id"][low:high]
            ),
            "start": starts[low:high],
            **ids_columns(
                ranked_ids.take(ranks[is_token]), lengths_to_offsets(n_tokens[low:high])
            ),
        }
