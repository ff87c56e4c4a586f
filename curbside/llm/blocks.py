"""Partition a corpus into blocks of a few megabytes and count their keys across the corpus.

Shingles and anchors outnumber documents a hundredfold, so shuffling one row per key would move
many times the size of the text. Instead, each block sends its distinct keys to each counting
bucket as one packed row and gets responses only for keys that occur more than once. This also
pre-aggregates hot keys: a bucket gets one entry per key and block, regardless of key frequency.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.functions.columns import named
from curbside.llm.arrays import mix_hash, offsets_to_row_indices, run_offsets
from curbside.llm.tasks import Columns, arrow_schema, as_table, prepare_workers
from curbside.operators.joins import materialize_lookup
from curbside.operators.skew import get_shuffle_partitions
from curbside.scratch import materialize

BLOCK_BYTES = 3 << 20
BUCKET_KEYS = 1 << 20
# Both are scaled within these limits: down for a small corpus, to keep all cores busy, and up for
# a large one, so that a block still has about `_KEYS_PER_ROW` keys for each bucket.
_MIN_SCALE, _MAX_SCALE = 1 / 8, 16
_KEYS_PER_ROW = 16
_BLOCKS_PER_TASK = 16
_ROW_BYTES = 64

_REQUEST_DTYPE = np.dtype([("key", "<u4"), ("count", "<u4"), ("place", "<u4")])
_RESPONSE_DTYPE = np.dtype([("index", "<u4"), ("count", "<i8"), ("home", "<i8")])
_REQUEST_SCHEMA = "bucket int, sender int, first_index int, records binary"
_RESPONSE_SCHEMA = "block int, records binary"


@dataclass(frozen=True, eq=False)
class Block:
    """One block's rows, sorted by `doc_id` (nulls last) and text for a stable order across passes."""

    number: int
    rows: pa.Table

    @classmethod
    def of(cls, rows: pa.Table) -> "Block":
        """Build a block by sorting the rows received from a shuffle."""
        sorted_rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(rows["block"][0].as_py(), sorted_rows)


class DocumentBlocks:
    """Documents grouped by a hash of their id and text. Passes in one query share one shuffle.

    A block has the columns `doc_id`, `text` (as bytes) and `others`, a struct of all the input
    columns except the text.
    """

    def __init__(self, docs: DataFrame):
        prepare_workers(docs.sparkSession)
        rows = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("text").cast("string").cast("binary").alias("text"),
            F.struct(*map(named, docs.drop("text").columns)).alias("others"),
        ).withColumn("block", F.xxhash64("doc_id", "text"))
        size = F.coalesce(F.length("text"), F.lit(0)) + _ROW_BYTES
        hash_stats = rows.groupBy("block").agg(
            F.sum(size).alias("size"),
            (F.sum(size) - F.max(size) > BLOCK_BYTES).alias("overfills"),
        )
        n_bytes, has_skew = hash_stats.agg(
            F.sum("size"), F.bool_or("overfills")
        ).first()
        if has_skew:
            rows = _salt_duplicate_rows(
                rows, materialize_lookup(hash_stats.where("overfills").select("block"))
            )
        self._n_bytes = n_bytes or 1
        self._cores = docs.sparkSession.sparkContext.defaultParallelism
        self.count = self._pieces(self._n_bytes / BLOCK_BYTES)
        n_tasks = max(get_shuffle_partitions(docs), self.count // _BLOCKS_PER_TASK)
        with_block_ids = rows.withColumn(
            "block", F.pmod("block", F.lit(self.count)).cast("int")
        )
        self.frame = with_block_ids.repartition(n_tasks, "block")

    def _pieces(self, base_count: float) -> int:
        parallelism_scale = base_count / (4 * self._cores)
        packing_scale = math.sqrt(
            self._n_bytes * _KEYS_PER_ROW / (BLOCK_BYTES * BUCKET_KEYS)
        )
        scale = min(parallelism_scale, max(packing_scale, 1), _MAX_SCALE)
        return math.ceil(base_count / max(scale, _MIN_SCALE))

    def map_with(
        self,
        side_input: DataFrame,
        compute: Callable[[Block, pa.Table], Columns],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup the blocks with `side_input` on `block` and apply `compute` to each group."""
        output_schema = arrow_schema(schema)

        def process_block(rows: pa.Table, side_rows: pa.Table) -> pa.Table:
            return as_table(compute(Block.of(rows), side_rows), output_schema)

        cogrouped = self.frame.groupBy("block").cogroup(side_input.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)

    def census(
        self,
        extract_keys: Callable[[Block], tuple[np.ndarray, np.ndarray]],
        bytes_per_key: float,
    ) -> DataFrame:
        """Count keys across the corpus, as a side input for `map_with` and `decode_key_counts`.

        `extract_keys` returns a block's 64-bit keys and their positions. Buckets compare only
        32 bits of each key, so about one key in 4,000 collides with another. Counts are therefore
        never underestimated, and equal keys always get the same result.
        """
        n_buckets = self._pieces(self._n_bytes / bytes_per_key / BUCKET_KEYS)
        request_schema = arrow_schema(_REQUEST_SCHEMA)
        response_schema = arrow_schema(_RESPONSE_SCHEMA)

        def build_requests(rows: pa.Table) -> pa.Table:
            block = Block.of(rows)
            return as_table(
                _build_count_requests(block.number, *extract_keys(block), n_buckets),
                request_schema,
            )

        def build_responses(requests: pa.Table) -> pa.Table:
            return as_table(_build_count_responses(requests), response_schema)

        requests = self.frame.groupBy("block").applyInArrow(
            build_requests, _REQUEST_SCHEMA
        )
        return requests.groupBy("bucket").applyInArrow(
            build_responses, _RESPONSE_SCHEMA
        )


def decode_key_counts(
    keys: np.ndarray, responses: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus-wide count of each key in a block and, if repeated, its first location.

    The location (the `home` field) is the block number times 2**32 plus the position in the block.
    """
    distinct, index = np.unique(mix_hash(keys), return_inverse=True)
    records, _ = _unpack(responses["records"], _RESPONSE_DTYPE)
    counts = np.ones(len(distinct), np.int64)
    first_locations = np.zeros(len(distinct), np.int64)
    counts[records["index"]], first_locations[records["index"]] = (
        records["count"],
        records["home"],
    )
    return counts[index], first_locations[index]


def _salt_duplicate_rows(rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Salt heavily duplicated rows, which a content hash would send to a single block.

    The salted rows are materialized so that block assignments stay the same across task retries.
    """
    duplicates = rows.join(hot_keys, "block", "left_semi")
    salted = duplicates.withColumn("block", F.xxhash64(F.monotonically_increasing_id()))
    return rows.join(hot_keys, "block", "left_anti").unionByName(materialize(salted))


def _build_count_requests(
    sender: int, keys: np.ndarray, places: np.ndarray, n_buckets: int
) -> Columns:
    keys = mix_hash(keys)
    order = np.argsort(keys)
    key_offsets = run_offsets(keys[order])
    distinct = keys[order[key_offsets[:-1]]]
    first_positions = np.minimum.reduceat(places[order], key_offsets[:-1])
    records = np.rec.fromarrays(
        [distinct, np.diff(key_offsets), first_positions], _REQUEST_DTYPE
    )
    buckets = (distinct >> 32) * n_buckets >> 32
    offsets = run_offsets(buckets)
    return {
        "bucket": buckets[offsets[:-1]],
        "sender": np.full(len(offsets) - 1, sender),
        "first_index": offsets[:-1],
        "records": _pack(records, offsets),
    }


def _build_count_responses(requests: pa.Table) -> Columns:
    records, offsets = _unpack(requests["records"], _REQUEST_DTYPE)
    senders = requests["sender"].to_numpy().astype(np.int64)
    request_rows = offsets_to_row_indices(offsets)
    sorted_keys = np.sort(
        records["key"].astype(np.uint64) << 32 | np.arange(len(records), dtype="u8")
    )
    key_offsets = run_offsets(sorted_keys >> 32)
    order = sorted_keys.astype(np.uint32)
    totals = np.add.reduceat(records["count"][order], key_offsets[:-1], dtype=np.int64)
    first_locations = np.minimum.reduceat(
        (senders[request_rows] << 32 | records["place"])[order], key_offsets[:-1]
    )
    groups = np.empty(len(records), np.int64)
    groups[order] = offsets_to_row_indices(key_offsets)

    repeated = np.flatnonzero(totals[groups] > 1)
    request_rows = request_rows[repeated]
    groups = groups[repeated]
    index = repeated + (requests["first_index"].to_numpy() - offsets[:-1])[request_rows]
    responses = np.rec.fromarrays(
        [index, totals[groups], first_locations[groups]], _RESPONSE_DTYPE
    )
    response_offsets = run_offsets(request_rows)
    return {
        "block": senders[request_rows[response_offsets[:-1]]],
        "records": _pack(responses, response_offsets),
    }


def _pack(records: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Serialize each slice of records by byte plane, so that the zero bytes compress well."""
    planes = np.asarray(records).view(np.uint8).reshape(-1, records.itemsize).T
    return [planes[:, start:end].tobytes() for start, end in pairwise(offsets)]


def _unpack(packed: pa.ChunkedArray, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    buffers = [b"", *packed.to_pylist()]
    planes = [
        np.frombuffer(buffer, np.uint8).reshape(dtype.itemsize, -1)
        for buffer in buffers
    ]
    records = np.frombuffer(np.concatenate(planes, axis=1).T.tobytes(), dtype)
    return records, np.cumsum([plane.shape[1] for plane in planes])
