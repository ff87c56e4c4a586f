"""Convert documents to sets of word shingles, ordered by document frequency."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.arrays import (
    is_run_start,
    expand_ranges,
    list_column,
    mix_hash,
    offsets_by_row,
    lengths_to_offsets,
    row_sums,
)
from curbside.llm.blocks import Block, DocumentBlocks, decode_key_counts
from curbside.llm.tasks import Columns
from curbside.llm.texts import NON_SPACE, Texts

_BYTES_PER_WORD = 6
_ROW_SCHEMA = """row long, doc_id long, text_hash long, n_shingles long, fingerprint binary,
    shingles array<long>, n_prefix int, scan_cost double"""


def text_hash() -> Column:
    """Hash the text to distinguish rows with the same document id."""
    return F.xxhash64("text").alias("text_hash")


def shingle_sets(docs: DataFrame, shingle_words: int, threshold: Fraction) -> DataFrame:
    """Compute each row's shingle set size and, if it can match another row, its shingles.

    Shingles are sorted rarest first. Those unique to one row count towards the size but are
    omitted. Most rows then have too few left to reach the threshold and get a null `fingerprint`
    (the hash used to detect identical sets). Any match must share one of the first `n_prefix`
    shingles, and `scan_cost` is the total length of their posting lists.
    """
    blocks = DocumentBlocks(docs.select("doc_id", "text", text_hash()))

    def extract_keys(block: Block) -> tuple[np.ndarray, np.ndarray]:
        _, shingles = _distinct_shingles(block, shingle_words)
        return shingles, np.zeros(len(shingles), np.int32)

    def build_sets(block: Block, key_counts: pa.Table) -> Columns:
        rows, shingles = _distinct_shingles(block, shingle_words)
        counts, _ = decode_key_counts(shingles, key_counts)
        offsets = offsets_by_row(rows, len(block.rows))
        sizes = np.diff(offsets)
        n_shared = row_sums(counts > 1, offsets)
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        can_match = (sizes > 0) & (n_shared >= min_overlap)
        n_prefix = (n_shared - min_overlap + 1) * can_match
        shared_idx = np.flatnonzero(can_match[rows] & (counts > 1))
        shared_idx = shared_idx[
            np.lexsort((shingles[shared_idx], counts[shared_idx], rows[shared_idx]))
        ]
        shared_offsets = lengths_to_offsets(n_shared * can_match)
        prefix_counts = counts[shared_idx[expand_ranges(shared_offsets[:-1], n_prefix)]]
        hash_sums = np.column_stack(
            [row_sums(mix_hash(shingles, seed).view("i8"), offsets) for seed in (0, 1)]
        )
        return {
            "row": (block.number << 32) + np.arange(len(sizes)),
            "doc_id": block.rows["doc_id"],
            "text_hash": block.rows["others"].combine_chunks().field("text_hash"),
            "n_shingles": sizes,
            "fingerprint": pa.array(
                [pair.tobytes() for pair in hash_sums], mask=~can_match
            ),
            "shingles": list_column(
                shared_offsets, shingles[shared_idx].view(np.int64)
            ),
            "n_prefix": n_prefix,
            "scan_cost": row_sums(prefix_counts, lengths_to_offsets(n_prefix)).astype(
                float
            ),
        }

    return blocks.map_with(
        blocks.census(extract_keys, _BYTES_PER_WORD), build_sets, _ROW_SCHEMA
    )


def _distinct_shingles(
    block: Block, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each text's distinct shingles, sorted by row."""
    words = Texts.of(block.rows["text"], lower=True).words(NON_SPACE)
    window_starts, shingles = words.windows(shingle_words)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    lengths = words.counts[short_rows]
    positional_hashes = mix_hash(
        words.hashes[expand_ranges(words.offsets[short_rows], lengths)],
        expand_ranges(0, lengths),
    )
    short_shingles = row_sums(
        positional_hashes.view(np.int64), lengths_to_offsets(lengths)
    ).view(np.uint64)
    rows = np.append(words.rows[window_starts], short_rows)
    shingles = np.append(shingles, short_shingles)
    hash_order = np.argsort(shingles)
    downcast_rows = rows[hash_order].astype(np.min_scalar_type(len(block.rows)))
    order = hash_order[np.argsort(downcast_rows, kind="stable")]
    distinct = order[is_run_start(rows[order], shingles[order])]
    return rows[distinct], shingles[distinct]
