"""Exact substring deduplication across documents using a depth-limited suffix sort."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from curbside.functions.columns import named
from curbside.llm.arrays import (
    binary_column,
    coverage_mask,
    expand_ranges,
    mix_hash,
    lengths_to_offsets,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
    window_hashes,
)
from curbside.llm.repeats import RepeatRemoval, TextUnits
from curbside.llm.tasks import Columns
from curbside.llm.texts import LOW_BYTE_MASKS, Texts


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, whole_characters: bool = False
) -> DataFrame:
    """Remove substrings of at least `min_bytes` that also occur in a document with a smaller id.

    Adds `n_bytes`, `removed` (the maximal half-open byte spans), `n_removed` and `kept` (the
    remaining bytes). Matches are found in the original input and never span documents, so the
    first document containing a passage keeps it. A removed span may split a multi-byte character;
    `whole_characters` drops such partial characters from `kept`, making it valid UTF-8.

    Returns one row per input row, regardless of length. Null text is treated as empty, and text
    shorter than `min_bytes` is unchanged. Rows with the same id are not deduplicated against each
    other, and null ids sort last. Empty input returns no rows. Other columns are preserved unless
    an output column has the same name.
    """
    return _SuffixSortRemoval(min_bytes, whole_characters).apply(docs)


def cut_repeated_text(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Deduplicate `text` with `remove_repeated_bytes`, preserving the input rows and columns.

    Updates the `n_chars` column if present. Rows without duplicate substrings are unchanged.
    """
    passthrough = F.struct(*map(named, docs.drop("text").columns)).alias("row")
    deduped_df = remove_repeated_bytes(
        docs.select("doc_id", "text", passthrough), min_bytes, True
    )
    deduped_text = F.col("kept").cast("string")
    replacements = {"text": deduped_text, "n_chars": F.length(deduped_text)}

    def build_column(field: StructField) -> Column:
        original = F.col("text") if field.name == "text" else F.col("row")[field.name]
        if field.name not in replacements:
            return original
        updated = replacements[field.name].cast(field.dataType)
        return F.when(F.col("n_removed") > 0, updated).otherwise(original)

    return deduped_df.select(
        *(build_column(field).alias(field.name) for field in docs.schema)
    )


def sort_suffixes(
    texts: Texts, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return suffixes sorted by their first `depth` bytes and the offsets of equal-prefix groups.

    Uses a most-significant-digit radix sort. Each pass reads the next few bytes of every suffix
    and splits the groups whose members differ in those bytes. A digit is as wide as will fit in
    one machine word alongside a group id and a position.
    """
    suffixes = suffixes.copy()
    uint64_view = texts.eight_bytes(">")
    is_group_start = np.arange(len(suffixes)) == 0
    group_ids = np.zeros(len(suffixes), np.int64)
    position_bits = max(len(suffixes) - 1, 1).bit_length()
    digit_bytes = (64 - 2 * position_bits) // 8
    for byte_offset in range(0, depth, digit_bytes):
        digit_bits = 8 * min(digit_bytes, depth - byte_offset)
        digits = uint64_view[byte_offset:][suffixes] >> (64 - digit_bits)
        mismatches = np.flatnonzero((digits[1:] != digits[:-1]) & ~is_group_start[1:])
        if not len(mismatches):
            continue
        needs_split = np.zeros(group_ids[-1] + 1, bool)
        needs_split[group_ids[mismatches]] = True
        positions = np.flatnonzero(needs_split[group_ids])
        keys = group_ids[positions].view(np.uint64) << digit_bits | digits[positions]
        keys = np.sort(keys << position_bits | positions.view(np.uint64))
        suffixes[positions] = suffixes[(keys & (1 << position_bits) - 1).view(np.int64)]
        keys >>= position_bits
        is_group_start[positions[1:]] = keys[1:] != keys[:-1]
        group_ids = np.cumsum(is_group_start) - 1
    return suffixes, np.append(np.flatnonzero(is_group_start), len(suffixes))


class _SuffixSortRemoval(RepeatRemoval):
    result_schema = "n_bytes long, kept binary"
    segment_units = 2048
    shard_bytes = 64 << 10

    def __init__(self, window: int, whole_characters: bool):
        super().__init__(window)
        self.whole_characters = whole_characters

    def units(self, texts: Texts) -> TextUnits:
        def hash_windows(width: int) -> np.ndarray:
            chunk_bytes = min(width, 8)
            return window_hashes(
                mix_hash(texts.eight_bytes() & LOW_BYTE_MASKS[chunk_bytes]),
                width,
                chunk_bytes,
            )

        return TextUnits(texts.starts, texts.ends, texts.slices, hash_windows)

    def search(self, segments: Texts, doc_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        lengths = segments.ends - segments.starts
        suffixes = expand_ranges(segments.starts, lengths - self.window + 1)
        suffixes, group_offsets = sort_suffixes(segments, suffixes, self.window)
        byte_to_segment = offsets_to_row_indices(lengths_to_offsets(lengths + 1))
        ids = doc_ids[byte_to_segment[suffixes]]
        min_ids = np.repeat(
            np.minimum.reduceat(ids, group_offsets[:-1]), np.diff(group_offsets)
        )
        is_duplicate = np.zeros(len(byte_to_segment), bool)
        is_duplicate[suffixes] = ids > min_ids
        bounds = run_offsets(is_duplicate)
        runs = np.flatnonzero(is_duplicate[bounds[:-1]])
        rows = byte_to_segment[bounds[runs]]
        row_starts = segments.starts[rows]
        return (
            rows,
            bounds[runs] - row_starts,
            bounds[runs + 1] - row_starts + self.window - 1,
        )

    def rewrite(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> Columns:
        size = len(texts.data)
        keep_mask = coverage_mask(texts.starts, texts.ends, size) & ~coverage_mask(
            starts, ends, size
        )
        offsets = lengths_to_offsets(row_sums(keep_mask, np.append(texts.starts, size)))
        deduped = binary_column(offsets, np.frombuffer(texts.data, np.uint8)[keep_mask])
        if self.whole_characters:
            deduped = [
                text.decode(errors="ignore").encode() for text in deduped.to_pylist()
            ]
        return {"n_bytes": texts.ends - texts.starts, "kept": deduped}
