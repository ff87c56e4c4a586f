"""NumPy utilities for ragged arrays, stored as flat values plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The odd multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def mix_hash(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 mixer. Each salt gives a different bijection."""
    mixed = values + (np.atleast_1d(salt).astype(np.uint64) + 1) * _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


_LEVEL_FACTORS = mix_hash(np.arange(64, dtype=np.uint64)) | 3


def _doubling_steps(current_width: int, target_width: int) -> Iterator[int]:
    while current_width < target_width:
        step = min(current_width, target_width - current_width)
        current_width += step
        yield step


def window_hashes(hashes: np.ndarray, width: int, input_width: int = 1) -> np.ndarray:
    """Hash each sliding window of `width` items, given hashes spanning `input_width` items each."""
    for factor, step in zip(
        _LEVEL_FACTORS, _doubling_steps(input_width, width), strict=False
    ):
        shifted = hashes[step:]
        hashes = hashes[:-step] * factor
        hashes += shifted
    return hashes


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    for step in _doubling_steps(1, width):
        values = np.minimum(values[:-step], values[step:])
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(
        values[: offsets[-1]], offsets[nonempty_rows], dtype=np.int64
    )
    return sums


def expand_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into a single concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first position and each position where any column changes."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs in which all columns are constant."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open spans and merge those that overlap or are adjacent."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > max_ends[:-1]
    return starts[is_gap[:-1]], max_ends[is_gap[1:]]


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any half-open span."""
    is_nonempty = ends > starts
    boundaries = np.column_stack(
        merge_spans(starts[is_nonempty], ends[is_nonempty])
    ).ravel()
    lengths = np.diff(boundaries, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def list_column(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values. Pass a dict of arrays for structs."""
    if isinstance(values, dict):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def offsets_by_row(row_indices: np.ndarray, n_rows: int) -> np.ndarray:
    """Compute row offsets for flat values sorted by row index."""
    return lengths_to_offsets(np.bincount(row_indices, minlength=n_rows))


def flatten_lists(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def binary_column(offsets: np.ndarray, data) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from offsets into a data buffer."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
