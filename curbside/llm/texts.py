"""Text batches stored in a single byte buffer for vectorized word splitting and hashing."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from curbside.llm.arrays import (
    binary_column,
    expand_ranges,
    mix_hash,
    lengths_to_offsets,
    offsets_to_row_indices,
    window_hashes,
)


def byte_class(*members: bytes | range, negated: bool = False) -> bytes:
    """Build a translation table mapping `members` to 1 and other bytes to 0; `negated` inverts it."""
    member_bytes = {byte for member in members for byte in member}
    return bytes((byte in member_bytes) != negated for byte in range(256))


DIGITS = range(48, 58)
UPPER_CASE = range(65, 91)
LOWER_CASE = range(97, 123)
# Two word definitions: tokens delimited by ASCII whitespace, and runs of ASCII letters,
# digits and any non-ASCII characters.
NON_SPACE = byte_class(b" \t\n\v\f\r", negated=True)
ALPHANUMERIC = byte_class(DIGITS, UPPER_CASE, LOWER_CASE, range(128, 256))

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_PADDING = b" " * 8


@dataclass(frozen=True, eq=False)
class Texts:
    """A batch of texts in one buffer, where text i is `data[starts[i]:ends[i]]`.

    Each text is followed by a newline, and the buffer ends with padding.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray, lower: bool = False) -> "Texts":
        """Build a batch from a binary column, treating null as empty. `lower` affects A-Z only."""
        values = [value or b"" for value in column.to_numpy(zero_copy_only=False)]
        offsets = lengths_to_offsets([len(value) + 1 for value in values])
        data = b"\n".join([*values, _PADDING])
        return cls(data.lower() if lower else data, offsets[:-1], offsets[1:] - 1)

    def __len__(self) -> int:
        return len(self.starts)

    def flags(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a `byte_class`."""
        return np.frombuffer(self.data.translate(class_table), bool)

    def eight_bytes(self, byte_order: str = "<") -> np.ndarray:
        """Return a zero-copy view of the eight bytes at each offset as a uint64."""
        return np.ndarray(
            len(self.data) - 7, f"{byte_order}u8", self.data, strides=(1,)
        )

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes in each range."""
        ranges = zip(starts.tolist(), ends.tolist(), strict=True)
        return [self.data[start:end] for start, end in ranges]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a platform-independent 64-bit hash of each byte range."""
        uint64_view = self.eight_bytes()
        lengths = ends - starts
        hashes = mix_hash(
            uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
        )
        long_ranges = np.flatnonzero(lengths > 8)
        counts = (lengths[long_ranges] - 1) // 8
        range_indices = np.repeat(long_ranges, counts)
        chunk_offsets = 8 * expand_ranges(1, counts)
        chunks = uint64_view[starts[range_indices] + chunk_offsets]
        chunks &= LOW_BYTE_MASKS[np.minimum(lengths[range_indices] - chunk_offsets, 8)]
        hashes[long_ranges] += np.add.reduceat(
            mix_hash(mix_hash(chunks), chunk_offsets), lengths_to_offsets(counts)[:-1]
        )
        return hashes

    def words(self, class_table: bytes) -> "Words":
        """Split the texts into words: maximal runs of bytes in a class such as `NON_SPACE`."""
        bounds = np.flatnonzero(np.diff(self.flags(class_table), prepend=False))
        starts = bounds[::2].copy()
        ends = bounds[1::2].copy()
        offsets = np.append(np.searchsorted(starts, self.starts), len(starts))
        return Words(self, starts, ends, offsets)


@dataclass(frozen=True, eq=False)
class Words:
    """The byte ranges of all words in a batch. Text i has words `offsets[i]:offsets[i + 1]`."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return offsets_to_row_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.texts.hashes(self.starts, self.ends)

    def column(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array for exact comparisons."""
        bounds = np.append(0, np.column_stack([self.starts, self.ends]))
        return binary_column(bounds, self.texts.data).take(
            np.arange(1, 2 * len(self), 2)
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each `width`-word n-gram within a single text."""
        hashes = window_hashes(self.hashes, width)
        window_starts = np.flatnonzero(
            self.rows[: len(hashes)] == self.rows[width - 1 :]
        )
        return window_starts, hashes[window_starts]
