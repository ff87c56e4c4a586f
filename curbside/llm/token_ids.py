"""Shared tokenization utilities: the token id format, vocabulary files and a word cache.

A document's ids are packed into one binary value of little-endian unsigned 32-bit integers,
readable with `numpy.frombuffer(ids, ID_TYPE)`. Spark transfers a binary value as a whole, whereas
it would convert an array element by element.
"""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from curbside.llm.arrays import binary_column, expand_ranges, lengths_to_offsets
from curbside.llm.tasks import Columns
from curbside.llm.texts import NON_SPACE, Texts

ID_TYPE = np.dtype("<u4")
IDS_SCHEMA = "ids binary, n_tokens long"
MAX_VOCABULARY_BYTES = 64 << 20
_ID_BYTES_PER_SLOT = 16


def tokenizer_file(name: str) -> str:
    """Resolve a file name against the directory in the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a vocabulary, or set TOKENIZER_DIR to find {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a local vocabulary file's contents so executors do not need access to the file."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def ids_columns(ids: np.ndarray, offsets: np.ndarray) -> Columns:
    """Pack flat token ids and document offsets into the columns of `IDS_SCHEMA`."""
    packed = binary_column(offsets * ID_TYPE.itemsize, ids.astype(ID_TYPE, copy=False))
    return {"ids": packed, "n_tokens": np.diff(offsets)}


def flat_ids(packed: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into flat token ids and offsets, treating null as empty."""
    values = [value or b"" for value in packed]
    offsets = lengths_to_offsets([len(value) // ID_TYPE.itemsize for value in values])
    return np.frombuffer(b"".join(values), ID_TYPE), offsets


class CachedWordEncoder:
    """Encodes texts word by word, passing only cache misses to `encode_words`.

    A word includes its leading whitespace, so this works with any tokenizer that starts a new
    token where whitespace begins. The cache is an open-addressing table of 63-bit hashes, which
    allows vectorized batch lookups. It is cleared when full, which only affects performance.
    Each of its `2**cache_bits` slots uses up to 32 bytes.
    """

    def __init__(
        self, encode_words: Callable[[list[bytes]], list[bytes]], cache_bits: int
    ):
        self._encode_words = encode_words
        self._size = 1 << cache_bits
        self._empty()

    def _empty(self) -> None:
        self._keys = np.zeros(self._size, np.uint64)
        self._starts, self._lengths = np.zeros((2, self._size), np.int32)
        # The first id is a placeholder so a start of 0 can be the sentinel for "not yet encoded".
        self._ids, self._n_words = bytearray(ID_TYPE.itemsize), 0

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of all texts and each text's offset into them."""
        starts, ends = _split_before_whitespace(texts)
        chunk_size = self._size // 8
        chunks = [
            self._look_up(texts, starts[i : i + chunk_size], ends[i : i + chunk_size])
            for i in range(0, len(starts) + 1, chunk_size)
        ]
        ids, lengths = (np.concatenate(column) for column in zip(*chunks, strict=True))
        word_offsets = np.append(np.searchsorted(starts, texts.starts), len(starts))
        return ids, lengths_to_offsets(lengths)[word_offsets]

    def _look_up(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple:
        if (
            self._n_words > 0.6 * self._size
            or len(self._ids) > _ID_BYTES_PER_SLOT * self._size
        ):
            self._empty()
        slots = self._claim_slots(texts.hashes(starts, ends) | 1)
        misses = np.flatnonzero(self._starts[slots] == 0)
        new_slots, first_indices = np.unique(slots[misses], return_index=True)
        new_words = texts.slices(
            starts[misses[first_indices]], ends[misses[first_indices]]
        )
        ids, offsets = flat_ids(self._encode_words(new_words))
        self._starts[new_slots] = len(self._ids) // ID_TYPE.itemsize + offsets[:-1]
        self._lengths[new_slots] = np.diff(offsets)
        self._ids += ids.tobytes()
        self._n_words += len(new_slots)
        lengths = self._lengths[slots]
        return (
            np.frombuffer(self._ids, ID_TYPE)[
                expand_ranges(self._starts[slots], lengths)
            ],
            lengths,
        )

    def _claim_slots(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys >> 1).view(np.int64) & self._size - 1
        to_probe = np.flatnonzero(self._keys[slots] != keys)
        while len(to_probe):
            to_insert = to_probe[self._keys[slots[to_probe]] == 0]
            self._keys[slots[to_insert]] = keys[to_insert]
            to_probe = to_probe[self._keys[slots[to_probe]] != keys[to_probe]]
            slots[to_probe] = slots[to_probe] + 1 & self._size - 1
        return slots


def _split_before_whitespace(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Split texts where ASCII whitespace follows a character known not to be whitespace.

    In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    """
    data = np.frombuffer(texts.data, np.uint8)
    splits = texts.words(NON_SPACE).ends
    is_end = np.zeros(len(data), bool)
    is_end[splits] = (data[splits - 2] != 0xC2) & (
        (data[splits - 3] < 0xE1) | (data[splits - 3] > 0xE3)
    )
    is_end[texts.ends] = True
    ends = np.flatnonzero(is_end)
    starts = np.append(0, ends[:-1])
    starts[np.searchsorted(ends, texts.starts)] = texts.starts
    return starts, ends
