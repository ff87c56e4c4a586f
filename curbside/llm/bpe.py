"""Byte-level BPE: encoding documents with a transducer, and decoding ids as a stream."""

import base64
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.arrays import expand_ranges, lengths_to_offsets
from curbside.llm.tasks import Columns, text_bytes, with_computed_columns
from curbside.llm.texts import Texts
from curbside.llm.token_ids import (
    IDS_SCHEMA,
    CachedWordEncoder,
    broadcast_vocabulary,
    flat_ids,
    ids_columns,
    tokenizer_file,
)
from curbside.llm.transducer import MergeTransducer, Utf8StreamDecoder

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern published with the rank files. Merges never cross its boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MEMO_BITS = 21
_DECODED_SCHEMA = "decoded string"
_DECODE_CHUNK_IDS = 1 << 14


def encode_documents(
    docs: DataFrame, ranks_path: str | None = None, round_trip: bool = False
) -> DataFrame:
    """Add `ids` (see `token_ids`) and `n_tokens`, using a file of base64 tokens and their ranks.

    Special tokens are not recognized and are encoded as ordinary text. `round_trip` also adds
    `decoded` in the same pass, as `decode_documents` would.

    Each row is encoded independently, regardless of id or length, with no shuffle. Null text is
    treated as empty and produces no ids. Invalid UTF-8 bytes are read as U+FFFD.
    Empty input returns no rows. Other columns pass through unless an output column replaces them.
    """
    ranks = broadcast_vocabulary(
        docs.sparkSession, ranks_path or tokenizer_file(DEFAULT_RANKS)
    )

    def encode(texts: pa.Array) -> Columns:
        codec = _get_codec(ranks.value)
        ids, offsets = codec.encode(Texts.of(texts))
        decoded = {"decoded": codec.decode(ids, offsets)} if round_trip else {}
        return {**ids_columns(ids, offsets), **decoded}

    schema = f"{IDS_SCHEMA}, {_DECODED_SCHEMA}" if round_trip else IDS_SCHEMA
    return with_computed_columns(docs, text_bytes(), encode, schema)


def decode_documents(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add `decoded`, the text decoded from each row's `ids`.

    Null ids decode to an empty string. Unknown ids and invalid UTF-8 sequences become U+FFFD.
    """
    ranks = broadcast_vocabulary(
        encoded.sparkSession, ranks_path or tokenizer_file(DEFAULT_RANKS)
    )

    def decode(ids: pa.Array) -> Columns:
        return {"decoded": _get_codec(ranks.value).decode(*flat_ids(ids.to_pylist()))}

    return with_computed_columns(encoded, F.col("ids"), decode, _DECODED_SCHEMA)


class Codec:
    """Encoder and decoder for one rank file, cached per worker to reuse its transducer states."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        unknown_token = "\N{REPLACEMENT CHARACTER}".encode()
        tokens = [
            tokens_by_rank.get(rank, unknown_token)
            for rank in range(max(tokens_by_rank) + 2)
        ]
        self._token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._token_lengths = np.array([len(token) for token in tokens])
        self._token_starts = lengths_to_offsets(self._token_lengths)[:-1]

    @cached_property
    def _memo(self) -> CachedWordEncoder:
        encode = MergeTransducer(self._ranks).encode
        split = regex.compile(SPLIT_PATTERN).findall

        def encode_word(word: bytes) -> bytes:
            pieces = split(word.decode(errors="replace"))
            return b"".join([encode(piece.encode()) for piece in pieces])

        return CachedWordEncoder(lambda words: list(map(encode_word, words)), MEMO_BITS)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        return self._memo.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each document's ids to text, in chunks of bounded size."""
        texts = []
        for start, end in pairwise(offsets.tolist()):
            chunk_bounds = pairwise([*range(start, end, _DECODE_CHUNK_IDS), end])
            texts.append(
                "".join(self.decode_stream(ids[low:high] for low, high in chunk_bounds))
            )
        return texts

    def decode_stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the characters completed by each chunk of ids, then flush any partial sequence."""
        decoder = Utf8StreamDecoder()
        for ids in chunks:
            starts = self._token_starts.take(ids, mode="clip")
            positions = expand_ranges(
                starts, self._token_lengths.take(ids, mode="clip")
            )
            yield decoder.feed(self._token_bytes[positions].tobytes())
        yield decoder.close()


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)
