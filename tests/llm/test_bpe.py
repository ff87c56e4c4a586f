"""Tests for the BPE transducer (compared with tiktoken) and streaming UTF-8 decoding."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from curbside.llm import bpe, transducer
from curbside.llm.bpe import DEFAULT_RANKS, Codec, decode_documents, encode_documents
from curbside.llm.texts import Texts
from curbside.llm.token_ids import ID_TYPE, tokenizer_file
from curbside.llm.transducer import MergeTransducer, Utf8StreamDecoder
from tests.comparison import assert_same_rows
from tests.llm.brute_force import load_tiktoken_encoding, read_bpe_ranks
from tests.llm.corpora import generate_corpus_with_duplicates, make_edge_case_rows

EDGE_CASE_CHARACTERS = st.sampled_from(
    "aAs'tl 1\n\t\r.!é\x1c\x85\xa0\u2003\u2028\u3000字👍"
)
EDGE_CASE_TEXT = st.text(EDGE_CASE_CHARACTERS | st.characters(codec="utf-8"))


def encode_with_codec(codec: Codec, texts: list[str]) -> list[list[int]]:
    ids, offsets = codec.encode(Texts.of(pa.array(texts, pa.binary())))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module", params=[DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
def encoders(request) -> tuple[Codec, tiktoken.Encoding]:
    return Codec(
        Path(tokenizer_file(request.param)).read_bytes()
    ), load_tiktoken_encoding(request.param)


def test_document_encoding_matches_tiktoken_and_round_trips(documents):
    rows = generate_corpus_with_duplicates() + make_edge_case_rows()
    encode = load_tiktoken_encoding().encode_ordinary
    decoded = decode_documents(encode_documents(documents(rows))).collect()
    actual = [
        (
            row.doc_id,
            np.frombuffer(row.ids, ID_TYPE).tolist(),
            row.n_tokens,
            row.decoded,
        )
        for row in decoded
    ]
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert_same_rows(
        actual, [(id_, encode(text), len(encode(text)), text) for id_, text in texts]
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=5))
def test_encoding_matches_tiktoken_for_arbitrary_text(encoders, texts):
    codec, reference = encoders
    assert encode_with_codec(codec, texts) == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_cache_overflow_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 50)
    monkeypatch.setattr(bpe, "MEMO_BITS", 7)
    texts = [text for _, text in generate_corpus_with_duplicates(size=30)]
    codec = Codec(Path(tokenizer_file(DEFAULT_RANKS)).read_bytes())
    assert encode_with_codec(
        codec, texts
    ) == load_tiktoken_encoding().encode_ordinary_batch(texts)


def test_tokens_are_emitted_with_bounded_lookahead():
    ranks = read_bpe_ranks()
    lengths = {rank: len(token) for token, rank in ranks.items()}
    merge_transducer = MergeTransducer(ranks)
    state = 0
    n_emitted = 0
    for n_read, byte in enumerate(b"internationalisation" * 200, start=1):
        state, ids = merge_transducer.step(state, byte)
        n_emitted += sum(lengths[id_] for id_ in np.frombuffer(ids, ID_TYPE))
        assert n_read - n_emitted <= 20


@given(
    st.lists(st.binary(max_size=4) | st.text(max_size=3).map(str.encode)),
    st.integers(1, 5),
)
def test_stream_decoding_is_independent_of_chunk_size(fragments, chunk_size):
    data = b"".join(fragments)
    decoder = Utf8StreamDecoder()
    text = "".join(
        decoder.feed(data[i : i + chunk_size]) for i in range(0, len(data), chunk_size)
    )
    assert text + decoder.close() == data.decode(errors="replace")


def test_stream_buffers_partial_character_until_last_token(encoders):
    codec, reference = encoders
    ids = np.array(reference.encode_ordinary("🦩"))
    assert len(ids) > 1
    assert list(codec.decode_stream(ids.reshape(-1, 1))) == [""] * (len(ids) - 1) + [
        "🦩",
        "",
    ]


def test_decoding_handles_unknown_and_null_ids(documents):
    ids = np.array(
        [*load_tiktoken_encoding().encode_ordinary("ok"), 10**6], ID_TYPE
    ).tobytes()
    decoded_df = decode_documents(
        documents([(1, ids), (2, None)], "doc_id long, ids binary")
    )
    assert_same_rows(
        decoded_df.drop("ids"), [(1, "ok\N{REPLACEMENT CHARACTER}"), (2, "")]
    )
