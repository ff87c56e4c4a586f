"""Test I/O for frequency-ranked, variable-byte token files and token counting in flat files."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from curbside.llm import vbyte
from curbside.llm.token_counts import count_tokens, token_totals
from curbside.llm.token_files import (
    DEFAULT_TOKENIZER,
    read_token_files,
    tokenize_documents,
    write_token_files,
)
from curbside.llm.token_ids import ID_TYPE, tokenizer_file
from tests.comparison import assert_same_rows
from tests.llm.brute_force import encode_with_reference_tokenizer
from tests.llm.corpora import generate_corpus_with_duplicates, make_edge_case_rows

EOS_TOKEN_ID = 9


def unpack_token_ids(rows) -> list[tuple]:
    return [(row.doc_id, np.frombuffer(row.ids, ID_TYPE).tolist()) for row in rows]


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [
        (DEFAULT_TOKENIZER, False),
        (DEFAULT_TOKENIZER, True),
        ("byte_bpe_50k.json", True),
    ],
)
def test_token_ids_match_reference_tokenizer(documents, name, word_by_word):
    rows = [
        *generate_corpus_with_duplicates(),
        *make_edge_case_rows(),
        (7, 'ΟΔΟΣ İ é ́e "quoted" 1½ ǅ'),
    ]
    tokenized_df = tokenize_documents(
        documents(rows), tokenizer_file(name), word_by_word
    )
    assert_same_rows(
        unpack_token_ids(tokenized_df.collect()),
        encode_with_reference_tokenizer(rows, name),
    )


def test_token_files_store_all_documents_in_id_order(spark, documents, tmp_path):
    rows = generate_corpus_with_duplicates() + make_edge_case_rows()
    output_dir = tmp_path / "with space"
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    tokenized_df = tokenize_documents(
        session.createDataFrame(documents(rows).toArrow())
    )
    assert (
        write_token_files(
            tokenized_df, str(output_dir), end_id=1, part_bytes=2000
        ).count()
        > 10
    )

    stored = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = [
        (doc_id, [*ids, 1]) for doc_id, ids in encode_with_reference_tokenizer(rows)
    ]
    assert_same_rows(unpack_token_ids(stored), expected)
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in stored]
    assert sort_keys == sorted(sort_keys)
    end_offsets = np.cumsum([row.n_tokens for row in stored]).tolist()
    assert [row.start for row in stored] == [0, *end_offsets[:-1]]

    counts = Counter(id_ for _, ids in expected for id_ in ids)
    ranked_ids = np.fromfile(output_dir / "ranks.bin", ID_TYPE).tolist()
    assert ranked_ids == sorted(counts, key=lambda id_: (-counts[id_], id_))
    assert (
        sum(part.stat().st_size for part in output_dir.glob("*.tok"))
        < 1.5 * counts.total()
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, b""), (2, b"\7\0\0\0"), (3, None)]]
)
def test_round_trip_with_few_or_no_tokens(spark, documents, tmp_path, rows):
    write_token_files(documents(rows, "doc_id long, ids binary"), str(tmp_path))
    stored_df = read_token_files(spark, str(tmp_path)).select("doc_id", "ids")
    assert_same_rows(stored_df, [(doc_id, ids or b"") for doc_id, ids in rows])


def test_write_rejects_non_empty_directory(documents, tmp_path):
    (tmp_path / "earlier").touch()
    with pytest.raises(FileExistsError):
        write_token_files(documents([], "doc_id long, ids binary"), str(tmp_path))


def test_vbyte_separates_control_and_data_bytes():
    control, data = vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807]))
    assert control.tolist() == [0b11_10_01_00] and data.tolist() == list(range(1, 11))


@given(
    st.lists(
        st.tuples(*[st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65536])] * 4)
    )
)
def test_vbyte_round_trips_uint32_values(groups):
    values = np.array(groups, ID_TYPE).ravel()
    control, data = vbyte.encode(values)
    assert vbyte.decode(control, data.tobytes()).tolist() == values.tolist()


def find_document_spans(ids: list[int]) -> list[tuple]:
    """Scan token IDs sequentially and return (start, length, is_complete) for each document."""
    spans, start = [], 0
    for position, id_ in enumerate(ids):
        if id_ == EOS_TOKEN_ID:
            spans.append((start, position - start, True))
            start = position + 1
    return spans + [(start, len(ids) - start, False)] * (start < len(ids))


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u4", 10**6)]
)
def test_token_counts_are_independent_of_block_size(
    spark, tmp_path, dtype, block_tokens
):
    ids_by_file = {
        "mixed.bin": np.random.default_rng(0).integers(0, 30, 500).tolist(),
        "one-long.bin": [EOS_TOKEN_ID << 8] * 300 + [EOS_TOKEN_ID],
        "only-ends.bin": [EOS_TOKEN_ID] * 14,
        "never-ended.bin": [1] * 20,
        "empty.bin": [],
    }
    (input_dir := tmp_path / "100% flat").mkdir()
    for name, ids in ids_by_file.items():
        np.array(ids, dtype).tofile(input_dir / name)
    counts = count_tokens(spark, str(input_dir), EOS_TOKEN_ID, dtype, block_tokens)
    expected = [
        (name, ordinal, *span)
        for name, ids in ids_by_file.items()
        for ordinal, span in enumerate(find_document_spans(ids))
    ]
    assert_same_rows(
        [(row[0].split("/")[-1], *row[1:]) for row in counts.collect()], expected
    )
    totals = token_totals(counts).where("file LIKE '%never-ended.bin'").drop("file")
    assert_same_rows(totals, [(1, 20, 20, False)])


def test_count_tokens_accepts_empty_directory_and_rejects_truncated_file(
    spark, tmp_path
):
    assert count_tokens(spark, str(tmp_path), EOS_TOKEN_ID).isEmpty()
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(PythonException, match="stops within an id"):
        count_tokens(spark, str(tmp_path), EOS_TOKEN_ID)
