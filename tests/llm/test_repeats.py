"""Removing repeated bytes by suffix sorting, and repeated passages by an FM-index."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbside.llm import blocks, repeats
from curbside.llm.arrays import coverage_mask, lengths_to_offsets
from curbside.llm.fm_index import TERMINATOR, FMIndex
from curbside.llm.substring_dedup import remove_repeated_passages
from curbside.llm.suffix_dedup import remove_repeated_bytes, sort_suffixes
from curbside.llm.texts import Texts
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import generate_corpus_with_duplicates, make_edge_case_rows

METHODS = {
    "bytes": (remove_repeated_bytes, brute_force.without_repeated_bytes),
    "words": (remove_repeated_passages, brute_force.without_repeated_passages),
}


def assert_matches_brute_force(documents, rows, unit, window):
    deduplicate, reference_deduplicate = METHODS[unit]
    results = deduplicate(documents(rows), window).collect()
    assert all(
        row.n_removed == sum(end - start for start, end in row.removed)
        for row in results
    )
    actual = [(row.doc_id, list(map(tuple, row.removed)), row.kept) for row in results]
    assert_same_rows(actual, reference_deduplicate(rows, window))


@pytest.mark.parametrize(
    ("unit", "window"),
    [("bytes", 50), ("bytes", 7), ("bytes", 1), ("words", 35), ("words", 2)],
)
def test_deduplication_matches_brute_force(documents, small_blocks, unit, window):
    assert_matches_brute_force(
        documents,
        generate_corpus_with_duplicates() + make_edge_case_rows(),
        unit,
        window,
    )


@pytest.mark.parametrize(("unit", "window"), [("bytes", 50), ("words", 35)])
@pytest.mark.parametrize(("copies", "delegates"), [(1, 2), (10, 4096)])
def test_deduplication_is_independent_of_shuffle_group_settings(
    documents, small_blocks, monkeypatch, unit, window, copies, delegates
):
    monkeypatch.setattr(repeats, "GROUP_COPIES", copies)
    monkeypatch.setattr(repeats, "GROUP_DELEGATES", delegates)
    assert_matches_brute_force(
        documents,
        generate_corpus_with_duplicates(1) + make_edge_case_rows(),
        unit,
        window,
    )


def test_heavily_duplicated_passage_does_not_skew_shuffle_groups(
    documents, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 25_000)
    monkeypatch.setattr(repeats, "GROUP_COPIES", 30)
    monkeypatch.setattr(repeats, "GROUP_DELEGATES", 30)
    monkeypatch.setattr(
        repeats, "map_groups", map_groups_spy := Mock(wraps=repeats.map_groups)
    )
    passage = "the same notice stands at the foot of every single page of this site"
    deduped_df = remove_repeated_bytes(
        documents([(n, f"{n} {passage} {n}") for n in range(6000)])
    )
    assert deduped_df.where("n_removed = 0").count() == 1
    for (input_df, *_), _ in map_groups_spy.call_args_list:
        assert (
            input_df.groupBy("group").count().agg(F.max("count")).first()[0] < 6000 / 30
        )


@pytest.mark.parametrize("unit", METHODS)
@pytest.mark.parametrize(
    "rows", [[(1, None)], [(1, ""), (2, "")], [(1, "short"), (2, "short")]]
)
def test_handles_documents_shorter_than_window(documents, unit, rows):
    assert_matches_brute_force(documents, rows, unit, 35)


def test_whole_character_removal_preserves_valid_utf8(documents):
    docs = documents([(1, "abcé"), (2, "abcè!")])
    assert remove_repeated_bytes(docs, 4).where("doc_id = 2").first().kept == b"\xa8!"
    assert remove_repeated_bytes(docs, 4, True).where("doc_id = 2").first().kept == b"!"


@settings(deadline=None)
@given(st.text("ab\x00é", min_size=12, max_size=200), st.integers(1, 12))
def test_radix_sort_orders_and_groups_suffixes(text, depth):
    windows = brute_force.windows(text.encode(), depth)
    texts = Texts.of(pa.array([text.encode()]))
    order, group_offsets = sort_suffixes(texts, np.arange(len(windows)), depth)
    assert [windows[start] for start in order] == sorted(windows)
    assert [windows[start] for start in order[group_offsets[:-1]]] == sorted(
        set(windows)
    )


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=40), min_size=1, max_size=6), st.integers(1, 6))
def test_backward_search_covers_exactly_the_repeated_windows(strings, length):
    stream = np.array(
        [id_ for text in strings for id_ in (*map(ord, text), TERMINATOR)]
    )
    offsets = lengths_to_offsets([len(text) + 1 for text in strings])
    _, starts, ends = FMIndex(stream).long_matches(
        stream, offsets[:-1], offsets[1:] - 1, length, 2
    )
    rows = list(zip(offsets[:-1], map(" ".join, strings), strict=True))
    expected = [
        (doc_offset + start, doc_offset + end)
        for doc_offset, spans, _ in brute_force.without_repeated_passages(rows, length)
        for start, end in spans
    ]
    assert (
        brute_force.mask_to_spans(coverage_mask(starts, ends, len(stream)).tolist())
        == expected
    )


def test_fm_index_is_smaller_than_raw_word_ids():
    ids = np.append(
        np.random.default_rng(0).integers(1, 4000, 50_000), TERMINATOR
    ).astype("i4")
    assert FMIndex(ids).transform.nbytes < 0.6 * ids.nbytes
