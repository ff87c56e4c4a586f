"""Tests for benchmark decontamination and Wu-Manber search."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbside.llm.decontamination import drop_contaminated, find_contamination
from curbside.llm.wu_manber import WuManber
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    generate_corpus_with_duplicates,
    make_edge_case_rows,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("pass_bytes", [10**6, 1000])
def test_single_and_multi_pass_results_match_brute_force(documents, pass_bytes):
    rows = generate_corpus_with_duplicates() + make_edge_case_rows()
    rng = random.Random(0)
    items = [
        (n, text[5:160].replace(" ", " - ")) for n, (_, text) in enumerate(rows[:12])
    ]
    items += [
        (3, rows[20][1][:90]),
        (None, rows[30][1][:90]),
        (100, items[1][1]),
        items[2],
    ]
    items += [
        (20, "SPAM, spam!"),
        (21, "one"),
        (22, None),
        (23, "?!"),
        (24, generate_text(rng, 30)),
    ]
    result_df = find_contamination(
        documents(rows), documents(items, ITEM_SCHEMA), pass_bytes=pass_bytes
    )
    expected = brute_force.contamination(rows, items, 10)
    assert_same_rows(result_df.drop("text"), [(*row, bool(row[2])) for row in expected])
    assert 20 < result_df.where("contaminated").count() < len(rows) - 20


def test_ngrams_do_not_cross_document_boundaries(documents):
    rows = [(1, "x a b"), (2, "c d y"), (3, "A, b; C. d"), (4, None)]
    clean_df = drop_contaminated(
        documents(rows).coalesce(1), documents([(1, "a b c d")], ITEM_SCHEMA)
    )
    assert_same_rows(clean_df, [rows[0], rows[1], rows[3]])


@pytest.mark.parametrize("items", [[], [(None, None)]])
def test_empty_or_null_benchmark_drops_no_rows(documents, items):
    assert_same_rows(
        drop_contaminated(
            documents(make_edge_case_rows()), documents(items, ITEM_SCHEMA)
        ),
        make_edge_case_rows(),
    )


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 6), st.integers(0, 600))
def test_search_finds_every_occurrence(seed, length, n_words):
    rng = np.random.default_rng(seed)
    patterns = rng.integers(0, 3, (8, length))
    words = rng.integers(-1, 3, n_words)
    expected = [
        (start, pattern_id)
        for start, window in enumerate(brute_force.windows(words, length))
        for pattern_id, pattern in enumerate(patterns)
        if window == tuple(pattern)
    ]
    assert sorted(zip(*WuManber(patterns).search(words), strict=True)) == expected


def test_shifts_skip_most_positions():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(0, 5000, (2000, 10)))
    assert len(matcher.possible_ends(rng.integers(0, 5000, 100_000))) < 1000
