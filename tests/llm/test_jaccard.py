"""Tests for the size-aware Jaccard similarity join and connected components."""

import random
from collections.abc import Callable
from itertools import pairwise
from unittest.mock import Mock

import pytest

from curbside.llm import components, groups, jaccard
from curbside.llm.components import connected_components
from curbside.llm.jaccard import JaccardJoin, choose_size_boundary
from curbside.operators import joins
from curbside.operators.frames import create_literal_df
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    generate_corpus_with_duplicates,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


def numbered(first: int, last: int) -> str:
    return " ".join(f"w{number}" for number in range(first, last + 1))


@pytest.fixture
def tile_sizes(monkeypatch) -> Callable[[], list[int]]:
    """Return a function that reports the number of sets in each tile compared so far."""
    monkeypatch.setattr(
        jaccard, "map_groups", map_groups_spy := Mock(wraps=jaccard.map_groups)
    )
    return lambda: [
        tile["count"]
        for call in map_groups_spy.call_args_list
        for tile in call.args[0].groupBy("leader", "tile").count().collect()
    ]


@pytest.mark.parametrize("boundary", [1, 110, 10**6])
def test_groups_match_brute_force_at_any_boundary(documents, small_blocks, boundary):
    rows = generate_corpus_with_duplicates() + make_edge_case_rows()
    groups_df = JaccardJoin(documents(rows), 4, 0.85, boundary).groups()
    assert_same_rows(groups_df, brute_force.cluster_by_jaccard(rows, 4, 0.85))


def test_groups_match_brute_force_with_dense_candidates_and_skew(
    documents, small_blocks, monkeypatch
):
    monkeypatch.setattr(jaccard, "SLICE_SHINGLES", 1000)
    monkeypatch.setattr(groups, "TASK_ROWS", 3)
    rows = generate_corpus_with_duplicates(2, 250)
    groups_df = JaccardJoin(documents(rows)).groups()
    assert_same_rows(groups_df, brute_force.cluster_by_jaccard(rows, 5, 0.8))


def test_near_duplicate_cluster_avoids_all_pairs_comparison(
    documents, monkeypatch, tile_sizes
):
    monkeypatch.setattr(jaccard, "SLICE_SHINGLES", 10_000)
    rng = random.Random(3)
    original = generate_text(rng, 200)
    docs = documents([(n, replace_random_words(rng, original, 1)) for n in range(1000)])
    assert (
        JaccardJoin(docs, boundary=1).groups().where("component_id = 0").count() == 1000
    )
    sizes = tile_sizes()
    assert max(sizes) < 100 and sum(size**2 for size in sizes) < 1000**2 / 4


def test_templated_texts_below_threshold_are_never_compared(documents, tile_sizes):
    texts = (
        f"{numbered(1, 85)} {numbered(100 * n, 100 * n + 14)}" for n in range(1, 300)
    )
    groups_df = JaccardJoin(documents(list(enumerate(texts))), shingle_words=1).groups()
    assert groups_df.where("component_size > 1").isEmpty() and tile_sizes() == []


def test_pairs_returns_all_edges_between_distinct_sets(documents, monkeypatch):
    monkeypatch.setattr(jaccard, "SLICE_SHINGLES", 3000)
    rows = generate_corpus_with_duplicates(4)
    edges_df, members_df = JaccardJoin(documents(rows), 3, 0.7).pairs()
    set_id_by_doc = dict(members_df.collect())
    shingle_sets = [brute_force.shingles(text, 3) for _, text in rows]
    expected = {
        tuple(sorted((set_id_by_doc[rows[i][0]], set_id_by_doc[rows[j][0]])))
        for i, j in brute_force.find_similar_pairs(shingle_sets, 0.7)
        if shingle_sets[i] != shingle_sets[j]
    }
    assert len(expected) > 100
    assert_same_rows(edges_df, expected)


def test_threshold_is_inclusive_and_clustering_is_transitive(documents):
    texts = [
        numbered(*span) for span in [(1, 20), (1, 17), (4, 20), (101, 120), (101, 116)]
    ]
    groups_df = JaccardJoin(documents(list(enumerate(texts))), 1, 0.85).groups()
    assert [row.component_id for row in groups_df.orderBy("doc_id").collect()] == [
        0,
        0,
        0,
        3,
        4,
    ]


def test_deduplication_keeps_exactly_one_row_per_group(documents, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(groups, "TASK_ROWS", 1)
    text_a = numbered(1, 50)
    text_b = numbered(51, 99)
    text_c = numbered(100, 150)
    rows = [
        (2, text_a, "copy with a larger id"),
        (None, text_a, "copy without an id"),
        (1, text_a + " more", "stays"),
        (3, text_b, "stays"),
        (3, text_b, "the same id and text again"),
        (2, text_c, "stays"),
        (4, None, "stays"),
        (4, None, "stays"),
    ]
    deduped_df = JaccardJoin(
        documents(rows, "doc_id long, text string, row string")
    ).deduplicated()
    assert_same_rows(deduped_df, [row for row in rows if row[2] == "stays"])


def test_size_boundary_is_chosen_by_estimated_cost():
    stats_by_size = {4: (10, 20), 64: (500, 200), 1024: (90_000, 3000)}
    assert choose_size_boundary(stats_by_size) == 4
    assert choose_size_boundary(stats_by_size | {64: (500, 10**6)}) == 1024
    assert choose_size_boundary({4: (10, 10**6)}) == 8


def test_low_threshold_is_rejected(documents):
    with pytest.raises(ValueError, match="above 0.5"):
        JaccardJoin(documents([]), threshold=0.5)


@pytest.mark.parametrize("shard_links", [1000, 30])
def test_connected_components_of_path_and_star_graphs(spark, monkeypatch, shard_links):
    monkeypatch.setattr(components, "SHARD_BYTES", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", shard_links)
    nodes = random.Random(5).sample(range(200), 200)
    edges = [*pairwise(nodes[:100]), *((nodes[-1], node) for node in nodes[120:])]
    node_components = brute_force.find_connected_components(200, edges)
    expected = [
        (node, min(component))
        for node, component in enumerate(node_components)
        if node != min(component)
    ]
    result_df = connected_components(
        create_literal_df(session, edges, "node long, other long")
    )
    assert_same_rows(result_df, expected)
