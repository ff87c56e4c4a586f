"""Tests for quality metrics, the line classifier and its conditional random field (CRF)."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from curbside.llm.arrays import lengths_to_offsets
from curbside.llm.crf import ChainCRF
from curbside.llm.quality import (
    PRIOR,
    assess_quality,
    drop_low_quality,
    train_line_model,
)
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    generate_corpus_with_duplicates,
    make_edge_case_rows,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, quality int"
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
NAV_MENU_TEXT = "Home | News | Sport | Log in | Help"


def compute_path_score(model: ChainCRF, features: np.ndarray, labels) -> float:
    emission_score = (features @ model.emission)[range(len(labels)), list(labels)].sum()
    return emission_score + sum(model.transition[step] for step in pairwise(labels))


def test_metrics_match_brute_force(documents):
    rows = [
        *generate_corpus_with_duplicates(),
        *make_edge_case_rows(),
        (7, "a#\n\na#\n \n \na# \na#\r\n<b>&\na#"),
    ]
    metrics_df = assess_quality(documents(rows)).select("doc_id", *METRIC_COLUMNS)
    assert_same_rows(
        metrics_df,
        [(id_, *brute_force.compute_quality_metrics(text)) for id_, text in rows],
    )


def test_quality_thresholds_are_inclusive(documents):
    def make_text(n_distinct: int, n_repeated: int = 0) -> str:
        words = [
            f"word{'abcdefghij'[n // 10]}{'abcdefghij'[n % 10]}"
            for n in range(n_distinct)
        ]
        return " ".join(words + words[:n_repeated] + ["end."])

    texts = [
        make_text(19),
        make_text(18),
        make_text(50, n_repeated=9),
        make_text(49, n_repeated=9),
        None,
        " \n",
    ]
    results = (
        assess_quality(documents(list(enumerate(texts)))).orderBy("doc_id").collect()
    )
    assert [row.base_failed for row in results] == [
        False,
        True,
        False,
        True,
        True,
        True,
    ]
    assert [row.kept for row in results] == [True, False, True, False, False, False]


def test_labels_lines_in_context_and_filters_by_content_share(documents):
    paragraph = generate_text(random.Random(0), 60).replace("\n", " ")
    rows = [
        (1, f"{NAV_MENU_TEXT}\n\n{paragraph}\nChapter Two\nAnd so the story went on."),
        (
            2,
            f"{NAV_MENU_TEXT}\nChapter Two\nShop | Cart | Deals | Cards | Jobs\n$5 $6 $7 $8",
        ),
    ]
    article, nav_page = assess_quality(documents(rows)).orderBy("doc_id").collect()
    assert article.boilerplate_lines == [0] and 0.8 < article.content_share < 1
    assert nav_page.boilerplate_lines == [0, 1, 2, 3] and not nav_page.base_failed
    assert_same_rows(drop_low_quality(documents(rows)), rows[:1])


def test_trained_model_drops_low_quality_documents_missed_by_prior(documents):
    rng = random.Random(0)
    texts = [generate_text(rng, 150) for _ in range(200)]
    # In this synthetic corpus, the low-quality documents are those without full stops.
    rows = [
        (n, text if n % 2 else text.replace(".", "")) for n, text in enumerate(texts)
    ]
    labels = [(n, n % 2) for n in range(100)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    model = train_line_model(documents(rows), documents(labels, LABEL_SCHEMA))
    holdout_df = documents(rows[100:])
    assert drop_low_quality(holdout_df).count() == 100
    assert_same_rows(drop_low_quality(holdout_df, model), rows[101::2])


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 1), (2, 0)]])
def test_training_falls_back_to_prior_with_too_few_examples(documents, labels):
    model = train_line_model(
        documents([(1, "One line."), (2, None)]), documents(labels, LABEL_SCHEMA)
    )
    assert np.array_equal(model.emission, PRIOR.emission)


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_enumeration(seed):
    rng = np.random.default_rng(seed)
    model = ChainCRF(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    offsets = lengths_to_offsets([3, 0, 1, 6, 5])
    features = rng.normal(size=(offsets[-1], 4))
    decoded = model.viterbi(features, offsets)
    for start, end in pairwise(offsets):
        paths = list(product(range(3), repeat=end - start))
        scores = np.array(
            [compute_path_score(model, features[start:end], path) for path in paths]
        )
        assert tuple(decoded[start:end]) == paths[scores.argmax()]
    expected = np.tensordot(
        np.exp(scores) / np.exp(scores).sum(), np.eye(3)[np.array(paths)], 1
    )
    assert model.marginals(features[None, start:end])[0][0] == pytest.approx(expected)
