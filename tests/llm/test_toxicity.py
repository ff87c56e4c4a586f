"""Test sentence-level toxicity detection trained on document-level labels."""

import math
import random

import pytest

from curbside.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import make_edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"
# Made-up insults for these tests.
INSULTS = ("Blargh", "snorfling", "snorflers", "grumblewort")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate a corpus in which every fourth document has one sentence containing an insult."""
    rng = random.Random(0)

    def generate_document(is_toxic: bool) -> str:
        middle = (
            f"{generate_text(rng, 1)[:-1]} {rng.choice(INSULTS)}" if is_toxic else "an"
        )
        return f"{generate_text(rng, rng.randint(5, 200))} {middle}! {generate_text(rng, 30)}"

    return [(doc_id, generate_document(doc_id % 4 == 0)) for doc_id in range(500)]


@pytest.fixture(scope="module")
def model(documents, rows):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    labels += [(0, 1), (1, 1), (2, None), (None, 1), (-4, 1), (-3, 0)]
    return train_toxicity_model(
        documents(rows + make_edge_case_rows()), documents(labels, LABEL_SCHEMA)
    )


def test_classifies_held_out_documents_and_locates_toxic_sentences(
    documents, rows, model
):
    for row in score_toxicity(documents(rows[300:]), model).collect():
        assert (
            (row.score >= 0.7)
            == (row.doc_id % 4 == 0)
            == (len(row.toxic_sentences) == 1)
        )
        for span in row.toxic_sentences:
            assert row.text.encode()[span.start : span.end].decode() == span.sentence
            assert span.sentence.split()[1] in INSULTS


def test_document_score_is_noisy_or_of_sentence_scores(documents, rows, model):
    for row in score_toxicity(documents(rows[:8]), model, min_score=0).collect():
        non_toxic_probability = math.prod(
            1 - span.score for span in row.toxic_sentences
        )
        assert row.score == pytest.approx(1 - non_toxic_probability)


def test_classifies_long_documents_correctly(documents, model):
    long_text = generate_text(random.Random(1), 20_000)
    docs = documents([(1, long_text), (2, f"{long_text} You SNORFLED thing")])
    clean, toxic = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert clean.score < 0.7 <= toxic.score


def test_texts_without_words_score_zero(documents, model):
    scored = score_toxicity(documents(make_edge_case_rows()), model).collect()
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= row.score < 0.7 for row in scored
    )
    assert all((row.score == 0) == (not (row.text or "").strip()) for row in scored)


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1)]])
def test_insufficient_labels_yield_no_toxic_predictions(documents, rows, labels):
    docs = documents(rows[:20])
    undertrained_model = train_toxicity_model(docs, documents(labels, LABEL_SCHEMA))
    assert score_toxicity(docs, undertrained_model).where("score >= 0.7").isEmpty()


def test_toxic_near_duplicates_do_not_inflate_benign_word_scores(documents, rows):
    dupes = [
        (1000 + n, f"{rows[0][1]} Greetings from Zanzibar number {n}.")
        for n in range(60)
    ]
    labels = [
        (doc_id, int(doc_id % 4 == 0 or doc_id >= 1000)) for doc_id, _ in rows + dupes
    ]
    model = train_toxicity_model(
        documents(rows + dupes), documents(labels, LABEL_SCHEMA)
    )
    assert (
        score_toxicity(documents([(1, "Greetings from Zanzibar")]), model).first().score
        < 0.1
    )


def test_learns_insult_that_only_cooccurs_with_other_insults(documents, rows):
    rows = [(n, f"{text} Wibblefrump!" if n % 16 == 0 else text) for n, text in rows]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    model = train_toxicity_model(documents(rows), documents(labels, LABEL_SCHEMA))
    assert (
        score_toxicity(documents([(1, "You wibblefrump")]), model).first().score >= 0.7
    )
