"""Sentence-level toxicity scoring, trained on document labels with multiple-instance learning.

A sentence's toxicity probability is the sigmoid of its summed word weights, and a document is
toxic if any of its sentences is (noisy-OR). Fitting to document labels makes sentences compete
to explain each label, so weight concentrates on the words that toxic documents share, and the
same model can identify the toxic sentences. Weights are non-negative, so adding benign text
never lowers a score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbside.llm.arrays import (
    list_column,
    mix_hash,
    offsets_by_row,
    offsets_to_row_indices,
    run_offsets,
)
from curbside.llm.tasks import Columns, text_bytes, with_computed_columns
from curbside.llm.texts import ALPHANUMERIC, LOW_BYTE_MASKS, Texts, byte_class
from curbside.llm.training import Examples, sample_labelled_examples, minimize

# Features are the full word plus its prefixes of these byte lengths, which inflected forms share.
STEM_BYTES = (4, 5, 6, 7)
FEATURE_BITS = 22
_SENTENCE_ENDS = byte_class(b".!?\n")
_UNTRAINED_BIAS = -9.0
# Feature selection thresholds: minimum support in toxic examples and minimum lift over clean ones.
_MIN_TOXIC_EXAMPLES, _MIN_LIFT = 2, 3
# Minimum log-likelihood ratio for a feature's association with toxic examples to be significant.
_STRONG_EVIDENCE_THRESHOLD = 8
_SHINGLE_WORDS = 5
_SLICE_EXAMPLES = 500
_SCHEMA = """score double,
    toxic_sentences array<struct<start: long, end: long, score: double, sentence: string>>"""


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A sentence-level bias term and sparse weights for hashed features."""

    bias: float
    features: np.ndarray
    weights: np.ndarray


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, per_class: int = 2500, penalty: float = 0.25
) -> ToxicityModel:
    """Train on up to `per_class` documents from each `toxic` class (0 and 1) in `labels`.

    `penalty` is the L1 regularization strength, in log likelihood per unit of weight, and keeps
    most weights at zero. Features with strong evidence are exempt; otherwise a word that only
    co-occurs with other toxic words would get no weight. Near-duplicate examples count once.
    Without toxic examples, the model has no weights and flags nothing.
    """
    examples = _drop_near_duplicate_examples(
        sample_labelled_examples(docs, labels, "toxic", per_class)
    )
    features, evidence = _select_features(examples)
    l1_penalties = np.where(evidence < _STRONG_EVIDENCE_THRESHOLD, penalty, 0)
    doc_indices, sentence_indices, feature_indices = _feature_occurrences(
        examples, features
    )
    is_toxic = examples.labels

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        bias, weights = params[0], params[1:]
        logits = bias + np.bincount(
            sentence_indices, weights[feature_indices], len(doc_indices)
        )
        hazards = np.logaddexp(0, logits)
        doc_hazards = np.clip(
            np.bincount(doc_indices, hazards, len(is_toxic)), 1e-12, 50
        )
        logit_grads = np.where(is_toxic, -1 / np.expm1(doc_hazards), 1)[
            doc_indices
        ] * -np.expm1(-hazards)
        weight_grads = (
            np.bincount(feature_indices, logit_grads[sentence_indices], len(weights))
            + l1_penalties
        )
        return np.append(logit_grads.sum() + bias - _UNTRAINED_BIAS, weight_grads)

    initial_params = np.append(_UNTRAINED_BIAS, np.zeros(len(features)))
    fitted_params = minimize(
        compute_gradient,
        initial_params,
        steps=200,
        rate=0.3,
        floor=np.append(-np.inf, initial_params[1:]),
    )
    nonzero = np.flatnonzero(fitted_params[1:])
    return ToxicityModel(
        fitted_params[0], features[nonzero], fitted_params[1:][nonzero]
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_score: float = 0.5
) -> DataFrame:
    """Add a document `score` from 0 to 1 and the `toxic_sentences` scoring at least `min_score`.

    Each sentence includes its byte span, score and text. Sentences end at `.`, `!`, `?` or a
    newline. Only the text column is read: each row is scored independently, without truncation or
    a shuffle. Null text and text without words score 0.
    Empty input returns no rows. Other columns are preserved unless an output column has the same
    name.
    """

    def score_batch(column: pa.Array) -> Columns:
        weight_table = np.zeros(1 << FEATURE_BITS, np.float32)
        weight_table[model.features] = model.weights
        sentences = _Sentences(column)
        word_weights = sum(
            weight_table.take(features) for features in sentences.word_features()
        )
        logits = model.bias + np.bincount(
            sentences.of_word, word_weights, len(sentences.rows)
        )
        hazards = np.logaddexp(0, logits)
        return {
            "score": -np.expm1(-np.bincount(sentences.rows, hazards, len(column))),
            "toxic_sentences": sentences.reaching(-np.expm1(-hazards), min_score),
        }

    return with_computed_columns(docs, text_bytes(), score_batch, _SCHEMA)


class _Sentences:
    """The sentences in a batch that contain at least one word, with their row indices."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        self._column = column
        self.words = words = Texts.of(column, lower=True).words(ALPHANUMERIC)
        delimiters = np.flatnonzero(words.texts.flags(_SENTENCE_ENDS))
        self._offsets = np.unique(
            np.append(0, np.searchsorted(words.starts, delimiters))
        )
        self.of_word = offsets_to_row_indices(self._offsets)
        self.rows = words.rows[self._offsets[:-1]]

    def word_features(self) -> list[np.ndarray]:
        """Return hashed word features, one array per type. Stems longer than the word map to 0."""
        words = self.words
        prefixes = words.texts.eight_bytes()[words.starts]
        lengths = words.ends - words.starts
        stems = [
            mix_hash(prefixes & LOW_BYTE_MASKS[size]) * (lengths >= size)
            for size in STEM_BYTES
        ]
        return [
            (hashes >> 64 - FEATURE_BITS).view(np.int64)
            for hashes in (words.hashes, *stems)
        ]

    def reaching(self, scores: np.ndarray, min_score: float) -> pa.ListArray:
        selected = np.flatnonzero(scores >= min_score)
        starts = self.words.starts[self._offsets[selected]]
        ends = self.words.ends[self._offsets[selected + 1] - 1]
        original = Texts.of(self._column)
        rows = self.rows[selected]
        sentences = [
            text.decode(errors="replace") for text in original.slices(starts, ends)
        ]
        fields = {
            "start": starts - original.starts[rows],
            "end": ends - original.starts[rows],
            "score": scores[selected],
            "sentence": pa.array(sentences, pa.string()),
        }
        return list_column(offsets_by_row(rows, len(original)), fields)


def _iter_sentence_batches(examples: Examples) -> Iterator[tuple[int, _Sentences]]:
    for batch_start in range(0, len(examples.labels) + 1, _SLICE_EXAMPLES):
        yield batch_start, _Sentences(
            examples.texts[batch_start : batch_start + _SLICE_EXAMPLES]
        )


def _drop_near_duplicate_examples(examples: Examples) -> Examples:
    """Drop an example if most of its shingles occur in earlier examples with the same label."""
    chunks = []
    for batch_start, sentences in _iter_sentence_batches(examples):
        starts, shingles = sentences.words.windows(_SHINGLE_WORDS)
        rows = batch_start + sentences.words.rows[starts]
        chunks.append(
            (rows.astype(np.int32), mix_hash(shingles, examples.labels[rows]))
        )
    rows, shingles = (np.concatenate(column) for column in zip(*chunks, strict=True))
    _, first_indices, inverse = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    votes = np.where(rows[first_indices][inverse] == rows, 1.0, -1.0)
    keep_mask = np.bincount(rows, votes, len(examples.labels)) >= 0
    return Examples(examples.texts.filter(keep_mask), examples.labels[keep_mask])


def _select_features(examples: Examples) -> tuple[np.ndarray, np.ndarray]:
    """Return the features with sufficient support and lift, and their log-likelihood ratios."""
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for batch_start, sentences in _iter_sentence_batches(examples):
        keys = np.sort(
            (sentences.words.rows << FEATURE_BITS | sentences.word_features()).ravel()
        )
        rows, features = np.divmod(keys[run_offsets(keys)[:-1]], 1 << FEATURE_BITS)
        labels = examples.labels[batch_start + rows].astype(int)
        np.add.at(counts.ravel(), labels << FEATURE_BITS | features, np.int32(1))
    frequent = np.flatnonzero(counts[1, 1:] >= _MIN_TOXIC_EXAMPLES) + 1
    clean_counts, toxic_counts = counts[:, frequent].astype(np.int64)
    n_toxic = examples.labels.sum()
    n_clean = (~examples.labels).sum()
    features = frequent[
        toxic_counts * (n_clean + 1) >= _MIN_LIFT * (clean_counts + 1) * n_toxic
    ]
    observed = counts[:, features]
    expected = np.outer([n_clean, n_toxic], observed.sum(axis=0)) / len(examples.labels)
    return features, (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)


def _feature_occurrences(
    examples: Examples, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each sentence's example index and each occurrence's sentence and feature indices."""
    feature_to_index = np.full(1 << FEATURE_BITS, -1, np.int32)
    feature_to_index[features] = np.arange(len(features))
    chunks, n_sentences = [], 0
    for batch_start, sentences in _iter_sentence_batches(examples):
        feature_indices = feature_to_index.take(sentences.word_features())
        feature_types, word_indices = np.nonzero(feature_indices >= 0)
        sentence_indices = n_sentences + sentences.of_word[word_indices]
        chunks.append(
            (
                batch_start + sentences.rows,
                sentence_indices,
                feature_indices[feature_types, word_indices],
            )
        )
        n_sentences += len(sentences.rows)
    return tuple(np.concatenate(column) for column in zip(*chunks, strict=True))
