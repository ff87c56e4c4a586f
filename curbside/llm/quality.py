"""Quality filtering by content share, with lines labelled by a conditional random field (CRF).

Each line is classified from its own features and its neighbours, so a heading or price within
prose counts as content, while a well-formed sentence within a menu counts as boilerplate.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.arrays import (
    is_run_start,
    coverage_mask,
    list_column,
    mix_hash,
    offsets_by_row,
    row_sums,
)
from curbside.llm.crf import ChainCRF
from curbside.llm.tasks import Columns, text_bytes, with_computed_columns
from curbside.llm.texts import (
    DIGITS,
    LOWER_CASE,
    NON_SPACE,
    UPPER_CASE,
    Texts,
    byte_class,
)
from curbside.llm.training import sample_labelled_examples

CONTENT, BOILERPLATE = 0, 1
# Untrained weight of each line feature for the boilerplate label. Feature values are in [0, 1].
PRIOR_WEIGHTS = {
    "bias": -3.0,
    "symbols_per_word": 7.0,
    "capital_share": 4.0,
    "exclamations_per_word": 4.0,
    "digit_share": 3.0,
    "stutter_share": 6.0,
    "repeated_share": 2.0,
    "is_duplicate": 2.0,
    "is_unpunctuated": 1.5,
    "brevity": 1.0,
}
PRIOR = ChainCRF(
    emission=np.column_stack(
        [np.zeros(len(PRIOR_WEIGHTS)), list(PRIOR_WEIGHTS.values())]
    ),
    transition=np.eye(2),
)

_SYMBOLS = byte_class(b"#*$%&|<>")
_WORD_CHARACTERS = byte_class(b" \t\n\v\f\r", range(0x80, 0xC0), negated=True)
_CLOSING_MARKS = np.frombuffer(byte_class(b".!?:;\"')"), bool)
_PIECE_LINES, _CHAIN_LINES = 4, 16
_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    boilerplate_lines array<int>, content_share double"""


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. A value equal to a threshold passes."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_content_share: float = 0.5


def assess_quality(
    docs: DataFrame, model: ChainCRF = PRIOR, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and pass/fail flags. Words are split on ASCII whitespace.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (any of `#*$%&|<>`)
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by a window of `repeat_window` words that repeats in the text
    - `boilerplate_lines` (zero-based) and `content_share` (fraction of word characters)
    - `base_failed`: too few words, or too many repeated words
    - `kept`: not `base_failed`, and `content_share` is at least `min_content_share`

    Each row is assessed independently and in full, with no shuffle. Blank lines are not labelled.
    Null or blank text has zero counts and a content share of 0, and is not kept.
    Empty input returns no rows. Input columns are preserved unless an output has the same name.
    """

    def compute_metrics(texts: pa.Array) -> Columns:
        return _Lines(Texts.of(texts), rules.repeat_window).measures(model)

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    has_content = F.col("content_share") >= rules.min_content_share
    return (
        with_computed_columns(docs, text_bytes(), compute_metrics, _SCHEMA)
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn("kept", ~F.col("base_failed") & has_content)
    )


def drop_low_quality(
    docs: DataFrame, model: ChainCRF = PRIOR, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with their original columns."""
    assessed = assess_quality(
        docs.select("text", F.struct("*").alias("row")), model, rules
    )
    return assessed.where("kept").select("row.*")


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 1000,
    rules: QualityRules = QualityRules(),
) -> ChainCRF:
    """Train the line CRF on up to `per_class` documents per `quality` class (0 or 1) in `labels`.

    Lines inherit their document's label. Short chunks of lines are shuffled and concatenated into
    new sequences so the model also sees label transitions. Training is initialized from `PRIOR`
    and regularized towards it. Returns `PRIOR` if either class has no examples.
    """
    examples = sample_labelled_examples(docs, labels, "quality", per_class)
    if len(set(examples.labels)) < 2:
        return PRIOR
    lines = _Lines(Texts.of(examples.texts), rules.repeat_window)
    chunk_ids = np.cumsum(
        is_run_start(lines.rows, lines.numbers // _PIECE_LINES), dtype=np.uint64
    )
    shuffled = np.argsort(mix_hash(chunk_ids), kind="stable")
    sequences = shuffled[len(shuffled) % _CHAIN_LINES :].reshape(-1, _CHAIN_LINES)
    line_labels = np.where(examples.labels[lines.rows], CONTENT, BOILERPLATE)
    return PRIOR.fitted(lines.features()[sequences], line_labels[sequences])


class _Lines:
    """The non-blank lines of a batch, with each line's row index, line number and words."""

    def __init__(self, texts: Texts, repeat_window: int):
        self.texts = texts
        self.words = texts.words(NON_SPACE)
        self.repeat_window = repeat_window
        newlines = np.flatnonzero(np.frombuffer(texts.data, np.uint8) == ord("\n"))
        line_starts = np.append(0, newlines + 1)
        first_words = np.searchsorted(self.words.starts, line_starts)
        non_blank = np.flatnonzero(np.diff(first_words))
        self.starts = line_starts[non_blank]
        self.ends = newlines[non_blank]
        self.word_offsets = np.append(first_words[non_blank], len(self.words))
        self.rows = self.words.rows[first_words[non_blank]]
        self.offsets = offsets_by_row(self.rows, len(texts))
        self.numbers = non_blank - np.searchsorted(line_starts, texts.starts)[self.rows]
        self.characters, self.symbols = self._count(_WORD_CHARACTERS), self._count(
            _SYMBOLS
        )

    def _count(self, char_class: bytes) -> np.ndarray:
        return row_sums(
            self.texts.flags(char_class), np.append(self.starts, len(self.texts.data))
        )

    @cached_property
    def is_duplicate(self) -> np.ndarray:
        hashes = mix_hash(self.texts.hashes(self.starts, self.ends), self.rows)
        is_duplicate = np.ones(len(hashes), bool)
        is_duplicate[np.unique(hashes, return_index=True)[1]] = False
        return is_duplicate

    @cached_property
    def repeated_words(self) -> np.ndarray:
        window_starts, hashes = self.words.windows(self.repeat_window)
        hashes = mix_hash(hashes, self.words.rows[window_starts])
        order = np.argsort(hashes)
        duplicates = np.flatnonzero(~is_run_start(hashes[order]))
        starts = window_starts[order[np.append(duplicates - 1, duplicates)]]
        is_repeated = coverage_mask(
            starts, starts + self.repeat_window, len(self.words)
        )
        return row_sums(is_repeated, self.word_offsets)

    def features(self) -> np.ndarray:
        n_words = np.diff(self.word_offsets)
        n_upper = self._count(byte_class(UPPER_CASE))
        n_lower = self._count(byte_class(LOWER_CASE))
        n_adjacent_dups = row_sums(
            ~is_run_start(self.words.hashes, self.words.rows), self.word_offsets
        )
        last_positions = self.words.ends[self.word_offsets[1:] - 1] - 1
        last_bytes = np.frombuffer(self.texts.data, np.uint8)[last_positions]
        features = {
            "bias": np.ones(len(n_words)),
            "symbols_per_word": np.minimum(self.symbols / n_words, 1),
            "capital_share": n_upper / (n_upper + n_lower + 1),
            "exclamations_per_word": np.minimum(
                self._count(byte_class(b"!")) / n_words, 1
            ),
            "digit_share": self._count(byte_class(DIGITS)) / (self.characters + 1),
            "stutter_share": n_adjacent_dups / n_words,
            "repeated_share": self.repeated_words / n_words,
            "is_duplicate": self.is_duplicate,
            "is_unpunctuated": ~_CLOSING_MARKS[last_bytes],
            "brevity": 1 / n_words,
        }
        return np.column_stack([features[name] for name in PRIOR_WEIGHTS])

    def measures(self, model: ChainCRF) -> Columns:
        is_content = model.viterbi(self.features(), self.offsets) == CONTENT
        word_chars = row_sums(self.characters, self.offsets)
        content_chars = row_sums(self.characters * is_content, self.offsets)
        boilerplate_offsets = offsets_by_row(self.rows[~is_content], len(self.texts))
        return {
            "n_words": self.words.counts,
            "word_chars": word_chars,
            "n_symbols": row_sums(self.symbols, self.offsets),
            "n_dup_lines": row_sums(self.is_duplicate, self.offsets),
            "n_repeat_words": row_sums(self.repeated_words, self.offsets),
            "boilerplate_lines": list_column(
                boilerplate_offsets, self.numbers[~is_content]
            ),
            "content_share": content_chars / np.maximum(word_chars, 1),
        }
