"""Remove all occurrences of long repeated word sequences, using one FM-index per shard."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from curbside.llm.arrays import (
    coverage_mask,
    list_column,
    lengths_to_offsets,
    row_sums,
    window_hashes,
)
from curbside.llm.fm_index import TERMINATOR, FMIndex
from curbside.llm.repeats import RepeatRemoval, TextUnits
from curbside.llm.tasks import Columns
from curbside.llm.texts import NON_SPACE, Texts


def remove_repeated_passages(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove every sequence of at least `min_words` words that occurs more than once in the corpus.

    Adds `n_words`, `removed` (maximal half-open word spans), `n_removed` and `kept` (the remaining
    words, joined by single spaces). Words are split on ASCII whitespace. All occurrences are
    removed, including the first, even if they overlap or are in the same document.

    Returns one row per input row, regardless of length. Ids are ignored, so a duplicate row counts
    as another occurrence. Null text has zero words, and text shorter than `min_words` loses none.
    Empty input returns no rows. Input columns are preserved unless an output has the same name.
    """
    rewritten = _FMIndexRemoval(min_words).apply(docs)
    return rewritten.withColumn("kept", rewritten["kept"].cast("string"))


class _FMIndexRemoval(RepeatRemoval):
    result_schema = "n_words long, kept binary"
    segment_units = 256
    shard_bytes = 3 << 20

    def units(self, texts: Texts) -> TextUnits:
        words = texts.words(NON_SPACE)
        return TextUnits(
            starts=words.offsets[:-1],
            ends=words.offsets[1:],
            content=lambda starts, ends: texts.slices(
                words.starts[starts], words.ends[ends - 1]
            ),
            hashes=lambda width: window_hashes(words.hashes, width),
        )

    def search(self, segments: Texts, doc_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Query the segments against their own FM-index for spans that occur at least twice."""
        words = segments.words(NON_SPACE)
        word_ids = words.column().dictionary_encode().indices.to_numpy() + 1
        stream = np.insert(word_ids, words.offsets[1:], TERMINATOR)
        segment_starts = words.offsets[:-1] + np.arange(len(segments))
        rows, starts, ends = FMIndex(stream).long_matches(
            stream, segment_starts, segment_starts + words.counts, self.window, times=2
        )
        return rows, starts - segment_starts[rows], ends - segment_starts[rows]

    def rewrite(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> Columns:
        words = texts.words(NON_SPACE)
        keep_mask = ~coverage_mask(starts, ends, len(words))
        offsets = lengths_to_offsets(row_sums(keep_mask, words.offsets))
        kept_words = list_column(offsets, words.column().filter(keep_mask))
        space = pa.scalar(b" ", pa.large_binary())
        return {"n_words": words.counts, "kept": pc.binary_join(kept_words, space)}
