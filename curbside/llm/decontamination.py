"""Detect benchmark passages in documents to keep evaluation data out of the training set."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.arrays import (
    coverage_mask,
    expand_ranges,
    list_column,
    offsets_by_row,
)
from curbside.llm.tasks import (
    Columns,
    text_bytes,
    temp_column_name,
    with_computed_columns,
)
from curbside.llm.texts import ALPHANUMERIC, Texts, Words
from curbside.llm.wu_manber import WuManber
from curbside.operators.frames import union_by_name
from curbside.operators.joins import join_summary
from curbside.scratch import materialize_as_parquet

# Bytes of benchmark text to collect, compile and broadcast per scan of the documents.
# The compiled matcher uses about twenty times as much memory in each Python worker.
PASS_BYTES = 8 << 20
_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
_HIT_COLUMNS = ("hit_words", "item_ids")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Search documents for word n-grams from benchmark items (columns `item_id` and `text`).

    An n-gram is `window` consecutive words of an item, or the whole item if it is shorter. Words
    are runs of letters and digits, compared after ASCII lowercasing. Adds `n_words`, `hit_words`
    (the sorted, zero-based indices of the words in any match), `item_ids` (distinct, sorted
    strings) and `contaminated`.

    The benchmark size is computed first. Up to `pass_bytes` is searched for in one scan with no
    shuffle. Each additional shard takes another scan, from which only the hits are joined back.

    Each row is searched independently, regardless of id or length. Null text has no words, and an
    item without words matches nothing. An item with a null id can match but is not in `item_ids`.
    Empty input returns no rows. Other columns pass through unless an output column replaces them.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    n_passes = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / pass_bytes
    )

    def run_pass(rows: DataFrame, pass_index: int) -> DataFrame:
        shard = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == pass_index
        )
        matcher = rows.sparkSession.sparkContext.broadcast(
            _Matcher(shard.toArrow(), window)
        )
        return with_computed_columns(
            rows, text_bytes(), lambda texts: matcher.value.search(texts), _SCHEMA
        )

    results = run_pass(docs, 0)
    if n_passes > 1:
        texts = docs.select("text")
        results = _merge_pass_hits(
            results, [run_pass(texts, pass_index) for pass_index in range(1, n_passes)]
        )
    return results.withColumn("contaminated", F.size("hit_words") > 0)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    rows = docs.select("text", F.struct("*").alias("row"))
    results = find_contamination(rows, benchmark, window, pass_bytes)
    return results.where("NOT contaminated").select("row.*")


def _merge_pass_hits(first_pass: DataFrame, other_passes: list[DataFrame]) -> DataFrame:
    """Merge hits from the other passes into the first, using the text digest as the join key."""
    digest_col = temp_column_name()
    extra_hits_col = temp_column_name()
    with_digest = {digest_col: F.sha2(text_bytes(), 256)}
    hits = union_by_name(
        df.where("size(hit_words) > 0")
        .withColumns(with_digest)
        .select(digest_col, *_HIT_COLUMNS)
        .distinct()
        for df in other_passes
    )
    hit_arrays = F.struct(
        *(F.flatten(F.collect_list(name)).alias(name) for name in _HIT_COLUMNS)
    )
    hits_by_digest = materialize_as_parquet(
        hits.groupBy(digest_col).agg(hit_arrays.alias(extra_hits_col))
    )
    merged_columns = {
        name: F.array_sort(
            F.array_union(name, F.coalesce(F.col(extra_hits_col)[name], F.array()))
        )
        for name in _HIT_COLUMNS
    }
    joined = join_summary(
        first_pass.withColumns(with_digest), hits_by_digest, [digest_col], "left"
    )
    return joined.withColumns(merged_columns).drop(digest_col, extra_hits_col)


class _Matcher:
    """One Wu-Manber matcher per n-gram length, since a short pattern would limit every shift."""

    def __init__(self, items: pa.Table, window: int):
        words = Texts.of(items["text"], lower=True).words(ALPHANUMERIC)
        self.vocabulary = words.column().unique()
        self.item_ids = items["item_id"].unique().drop_null().sort()
        item_indices = (
            pc.index_in(items["item_id"], self.item_ids).fill_null(-1).to_numpy()
        )
        word_ids = self._word_ids(words)
        lengths = np.minimum(words.counts, window)
        self.searches = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            rows = np.flatnonzero(lengths == length)
            starts = expand_ranges(words.offsets[rows], words.counts[rows] - length + 1)
            ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
            patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
            pattern_items = item_indices[words.rows[starts]][np.argsort(pattern_ids)]
            offsets = offsets_by_row(pattern_ids, len(patterns))
            self.searches.append((WuManber(patterns), pattern_items, offsets))

    def _word_ids(self, words: Words) -> np.ndarray:
        """Map words to vocabulary ids, using -1 for out-of-vocabulary words."""
        return pc.index_in(words.column(), self.vocabulary).fill_null(-1).to_numpy()

    def search(self, texts: pa.Array) -> Columns:
        words = Texts.of(texts, lower=True).words(ALPHANUMERIC)
        word_ids = self._word_ids(words)
        is_hit = np.zeros(len(words), bool)
        row_item_pairs = [np.empty(0, np.int64)]
        for matcher, pattern_items, offsets in self.searches:
            starts, pattern_ids = matcher.search(word_ids)
            in_same_row = words.rows[starts] == words.rows[starts + matcher.length - 1]
            starts = starts[in_same_row]
            pattern_ids = pattern_ids[in_same_row]
            is_hit |= coverage_mask(starts, starts + matcher.length, len(words))
            rows, pattern_ids = np.divmod(
                np.unique(words.rows[starts] << 32 | pattern_ids), 1 << 32
            )
            n_items = offsets[pattern_ids + 1] - offsets[pattern_ids]
            items = pattern_items[expand_ranges(offsets[pattern_ids], n_items)]
            row_item_pairs.append((np.repeat(rows, n_items) << 32 | items)[items >= 0])
        rows, items = np.divmod(np.unique(np.concatenate(row_item_pairs)), 1 << 32)
        hits = np.flatnonzero(is_hit)
        hit_rows = words.rows[hits]
        return {
            "n_words": words.counts,
            "hit_words": list_column(
                offsets_by_row(hit_rows, len(texts)), hits - words.offsets[hit_rows]
            ),
            "item_ids": list_column(
                offsets_by_row(rows, len(texts)), self.item_ids.take(items)
            ),
        }
