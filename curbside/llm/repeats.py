"""Distributed substring deduplication that co-locates identical windows in small shards.

A window's anchor is its minimizer: the half-window with the smallest hash. Identical windows have
the same anchor, and adjacent windows usually do too. There are four stages, separated by shuffles:

1. Count anchors across the corpus. A window whose anchor occurs once cannot be a duplicate.
2. Partition the remaining windows by the location of their anchor's first occurrence. These
   locations are adjacent for a duplicated passage, so it is shuffled as a few long segments.
3. Run the subclass's search on the actual text to find the duplicate windows in each shard.
4. Shuffle the resulting spans back to their source blocks and rewrite the documents.

To avoid skew, frequent anchors are salted into buckets (`n_shares`) that are searched separately,
so group size does not grow with the number of duplicates. Each bucket emits one representative per
distinct window, taken from its lowest document id. Stage 3 is repeated on the representatives
until all those of the same window have reached one group.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.llm.arrays import (
    is_run_start,
    coverage_mask,
    expand_ranges,
    flatten_lists,
    list_column,
    merge_spans,
    mix_hash,
    offsets_by_row,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    window_minima,
)
from curbside.llm.blocks import Block, DocumentBlocks, decode_key_counts
from curbside.llm.tasks import Columns, map_groups
from curbside.llm.texts import Texts

# Approximate per-group limits on occurrences of one anchor and representatives of one window.
GROUP_COPIES, GROUP_DELEGATES = 256, 4096
# Each row is a segment to search or, if `group` is negative, a span to remove. `places` lists the
# positions where it occurs, each packed as block number * 2**32 + offset within the block.
_ROW_SCHEMA = "group long, places array<long>, n_shares long, doc_id long, content binary, length int"
_MAX_ID = np.iinfo(np.int64).max


@dataclass(frozen=True, eq=False)
class TextUnits:
    """The units (bytes or words) of a block, where text i spans `starts[i]:ends[i]`.

    `content` returns the text of the given unit ranges. `hashes` returns the hash of the window
    of a given width starting at each position.
    """

    starts: np.ndarray
    ends: np.ndarray
    content: Callable[[np.ndarray, np.ndarray], list[bytes]]
    hashes: Callable[[int], np.ndarray]


class RepeatRemoval(ABC):
    """Base class for distributed removal of duplicate windows. Subclasses implement the search."""

    result_schema: str
    segment_units: int
    shard_bytes: int

    def __init__(self, window: int):
        if window < 1:
            raise ValueError("a window holds at least one unit")
        self.window = window
        self.anchor = (window + 1) // 2
        self.anchors_per_window = window - self.anchor + 1
        self.group_copies = GROUP_COPIES
        self.group_delegates = GROUP_DELEGATES

    @abstractmethod
    def units(self, texts: Texts) -> TextUnits:
        """Split texts into the units that windows are made of."""

    @abstractmethod
    def search(self, segments: Texts, doc_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return a shard's spans to remove as segment indices and segment-relative starts and ends."""

    @abstractmethod
    def rewrite(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> Columns:
        """Remove the given unit spans from a block and return the `result_schema` columns."""

    def apply(self, docs: DataFrame) -> DataFrame:
        """Deduplicate documents, adding `removed` (spans), `n_removed` and the subclass's columns."""
        blocks = DocumentBlocks(docs)
        added_schema = StructType.fromDDL(
            f"removed array<struct<start: long, end: long>>, n_removed long, {self.result_schema}"
        )
        schema = StructType(
            [*blocks.frame.select("others", "text").schema, *added_schema]
        )
        rewritten = blocks.map_with(
            self._spans_to_remove(blocks), self._rewrite_block, schema
        )
        passthrough_columns = [
            (
                F.col("text").cast("string")
                if name.lower() == "text"
                else F.col("others")[name]
            ).alias(name)
            for name in docs.drop(*added_schema.names).columns
        ]
        return rewritten.select(*passthrough_columns, *added_schema.names)

    def _spans_to_remove(self, blocks: DocumentBlocks) -> DataFrame:
        n_merge_rounds = math.ceil(math.log(blocks.count, self.group_delegates))
        anchor_counts = blocks.census(
            self._anchors, bytes_per_key=self.anchors_per_window / 2
        )
        build_segments = partial(
            self._segments, most_shares=self.group_delegates**n_merge_rounds
        )
        rows = blocks.map_with(anchor_counts, build_segments, _ROW_SCHEMA)
        size = F.expr("coalesce(length(content), 0) + 8L * size(places)")
        for _ in range(1 + n_merge_rounds):
            rows = map_groups(
                rows, ["group"], self._search_shard, _ROW_SCHEMA, size, self.shard_bytes
            )
        return rows.selectExpr("explode(places) AS place", "length").selectExpr(
            "int(place >> 32) AS block", f"int(place & {0xFFFFFFFF}) AS start", "length"
        )

    def _runs(self, units: TextUnits) -> tuple[np.ndarray, ...]:
        """Return the anchor, start and end of each run of consecutive windows sharing an anchor.

        A run also ends where its anchor recurs, so it never contains two identical windows.
        """
        hashes = units.hashes(self.anchor)
        anchors = window_minima(hashes, self.anchors_per_window)
        in_bounds = coverage_mask(
            units.starts, units.ends - self.window + 1, len(anchors)
        )
        has_new_anchor = anchors == hashes[self.anchors_per_window - 1 :]
        boundaries = np.flatnonzero(
            np.append(is_run_start(anchors, in_bounds) | has_new_anchor, True)
        )
        runs = np.flatnonzero(in_bounds[boundaries[:-1]])
        return anchors[boundaries[runs]], boundaries[runs], boundaries[runs + 1]

    def _anchors(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        anchors, starts, _ = self._runs(self.units(Texts.of(block.rows["text"])))
        return anchors, starts // self.segment_units

    def _segments(
        self, block: Block, key_counts: pa.Table, most_shares: int
    ) -> Columns:
        """Build the segments to search by merging adjacent runs that have the same group.

        Salt bucket counts are rounded up to powers of two so adjacent runs tend to share a group.
        """
        units = self.units(Texts.of(block.rows["text"]))
        anchors, starts, ends = self._runs(units)
        counts, shard_keys = decode_key_counts(anchors, key_counts)
        is_repeated = counts > 1
        starts, ends, counts, shard_keys = (
            arr[is_repeated] for arr in (starts, ends, counts, shard_keys)
        )
        salt_bits = np.ceil(np.log2(counts / self.group_copies)).astype(np.int64)
        n_shares = np.minimum(1 << salt_bits.clip(0), most_shares)
        positions = block.number << 32 | starts
        chunk_ids = positions // self.segment_units
        groups = _salted_group_ids(shard_keys, chunk_ids, n_shares)
        windows_skipped = starts - lengths_to_offsets(ends - starts)[:-1]
        segment_offsets = run_offsets(groups, windows_skipped, chunk_ids)
        first_runs = segment_offsets[:-1]
        last_runs = segment_offsets[1:] - 1
        rows = np.searchsorted(units.starts, starts[first_runs], "right") - 1
        return {
            "group": groups[first_runs],
            "places": list_column(
                np.arange(len(segment_offsets)), positions[first_runs]
            ),
            "n_shares": n_shares[first_runs],
            "doc_id": block.rows["doc_id"].fill_null(_MAX_ID).take(rows),
            "content": units.content(
                starts[first_runs], ends[last_runs] + self.window - 1
            ),
        }

    def _search_shard(self, shard: pa.Table) -> Iterator[Columns]:
        n_spans = np.searchsorted(shard["group"].to_numpy(), 0)
        spans, segments = shard[:n_spans], shard[n_spans:]
        if len(spans):
            yield {name: spans[name] for name in ("group", "places", "length")}
        if len(segments):
            yield self._spans(segments)
        if (is_salted := segments["n_shares"].to_numpy() > 1).any():
            yield self._delegates(segments.filter(is_salted))

    def _spans(self, segments: pa.Table) -> Columns:
        texts = Texts.of(segments["content"])
        rows, starts, ends = self.search(texts, segments["doc_id"].to_numpy())
        positions, offsets = _positions_in_segments(segments, rows, starts)
        return {
            "group": ~np.minimum.reduceat(positions, offsets[:-1]),
            "places": list_column(offsets, positions),
            "length": ends - starts,
        }

    def _delegates(self, segments: pa.Table) -> Columns:
        """Deduplicate windows by 64-bit hash, keeping their positions in the lowest-id document."""
        units = self.units(Texts.of(segments["content"]))
        n_windows = units.ends - units.starts - self.window + 1
        windows = expand_ranges(units.starts, n_windows)
        rows = offsets_to_row_indices(lengths_to_offsets(n_windows))
        encoded = pa.array(units.hashes(self.window)[windows]).dictionary_encode()
        hashes = encoded.dictionary.to_numpy()
        hash_ids = encoded.indices.to_numpy()
        doc_ids = segments["doc_id"].to_numpy()[rows]
        min_doc_ids = np.full(len(hashes), _MAX_ID)
        np.minimum.at(min_doc_ids, hash_ids, doc_ids)

        selected = np.flatnonzero(doc_ids == min_doc_ids[hash_ids])
        selected = selected[np.argsort(hash_ids[selected])]
        windows = windows[selected]
        rows = rows[selected]
        hash_offsets = run_offsets(hash_ids[selected])
        positions, offsets = _positions_in_segments(
            segments, rows, windows - units.starts[rows]
        )
        first_idx = hash_offsets[:-1]
        n_shares = -(
            -segments["n_shares"].to_numpy()[rows[first_idx]] // self.group_delegates
        )
        return {
            "group": _salted_group_ids(
                hashes, np.minimum.reduceat(positions, offsets[first_idx]), n_shares
            ),
            "places": list_column(offsets[hash_offsets], positions),
            "n_shares": n_shares,
            "doc_id": min_doc_ids,
            "content": units.content(
                windows[first_idx], windows[first_idx] + self.window
            ),
        }

    def _rewrite_block(self, block: Block, spans: pa.Table) -> Columns:
        texts = Texts.of(block.rows["text"])
        units = self.units(texts)
        starts = spans["start"].to_numpy()
        ends = starts + spans["length"].to_numpy()
        # Pack the row index into the high bits so spans are not merged across document boundaries.
        row_bits = (np.searchsorted(units.starts, starts, "right") - 1) << 32
        starts, ends = merge_spans(row_bits | starts, row_bits | ends)
        rows = starts >> 32
        starts = starts & 0xFFFFFFFF
        ends = ends & 0xFFFFFFFF
        doc_spans = {
            "start": starts - units.starts[rows],
            "end": ends - units.starts[rows],
        }
        return {
            "others": block.rows["others"],
            "text": block.rows["text"],
            "removed": list_column(offsets_by_row(rows, len(texts)), doc_spans),
            "n_removed": np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
            **self.rewrite(texts, starts, ends),
        }


def _salted_group_ids(
    keys: np.ndarray, salt_seeds: np.ndarray, n_shares: np.ndarray
) -> np.ndarray:
    """Return a non-negative group id per key, salted by its seed into one of `n_shares` buckets."""
    salts = (mix_hash(salt_seeds.view(np.uint64)) >> 1).view(np.int64) % n_shares
    return (mix_hash(keys.view(np.uint64), n_shares + salts) >> 1).view(np.int64)


def _positions_in_segments(
    segments: pa.Table, rows: np.ndarray, starts: np.ndarray
) -> tuple:
    """Convert segment-relative starts to packed positions, returning flat values and list offsets."""
    positions, offsets = flatten_lists(segments["places"].take(rows))
    return positions + starts[offsets_to_row_indices(offsets)], offsets
