"""Wu-Manber multi-pattern search for equal-length word sequences."""

import numpy as np

from curbside.llm.arrays import expand_ranges, mix_hash, offsets_by_row

BLOCK_WORDS = 3
# The text is split into lanes of this many words, which are scanned in lockstep.
_LANE_WORDS = 128
_COMPARISON_BATCH_SIZE = 1 << 20


class WuManber:
    """Matcher that finds the rows of `patterns`, a matrix of word IDs, in a stream of word IDs.

    The suffix of the current window is hashed into a shift table, which gives the distance the
    window can advance without missing a match. When the shift is zero, the same hash selects a
    bucket of candidate patterns, which are verified word by word.
    """

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        num_patterns, self.length = patterns.shape
        self._block = min(BLOCK_WORDS, self.length)
        self._bits = (4 * patterns.size).bit_length()
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        pattern_ends = np.arange(1, num_patterns + 1) * self.length - 1
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(patterns.ravel(), pattern_ends - shift)] = shift
        suffix_hashes = self._slots(patterns.ravel(), pattern_ends)
        self._by_ending = np.argsort(suffix_hashes)
        self._endings, buckets = np.unique(suffix_hashes, return_inverse=True)
        self._bucket_offsets = offsets_by_row(buckets, len(self._endings))

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlaps."""
        ends = self.possible_ends(words)
        buckets = np.searchsorted(self._endings, self._slots(words, ends))
        offsets = self._bucket_offsets[buckets]
        sizes = self._bucket_offsets[buckets + 1] - offsets
        matches = []
        for batch in np.array_split(
            np.arange(len(ends)), sizes.sum() // _COMPARISON_BATCH_SIZE + 1
        ):
            starts = np.repeat(ends[batch] - self.length + 1, sizes[batch])
            pattern_ids = self._by_ending[expand_ranges(offsets[batch], sizes[batch])]
            for column in range(self.length):
                is_match = words[starts + column] == self.patterns[pattern_ids, column]
                starts = starts[is_match]
                pattern_ids = pattern_ids[is_match]
            matches.append([starts, pattern_ids])
        return tuple(np.concatenate(matches, axis=1))

    def possible_ends(self, words: np.ndarray) -> np.ndarray:
        """Return the end positions of candidate matches, where the shift is zero."""
        positions = np.arange(self.length - 1, len(words), _LANE_WORDS)
        limits = np.minimum(positions + _LANE_WORDS, len(words))
        candidates = [positions[:0]]
        while len(positions):
            shifts = self._shifts[self._slots(words, positions)]
            candidates.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            in_lane = positions < limits
            positions = positions[in_lane]
            limits = limits[in_lane]
        return np.concatenate(candidates)

    def _slots(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self._block):
            hashes = mix_hash(hashes, words[ends - offset])
        return (hashes >> 64 - self._bits).view(np.int64)
