"""An FM-index over one shard's word ids, with batched search."""

import numpy as np

from curbside.llm.arrays import is_run_start, lengths_to_offsets

TERMINATOR = 0


class WaveletTree:
    """A symbol sequence stored as a wavelet matrix, with one bit per symbol at each level.

    Each level stably partitions the symbols by one bit, least significant first, so they end up
    sorted. Bits are packed into 64-bit words, along with the count of ones before each word.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max(initial=1)).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
            words = np.packbits(padded, bitorder="little").view("<u8")
            ones_before = lengths_to_offsets(np.bitwise_count(words)).astype(np.int32)
            self._levels.append((words, ones_before, len(bits) - int(ones_before[-1])))
            symbols = np.append(symbols.compress(~bits), symbols.compress(bits))

    @property
    def nbytes(self) -> int:
        """Memory used by the tree, in bytes."""
        return sum(
            words.nbytes + ones_before.nbytes for words, ones_before, _ in self._levels
        )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the elements smaller than each symbol, plus equal ones before the given position."""
        for level, (words, ones_before, n_zeros) in enumerate(self._levels):
            word_index = positions >> 6
            preceding_bits = words.take(word_index) << (64 - (positions & 63)).view(
                np.uint64
            )
            ones = ones_before.take(word_index) + np.bitwise_count(preceding_bits)
            positions = np.where(symbols & 1 << level, n_zeros + ones, positions - ones)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of strings ending in `TERMINATOR`, stored in a wavelet tree.

    Neither the strings nor their suffix array are kept.
    """

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self.transform = WaveletTree(symbols[_suffix_array(symbols) - 1])

    def everything(self, count: int) -> np.ndarray:
        """Return `count` copies of the full suffix interval, as a row of starts and one of ends."""
        return np.repeat([[0], [self.size]], count, axis=1)

    def extend(self, intervals: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Run one backward search step, returning each interval after prepending its symbol."""
        return self.transform.sorted_rank(symbols, intervals)

    def long_matches(
        self,
        stream: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        min_length: int,
        times: int,
    ) -> np.ndarray:
        """Find spans covering all matches with at least `min_length` symbols and `times` occurrences.

        The queries `stream[starts[i]:ends[i]]` are scanned backwards as one batch. The matching
        statistic of an end position is the length of the longest match ending there. Once it is
        known, the scan skips to the end of the window starting just before the match, since ends
        in between add no coverage. Returns three rows: query indices, and span starts and ends
        in the stream.
        """
        queries = np.flatnonzero(ends - starts >= min_length)
        match_ends = ends[queries]
        match_starts = ends[queries]
        intervals = self.everything(len(queries))
        matches = [np.empty((3, 0), np.int64)]
        while len(queries):
            intervals = self.extend(intervals, stream[match_starts - 1])
            is_extended = intervals[1] - intervals[0] >= times
            match_starts = match_starts - is_extended
            is_maximal = ~is_extended | (match_starts == starts[queries])
            is_long = is_maximal & (match_ends - match_starts >= min_length)
            matches.append(
                np.stack([queries[is_long], match_starts[is_long], match_ends[is_long]])
            )
            next_ends = (
                np.minimum(match_ends, match_starts + min_length)[is_maximal] - 1
            )
            match_ends[is_maximal] = match_starts[is_maximal] = next_ends
            intervals[:, is_maximal] = self.everything(1)
            is_active = match_ends - starts[queries] >= min_length
            queries = queries[is_active]
            intervals = intervals.compress(is_active, axis=1)
            match_starts = match_starts[is_active]
            match_ends = match_ends[is_active]
        return np.concatenate(matches, axis=1)


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Terminators rank by position, so comparisons stop there."""
    size = len(symbols)
    order, prefix_length = np.arange(size), 1
    keys = np.where(symbols == TERMINATOR, order - size, symbols)
    ranks = np.empty(size, np.int32)
    while True:
        permutation = np.argsort(keys, kind="stable")
        order = order[permutation]
        is_new_rank = is_run_start(keys[permutation])
        if is_new_rank.all():
            return order
        ranks[order] = sorted_ranks = np.cumsum(is_new_rank)
        keys = sorted_ranks << 32 | ranks.take(order + prefix_length, mode="clip")
        prefix_length *= 2
