"""An FM-index over one shard's passages, with search vectorized across patterns.

Matching statistics follow Ohlebusch, Gog and Kuegel, "Computing matching statistics and maximal exact matches on
compressed full-text indexes" (2010).
"""

import numpy as np

from matchflow.llm.arrays import lengths_to_offsets

_SEPARATOR = 0


class WaveletTree:
    """A sequence stored as one packed bit vector per symbol bit, in the pointerless wavelet matrix layout."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        symbols = symbols.astype(np.min_scalar_type(symbols.max()))
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & 1 << bit != 0
            words = np.packbits(
                np.pad(is_set, (0, 64 - len(is_set) % 64)), bitorder="little"
            ).view("<u8")
            popcounts = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self._levels.append((words, popcounts, len(symbols) - popcounts[-1]))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the count of all smaller symbols plus that of equal symbols before each position (LF mapping)."""
        bits = symbols >> np.arange(len(self._levels))[:, None] & 1
        for bit, (words, popcounts, total_zeros) in zip(bits, self._levels):
            word_idx = positions >> 6
            ones = popcounts.take(word_idx) - np.bitwise_count(
                words.take(word_idx) >> (positions & 63).view(np.uint64)
            )
            zeros = positions - ones
            positions = zeros + bit * (total_zeros + ones - zeros)
        return positions


class FMIndex:
    """An index over passages of positive ``symbols``, delimited by ``offsets`` and labelled with their ``doc_ids``.

    Neither the text nor its suffix array is stored: a match is an interval of the Burrows-Wheeler transform.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray):
        text = np.insert(symbols, offsets[1:], _SEPARATOR)
        suffix_array, lcp = _build_suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._first_owner = _RangeMinimumQuery(
            np.repeat(doc_ids, np.diff(offsets) + 1)[suffix_array]
        )
        self._common = np.concatenate([[-1], lcp, [-1]], dtype=np.int32)
        next_smaller = self._size - _previous_smaller(self._common[::-1])[::-1]
        self._enclosing = np.stack(
            [_previous_smaller(self._common), next_smaller], dtype=np.int32
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, query_doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length from each pattern position, among documents with a lower id than the query's.

        Patterns use the index's alphabet and are searched backwards. If a match cannot be extended by the next symbol,
        it is shortened from the right to its parent LCP interval and retried, for at most two steps per symbol overall.
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        start, position = offsets[:-1], offsets[1:] - 1
        interval = np.tile([[0], [self._size]], len(query_doc_ids))
        length = np.zeros(len(query_doc_ids), np.int64)
        while (active := position >= start).any():
            if not active.all():
                start = start[active]
                position = position[active]
                query_doc_ids = query_doc_ids[active]
                interval = interval[:, active]
                length = length[active]
            extended = self._transform.sorted_rank(symbols[position], interval)
            matched = extended[0] < extended[1]
            matched[matched] = (
                self._first_owner.within(*extended[:, matched]) < query_doc_ids[matched]
            )
            should_shorten = ~matched & (length > 0)

            low, high = interval[:, should_shorten]
            boundary = np.where(self._common[low] >= self._common[high], low, high)
            interval = np.where(matched, extended, interval)
            length = length + matched
            interval[:, should_shorten], length[should_shorten] = (
                self._enclosing[:, boundary],
                self._common[boundary],
            )
            match_lengths[position] = length
            position = position - ~should_shorten
        return match_lengths


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and longest common prefix (LCP) arrays by prefix doubling, treating separators as distinct."""
    is_separator = text == _SEPARATOR
    ranks = [
        np.where(
            is_separator, np.cumsum(is_separator), text + is_separator.sum()
        ).astype(np.int32)
    ]
    while True:
        prefix_length = 1 << (len(ranks) - 1)
        rank_pairs = ranks[-1].astype(np.int64) << 32
        rank_pairs[:-prefix_length] |= ranks[-1][prefix_length:]
        suffix_array = np.argsort(rank_pairs)
        is_new_rank = np.diff(rank_pairs[suffix_array], prepend=-1) != 0
        if is_new_rank.all():
            break
        ranks.append(np.empty(len(text), np.int32))
        ranks[-1][suffix_array] = np.cumsum(is_new_rank)

    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each interior position. ``values[0]`` must be the minimum."""
    values = (values - values[0]).astype(np.min_scalar_type(values.max() - values[0]))
    previous = np.arange(len(values)) - 1
    pending = np.flatnonzero(values[:-2] > values[1:-1]) + 1
    while len(pending):
        previous[pending] = candidates = previous.take(previous.take(pending))
        pending = pending.compress(values.take(candidates) > values.take(pending))
    # Pointer jumping also stops at equal values to keep jumps short. Each chain of equal values uses its head's result.
    by_value = np.argsort(values, kind="stable")
    is_head = (values.take(previous) < values).take(by_value)
    previous[by_value] = previous.take(
        by_value.take(np.maximum.accumulate(np.arange(len(values)) * is_head))
    )
    return previous


class _RangeMinimumQuery:
    """A sparse table for range minimum queries over non-negative values."""

    def __init__(self, values: np.ndarray):
        self._minima = np.tile(
            values.astype(np.min_scalar_type(values.max())),
            (len(values).bit_length(), 1),
        )
        for level in range(1, len(self._minima)):
            prev_minima = self._minima[level - 1]
            half = 1 << (level - 1)
            np.minimum(
                prev_minima[:-half], prev_minima[half:], out=self._minima[level, :-half]
            )

    def within(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        level = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self._minima[level, starts], self._minima[level, ends - (1 << level)]
        )
