"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from matchflow.llm.arrays import (
    RollingHash,
    find_in_sorted,
    lengths_to_offsets,
    find_runs,
)


class Tile(NamedTuple):
    """A match of ``length`` tokens between the pattern and the text, with its start offset in each."""

    pattern_start: int
    text_start: int
    length: int


class _MarkedTokens:
    """A token sequence with a mask marking the tokens already covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._hashes = RollingHash(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of the windows that contain no marked tokens."""
        marked_prefix_sums = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(
            marked_prefix_sums[length:] == marked_prefix_sums[:-length]
        )
        return starts, self._hashes.between(starts, starts + length)


def greedy_tiles(
    pattern_tokens: np.ndarray, text_tokens: np.ndarray, min_length: int
) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked tokens until no match of at least ``min_length`` remains.

    Ties are broken by earliest position in the pattern, then in the text. The search length is halved after each scan,
    so long matches are marked before the many short matches they contain would be enumerated.
    """
    pattern = _MarkedTokens(pattern_tokens)
    text = _MarkedTokens(text_tokens)
    tiles = []
    search_length = max(len(pattern_tokens), min_length)
    while not pattern.marked.all():
        queue = sorted(_find_maximal_matches(pattern, text, search_length))
        while queue:
            neg_length, pattern_start, text_start = heapq.heappop(queue)
            pattern_slice = slice(pattern_start, pattern_start - neg_length)
            text_slice = slice(text_start, text_start - neg_length)
            is_marked = pattern.marked[pattern_slice] | text.marked[text_slice]
            if not is_marked.any():
                pattern.marked[pattern_slice] = text.marked[text_slice] = True
                tiles.append(Tile(pattern_start, text_start, -neg_length))
                continue
            for start, end in np.transpose(find_runs(~is_marked)).tolist():
                if end - start >= search_length:
                    heapq.heappush(
                        queue, (start - end, pattern_start + start, text_start + start)
                    )
        if search_length == min_length:
            break
        search_length = max(search_length // 2, min_length)
    return tiles


def _find_maximal_matches(
    pattern: _MarkedTokens, text: _MarkedTokens, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, pattern_start, text_start)`` for each maximal unmarked match of at least ``min_length``."""
    pattern_starts, pattern_hashes = pattern.free_windows(min_length)
    text_starts, text_hashes = text.free_windows(min_length)
    starts_by_hash = defaultdict(list)
    for start, window_hash in zip(pattern_starts.tolist(), pattern_hashes.tolist()):
        starts_by_hash[window_hash].append(start)
    is_candidate = find_in_sorted(np.sort(pattern_hashes), text_hashes) >= 0
    candidates = zip(
        text_starts[is_candidate].tolist(), text_hashes[is_candidate].tolist()
    )
    for shift in {
        text_start - pattern_start
        for text_start, window_hash in candidates
        for pattern_start in starts_by_hash[window_hash]
    }:
        overlap_start = max(-shift, 0)
        overlap_end = min(len(pattern.tokens), len(text.tokens) - shift)
        pattern_slice = slice(overlap_start, overlap_end)
        text_slice = slice(overlap_start + shift, overlap_end + shift)
        is_match = (
            (pattern.tokens[pattern_slice] == text.tokens[text_slice])
            & ~pattern.marked[pattern_slice]
            & ~text.marked[text_slice]
        )
        for start, end in np.transpose(find_runs(is_match)).tolist():
            if end - start >= min_length:
                yield start - end, overlap_start + start, overlap_start + start + shift
