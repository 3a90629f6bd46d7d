"""A hierarchical index of 64-bit fingerprints in Gray code order, for Hamming distance search.

Based on Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries over MapReduce" (2015).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
# Maximum number of (query, node) pairs expanded per batch.
_FRONTIER = 2**16


class _TreeLevel(NamedTuple):
    """Per-node masks and values of the bits shared by all of a node's fingerprints but not by all of its parent's."""

    masks: np.ndarray
    patterns: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each code in the reflected Gray sequence, where adjacent codes differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """A tree over fingerprints sorted by bucket and Gray rank, where each node stores its descendants' common bits.

    Each bit of a fingerprint is stored exactly once on its root-to-leaf path, so the mismatches along the path sum to
    the Hamming distance. A subtree is pruned as soon as that sum exceeds the maximum distance.
    """

    def __init__(self, fingerprints: np.ndarray, buckets: np.ndarray):
        self._order = np.lexsort((gray_rank(fingerprints), buckets))
        self._fingerprints, buckets = fingerprints[self._order], buckets[self._order]
        self._bucket_ends = np.searchsorted(buckets, buckets, side="right")
        self._levels: list[_TreeLevel] = []
        node_and = node_or = self._fingerprints
        while len(node_and) > 1:
            starts = np.arange(0, len(node_and), _FAN_OUT)
            parent_and = np.bitwise_and.reduceat(node_and, starts)
            parent_or = np.bitwise_or.reduceat(node_or, starts)
            parent_varying_bits = np.repeat(parent_and ^ parent_or, _FAN_OUT)[
                : len(node_and)
            ]
            self._levels.append(
                _TreeLevel(~(node_and ^ node_or) & parent_varying_bits, node_and)
            )
            node_and, node_or = parent_and, parent_or

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of unique same-bucket pairs within ``max_distance``, as indices into the input."""
        all_queries = np.flatnonzero(
            self._bucket_ends > np.arange(len(self._order)) + 1
        )
        stack = [
            (
                len(self._levels),
                all_queries,
                np.zeros_like(all_queries),
                np.zeros(len(all_queries), np.uint8),
            )
        ]
        while stack:
            height, *frontier = stack.pop()
            if len(frontier[0]) > _FRONTIER:
                stack.append((height, *(column[_FRONTIER:] for column in frontier)))
            queries, nodes, distances = (column[:_FRONTIER] for column in frontier)
            if height == 0:
                yield self._order[queries], self._order[nodes]
            elif len(queries):
                stack.append(
                    (
                        height - 1,
                        *self._descend(
                            height - 1, queries, nodes, distances, max_distance
                        ),
                    )
                )

    def _descend(
        self,
        height: int,
        queries: np.ndarray,
        parents: np.ndarray,
        distances: np.ndarray,
        max_distance: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand to the children within ``max_distance`` that contain fingerprints after the query in its bucket."""
        nodes = (parents[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
        queries = np.repeat(queries, _FAN_OUT)
        distances = np.repeat(distances, _FAN_OUT)
        width = _FAN_OUT**height
        in_range = ((nodes + 1) * width > queries + 1) & (
            nodes * width < self._bucket_ends[queries]
        )
        queries = queries[in_range]
        nodes = nodes[in_range]
        level = self._levels[height]
        differing_bits = (
            self._fingerprints[queries] ^ level.patterns[nodes]
        ) & level.masks[nodes]
        distances = distances[in_range] + np.bitwise_count(differing_bits)
        within_distance = distances <= max_distance
        return (
            queries[within_distance],
            nodes[within_distance],
            distances[within_distance],
        )
