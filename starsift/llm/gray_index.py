"""A hierarchical index for Hamming distance (Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce", 2015).

Neighbours in Gray code order differ in few bits, so consecutive fingerprints are grouped into tree nodes.
Each node stores only the bits common to its group but not to its parent's. A search accumulates the
Hamming distance as it descends and prunes a node pair as soon as the distance exceeds the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starsift.llm.arrays import changes

_FAN_OUT = 4
_PAIRS_PER_BATCH = 1 << 13


class _TreeLevel(NamedTuple):
    """One tree level: each node's masked bit ``pattern`` and the offsets of its ``children`` in the level below."""

    mask: np.ndarray
    pattern: np.ndarray
    children: np.ndarray | None


class _Side(NamedTuple):
    """One side of a batch of node pairs, with the bits accumulated along the path from the root."""

    node: np.ndarray
    mask: np.ndarray
    pattern: np.ndarray

    def take(self, selector) -> "_Side":
        return _Side(*(column[selector] for column in self))

    def descend(
        self, level: _TreeLevel, parents: np.ndarray, nodes: np.ndarray
    ) -> "_Side":
        return _Side(
            nodes,
            self.mask[parents] | level.mask[nodes],
            self.pattern[parents] | level.pattern[nodes],
        )


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """An index of unsigned 64-bit ``fingerprints`` with one tree per bucket. All trees are searched together."""

    def __init__(self, fingerprints: np.ndarray, buckets: np.ndarray):
        self._order = np.lexsort((gray_rank(fingerprints), buckets))
        self._levels: list[_TreeLevel] = []
        buckets, children = buckets[self._order], None
        ones = fingerprints[self._order]
        zeros = ~fingerprints[self._order]
        while not (is_bucket_start := changes(buckets)).all():
            nodes = np.arange(len(buckets))
            starts = np.flatnonzero(
                (nodes - np.maximum.accumulate(nodes * is_bucket_start)) % _FAN_OUT == 0
            )
            parent_ones = np.bitwise_and.reduceat(ones, starts)
            parent_zeros = np.bitwise_and.reduceat(zeros, starts)
            node_mask = (ones | zeros) & ~np.repeat(
                parent_ones | parent_zeros, np.diff(starts, append=len(nodes))
            )
            self._levels.append(_TreeLevel(node_mask, ones & node_mask, children))
            buckets = buckets[starts]
            ones = parent_ones
            zeros = parent_zeros
            children = np.append(starts, len(nodes))
        self._levels.append(_TreeLevel(ones | zeros, ones, children))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of all same-bucket pairs within Hamming distance ``max_distance``, in bounded batches."""
        root_level = self._levels[-1]
        roots = _Side(
            np.arange(len(root_level.mask)), root_level.mask, root_level.pattern
        )
        if len(self._levels) > 1:
            yield from self._search(len(self._levels) - 1, roots, roots, max_distance)

    def _search(
        self, height: int, left: _Side, right: _Side, limit: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if height == 0:
            yield self._order[left.node], self._order[right.node]
            return
        for start in range(0, len(left.node), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            lhs, rhs = self._child_pairs(height, left.take(batch), right.take(batch))
            within_limit = (
                np.bitwise_count((lhs.pattern ^ rhs.pattern) & lhs.mask & rhs.mask)
                <= limit
            )
            yield from self._search(
                height - 1, lhs.take(within_limit), rhs.take(within_limit), limit
            )

    def _child_pairs(
        self, height: int, left: _Side, right: _Side
    ) -> tuple[_Side, _Side]:
        """Expand node pairs into unordered child pairs. Self-pairs are kept for internal nodes but not for leaves."""
        offsets = self._levels[height].children
        child_level = self._levels[height - 1]
        left_step, right_step = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
        left_ids = offsets[left.node, None] + left_step
        right_ids = offsets[right.node, None] + right_step
        in_bounds = (left_ids < offsets[left.node + 1, None]) & (
            right_ids < offsets[right.node + 1, None]
        )
        keep = in_bounds & (
            left_ids < right_ids if height == 1 else left_ids <= right_ids
        )
        parents = np.nonzero(keep)[0]
        return left.descend(child_level, parents, left_ids[keep]), right.descend(
            child_level, parents, right_ids[keep]
        )
