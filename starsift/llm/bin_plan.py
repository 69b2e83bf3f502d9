"""Bin packing on a histogram of lengths, so the plan size depends on bin capacity rather than item count.

A bin fits at most two items larger than a third of its capacity, so these are paired greedily: the largest
item with the largest one that still fits. Smaller items are then placed using best-fit decreasing.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Bin assignment for items of one length with ranks in ``[first_rank, end_rank)``.

    Items fill consecutive bins from ``first_bin``, with ``per_bin`` items in each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    first_offset: int


class _BinGroup(NamedTuple):
    gap: int
    first: int
    count: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign items to bins numbered from 0, given the item count for each length."""
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Lengths must be from 1 to {capacity}")
    planner = _BinPlanner(histogram, capacity)
    lengths = sorted(length for length, count in histogram.items() if count)
    num_small_lengths = bisect_right(lengths, capacity // 3)
    planner.match(lengths[num_small_lengths:])
    for length in reversed(lengths[:num_small_lengths]):
        planner.best_fit(length)
    return planner.placements


class _BinPlanner:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._placed: Counter[int] = Counter()
        self._by_gap: list[_BinGroup] = []
        self._bins = 0

    def match(self, lengths: list[int]) -> None:
        while lengths:
            largest = lengths[-1]
            num_candidates = bisect_right(lengths, self._capacity - largest)
            if num_candidates == len(lengths) and self._left(largest) == 1:
                num_candidates -= 1
            pair = [largest, *lengths[:num_candidates][-1:]]
            bins = self._open(
                min(self._left(length) // pair.count(length) for length in pair)
            )
            for length in pair:
                bins = self._fill(bins, length, 1)
            self._keep(bins)
            for length in set(pair):
                if not self._left(length):
                    del lengths[bisect_left(lengths, length)]

    def best_fit(self, length: int) -> None:
        """Place all items of ``length``, filling bins in bulk since a bin remains the best fit while it has space."""
        while remaining := self._left(length):
            best_fit_index = bisect_left(self._by_gap, (length,))
            if best_fit_index < len(self._by_gap):
                free_space, first_bin, num_bins = self._by_gap.pop(best_fit_index)
            else:
                free_space, first_bin, num_bins = self._open(
                    max(1, remaining // (self._capacity // length))
                )
            per_bin = min(free_space // length, remaining)
            num_used = min(num_bins, remaining // per_bin)
            self._keep(
                self._fill(_BinGroup(free_space, first_bin, num_used), length, per_bin)
            )
            self._keep(_BinGroup(free_space, first_bin + num_used, num_bins - num_used))

    def _left(self, length: int) -> int:
        return self._histogram[length] - self._placed[length]

    def _open(self, num_bins: int) -> _BinGroup:
        self._bins += num_bins
        return _BinGroup(self._capacity, self._bins - num_bins, num_bins)

    def _fill(self, bins: _BinGroup, length: int, per_bin: int) -> _BinGroup:
        first_rank = self._placed[length]
        self._placed[length] += bins.count * per_bin
        offset = self._capacity - bins.gap
        self.placements.append(
            Placement(
                length, first_rank, self._placed[length], bins.first, per_bin, offset
            )
        )
        return bins._replace(gap=bins.gap - per_bin * length)

    def _keep(self, bins: _BinGroup) -> None:
        if bins.gap and bins.count:
            insort(self._by_gap, bins)
